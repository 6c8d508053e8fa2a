"""Remove boilerplate lines repeated across documents, such as menus, notices and licences, using only SQL functions.

Lines are counted by hash, so counting never shuffles line text. The positions to drop are broadcast when their
measured size is small enough; otherwise the documents are shuffled once for the join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pressmark.functions.columns import evaluate_once, quoted
from pressmark.llm.corpus import ascii_lower
from pressmark.operators.joins import lookup, broadcast_if_small, salted_join
from pressmark.scratch import materialize

# Two hashes with different seeds give 128 bits, making collisions negligible even for a trillion lines.
HASH_COLUMNS = ["high", "low"]
ADDED_COLUMNS = ("n_lines", "n_dropped")


def _document_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same doc_id."""
    return struct("doc_id", xxhash64("text").alias("version")).alias("identity")


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return (identity, position, high, low) for each line whose normalized length is at least ``min_length``."""
    lines_df = docs.select(_document_key(), "text").select(
        "identity", posexplode(_split_lines()).alias("position", "line")
    )
    normalized_line = ascii_lower(btrim("line", lit(string.whitespace)))
    keys_df = lines_df.select(
        "identity", "position", evaluate_once(normalized_line).alias("key")
    )
    hash_exprs = (
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(HASH_COLUMNS)
    )
    return keys_df.where(length("key") >= min_length).select(
        "identity", "position", *hash_exprs
    )


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return (identity, dropped) for each document with at least one line to remove."""
    lines_df = materialize(_hashed_lines(docs, min_length))
    doc_hashes_df = lines_df.select(*HASH_COLUMNS, "identity.doc_id").distinct()
    counts_df = doc_hashes_df.groupBy(*HASH_COLUMNS).agg(
        count("*").alias("n_documents"), F.max("doc_id").alias("keeper")
    )
    repeated_df = counts_df.where(col("n_documents") >= min_documents).drop(
        "n_documents"
    )
    dropped_df = salted_join(lines_df, repeated_df, HASH_COLUMNS).where(
        "NOT identity.doc_id <=> keeper"
    )
    return dropped_df.groupBy("identity").agg(
        collect_set(col("position").cast("bigint")).alias("dropped")
    )


def remove_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Deduplicate lines across ``docs`` (doc_id, text), adding ``n_lines`` (the original count) and ``n_dropped``.

    Text is split on line feeds. Lines are normalized for comparison by trimming ASCII whitespace and lowercasing A-Z.
    If a normalized line has at least ``min_length`` code points and occurs in at least ``min_documents`` documents,
    only the document with the largest id keeps it. All other lines are preserved in order, regardless of text length.

    Null text is treated as empty, and empty text counts as one empty line. Rows with the same id count as one
    document, but all are returned; null ids sort lowest. Other columns pass through unless their names conflict with
    an added column. Empty input produces empty output.
    """
    texts_df = docs.select("doc_id", "text")
    retained_columns = [
        name for name in docs.columns if name.lower() not in ADDED_COLUMNS
    ]
    keyed_df = docs.select(
        _document_key(), struct(*map(quoted, retained_columns)).alias("row")
    )
    joined_df = lookup(
        keyed_df,
        broadcast_if_small(_dropped_positions(texts_df, min_documents, min_length)),
        "identity",
    )
    split_df = joined_df.select("row", "row.text", "dropped").select(
        "*", evaluate_once(_split_lines()).alias("lines")
    )
    retained_lines = expr(
        "transform(array_except(sequence(0L, size(lines) - 1), dropped), position -> lines[int(position)])"
    )
    cleaned_text = when(
        isnotnull("dropped"), array_join(retained_lines, "\n")
    ).otherwise(coalesce("text", lit("")))
    return split_df.select(
        *(
            (cleaned_text if name == "text" else col("row")[name]).alias(name)
            for name in retained_columns
        ),
        size("lines").cast("bigint").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("bigint").alias("n_dropped"),
    )
