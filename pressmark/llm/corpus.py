"""Corpus table definitions, held-out folds, and bounded sampling for model training."""

from __future__ import annotations

import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    isnull,
    octet_length,
    translate,
    xxhash64,
)

from pressmark.catalog import TableSpec, build_catalog
from pressmark.functions.columns import ColumnOrName
from pressmark.operators.joins import union_by_name
from pressmark.sources.tables import Database

CORPUS = build_catalog(
    TableSpec(
        "documents",
        "The texts to train on.",
        {
            "doc_id": "bigint",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "bigint",
        },
        key="doc_id",
    ),
    TableSpec(
        "labels",
        "Judgements of some documents, each 0 or 1.",
        {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"},
        key="doc_id",
    ),
    TableSpec(
        "benchmark",
        "Test items that must stay out of training.",
        {"item_id": "bigint", "text": "string"},
    ),
    TableSpec(
        "embeddings",
        "Vectors to search.",
        {"vec_id": "bigint", "embedding": "array<double>"},
        key="vec_id",
    ),
    TableSpec(
        "pages",
        "Raw web pages.",
        {"page_id": "bigint", "url": "string", "html": "string"},
        key="page_id",
    ),
    TableSpec(
        "conversations",
        "Chats, one message per row.",
        {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    ),
)
# A text counts as long if it exceeds this fraction of a sample's byte budget.
LONG_SHARE = 1 / 32


def open_corpus(spark: SparkSession, folder: str) -> Database:
    return Database(spark, folder, CORPUS)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given fold, based only on a hash of its id. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame,
    text_col: str,
    max_rows: int,
    max_bytes: int,
    count: int | None = None,
) -> pa.RecordBatch:
    """Collect distinct rows, sampled and ordered by hash, up to ``max_rows`` or ``max_bytes``.

    The byte budget applies to ``text_col``. ``count`` is an upper bound on the row count (computed if omitted), used
    to filter out most unneeded rows during the scan. The sample does not depend on the partitioning.
    Long texts are sorted last and get the remaining budget, so that one of them cannot displace all other rows.
    """
    row_hash = xxhash64(*df.columns)
    size = octet_length(text_col)
    fraction = 2 * max_rows / max(1, df.count() if count is None else count)
    candidates = df.where((size <= max_bytes) & (row_hash / 2.0**64 + 0.5 <= fraction))
    is_long = size > LONG_SHARE * max_bytes
    sampled = candidates.distinct().orderBy(is_long, row_hash).limit(max_rows)
    cumulative_bytes = F.sum(size).over(
        Window.partitionBy(isnull(text_col)).orderBy(is_long, row_hash)
    )
    within_budget = sampled.select("*", cumulative_bytes.alias("_bytes")).where(
        col("_bytes") <= max_bytes
    )
    table = within_budget.toArrow().sort_by("_bytes").drop_columns("_bytes")
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def sample_by_class(labels: DataFrame, limits: Mapping[int, int]) -> DataFrame:
    """Sample distinct ``labels`` (doc_id, label) by hash with a limit per class, so rare classes are kept in full."""
    valid = (
        labels.select("doc_id", col("label").cast("bigint"))
        .where("doc_id IS NOT NULL")
        .distinct()
    )
    id_hash = xxhash64("doc_id")
    return union_by_name(
        [
            valid.where(col("label") == label).orderBy(id_hash).limit(n)
            for label, n in limits.items()
        ]
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Return (text, label) for a bounded sample of the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Blank texts, other labels and null ids are excluded because they are not useful for training.
    """
    valid = labels.select("doc_id", col("label").cast("bigint")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled = valid.distinct().orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled), "doc_id")
        .where(col("text").rlike(r"\S"))
    )
    return bounded_sample(
        texts.select("text", "label"), "text", max_rows, max_bytes, count=max_rows
    )
