"""Helpers for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_same_rows

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ß".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id row key mark seed score tokens fingerprint carried others turn held_out draw class_0 _split".split()


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_dataframe(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a two-partition DataFrame with extra columns whose names collide with internal ones."""
    df = spark.createDataFrame(rows, schema).coalesce(2)
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*CONFLICTING_COLUMNS, "a.b")
            if name not in df.columns
        }
    )


def assert_matches_corpus_sql(result_df: DataFrame, folder: str, query: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())
