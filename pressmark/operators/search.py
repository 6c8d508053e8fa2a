"""Row-wise text search over the ``prose`` column of a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_count,
    split,
    substr,
    trim,
)

from pressmark.functions import text
from pressmark.functions.columns import evaluate_once
from pressmark.operators.filters import matching_condition_names

SNIPPET_WIDTH = 120


def word_mentions(df: DataFrame, term: str) -> DataFrame:
    """Return the rows containing a whole word or phrase, replacing ``prose`` with ``n_mentions``."""
    mention_count = text.term_count("prose", term).cast("bigint")
    return (
        df.withColumn("n_mentions", evaluate_once(mention_count))
        .drop("prose")
        .where("n_mentions > 0")
    )


def substring_mentions(
    df: DataFrame, substring: str, width: int = SNIPPET_WIDTH
) -> DataFrame:
    """Return case-insensitive substring matches, replacing ``prose`` with ``n_mentions`` and ``snippet``."""
    if not substring:
        raise ValueError("the search text is empty")
    pattern = "(?iu)" + text.literal_pattern(substring)
    # Spark's regexp_instr counts UTF-16 units while its substr counts code points.
    offset = length(split("prose", pattern, 2)[0])
    start = greatest(offset - max(width - len(substring), 0) // 2, lit(0)) + 1
    matched = df.withColumn("prose", evaluate_once(col("prose"))).where(
        col("prose").rlike(pattern)
    )
    return matched.withColumns(
        {
            "n_mentions": regexp_count("prose", lit(pattern)).cast("bigint"),
            "snippet": trim(substr("prose", start, lit(max(width, len(substring))))),
        }
    ).drop("prose")


def boolean_matches(
    df: DataFrame,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Return the rows with every term in ``all_of``, at least one in ``any_of`` (if given) and none in ``none_of``.

    A term is a word or a phrase of consecutive words. ``matched_terms`` lists the ``any_of`` terms found.
    """
    has_term = {
        term: text.term_count("prose", term) > 0
        for term in (*all_of, *any_of, *none_of)
    }
    pages = df.withColumn("prose", evaluate_once(col("prose")))
    for condition in (
        isnotnull("prose"),
        *(has_term[term] for term in all_of),
        *(~has_term[term] for term in none_of),
    ):
        pages = pages.where(condition)
    matched_terms = array_join(
        matching_condition_names({term: has_term[term] for term in any_of}), ","
    )
    matched = pages.withColumn("matched_terms", evaluate_once(matched_terms)).drop(
        "prose"
    )
    return matched.where("matched_terms != ''") if any_of else matched
