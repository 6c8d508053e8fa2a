"""Jobs that search visible page text, excluding titles, URLs, comments and scripts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pressmark import scratch
from pressmark.functions.columns import literal_columns
from pressmark.operators import posts, search
from pressmark.operators.joins import union_by_name
from pressmark.operators.posts import POST_KEY
from pressmark.plans.derived import ARTICLE_TABLES
from pressmark.sources.position_index import PositionIndex
from pressmark.sources.tables import Database
from pressmark.sources.trigram_index import TrigramIndex
from pressmark.sources.updates import later_state, revised_articles
from pressmark.sources.word_index import WordIndex

WORD_SEARCHES = {
    "phrase": "forest cover",
    "common": "of the",
    "near": {"term": "forest", "near": ["loss", "timber", "water"], "within": 5},
    "stem": "forest*",
}
TEXT_SEARCHES = {
    "literal": {"substring": "forest cover"},
    "short": {"substring": "m²"},
    "pattern": {"pattern": "(rain|de)forest[a-z]*|Age: [0-9]+-19"},
    "classes": {"pattern": r"\p{Lu}{6,}"},
}
NAMED_TABLES = ("charts", "variables", "datasets", "sources")


def _scan_live_pages(
    spark: SparkSession, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    db = Database(spark, folder)
    return posts.scan_live_prose(
        db.for_parsing("posts"), db.for_parsing("posts_gdocs"), transform
    )


def search_pages_by_word(
    spark: SparkSession, folder: str, word: str = "forest"
) -> DataFrame:
    """Find published pages containing a whole word (case-insensitive) and count its occurrences."""
    return _scan_live_pages(spark, folder, lambda df: search.word_mentions(df, word))


def find_mentions(spark: SparkSession, folder: str, text: str = "forest") -> DataFrame:
    """Find published pages containing a substring, with a snippet of the first match."""
    matches_df = _scan_live_pages(
        spark, folder, lambda df: search.substring_mentions(df, text)
    )
    return matches_df.select(*POST_KEY, "slug", "n_mentions", "snippet")


def search_words_and_phrases(
    spark: SparkSession,
    folder: str,
    all_of: Sequence[str] = ("forest", "the"),
    any_of: Sequence[str] = ("energy", "forest cover", "timber"),
    none_of: Sequence[str] = ("rainforest",),
) -> DataFrame:
    """Run a Boolean search over published pages using ``all_of`` (AND), ``any_of`` (OR) and ``none_of`` (NOT)."""
    matches_df = _scan_live_pages(
        spark, folder, lambda df: search.boolean_matches(df, all_of, any_of, none_of)
    )
    return matches_df.select(*POST_KEY, "slug", "matched_terms")


def ranked_search(
    spark: SparkSession,
    folder: str,
    terms: Sequence[str] = ("forest", "energy", "water"),
    output: str | None = None,
) -> DataFrame:
    """Index all published pages under ``output`` and score them against ``terms`` with BM25.

    Every word is indexed, so :func:`search_index` can run later queries without rescanning the pages.
    """
    output = output or scratch.new_folder(spark, "word-index")
    WordIndex(spark, output).build(
        _scan_live_pages(spark, folder, WordIndex.count_words)
    )
    return search_index(spark, output, terms)


def search_index(spark: SparkSession, folder: str, terms: Sequence[str]) -> DataFrame:
    """Score pages against ``terms`` using the index that :func:`ranked_search` wrote to ``folder``."""
    return WordIndex(spark, folder).search(terms)


def maintain_search_index(
    spark: SparkSession,
    folder: str,
    searches: Mapping[str, Any] = WORD_SEARCHES,
    index: str | None = None,
) -> DataFrame:
    """Build a positional index of published pages, apply the folder's article revisions, and query the result.

    See ``search_positions`` for the format of ``searches``.
    """
    index = index or scratch.new_folder(spark, "position-index")
    update_search_index(spark, folder, index)
    update_search_index(spark, folder, index, revised=True)
    return search_positions(spark, index, searches)


def update_search_index(
    spark: SparkSession, folder: str, index: str, revised: bool = False
) -> DataFrame:
    """Create or incrementally update the positional index at ``index`` and return the update metrics.

    Only changed or newly published pages are indexed. With ``revised``, the index is assumed to already contain
    the folder's articles, and their revisions are applied to it.
    """
    db = Database(spark, folder)
    pos_index = PositionIndex(spark, index)
    metrics = (
        pos_index.update(later_state(db, ARTICLE_TABLES), revised_articles(db))
        if revised
        else pos_index.update(db)
    )
    return spark.range(1, numPartitions=1).select(*literal_columns(**metrics._asdict()))


def search_positions(
    spark: SparkSession, index: str, searches: Mapping[str, Any]
) -> DataFrame:
    """Run phrase, proximity and prefix queries against a positional index without reading the articles.

    ``searches`` maps a query name to a term such as "forest cover" or "forest*", or to an object with a "term" key.
    Optional keys are "near", "having" and "lacking" (lists of terms) and "within" (the "near" distance in words).
    """
    return PositionIndex(spark, index).search(searches)


def search_catalogue_patterns(
    spark: SparkSession,
    folder: str,
    searches: Mapping[str, Any] = TEXT_SEARCHES,
    index: str | None = None,
) -> DataFrame:
    """Build and query a trigram index of published page text and chart, variable, dataset and source names.

    ``searches`` has the same format as in ``search_patterns``, which can run later queries using only the index.
    """
    db = Database(spark, folder)
    index = index or scratch.new_folder(spark, "trigram-index")
    prose_df = _scan_live_pages(spark, folder, lambda df: df).selectExpr(
        "IF(gdoc_id IS NULL, 'posts', 'posts_gdocs')",
        "coalesce(gdoc_id, string(wordpress_id))",
        "prose",
    )
    specs = (db.catalog[name] for name in NAMED_TABLES)
    name_dfs = (
        db[spec.name].selectExpr(f"'{spec.name}'", f"string({spec.key})", spec.label)
        for spec in specs
    )
    TrigramIndex(spark, index).build(
        union_by_name(
            df.toDF("table_name", "row_id", "text") for df in (prose_df, *name_dfs)
        )
    )
    return search_patterns(spark, index, searches)


def search_patterns(
    spark: SparkSession, index: str, searches: Mapping[str, Any]
) -> DataFrame:
    """Count substring and regex matches for each text in a trigram index.

    ``searches`` maps a query name to {"substring": ...} (case-insensitive) or {"pattern": ...} (case-sensitive).
    """
    return TrigramIndex(spark, index).search(searches)


def matches_in_context(
    spark: SparkSession, index: str, pattern: str, width: int = 40
) -> DataFrame:
    """Return every regex match in a trigram index with its surrounding text, for editorial review."""
    return TrigramIndex(spark, index).matches(pattern, width)
