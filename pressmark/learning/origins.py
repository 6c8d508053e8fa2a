"""Predict which page a chart belongs to, using the charts whose page is known.

A chart's features (the ``clue`` column) are its variables, its keywords, and the words of its slug, title and
origin URL. Each feature predicts one page, and a chart takes the prediction of its strongest feature
(a decision list, after Yarowsky, ACL 1994). Charts are never cross-joined with pages, so the cost is linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    avg,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    sign,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from pressmark import scratch
from pressmark.functions import text, variants
from pressmark.functions.columns import let, literal_columns, alias_columns
from pressmark.learning.classifier import distinct_words
from pressmark.operators.joins import skew_aware_join, union_by_name

FEATURE_KEY = ("basis", "clue")
PAGE_WORD_BASIS = "page_word"
# A feature present on every chart. It predicts the *baseline* page, the one with the most charts.
POPULARITY_BASIS = "popularity"
# Shrinkage for a feature type that never agrees beyond chance, as a pseudo-count of disagreeing charts.
MAX_SHRINKAGE = 1000.0


def build_feature_lists() -> Column:
    """Build ``clues``, one list per feature type (``basis``), from a chart's parsed config, slug, title and origin."""
    dimensions = variants.array_at("config", "$.dimensions")
    keywords = variants.array_at("config", "$.keywords")
    features = {
        "variable": transform(
            dimensions,
            lambda item: variants.integer_at(item, "$.variableId").cast("string"),
        ),
        "keyword": transform(keywords, lambda item: lower(variants.string_at(item))),
        "slug_word": distinct_words("slug"),
        "title_word": distinct_words(
            "title", variants.string_at("config", "$.subtitle")
        ),
        "address_word": distinct_words("origin_slug"),
        PAGE_WORD_BASIS: distinct_words("slug", "title"),
        POPULARITY_BASIS: array(lit("")),
    }
    groups = (
        struct(lit(basis).alias("basis"), values.alias("values"))
        for basis, values in features.items()
    )
    return array(*groups).alias("clues")


def _explode_features(charts: DataFrame, *columns: str) -> DataFrame:
    """Explode the output of :func:`build_feature_lists` into rows of ``columns`` plus (basis, clue)."""
    grouped = charts.select(*columns, inline("clues"))
    return grouped.select(
        *columns,
        "basis",
        explode(array_distinct(array_compact("values"))).alias("clue"),
    )


def _score_shared_features(
    counts: DataFrame, baseline_slug: str | None, baseline_share: float
) -> DataFrame:
    """Score each feature as a predictor of the most frequent page among its charts.

    The confidence is the share of the feature's charts that belong to the page, with a shrinkage term
    learned per feature type: the less often two charts that share a feature of that type have the same
    page, the more support is required. Features for which the baseline page remains more likely are dropped.
    """
    feature_stats = counts.groupBy(*FEATURE_KEY).agg(
        expr("min((-count AS against, origin_slug AS slug)) AS best"),
        F.sum("count").alias("n_charts"),
        F.sum(
            when(col("origin_slug") == baseline_slug, col("count")).otherwise(0)
        ).alias("n_favourite"),
        expr(
            "try_divide(sum(count * (count - 1D)), sum(count) * (sum(count) - 1D)) AS agreement"
        ),
    )
    disagreement_odds = try_divide(1 - avg("agreement"), avg("agreement"))
    shrinkage = feature_stats.groupBy("basis").agg(
        greatest(least(disagreement_odds, lit(MAX_SHRINKAGE)), lit(1.0)).alias("doubt")
    )
    beats_baseline = (
        -col("best.against") > col("n_favourite") + col("doubt") * baseline_share
    )
    return (
        feature_stats.join(broadcast(shrinkage), "basis")
        .where(beats_baseline | (col("best.slug") == baseline_slug))
        .selectExpr(
            *FEATURE_KEY,
            "best.slug AS suggested_slug",
            "-best.against / (n_charts + doubt) AS confidence",
        )
    )


def _score_page_words(
    counts: DataFrame, pages: DataFrame, baseline_share: float
) -> DataFrame:
    """Score words found in the slug or title of exactly one page. These can predict a page with no charts yet.

    The confidence is their overall precision: how often a chart with such a word belongs to the matching page.
    """
    unique_words = (
        pages.where("slug IS NOT NULL")
        .select("slug", explode(distinct_words("slug", "title")).alias("clue"))
        .groupBy("clue")
        .agg(F.min("slug").alias("suggested_slug"), F.max("slug").alias("last_slug"))
        .where("suggested_slug = last_slug")
    )
    precision = skew_aware_join(counts, unique_words, "clue").selectExpr(
        "sum(IF(origin_slug = suggested_slug, count, 0)) / (sum(count) + 1)"
    )
    scored = unique_words.select(
        lit(PAGE_WORD_BASIS).alias("basis"),
        "clue",
        "suggested_slug",
        precision.scalar().alias("confidence"),
    )
    return scored.where(col("confidence") > baseline_share)


def learn_features(charts: DataFrame, pages: DataFrame) -> DataFrame:
    """Learn (basis, clue, suggested_slug, confidence, gain) from charts whose ``origin_slug`` is a live page.

    The gain equals the confidence, minus the baseline page's share of charts if the feature predicts that page.
    """
    counts = scratch.materialize(
        _explode_features(charts, "origin_slug")
        .groupBy(*FEATURE_KEY, "origin_slug")
        .count()
    )
    basis = col("basis")
    baseline = counts.where(basis == POPULARITY_BASIS).groupBy(*FEATURE_KEY)
    baseline = baseline.agg(
        expr("min((-count AS against, origin_slug AS slug)).slug AS suggested_slug"),
        expr("max(count) / sum(count) AS confidence"),
    )
    baseline_slug, share = baseline.select("suggested_slug", "confidence").first() or (
        None,
        0.0,
    )
    shared = _score_shared_features(
        counts.where(~basis.isin(POPULARITY_BASIS, PAGE_WORD_BASIS)),
        baseline_slug,
        share,
    )
    features = union_by_name(
        [
            baseline,
            shared,
            _score_page_words(counts.where(basis == PAGE_WORD_BASIS), pages, share),
        ]
    )
    baseline_offset = when(col("suggested_slug") == baseline_slug, share).otherwise(0)
    return features.withColumn("gain", col("confidence") - baseline_offset)


def suggest_from_features(charts: DataFrame, features: DataFrame) -> DataFrame:
    """Return one suggestion, with its ``chart_id``, for each learned feature of each chart."""
    return skew_aware_join(_explode_features(charts, "chart_id"), features, FEATURE_KEY)


def suggest_from_url(
    charts: DataFrame, live_slugs: DataFrame, resolved_redirects: DataFrame
) -> DataFrame:
    """Suggest pages that can be derived directly from the broken URL, without training.

    Either its redirect chain reaches a live page but exceeds the site's hop limit, or it
    matches a published slug case-insensitively.
    """
    targets = resolved_redirects.where("status = 'live'").selectExpr(
        "slug AS clue", "final_slug AS suggested_slug"
    )
    lowercase_slugs = live_slugs.groupBy(lower("slug").alias("clue")).agg(
        F.min("slug").alias("suggested_slug")
    )
    by_redirect = skew_aware_join(
        charts.selectExpr("chart_id", "origin_slug AS clue"), targets, "clue"
    )
    by_case = skew_aware_join(
        charts.selectExpr("chart_id", "lower(origin_slug) AS clue"),
        lowercase_slugs,
        "clue",
    )
    matches = {"long_redirect": by_redirect, "letter_case": by_case}
    return union_by_name(
        df.select("*", *literal_columns(basis=basis, confidence=1.0, gain=1.0))
        for basis, df in matches.items()
    )


def _slug_variants(slug_column: str) -> Column:
    """Explode a slug into (left_out, clue): all its words, plus each leave-one-out variant of two or more words."""

    def build_variants(words: Column) -> Column:
        shortened = transform(
            words,
            lambda _, skip: array_join(
                F.filter(words, lambda _, pos: pos != skip), " "
            ),
        )
        return array_prepend(
            F.filter(shortened, lambda _: size(words) > 2), array_join(words, " ")
        )

    return posexplode(let(text.words(slug_column), build_variants)).alias(
        "left_out", "clue"
    )


def suggest_from_similar_slugs(charts: DataFrame, live_slugs: DataFrame) -> DataFrame:
    """Suggest the page whose slug differs from the broken one by one added, removed or changed word, if unambiguous."""
    pages = (
        live_slugs.select("slug", _slug_variants("slug"))
        .where("clue != ''")
        .groupBy("clue")
    )
    pages = pages.agg(
        *map(
            expr,
            (
                "min(slug) AS suggested_slug",
                "max(slug) AS last",
                "min(left_out) AS gap",
            ),
        )
    )
    origin_variants = charts.select("chart_id", _slug_variants("origin_slug"))
    matches = skew_aware_join(
        origin_variants, pages.where("suggested_slug = last"), "clue"
    )
    # Heuristic confidence, reduced for each side that had to drop a word.
    confidence = 0.9 - 0.2 * (sign("left_out") + sign("gap"))
    score_columns = alias_columns(
        {"basis": lit("reworded"), "confidence": confidence, "gain": confidence}
    )
    return matches.select("chart_id", "clue", "suggested_slug", *score_columns)


def select_best_suggestions(*suggestions: DataFrame) -> DataFrame:
    """Return (chart_id, suggested_slug, confidence, basis, clue) for each chart's highest-gain suggestion."""
    best = F.max(struct("gain", "confidence", *FEATURE_KEY, "suggested_slug")).alias(
        "best"
    )
    best_per_chart = union_by_name(suggestions).groupBy("chart_id").agg(best)
    return best_per_chart.select(
        "chart_id", "best.suggested_slug", "best.confidence", "best.basis", "best.clue"
    )
