"""Jobs that train on existing editorial data to generate suggestions for editors.

The newest items are held out of training and also receive predictions, so every run can be evaluated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from pressmark import scratch
from pressmark.functions import documents, markup, times, variants
from pressmark.learning import origins, topics
from pressmark.learning.classifier import WordClassifier, distinct_words
from pressmark.operators import charts, posts, redirects, tagging
from pressmark.operators.joins import skew_aware_join, flag_matches
from pressmark.operators.posts import POST_KEY
from pressmark.plans import derived
from pressmark.session import run_concurrently
from pressmark.sources.tables import Database


def _is_on_or_after(column: str, start: str) -> Column:
    return (col(column) >= times.moment(start)).eqNullSafe(True)


def _legacy_words() -> Column:
    return distinct_words("title", markup.prose("content_html")).alias("words")


def learn_post_type(
    spark: SparkSession, folder: str, held_out_from: str = "2024-07-01"
) -> DataFrame:
    """Train a text classifier on labelled documents and predict the post type of all other posts."""
    db = Database(spark, folder)
    is_example = (
        isnotnull("post_type") & ~_is_on_or_after("published_at", held_out_from)
    ).alias("is_example")
    words = distinct_words("title", documents.prose("content_json")).alias("words")
    docs_df = scratch.materialize(
        posts.document_rows(db.for_parsing("posts_gdocs"), words, is_example)
    )
    model = WordClassifier.train(
        docs_df.where("is_example").selectExpr("words", "post_type AS label"),
        smoothing=2,
    )

    inference_df = posts.legacy_rows(
        db.for_parsing("posts"), _legacy_words()
    ).unionByName(docs_df.where("NOT is_example").drop("is_example"))
    if not model.n_examples:
        return inference_df.selectExpr(
            *POST_KEY, "string(NULL) AS predicted_type", "double(NULL) AS confidence"
        )
    return model.rank_labels(inference_df, POST_KEY, 1).selectExpr(
        *POST_KEY, "label AS predicted_type", "score AS confidence"
    )


def suggest_chart_tags(
    spark: SparkSession, folder: str, held_out_from: str = "2024-01-01", count: int = 3
) -> DataFrame:
    """Train a classifier on chart titles and subtitles and suggest tags for held-out and untagged charts."""
    db = Database(spark, folder)
    words = distinct_words("title", variants.string_at("config", "$.subtitle")).alias(
        "words"
    )
    is_held_out = _is_on_or_after("created_at", held_out_from).alias("is_held_out")
    words_df = scratch.materialize(
        variants.parse_json_column(db["charts"], "config").select(
            "chart_id", words, is_held_out
        )
    )
    tags_df = (
        tagging.chart_tags(db["tag_links"], db["tags"])
        .selectExpr("chart_id", "tag_id AS label")
        .distinct()
    )
    model = WordClassifier.train(
        skew_aware_join(words_df.where("NOT is_held_out"), tags_df, "chart_id"),
        smoothing=100,
    )

    inference_df = flag_matches(words_df, tags_df, "chart_id", "is_tagged").where(
        "is_held_out OR NOT is_tagged"
    )
    return model.rank_labels(inference_df, ["chart_id"], count).withColumnRenamed(
        "label", "tag_id"
    )


def cluster_post_topics(
    spark: SparkSession, folder: str, max_topics: int = 16
) -> DataFrame:
    """Cluster legacy posts into topics by their text and label each topic with its most representative words."""
    words_df = (
        Database(spark, folder).for_parsing("posts").select("post_id", _legacy_words())
    )
    return topics.cluster_topics(words_df, "post_id", max_topics)


def suggest_origin_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a published page for each chart with a dead origin link, with a reason and confidence score.

    Returns (chart_id, origin_slug, suggested_slug, confidence, basis, clue). The suggestion is null
    only when there are no candidates, for example when no chart has a working origin link.
    """
    db = Database(spark, folder)
    live_slugs_df = scratch.materialize(derived.live_slugs(db))

    def fit_origin_features() -> tuple[DataFrame, DataFrame]:
        charts_df = charts.with_origin_state(
            db.for_parsing("charts"), live_slugs_df, db.site
        )
        charts_df = scratch.materialize(
            charts_df.select(
                "chart_id", "origin_slug", "is_live", origins.build_feature_lists()
            )
        )
        pages_df = derived.table(db, "posts_unified")
        return charts_df.where("NOT is_live"), origins.learn_features(
            charts_df.where("is_live"), pages_df
        )

    steps = fit_origin_features, partial(
        redirects.post_redirect_ends, db["slug_redirects"], live_slugs_df
    )
    (broken_df, features_df), redirects_df = run_concurrently(
        spark, lambda step: step(), steps
    )
    status_df = redirects.classify_broken_origins(
        broken_df, redirects_df.where(col("hops") <= redirects.MAX_HOPS)
    )
    dead_origins_df = scratch.materialize(status_df.where("status = 'dead'"))
    suggestions_df = origins.select_best_suggestions(
        origins.suggest_from_url(dead_origins_df, live_slugs_df, redirects_df),
        origins.suggest_from_similar_slugs(dead_origins_df, live_slugs_df),
        origins.suggest_from_features(dead_origins_df, features_df),
    )
    return dead_origins_df.select("chart_id", "origin_slug").join(
        suggestions_df, "chart_id", "left"
    )
