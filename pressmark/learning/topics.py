"""Cluster texts into topics with spherical k-means on their TF-IDF vectors.

Centroids are stored as a table with one row per word, so the vocabulary is unbounded and words never collide. Each
text is excluded from its own centroid when compared with it (leave-one-out). This stops rare words from biasing it
toward its current cluster, so a random initialization converges in a few iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from pressmark import scratch
from pressmark.operators.joins import lookup, salted_join

# Stop iterating once this share of assignments is unchanged, or cluster cohesion improves by less than this factor.
SETTLED, TIGHTER = 0.97, 1.001
TOP_WORDS = 5


def _vectorize(texts: DataFrame) -> DataFrame:
    """Return an L2-normalized TF-IDF vector for each distinct set of words, as (id, word, weight) rows."""
    word_sets = (
        texts.where("size(words) > 0").select("id", "words").dropDuplicates(["id"])
    )
    words, metrics = scratch.materialize_with_metrics(
        word_sets.select("id", posexplode("words").alias("place", "word")),
        texts=expr("count_if(place = 0)"),
    )
    idf = words.groupBy("word").agg(
        log((metrics["texts"] + 2) / (count("*") + 1)).alias("rarity")
    )
    weight = expr(
        "rarity / sqrt(sum(rarity * rarity) OVER (PARTITION BY id)) AS weight"
    )
    return scratch.materialize(
        salted_join(words.drop("place"), idf, "word").select("id", "word", weight)
    )


def _reassign_clusters(
    vectors: DataFrame, assignments: DataFrame, k: int
) -> tuple[DataFrame, float]:
    """Assign texts to their nearest centroid. Return (id, topic, stays) and the cohesion (sum of centroid norms)."""
    members = vectors.join(assignments.select("id", "topic"), "id")
    observation = Observation()
    centroids = members.groupBy("word").agg(
        *(expr(f"sum(IF(topic = {t}, weight, 0)) AS c{t}") for t in range(k))
    )
    centroids = centroids.observe(
        observation, *(expr(f"nvl(sum(c{t} * c{t}), 0) AS c{t}") for t in range(k))
    )
    dot_products = (expr(f"sum(weight * c{t}) AS dot{t}") for t in range(k))
    similarities = (
        salted_join(members, centroids, "word")
        .groupBy("id", "topic")
        .agg(*dot_products)
    )
    squared_norms = observation.get

    def cosine_sql(t: int) -> str:
        squared_norm = (
            f"{squared_norms[f'c{t}']}D - int(topic = {t}) * (2 * dot{t} - 1)"
        )
        return f"(dot{t} - int(topic = {t})) / sqrt(greatest({squared_norm}, 1e-9))"

    nearest = f"array_max(array({', '.join(f'({cosine_sql(t)} AS cosine, {t} AS number)' for t in range(k))})).number"
    reassigned = similarities.selectExpr(
        "id", "topic AS former", f"{nearest} AS nearest"
    )
    cohesion = sum(map(math.sqrt, squared_norms.values()))
    return (
        reassigned.selectExpr("id", "nearest AS topic", "nearest = former AS stays"),
        cohesion,
    )


def _assign_clusters(vectors: DataFrame, k: int) -> DataFrame:
    assignments = (
        vectors.select("id").distinct().withColumn("topic", pmod("id", lit(k)))
    )
    cohesion = 0.0
    checkpoints = scratch.IterationCheckpoints()
    while True:
        with checkpoints.next():
            prev_cohesion, (updated, cohesion) = cohesion, _reassign_clusters(
                vectors, assignments, k
            )
            assignments, metrics = scratch.materialize_with_metrics(
                updated, staying=count_if("stays"), texts=count("*")
            )
        if (
            metrics["staying"] >= SETTLED * metrics["texts"]
            or cohesion < TIGHTER * prev_cohesion
        ):
            return assignments.drop("stays")


def _top_words(topic_words: DataFrame) -> DataFrame:
    """Return (topic, top_words): the words that are frequent in a topic's texts and rare elsewhere."""
    word_counts = topic_words.groupBy("topic", "word").count()
    score = col("count") * F.pow(
        col("count") / F.sum("count").over(Window.partitionBy("word")), 2
    )
    window = Window.partitionBy("topic").orderBy(desc("typical"), "word")
    ranked = word_counts.withColumn("typical", score).withColumn(
        "rank", row_number().over(window)
    )
    top_ranked = ranked.where(col("rank") <= TOP_WORDS)
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_ranked.groupBy("topic").agg(
        array_join(ranked_words, " ").alias("top_words")
    )


def cluster_topics(texts: DataFrame, key: str, k: int) -> DataFrame:
    """Cluster rows of (key, words) into ``k`` topics and return (key, topic, top_words) for each.

    ``words`` holds a text's distinct words. Texts with the same word set count once and share a topic.
    ``topic`` and ``top_words`` are null for a text with no words.
    """
    texts = scratch.materialize(texts.withColumn("id", xxhash64(sort_array("words"))))
    vectors = _vectorize(texts)
    assignments = _assign_clusters(vectors, k)
    # The broadcast side has one row per topic.
    with_top_words = assignments.join(
        broadcast(_top_words(vectors.join(assignments, "id"))), "topic"
    )
    return lookup(texts.select(key, "id"), with_top_words, "id").select(
        key, "topic", "top_words"
    )
