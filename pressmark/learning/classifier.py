"""A naive Bayes text classifier, trained and applied with aggregations and joins.

The model is a table of (word, label) weights, so neither the vocabulary nor the label set
has to fit in one machine's memory. Weights are fixed-point integers (millionths), so their sums are
exact in any order and predictions do not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exp,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    log2,
    octet_length,
    row_number,
    struct,
    when,
)

from pressmark import scratch
from pressmark.functions import text
from pressmark.functions.columns import ColumnOrName
from pressmark.operators.joins import (
    ROW_OVERHEAD,
    skew_aware_join,
    fits_broadcast,
    broadcast_if_small,
    salted_join,
)
from pressmark.session import estimate_task_count

WEIGHT_SCALE = 1_000_000
# A token appended to every text. Its counts give the number of examples per label.
BIAS_TOKEN = ""
# A vote is the weight that one word of one text contributes to one label.
VOTES_PER_TASK = 2**21


def distinct_words(*texts: ColumnOrName) -> Column:
    """Return the distinct words in the text columns, or an empty array (never null) if there are none."""
    return array_distinct(text.words(concat_ws(" ", *texts)))


def _explode_words() -> Column:
    return explode(array_append("words", BIAS_TOKEN)).alias("word")


def _to_fixed_point(weight: Column) -> Column:
    return floor(weight * WEIGHT_SCALE)


def _join_word_weights(
    words: DataFrame, model: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join (key, word) with (word, label, weight) and return the votes partitioned by key.

    Votes far outnumber words, so they are exploded only after the shuffle. Weights of the most frequent words are
    broadcast, up to the broadcast limit, and the remaining weights are shuffled with their word as arrays.
    """
    spark = words.sparkSession
    entries = collect_list(struct("label", "weight"))
    packed = model.groupBy("word").agg(
        entries["label"].alias("label"), entries["weight"].alias("weight")
    )
    packed = packed.join(words.groupBy("word").count(), "word").withColumn(
        "level", floor(log2("count"))
    )
    packed = scratch.materialize(packed)

    size = (
        3 * ROW_OVERHEAD
        + octet_length("word")
        + 16 * F.size("label")
        + length(col("label").cast("string"))
    )
    buckets = packed.groupBy("level").agg(
        F.sum(size).alias("size"), expr("sum(count * size(label)) AS votes")
    )
    buckets = sorted(buckets.collect(), reverse=True)
    totals = accumulate(row.size for row in buckets)
    is_common = col("level").isin(
        [
            row.level
            for row, total in zip(buckets, totals)
            if fits_broadcast(spark, total)
        ]
    )
    common = packed.where(is_common).selectExpr(
        "word", "label AS common_label", "weight AS common_weight"
    )

    with_rare = salted_join(
        words,
        packed.where(~is_common).select("word", "label", "weight"),
        "word",
        "left",
    )
    partitioned = with_rare.repartition(
        estimate_task_count(spark, sum(row.votes for row in buckets), VOTES_PER_TASK),
        *key,
    )
    merged_columns = (
        coalesce(name, f"common_{name}").alias(name) for name in ("label", "weight")
    )
    arrays = partitioned.join(broadcast(common), "word", "left").select(
        *key, *merged_columns
    )
    return arrays.select(
        *key, inline(arrays_zip("label", "weight")).alias("label", "weight")
    )


@dataclass(frozen=True)
class WordClassifier:
    """A trained model: ``priors`` (label, prior) and ``weights`` (word, label, prior, weight) of informative words."""

    priors: DataFrame
    weights: DataFrame
    n_examples: int

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        smoothing: float,
        min_evidence: float = 16,
        evidence_per_label: float = 3,
    ) -> WordClassifier:
        """Train on rows of (words, label). A text with several labels has one row per label.

        Each word gets ``smoothing`` pseudo-counts, distributed in proportion to each label's share of
        all words. An unseen (word, label) pair then has weight 0 and needs no row.
        Words whose label distribution could be due to chance are dropped, as their combined noise would dominate:
        the G statistic of a word's counts must exceed ``min_evidence``, plus ``evidence_per_label`` for each
        label that it occurs with. With both set to 0, every word that carries any information is kept.
        """
        is_word = col("word") != BIAS_TOKEN
        metrics = {
            "n_words": F.sum(when(is_word, col("n"))),
            "n_texts": F.sum(when(~is_word, col("n"))),
        }
        pair_counts = (
            examples.select(_explode_words(), "label")
            .groupBy("word", "label")
            .agg(count("*").alias("n"))
        )
        pair_counts, totals = scratch.materialize_with_metrics(pair_counts, **metrics)
        label_stats = pair_counts.groupBy("label").agg(
            (metrics["n_words"] / totals["n_words"]).alias("share"),
            _to_fixed_point(log(metrics["n_texts"] / totals["n_texts"])).alias("prior"),
        )

        # Each word's window partition has one row per label.
        word_window = Window.partitionBy("word")
        n = col("n")
        share = col("share")
        word_total = F.sum(n).over(word_window)
        score_columns = {
            "surprise": _to_fixed_point(
                2 * n * log(n / (word_total * share)) - evidence_per_label
            ),
            "weight": _to_fixed_point(log1p(n / (smoothing * share))),
        }
        weights = (
            skew_aware_join(pair_counts.where(is_word), label_stats, "label")
            .withColumns(score_columns)
            .withColumn("evidence", F.sum("surprise").over(word_window))
            .where(col("evidence") > min_evidence * WEIGHT_SCALE)
            .select("word", "label", "prior", "weight")
        )
        return cls(
            label_stats.select("label", "prior"), weights, totals["n_texts"] or 0
        )

    def rank_labels(
        self, texts: DataFrame, key: Sequence[str], top_k: int
    ) -> DataFrame:
        """Return (key, rank, label, score) for the ``top_k`` most likely labels of each row of (key, words).

        Word weights are non-negative, so the top labels either have a weight for one of the text's words
        or are among the most frequent labels, and no others need scoring. The score is a probability
        normalized over all labels, with unscored labels contributing the remaining prior mass.
        """
        priors = broadcast_if_small(self.priors.withColumnRenamed("label", "known"))
        top_priors = self.priors.orderBy(desc("prior"), "label").limit(top_k)
        model = self.weights.drop("prior").union(
            top_priors.select(lit(BIAS_TOKEN), "label", lit(0))
        )
        words = scratch.materialize(texts.select(*key, "words")).select(
            *key, _explode_words()
        )
        votes = (
            _join_word_weights(words, model, key)
            .groupBy(*key, "label")
            .agg(F.sum("weight").alias("weight"))
        )
        support = votes.join(priors, col("label").eqNullSafe(col("known")))
        support = support.select(
            *key, "label", (col("prior") + col("weight")).alias("support"), "prior"
        )

        window = Window.partitionBy(*key).orderBy(desc("support"), "label")
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = support.withColumns(
            {"rank": row_number().over(window), "best": first("support").over(window)}
        )
        odds = exp((col("support") - col("best")) / WEIGHT_SCALE)
        remaining_prior = greatest(
            1 - F.sum(exp(col("prior") / WEIGHT_SCALE)).over(full_window), lit(0.0)
        )
        normalizer = F.sum(odds).over(full_window) + remaining_prior * exp(
            -col("best") / WEIGHT_SCALE
        )
        scored = ranked.select(
            *key, "rank", "label", (odds / normalizer).alias("score")
        )
        return scored.where(col("rank") <= top_k)
