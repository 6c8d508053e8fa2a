"""Five-stage pipeline that builds a training data mix from a raw corpus.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from which it may
read labels or benchmark items. Stages preserve extra columns and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from pressmark.llm.contamination import remove_contaminated
from pressmark.llm.corpus import in_fold, open_corpus
from pressmark.llm.mixing import mix_documents
from pressmark.llm.near_duplicates import remove_near_duplicates
from pressmark.llm.repeats import deduplicate_substrings
from pressmark.llm.toxicity import fit_toxicity
from pressmark.scratch import IterationCheckpoints, materialize

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_REPEAT_BYTES = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus labels. Null and blank texts are kept."""
    corpus = open_corpus(spark, sf_dir)
    labels = (
        corpus["labels"]
        .where(~in_fold(1, 3))
        .select("doc_id", col("toxic").alias("label"))
    )
    return docs.where(
        fit_toxicity(corpus["documents"], labels).score("text") < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return remove_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings seen in an earlier document and recompute ``n_chars``. Drop documents this leaves empty."""
    return deduplicate_substrings(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item in the corpus directory. Null and blank texts are kept."""
    return remove_contaminated(docs, open_corpus(spark, sf_dir)["benchmark"])


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, smoothing the source, language and topic distributions. Null is its own category.

    Adds ``topic``, ``n_tokens`` and the sampling ``probability`` to each document.
    """
    return mix_documents(docs, docs.columns).where("selected").drop("selected")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next one to read.

    Once an output is written, the stage's intermediate tables and the previous stage's output are released.
    """
    docs = open_corpus(spark, sf_dir).for_parsing("documents")
    checkpoints = IterationCheckpoints()
    for _, stage in STAGES:
        with checkpoints.next():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
