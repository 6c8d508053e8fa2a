"""An inverted index for full-text search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, inline, lit, log1p, size

from pressmark.functions import text
from pressmark.functions.columns import evaluate_once
from pressmark.operators.posts import POST_KEY
from pressmark.sources.tables import table_path, write_tables
from pressmark.sources.versions import Versions


class WordIndex:
    """A persisted inverted index over a set of posts, with BM25 ranking.

    The index is partitioned by post and sorted by word within each file. Building it does not shuffle
    the postings, frequent words cause no partition skew, and a search skips Parquet pages whose
    min/max statistics exclude the query words.
    """

    POSTINGS = "word string, wordpress_id bigint, gdoc_id string, n int, n_words int"
    TOTALS = "n_posts bigint, n_words bigint"
    SATURATION = 1.2
    LENGTH_WEIGHT = 0.75

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    @staticmethod
    def count_words(df: DataFrame) -> DataFrame:
        """Tokenize ``prose`` and return the term frequencies and document lengths that :meth:`build` needs."""
        tokenized_df = df.select(
            "slug", *POST_KEY, evaluate_once(text.words("prose")).alias("words")
        )
        return tokenized_df.select(
            "slug",
            *POST_KEY,
            text.word_counts("words").alias("counts"),
            size("words").alias("n_words"),
        )

    def build(self, word_counts_df: DataFrame) -> None:
        """Write a new version of the index. Searches use the previous version until it is committed."""
        corpus_stats = Observation()
        posts_df = word_counts_df.where("n_words > 0").observe(
            corpus_stats, count("*").alias("n_posts"), F.sum("n_words").alias("n_words")
        )
        postings_df = posts_df.select(
            inline("counts"), *POST_KEY, "n_words"
        ).sortWithinPartitions("word")
        with self._versions.writing() as version:
            write_tables(self._spark, {"postings": postings_df}, version.folder)
            totals = (
                lit(value or 0).cast("bigint").alias(name)
                for name, value in corpus_stats.get.items()
            )
            write_tables(
                self._spark,
                {"totals": self._spark.range(1, numPartitions=1).select(*totals)},
                version.folder,
            )

    def search(self, terms: Sequence[str]) -> DataFrame:
        """Return (wordpress_id, gdoc_id, n_terms, score) for each post containing any word in ``terms``."""
        folder = self._versions.latest().folder
        corpus_stats = (
            self._spark.read.schema(self.TOTALS)
            .parquet(table_path(folder, "totals"))
            .first()
        )
        query_words = sorted({word for term in terms for word in text.term_words(term)})
        postings_df = self._spark.read.schema(self.POSTINGS).parquet(
            table_path(folder, "postings")
        )
        hits_df = postings_df.where(col("word").isin(query_words))

        doc_freq = count("*")
        idf_df = hits_df.groupBy("word").agg(
            log1p((corpus_stats.n_posts - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
                "rarity"
            )
        )
        relative_length = col("n_words") * (
            corpus_stats.n_posts / max(corpus_stats.n_words, 1)
        )
        length_norm = self.SATURATION * (
            1 - self.LENGTH_WEIGHT + self.LENGTH_WEIGHT * relative_length
        )
        term_score = (
            col("rarity") * (self.SATURATION + 1) * col("n") / (col("n") + length_norm)
        )
        # The broadcast side has only one row per query word.
        hits_by_post = hits_df.join(broadcast(idf_df), "word").groupBy(*POST_KEY)
        return hits_by_post.agg(
            count("*").cast("int").alias("n_terms"), F.sum(term_score).alias("score")
        )
