"""Jobs that apply each operator to a whole corpus: a folder containing the tables of :mod:`pressmark.llm.corpus`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, sha2, size

from pressmark import scratch
from pressmark.llm import (
    contamination,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    repeats,
)
from pressmark.llm.conversations import ConversationRepair
from pressmark.llm.corpus import in_fold, open_corpus
from pressmark.llm.lexical_search import LexicalIndex
from pressmark.llm.main_text import fit_content_model
from pressmark.llm.quality import fit_quality
from pressmark.llm.repeated_lines import remove_repeated_lines
from pressmark.llm.token_counts import Tokenizer
from pressmark.llm.token_ledger import TokenLedger
from pressmark.llm.toxicity import fit_toxicity

DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"


def _classify_documents(
    spark: SparkSession,
    folder: str,
    fit,
    label: str,
    held_out: Column,
    threshold: float,
) -> DataFrame:
    corpus = open_corpus(spark, folder)
    model = fit(
        corpus["documents"],
        corpus["labels"].where(~held_out).select("doc_id", col(label).alias("label")),
    )
    scored = corpus.for_parsing("documents").select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def mix_sources(
    spark: SparkSession,
    folder: str,
    targets: mixing.Targets | None = None,
    fraction: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample documents to match target token proportions by source, language and topic.

    ``targets`` gives weights such as {"lang": {"en": 2, "de": 1}}. A column without weights is rebalanced to the
    square roots of its current proportions. Returns every document with its probability and whether it is selected.
    """
    docs = open_corpus(spark, folder).for_parsing("documents")
    return mixing.mix_documents(
        docs, ["doc_id", "source", "lang"], targets, fraction, seed
    )


def score_quality(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's quality line by line, holding out a quarter of the labels."""
    return _classify_documents(
        spark, folder, fit_quality, "quality", in_fold(2, 4), threshold
    )


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that share a 13-word sequence with a benchmark item, allowing up to two mismatches."""
    corpus = open_corpus(spark, folder)
    return contamination.find_benchmark_overlaps(
        corpus.for_parsing("documents"), corpus["benchmark"]
    )


def nearest_neighbours(
    spark: SparkSession,
    folder: str,
    k: int = 5,
    query_every: int = 50,
    beam: int | None = None,
) -> DataFrame:
    """Index all embeddings, and find the nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = open_corpus(spark, folder)["embeddings"]
    queries = vectors.where(col("vec_id") % query_every == 0)
    return neighbours.search_index(neighbours.build_index(vectors), queries, k, beam)


def score_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on six sevenths of the corpus."""
    return language_model.score_texts(
        open_corpus(spark, folder).for_parsing("documents"), in_fold(2, 7)
    )


def score_toxicity(
    spark: SparkSession, folder: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document's toxicity with a recurrent network, holding out a third of the labels."""
    return _classify_documents(
        spark, folder, fit_toxicity, "toxic", in_fold(1, 3), threshold
    )


def measure_repeats(spark: SparkSession, folder: str, length: int = 50) -> DataFrame:
    """Remove spans of ``length`` bytes that occur in an earlier document, and report per-document statistics."""
    deduped = repeats.remove_duplicate_spans(
        open_corpus(spark, folder).for_parsing("documents"), length
    )
    return deduped.withColumn("kept", repeats.remaining_bytes()).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page, excluding menus, ads, comments and other boilerplate."""
    corpus = open_corpus(spark, folder)
    text = fit_content_model(corpus["pages"]).main_text("html")
    pages = corpus.for_parsing("pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def group_near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    docs = open_corpus(spark, folder).for_parsing("documents")
    clusters = near_duplicates.cluster_near_duplicates(
        docs, shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def update_token_totals(
    spark: SparkSession,
    folder: str,
    ledger: str | None = None,
    tokenizer: str = DEFAULT_TOKENIZER,
) -> DataFrame:
    """Incrementally update the token totals in ``ledger``, counting only documents that have changed.

    ``tokenizer`` is the path to a vocabulary file. Relative paths are resolved against TOKENIZER_DIR.
    """
    token_ledger = TokenLedger(
        spark, ledger or scratch.new_folder(spark, "token-ledger")
    )
    docs = open_corpus(spark, folder).for_parsing("documents")
    loaded_tokenizer = Tokenizer.load(tokenizer)
    token_ledger.commit(
        token_ledger.next_batch(),
        token_ledger.changes_to(docs, loaded_tokenizer),
        loaded_tokenizer,
    )
    return token_ledger.totals()


def audit_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each conversation's fault counts and the minimum-cost edit script that would repair it."""
    return ConversationRepair(open_corpus(spark, folder)["conversations"]).report()


def repair_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Fix each conversation's role order and remove blank or duplicate messages, using minimum-cost edits."""
    return ConversationRepair(open_corpus(spark, folder)["conversations"]).messages()


def measure_repeated_lines(
    spark: SparkSession, folder: str, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove long lines shared by many documents from all but the last, and report per-document statistics."""
    deduped = remove_repeated_lines(
        open_corpus(spark, folder).for_parsing("documents"), min_documents, min_length
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def rank_documents(
    spark: SparkSession, folder: str, k: int = 10, index: str | None = None
) -> DataFrame:
    """Index all documents under ``index``, and retrieve the top ``k`` for each benchmark item by BM25."""
    index = index or scratch.new_folder(spark, "lexical-index")
    LexicalIndex(spark, index).build(
        open_corpus(spark, folder).for_parsing("documents")
    )
    return search_documents(spark, folder, index, k)


def search_documents(
    spark: SparkSession, folder: str, index: str, k: int = 10
) -> DataFrame:
    """Retrieve the top ``k`` documents for each benchmark item from an index built by ``rank_documents``."""
    return LexicalIndex(spark, index).search(open_corpus(spark, folder)["benchmark"], k)
