"""Exact BM25 ranking with integer scores, using a length-stratified inverted index.

Each task indexes its input partition in shards of bounded size, so indexing needs no shuffle and frequent terms or
lengths add no skew. A search reads only the postings of its query terms, sends the queries to every shard in blocks,
and merges the per-shard top-k results. See :mod:`pressmark.llm.strata` for the per-shard logic.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from pressmark.llm import strata
from pressmark.llm.arrays import segment_ids, text_slices
from pressmark.llm.corpus import ascii_lower
from pressmark.llm.strata import Shard, CorpusStats
from pressmark.operators.joins import broadcast_if_small
from pressmark.scratch import materialize_with_metrics
from pressmark.sources.files import Folder
from pressmark.sources.tables import table_path
from pressmark.sources.versions import Versions

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
SHARD_BYTES = 2**24
# Target average number of query terms per block.
BLOCK_TERMS = 100_000
POSTINGS = (
    "term string, df bigint, stratum array<int>, tf array<int>, size array<int>, docs array<int>, "
    "doc_ids array<bigint>, normalisers array<bigint>, shard bigint"
)
TOTALS_FILE = "totals.json"


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], shard_bytes)
    )


def _count_shard_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _split_into_shards(batches, SHARD_BYTES):
        yield pa.RecordBatch.from_pylist([strata.count_terms(shard["text"])._asdict()])


def _index_shards(
    batches: Iterator[pa.RecordBatch],
    totals: CorpusStats,
    length_weight: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for shard_id, shard in enumerate(
        _split_into_shards(batches, shard_bytes), TaskContext.get().partitionId() << 32
    ):
        postings = strata.build_shard_postings(
            shard["doc_id"].to_numpy(), shard["text"], totals, length_weight
        )
        yield postings.append_column(
            "shard", pa.array(np.full(len(postings), shard_id))
        )


def _search_shard(postings: pa.Table, k: int, saturation: int) -> pa.Table:
    """Return a shard's top ``k`` documents for each query in a block. ``uses`` lists the queries containing each term."""
    shard = Shard(postings, saturation)
    query_terms = strata.flatten_lists(postings["uses"])
    terms = segment_ids(strata.list_sizes(postings["uses"]))
    weights = query_terms.field("weight").to_numpy()
    encoded_ids = query_terms.field("item_id").dictionary_encode(null_encoding="encode")
    query_indices = encoded_ids.indices.to_numpy()
    queries = np.split(
        np.argsort(query_indices), np.cumsum(np.bincount(query_indices))[:-1]
    )
    doc_ids, scores = zip(
        *(shard.search(terms[query], weights[query], k) for query in queries)
    )
    item_ids = encoded_ids.dictionary.take(
        segment_ids(np.array([len(hits) for hits in doc_ids]))
    )
    return pa.table(
        {
            "item_id": item_ids,
            "doc_id": np.concatenate(doc_ids),
            "score": np.concatenate(scores),
        }
    )


class LexicalIndex:
    """A persisted inverted index over all terms in a corpus, used to rank documents with BM25.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Given N documents with at least one term and L terms in total, a document of n terms has the length normaliser
    ``m = 100 - b + b * n * N // L``, where b is ``length_weight``. For each occurrence of a query term with document
    frequency df, the score of a document with term frequency tf increases by
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + saturation * m))``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def build(
        self, docs: DataFrame, length_weight: int = 75, shard_bytes: int = SHARD_BYTES
    ) -> LexicalIndex:
        """Index the full texts in (doc_id, text) as a new version. Searches use the previous one until it completes.

        Each row is a document, so duplicate rows are counted and returned once per occurrence. Rows with a null id are
        dropped, null and empty texts have no terms, and other columns are ignored. A shard holds up to ``shard_bytes``
        of text plus at most one more document. Shard size does not affect the results.
        """
        if not 0 <= length_weight <= 100:
            raise ValueError("the weight of a document's length is a percentage")
        texts = docs.select(col("doc_id").cast("bigint"), "text").where(
            "doc_id IS NOT NULL"
        )
        counts = texts.select("text").mapInArrow(
            _count_shard_terms, "n_documents bigint, n_terms bigint"
        )
        totals = CorpusStats(*(total or 0 for total in counts.groupBy().sum().first()))
        index_partition = partial(
            _index_shards,
            totals=totals,
            length_weight=length_weight,
            shard_bytes=shard_bytes,
        )
        with self._versions.writing() as version:
            texts.mapInArrow(index_partition, POSTINGS).write.parquet(
                table_path(version.folder, "postings")
            )
            Folder(self._spark, version.folder).create(
                TOTALS_FILE, json.dumps(totals._asdict())
            )
        return self

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        saturation: int = 8,
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return (item_id, rank, doc_id, score) for the top ``k`` documents of each query in (item_id, text).

        Only positive scores are returned, with ties broken by ascending doc_id. Distinct texts with the same item_id,
        including null, are combined into one query; duplicate rows count once. A query with no indexed terms, an empty
        index or empty input returns no rows. Other columns are ignored.
        """
        if k < 1 or saturation < 0:
            raise ValueError(
                "a search returns at least one document, and its saturation cannot be negative"
            )
        folder = self._versions.latest().folder
        totals = CorpusStats(
            **json.loads(Folder(self._spark, folder).read(TOTALS_FILE))
        )
        postings = self._spark.read.schema(POSTINGS).parquet(
            table_path(folder, "postings")
        )

        def search_group(group: pa.Table) -> pa.Table:
            return _search_shard(group, k, saturation)

        matched_postings = postings.join(
            self._weighted_terms(queries, postings, totals, block_terms), "term"
        )
        id_type = queries.schema["item_id"].dataType.simpleString()
        hits = matched_postings.groupBy("shard", "block").applyInArrow(
            search_group, f"item_id {id_type}, doc_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
        )
        return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
            col("rank") <= k
        )

    def _weighted_terms(
        self,
        queries: DataFrame,
        postings: DataFrame,
        totals: CorpusStats,
        block_terms: int,
    ) -> DataFrame:
        """Return (block, term, uses), listing each block's queries that contain the term and its weight in each."""
        term = explode(
            regexp_extract_all(ascii_lower("text"), lit(TERM_PATTERN), 0)
        ).alias("term")
        query_terms = (
            queries.select("item_id", "text")
            .distinct()
            .select("item_id", term)
            .groupBy("item_id", "term")
            .count()
        )
        query_terms, metrics = materialize_with_metrics(query_terms, size=count("*"))
        n_blocks = max(1, math.ceil(metrics["size"] / block_terms))

        doc_freqs = postings.select("term", "df").join(
            query_terms.select("term"), "term", "left_semi"
        )
        idf = floor(
            1000 * ln((2 * totals.n_documents + 2) / (2 * F.sum("df") + 1))
        ).alias("rarity")
        weighted_terms = query_terms.join(
            doc_freqs.groupBy("term").agg(idf), "term"
        ).where("rarity > 0")
        grouped_terms = weighted_terms.groupBy(
            pmod(xxhash64("item_id"), lit(n_blocks)).alias("block"), "term"
        )
        query_weights = grouped_terms.agg(
            expr("collect_list((item_id, rarity * count AS weight)) AS uses")
        )
        sentinel_rows = self._spark.range(n_blocks, numPartitions=1).select(
            "id", lit(""), array()
        )
        return broadcast_if_small(query_weights.union(sentinel_rows))
