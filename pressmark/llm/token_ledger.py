"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Each batch is written as one version under the ledger's root, with two tables:

- ``entries``: a row of +1 document and its tokens for each insert, the negated row for each delete, and both for
  an update. A document's current count is the sum of its entries, so a delete needs neither the old text nor a
  tokenizer run.
- ``totals``: the previous totals plus the aggregated entries. The corpus is never recounted.

Commits are atomic and idempotent: replaying a committed batch id is a no-op. A job that was interrupted at any
point can therefore safely retry its batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when, xxhash64

from pressmark.errors import IntegrityError
from pressmark.llm.token_counts import Tokenizer
from pressmark.operators.joins import materialize_side, union_by_name, filter_unmatched
from pressmark.scratch import freed_afterwards, materialize
from pressmark.sources.files import Folder
from pressmark.sources.versions import Versions

GROUP_COLUMNS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
ENTRY_SCHEMA = f"doc_id bigint, digest bigint, {TOTALS}"


def _sum_deltas(df: DataFrame, *keys: str) -> DataFrame:
    """Sum the signed deltas per group and drop groups that net to zero."""
    sums = df.groupBy(*keys, *GROUP_COLUMNS).agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.where("n_docs != 0 OR n_tokens != 0")


def _content_hash() -> Column:
    return xxhash64(*(xxhash64(name) for name in ("text", "source", "lang"))).alias(
        "digest"
    )


class TokenLedger:
    """A versioned ledger of token counts stored under ``root``. Concurrent writers are not supported.

    After ``compact_every`` batches the entries are compacted into a ``balances`` table, so a document lookup
    never reads more than that many batches.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 16):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._compact_every = compact_every

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)

    def _entry_tables(self) -> list[str]:
        paths = []
        for version in self._versions.newest_first():
            if Folder(self._spark, version.folder).exists("balances"):
                return [*paths, f"{version.folder}/balances"]
            paths.append(f"{version.folder}/entries")
        return paths

    def next_batch(self) -> int:
        return self._versions.next_number()

    def totals(self) -> DataFrame:
        """Return (source, lang, tokenizer, n_docs, n_tokens) for each non-empty group, including those with null keys."""
        latest = next(self._versions.newest_first(), None)
        return self._read(TOTALS, *([f"{latest.folder}/totals"] if latest else []))

    def documents(self) -> DataFrame:
        """Return the current token count of each document, one row per tokenizer version that has counted it."""
        return _sum_deltas(
            self._read(ENTRY_SCHEMA, *self._entry_tables()), "doc_id", "digest"
        )

    def commit(self, batch_id: int, changes: DataFrame, tokenizer: Tokenizer) -> bool:
        """Apply ``changes`` (doc_id, text, lang, source, deleted). Return False if the batch is already committed.

        Each row upserts its document's count for this tokenizer. If ``deleted`` is true, the row deletes the
        document for all tokenizers, and only its id is used. Batch ids must be increasing.

        Texts are not truncated; a null or empty text counts as a document with 0 tokens. Rows with a null id are
        ignored, and a null ``deleted`` is treated as false. Rows are deduplicated by id: a delete takes precedence,
        then the row with the most tokens. Deletes of unknown ids and empty batches leave the counts unchanged.
        Extra columns are ignored.
        """
        if self._versions.get(batch_id):
            return False
        if any(version.number > batch_id for version in self._versions.newest_first()):
            raise IntegrityError(f"batch {batch_id} comes after a later batch")
        previous_paths = self._entry_tables()
        with freed_afterwards(), self._versions.writing(batch_id) as version:
            self._entries(changes, tokenizer, previous_paths).write.parquet(
                f"{version.folder}/entries"
            )
            entries = self._read(ENTRY_SCHEMA, f"{version.folder}/entries")
            _sum_deltas(
                union_by_name([self.totals(), entries.drop("doc_id", "digest")])
            ).write.parquet(f"{version.folder}/totals")
            if len(previous_paths) >= self._compact_every:
                balances = _sum_deltas(
                    union_by_name([self._read(ENTRY_SCHEMA, *previous_paths), entries]),
                    "doc_id",
                    "digest",
                )
                balances.write.parquet(f"{version.folder}/balances")
        return True

    def _entries(
        self, changes: DataFrame, tokenizer: Tokenizer, previous_paths: list[str]
    ) -> DataFrame:
        """Build the signed entries for a batch. Tokens are counted map-side, so the text is never shuffled."""
        is_deleted = col("deleted").eqNullSafe(True)
        n_tokens = tokenizer.count(when(~is_deleted, col("text")))
        change = struct(
            is_deleted.alias("deleted"),
            n_tokens.alias("n_tokens"),
            _content_hash(),
            "source",
            "lang",
        )
        token_counts = changes.where("doc_id IS NOT NULL").select(
            col("doc_id").cast("bigint"), change.alias("change")
        )
        token_counts = token_counts.groupBy("doc_id").agg(
            F.max("change").alias("change")
        )
        token_counts = materialize(token_counts.select("doc_id", "change.*"))

        changed_ids, can_broadcast = materialize_side(
            token_counts.select("doc_id", "deleted")
        )
        old_entries = self._read(ENTRY_SCHEMA, *previous_paths).join(
            broadcast(changed_ids) if can_broadcast else changed_ids, "doc_id"
        )
        old_entries = old_entries.where(
            col("deleted") | (col("tokenizer") == tokenizer.version)
        )
        retractions = old_entries.withColumns(
            {"n_docs": -col("n_docs"), "n_tokens": -col("n_tokens")}
        )
        inserts = token_counts.where("NOT deleted").withColumns(
            {"tokenizer": lit(tokenizer.version), "n_docs": lit(1)}
        )
        return _sum_deltas(union_by_name([retractions, inserts]), "doc_id", "digest")

    def changes_to(self, docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
        """Return the changes that sync the ledger with ``docs``, a full snapshot with one row per id.

        Unchanged documents are detected by content hash, so committing the result does not tokenize them again.
        """
        snapshot = docs.select(
            "doc_id",
            "text",
            "lang",
            "source",
            _content_hash(),
            lit(False).alias("deleted"),
        )
        if not self._entry_tables():
            return snapshot
        ledger_docs = materialize(self.documents())
        current_docs = ledger_docs.where(col("tokenizer") == tokenizer.version)
        changed_ids = filter_unmatched(
            snapshot.select("doc_id", "digest"), current_docs, ["doc_id", "digest"]
        )
        changed_ids, can_broadcast = materialize_side(
            changed_ids.select("doc_id").distinct()
        )
        deletes = filter_unmatched(
            ledger_docs.select("doc_id"), docs, "doc_id"
        ).withColumn("deleted", lit(True))
        upserts = snapshot.join(
            broadcast(changed_ids) if can_broadcast else changed_ids, "doc_id"
        )
        return upserts.unionByName(deletes, allowMissingColumns=True)

    def sink(self, tokenizer: Tokenizer) -> Callable[[DataFrame, int], None]:
        """Return a ``writeStream.foreachBatch`` callback that commits each micro-batch of changes exactly once."""

        def commit_batch(changes: DataFrame, batch_id: int) -> None:
            ledger = TokenLedger(
                changes.sparkSession, self._versions.root.uri, self._compact_every
            )
            ledger.commit(batch_id, changes, tokenizer)

        return commit_batch
