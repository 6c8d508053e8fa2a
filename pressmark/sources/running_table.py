"""A stored table that is updated incrementally, one batch at a time."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, lit, pmod, xxhash64

from pressmark.sources.files import Folder
from pressmark.sources.versions import Version, Versions

MANIFEST = "_manifest.json"
# A partition is rewritten once its pending changes exceed this fraction of its row count.
COMPACTION_THRESHOLD = 0.05
# Changed keys are hashed into this many buckets to bound the broadcast size.
KEY_SLOTS = 2**20


class Manifest(NamedTuple):
    """The SQL partitioning expression, plus each partition's relative path and row count."""

    partition_by: str
    partitions: dict[str, tuple[str, int]]

    @classmethod
    def of(cls, spark: SparkSession, version: Version) -> Manifest:
        return cls(**json.loads(Folder(spark, version.folder).read(MANIFEST)))

    def rows_by_partition(self, df: DataFrame) -> dict[str, int]:
        return dict(
            df.groupBy(expr(self.partition_by).cast("string")).count().collect()
        )


class RunningTable:
    """A partitioned, merge-on-read Parquet table where each batch writes only its own changes.

    ``merge`` reduces any mix of stored rows and changes to current rows with the same schema. It must only
    combine rows with equal ``keys``, and must return the same result regardless of earlier partial merges.
    ``partition_by`` is a SQL expression over the keys that yields at most a few thousand distinct integers.

    Pending changes are stored under ``ROOT/changes``. Readers merge them with the stored rows that share their
    keys, and read all other rows directly. Once ``max_pending`` batches are pending, partitions above the
    compaction threshold are rewritten under ``ROOT/current``, the remaining changes are carried over as one
    table, and a manifest references the partitions that were not rewritten. Each batch is committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = (),
        partition_by: str = "0",
        max_pending: int = 32,
    ):
        self._spark = spark
        self._schema = schema
        self._merge = merge
        self._keys = keys
        self._partition_by = partition_by
        self._max_pending = max_pending
        self._changes = Versions(spark, f"{root}/changes")
        self._current = Versions(spark, f"{root}/current")

    def exists(self) -> bool:
        return bool(self._newest())

    def next_batch(self) -> int:
        return max((version.number for version in self._newest()), default=0) + 1

    def apply(self, batch_id: int, changes_df: DataFrame) -> bool:
        """Write a batch's changes, or return False if it was already applied. Batch IDs must be increasing."""
        if any(version.number >= batch_id for version in self._newest()):
            return False
        with self._changes.writing(batch_id) as version:
            changes_df.write.parquet(version.folder)
        if len(self._state()[1]) >= self._max_pending:
            self.compact(COMPACTION_THRESHOLD)
        return True

    def read(self) -> DataFrame:
        """Return the current rows. Partitions with no pending changes are scanned once, without a join."""
        manifest, pending_paths = self._state()
        if not pending_paths:
            return self._stored(manifest, manifest.partitions)
        changes_df = self._load(pending_paths)
        if not manifest.partitions:
            return self._merged(changes_df)
        dirty = manifest.partitions.keys() & manifest.rows_by_partition(changes_df)
        dirty_df, clean_df = (
            self._stored(manifest, names)
            for names in (dirty, manifest.partitions.keys() - dirty)
        )
        bucket = pmod(xxhash64(lit(0), *self._keys), lit(KEY_SLOTS))
        buckets_df = broadcast(changes_df.select(bucket.alias("_slot")).distinct())
        on = bucket == col("_slot")
        matched_df, unmatched_df = (
            dirty_df.join(buckets_df, on, how) for how in ("left_semi", "left_anti")
        )
        return clean_df.unionByName(unmatched_df).unionByName(
            self._merged(matched_df.unionByName(changes_df))
        )

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` as of ``batch_id`` and return the stored rows."""
        with self._current.writing(batch_id) as version:
            self._write(version, df, Manifest(self._partition_by, {}))
        return self.read()

    def compact(self, threshold: float = 0.0) -> DataFrame:
        """Merge pending changes into the partitions whose ratio of changes to rows exceeds ``threshold``."""
        batch_id = self.next_batch() - 1
        if not self.exists() or self._current.get(batch_id):
            return self.read()
        manifest, pending_paths = self._state()
        changes_df = self._load(pending_paths)
        partition_col = expr(manifest.partition_by).cast("string")
        counts = manifest.rows_by_partition(changes_df) if manifest.partitions else {}
        to_rewrite = {
            name
            for name, (_, size) in manifest.partitions.items()
            if counts.get(name, 0) > threshold * size
        }
        retained = {
            name: entry
            for name, entry in manifest.partitions.items()
            if name not in to_rewrite
        }
        with self._current.writing(batch_id) as version:
            if deferred := [name for name in counts if name in retained]:
                self._merged(
                    changes_df.where(partition_col.isin(deferred))
                ).write.parquet(f"{version.folder}/carried")
            rewrite_df = self._stored(manifest, to_rewrite).unionByName(
                changes_df.where(~partition_col.isin(deferred))
            )
            self._write(
                version,
                self._merged(rewrite_df),
                manifest._replace(partitions=retained),
            )
        return self.read()

    def _write(self, version: Version, df: DataFrame, base_manifest: Manifest) -> None:
        """Write the partitions of ``df`` and a manifest that adds them to those in ``base_manifest``."""
        folder = f"{version.folder}/rows"
        row_counts = self._write_partitions(df, base_manifest.partition_by, folder)
        relative_path = folder.removeprefix(f"{self._current.root.uri}/")
        new_partitions = {
            name: (f"{relative_path}/_part={name}", row_count)
            for name, row_count in row_counts.items()
        }
        manifest = base_manifest._replace(
            partitions=base_manifest.partitions | new_partitions
        )
        Folder(self._spark, version.folder).create(
            MANIFEST, json.dumps(manifest._asdict())
        )

    def _write_partitions(
        self, df: DataFrame, partition_by: str, folder: str
    ) -> dict[str, int]:
        """Write ``df`` and return row counts per non-empty partition. A constant partition is counted on write."""
        partition_col = expr(partition_by)
        if partition_by.isdigit():
            observation = Observation()
            df = df.observe(observation, count("*").alias("rows"))
            df.withColumn("_part", partition_col).write.partitionBy("_part").parquet(
                folder
            )
            row_count = observation.get["rows"]
            return {str(int(partition_by)): row_count} if row_count else {}
        df.withColumn("_part", partition_col).hint(
            "rebalance", "_part"
        ).write.partitionBy("_part").parquet(folder)
        written_df = self._spark.read.schema(f"{self._schema}, _part string").parquet(
            folder
        )
        return dict(written_df.groupBy("_part").count().collect())

    def _newest(self) -> list[Version]:
        return [
            version
            for versions in (self._changes, self._current)
            for version in islice(versions.newest_first(), 1)
        ]

    def _state(self) -> tuple[Manifest, list[str]]:
        """Return the latest compaction's manifest and the paths of changes that are not yet compacted."""
        base = next(self._current.newest_first(), None)
        base_number = base.number if base else -1
        newer_versions = takewhile(
            lambda version: version.number > base_number, self._changes.newest_first()
        )
        pending_paths = [version.folder for version in newer_versions]
        if not base:
            return Manifest(self._partition_by, {}), pending_paths
        if Folder(self._spark, base.folder).exists("carried"):
            pending_paths.append(f"{base.folder}/carried")
        return Manifest.of(self._spark, base), pending_paths

    def _load(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)

    def _stored(self, manifest: Manifest, names: Iterable[str]) -> DataFrame:
        return self._load(
            [
                f"{self._current.root.uri}/{manifest.partitions[name][0]}"
                for name in names
            ]
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._merge(df).select(*df.columns)


def obsolete_folders(spark: SparkSession, root: str, keep: int) -> list[str]:
    """Return the folders of a ``RunningTable`` that are not needed to read its latest ``keep`` compactions."""
    changes, current = (
        Versions(spark, f"{root}/{subfolder}") for subfolder in ("changes", "current")
    )
    oldest_retained = current.oldest_of_latest(keep)
    obsolete = []
    retained = (
        Manifest.of(spark, version) for version in islice(current.newest_first(), keep)
    )
    referenced = {
        f"{current.root.uri}/{folder}"
        for manifest in retained
        for folder, _ in manifest.partitions.values()
    }
    for version_path in current.folders_below(oldest_retained):
        version_folder = Folder(spark, version_path)
        data_paths = [f"{attempt}/rows" for attempt in version_folder.names()]
        paths = [
            f"{version_path}/{path}/{name}"
            for path in data_paths
            for name in version_folder.names(path)
        ]
        unreferenced = [
            path for path in paths if "/_part=" in path and path not in referenced
        ]
        obsolete += [version_path] if referenced.isdisjoint(paths) else unreferenced
    return obsolete + changes.folders_below(oldest_retained + 1)
