"""Read the tables in a landing folder as streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pressmark.sources.files import Folder
from pressmark.sources.tables import Database, table_path
from pressmark.sources.versions import Versions

# Process a backlog in at least this many micro-batches, so a restart reprocesses only part of it.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 1000


class LandingSource:
    """Streams the files in ``FOLDER/TABLE.parquet``, to which writers keep adding complete files.

    A single-file table cannot be appended to or read in batches, so it is first split into multiple files
    under ``work_folder``. ``is_final`` declares that no table will receive new files, in which case any
    table with too few files is also split.
    """

    def __init__(self, db: Database, work_folder: str, is_final: bool = False):
        self._db = db
        self._work_folder = work_folder
        self._is_final = is_final

    def stream(self, table: str) -> DataFrame:
        """Read the table as a streaming DataFrame with its declared schema."""
        spark = self._db.spark
        source_folder = Folder(spark, table_path(self._db.folder, table))
        if source_folder.is_file() or (
            self._is_final and source_folder.count_data_files() < MIN_BATCHES
        ):
            source_folder = Folder(spark, self._split(table))
        files_per_batch = min(
            source_folder.count_data_files() // MIN_BATCHES or MAX_FILES_PER_BATCH,
            MAX_FILES_PER_BATCH,
        )
        reader = spark.readStream.schema(self._db.catalog[table].ddl).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(source_folder.uri)

    def _split(self, table: str) -> str:
        """Repartition a table into multiple files, only once, so that a resumed job reads the same files."""
        versions = Versions(self._db.spark, f"{self._work_folder}/{table}")
        if versions.get(1) is None:
            files_per_batch = min(
                max(self._db.spark.sparkContext.defaultParallelism // 2, 1),
                MAX_FILES_PER_BATCH,
            )
            with versions.writing(1) as version:
                self._db[table].repartition(
                    MIN_BATCHES * files_per_batch
                ).write.parquet(version.folder)
        return versions.latest().folder
