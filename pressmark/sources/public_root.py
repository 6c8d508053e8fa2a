"""A publicly readable folder that holds one verified release at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pressmark.operators import publishing
from pressmark.operators.audits import Tables
from pressmark.sources.files import Folder, TemporaryFolder
from pressmark.sources.tables import Database, write_tables
from pressmark.sources.versions import Version, Versions

TABLES = "tables"


class Release(NamedTuple):
    """A verified but unpublished release, with the counts returned by :func:`publishing.verify_public`."""

    staging: TemporaryFolder
    counts: DataFrame


class PublicRoot:
    """Manages public releases as :class:`Versions` under ``root``.

    ``private`` (default: ``ROOT-private``) is a folder on the same file system that is not publicly readable.
    Releases are verified there before publication and archived there, under ``withdrawn``, once superseded.
    """

    def __init__(self, spark: SparkSession, root: str, private: str | None = None):
        self._spark = spark
        self._versions = Versions(spark, root)
        self._private = Folder(
            spark, private or f"{self._versions.root.uri}-private"
        ).uri
        if f"{self._private}/".startswith(f"{self._versions.root.uri.rstrip('/')}/"):
            raise ValueError("the private folder must lie outside the public root")

    def current(self) -> Database:
        return Database(self._spark, self._versions.latest().folder)

    def stage(
        self,
        tables: Tables,
        policy: publishing.Policy,
        build_release: Callable[[Tables], Tables] | None = None,
    ) -> Release:
        """Write the tables to the private folder and verify them there. All staged data is deleted on failure.

        ``build_release`` receives the written tables and returns the full release. Any tables it adds are also written.
        """
        staging = TemporaryFolder(self._spark, self._private)
        try:
            staged_db = Database(self._spark, f"{staging.uri}/{TABLES}")
            written_tables = write_tables(self._spark, tables, staged_db.folder)
            if build_release:
                extra_tables = {
                    name: df
                    for name, df in build_release(written_tables).items()
                    if name not in written_tables
                }
                written_tables |= write_tables(
                    self._spark, extra_tables, staged_db.folder
                )
            return Release(
                staging,
                publishing.verify_public(staged_db.as_stored(written_tables), policy),
            )
        except BaseException:
            staging.remove()
            raise

    def publish(self, release: Release) -> DataFrame:
        """Promote a staged release to current, archive all others, and return the release's counts."""
        with self._versions.writing() as version:
            Folder(self._spark, f"{release.staging.uri}/{TABLES}").move_to(
                Folder(self._spark, version.folder)
            )
        release.staging.remove()
        self._withdraw_all_but(version)
        return release.counts

    def _withdraw_all_but(self, current: Version) -> None:
        """Move earlier releases, including incomplete ones, from the public root to the private archive."""
        version_folder, _, attempt = current.folder.rpartition("/")
        other_attempts = [
            f"{version_folder}/{name}"
            for name in Folder(self._spark, version_folder).names()
            if name != attempt
        ]
        for folder in [*self._versions.folders_below(current.number), *other_attempts]:
            archive_path = f"{self._private}/withdrawn/before-{attempt}/{folder.rpartition('/')[2]}"
            Folder(self._spark, folder).move_to(Folder(self._spark, archive_path))
