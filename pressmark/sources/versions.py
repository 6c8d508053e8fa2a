"""Versioned storage with atomic commits.

Each attempt to write version N gets its own folder, ``ROOT/version=N/attempt-ID``, and commits by
creating an empty ``_COMPLETE`` marker file in it. That step is atomic on every file system. Nothing is
overwritten, moved or deleted, so an interrupted write does not affect readers and is safe to retry.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

from pyspark.sql import SparkSession

from pressmark.errors import NoCompleteVersionError
from pressmark.sources.files import Folder

MARKER = "_COMPLETE"


class Version(NamedTuple):
    number: int
    folder: str


class Versions:
    """Manages the versions under a root folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = Folder(spark, root)

    def get(self, number: int) -> Version | None:
        """Return the version with this number, or None if it has not been committed."""
        for attempt in self.root.names(f"version={number}"):
            if self.root.exists(f"version={number}/{attempt}/{MARKER}"):
                return Version(number, f"{self.root.uri}/version={number}/{attempt}")
        return None

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"version=([0-9]+)", name) for name in self.root.names()
        )
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def newest_first(self) -> Iterator[Version]:
        """Iterate over committed versions in descending order. Commit markers are checked lazily."""
        return filter(None, map(self.get, self._numbers()))

    def folders_below(self, number: int) -> list[str]:
        """Return the folders of all versions before ``number``, committed or not."""
        return [f"{self.root.uri}/version={n}" for n in self._numbers() if n < number]

    def oldest_of_latest(self, count: int) -> int:
        """Return the lowest number among the latest ``count`` committed versions, or -1 if there are none."""
        return min(
            (version.number for version in islice(self.newest_first(), count)),
            default=-1,
        )

    def latest(self) -> Version:
        for version in self.newest_first():
            return version
        raise NoCompleteVersionError(f"no complete version under {self.root.uri}")

    def next_number(self) -> int:
        return next((version.number + 1 for version in self.newest_first()), 1)

    def begin(self, number: int | None = None) -> Version:
        """Allocate a new attempt path for a version, by default the next. Readers ignore it until it is committed."""
        number = self.next_number() if number is None else number
        if number < 0:
            raise ValueError("a version number cannot be negative")
        return Version(
            number,
            f"{self.root.uri}/version={number}/attempt-{time.time_ns()}-{uuid.uuid4().hex[:8]}",
        )

    def complete(self, version: Version) -> None:
        self.root.create(f"{version.folder.removeprefix(self.root.uri + '/')}/{MARKER}")

    @contextmanager
    def writing(self, number: int | None = None) -> Iterator[Version]:
        """Begin a version and commit it if the block exits without an exception."""
        version = self.begin(number)
        yield version
        self.complete(version)
