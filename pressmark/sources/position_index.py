"""A positional full-text index with incremental updates.

Postings are stored in immutable *segments* under ``ROOT/segments``. Each index version lists its segments and its live
pages, each with the page number used by its current postings. An update writes one segment for new or changed pages
and a new page list. Postings whose page number is no longer listed are stale and are purged when segments are merged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, posexplode, struct, xxhash64

from pressmark.functions import documents, markup, text
from pressmark.operators import positions, posts
from pressmark.operators.filters import published_only
from pressmark.operators.joins import skew_join_condition, fits_broadcast, union_by_name
from pressmark.operators.positions import PositionalQuery
from pressmark.operators.posts import POST_KEY
from pressmark.scratch import materialize_with_metrics
from pressmark.session import run_concurrently
from pressmark.sources.files import Folder
from pressmark.sources.tables import Database, table_path
from pressmark.sources.versions import Version, Versions

# A page number consists of the version that indexed the page and a serial number within that version.
PAGE_NUMBER_COLUMNS = ["generation", "serial"]
PAGES_SCHEMA = (
    "wordpress_id bigint, gdoc_id string, digest bigint, generation int, serial bigint"
)
POSTINGS = "generation int, serial bigint, position int, word string"
MANIFEST_FILE = "contents.json"
MAX_SEGMENTS = 16
# Estimated broadcast size of a page's key and number, excluding the characters of gdoc_id.
PAGE_BYTES = 64


class IndexManifest(NamedTuple):
    """A version's segments (oldest first), live page count, and count of pages with stale postings in those segments."""

    segments: list[str]
    n_pages: int
    n_dead: int


class UpdateStats(NamedTuple):
    """Page counts for an update: newly indexed, unchanged, and those whose previous postings were invalidated."""

    version: int
    n_indexed: int
    n_kept: int
    n_retired: int


def _digests(db: Database) -> tuple[DataFrame, DataFrame]:
    """Return the published legacy posts and documents, each with a content hash."""
    legacy = posts.legacy_rows(
        published_only(db["posts"]), xxhash64("content_html").alias("digest")
    )
    return legacy, posts.document_rows(
        published_only(db["posts_gdocs"]), xxhash64("content_json").alias("digest")
    )


def _join_as_struct(
    pages: DataFrame, right_df: DataFrame, struct_name: str
) -> DataFrame:
    """Left join each page's row from ``right_df`` as a struct column. One of a page's two IDs is always null."""
    join_keys = {key: f"{struct_name}_{key}" for key in POST_KEY}
    struct_df = right_df.select(
        *POST_KEY, struct(*right_df.drop(*POST_KEY).columns)
    ).toDF(*join_keys.values(), struct_name)
    return pages.join(struct_df, skew_join_condition(join_keys), "left").drop(
        *join_keys.values()
    )


def _live_pages(db: Database, revised: Database | None) -> DataFrame:
    """Return the IDs and ``digest`` of the live pages. The digest is null for pages known to be unchanged."""
    if revised is None:
        return posts.prefer_documents(
            *_digests(db), published_only(db["posts_gdocs"])
        ).select(*POST_KEY, "digest")
    pages = posts.unify_posts(db["posts"], db["posts_gdocs"])
    return _join_as_struct(
        pages, union_by_name(_digests(revised)).select(*POST_KEY, "digest"), "new"
    ).select(*POST_KEY, "new.digest")


def _postings(db: Database, pages: DataFrame) -> DataFrame:
    """Tokenize the given pages into postings, without parsing any other articles."""
    legacy = db.for_parsing("posts").join(pages, expr("post_id = wordpress_id"))
    docs = db.for_parsing("posts_gdocs").join(pages, "gdoc_id")
    return union_by_name(
        df.select(
            *PAGE_NUMBER_COLUMNS,
            posexplode(text.words(prose)).alias("position", "word"),
        )
        for df, prose in (
            (legacy, markup.prose("content_html")),
            (docs, documents.prose("content_json")),
        )
    )


class PositionIndex:
    """A positional index of the text of live pages, stored under a root folder. Supports one writer at a time.

    Each file holds the postings for a subset of pages, sorted by word. This avoids a shuffle on write and lets
    searches skip Parquet pages based on their min/max word statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._versions = Versions(spark, root)

    def update(self, db: Database, revised: Database | None = None) -> UpdateStats:
        """Create or incrementally update the index to match the live pages in ``db``.

        Only new or changed pages are parsed. If given, ``revised`` must contain all articles saved since the last
        update, and change detection is skipped for the rest. Updates are atomic, and no version is written if
        nothing has changed.
        """
        latest = next(self._versions.newest_first(), None)
        generation, old_manifest = (
            (latest.number + 1, self._contents(latest))
            if latest
            else (1, IndexManifest([], 0, 0))
        )
        needs_indexing = (
            "old IS NULL OR (digest IS NOT NULL AND NOT digest <=> old.digest)"
        )
        numbered_pages = _join_as_struct(
            _live_pages(db, revised), self._pages(latest), "old"
        ).selectExpr(
            *POST_KEY,
            "coalesce(digest, old.digest) AS digest",
            f"IF({needs_indexing}, {generation}, old.generation) AS generation",
            f"IF({needs_indexing}, monotonically_increasing_id(), old.serial) AS serial",
        )
        pages, metrics = materialize_with_metrics(
            numbered_pages,
            kept=expr(f"count_if(generation < {generation})"),
            fresh=expr(f"count_if(generation = {generation})"),
            unrevised=expr(f"count_if(generation = {generation} AND digest IS NULL)"),
            size=expr(
                f"sum(IF(generation = {generation}, {PAGE_BYTES} + nvl(octet_length(gdoc_id), 0), 0))"
            ),
        )
        stats = UpdateStats(
            generation,
            metrics["fresh"],
            metrics["kept"],
            old_manifest.n_pages - metrics["kept"],
        )
        if latest and not (stats.n_indexed or stats.n_retired):
            return stats._replace(version=latest.number)

        postings = None
        if stats.n_indexed:
            pages_to_index = pages.where(col("generation") == generation)
            pages_to_index = (
                broadcast(pages_to_index)
                if fits_broadcast(self._spark, metrics["size"])
                else pages_to_index
            )
            postings = _postings(
                revised or db, pages_to_index.where("digest IS NOT NULL")
            )
            if metrics["unrevised"]:
                postings = postings.union(
                    _postings(db, pages_to_index.where("digest IS NULL"))
                )
        new_manifest = IndexManifest(
            old_manifest.segments,
            stats.n_indexed + stats.n_kept,
            old_manifest.n_dead + stats.n_retired,
        )
        self._commit(generation, pages, new_manifest, postings)
        if (
            len(old_manifest.segments) >= MAX_SEGMENTS
            or new_manifest.n_dead > new_manifest.n_pages
        ):
            return stats._replace(version=self.merge_segments())
        return stats

    def merge_segments(self) -> int:
        """Compact the live postings into one segment, without reading any articles, and return the new version number."""
        latest = self._versions.latest()
        pages = self._pages(latest)
        live_postings = self._stored_postings(latest).join(
            pages.select(*PAGE_NUMBER_COLUMNS), PAGE_NUMBER_COLUMNS, "left_semi"
        )
        self._commit(
            latest.number + 1,
            pages,
            IndexManifest([], self._contents(latest).n_pages, 0),
            live_postings,
        )
        return latest.number + 1

    def search(
        self, searches: Mapping[str, PositionalQuery | Mapping | str]
    ) -> DataFrame:
        """Return (search, wordpress_id, gdoc_id, n_hits, first_position) for each named search and matching page."""
        version = self._versions.latest()
        queries = {name: PositionalQuery.of(query) for name, query in searches.items()}
        hits = positions.find_hits(
            self._stored_postings(version), PAGE_NUMBER_COLUMNS, queries
        )
        return hits.join(self._pages(version), PAGE_NUMBER_COLUMNS).select(
            "search", *POST_KEY, "n_hits", "first_position"
        )

    def obsolete_segments(self, n_versions: int) -> list[str]:
        """Return segment folders not referenced by the latest ``n_versions`` versions. Do not call during an update."""
        segment_names = self._versions.root.names("segments")
        retained_versions = islice(
            self._versions.newest_first(), max(n_versions, 1) if segment_names else 0
        )
        referenced_segments = {
            name
            for version in retained_versions
            for name in self._contents(version).segments
        }
        return [
            self._segment_folder(name)
            for name in segment_names
            if name not in referenced_segments
        ]

    def _commit(
        self,
        version_number: int,
        pages: DataFrame,
        manifest: IndexManifest,
        postings: DataFrame | None,
    ) -> None:
        with self._versions.writing(version_number) as version:
            outputs = {table_path(version.folder, "pages"): pages}
            if postings is not None:
                segment_name = f"{version_number}-{uuid.uuid4().hex}"
                outputs[self._segment_folder(segment_name)] = (
                    postings.sortWithinPartitions("word")
                )
                manifest = manifest._replace(
                    segments=[*manifest.segments, segment_name]
                )
            run_concurrently(
                self._spark, lambda path: outputs[path].write.parquet(path), outputs
            )
            Folder(self._spark, version.folder).create(
                MANIFEST_FILE, json.dumps(manifest._asdict())
            )

    def _segment_folder(self, name: str) -> str:
        return f"{self._versions.root.uri}/segments/{name}"

    def _contents(self, version: Version) -> IndexManifest:
        return IndexManifest(
            **json.loads(Folder(self._spark, version.folder).read(MANIFEST_FILE))
        )

    def _pages(self, version: Version | None) -> DataFrame:
        if version is None:
            return self._spark.read.schema(PAGES_SCHEMA).parquet().limit(0)
        return self._spark.read.schema(PAGES_SCHEMA).parquet(
            table_path(version.folder, "pages")
        )

    def _stored_postings(self, version: Version) -> DataFrame:
        return self._spark.read.schema(POSTINGS).parquet(
            *map(self._segment_folder, self._contents(version).segments)
        )
