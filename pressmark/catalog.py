"""Table schemas and metadata: primary keys, display labels, default sort orders and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """Schema and metadata for a database table.

    ``columns`` maps column names to SQL types. ``key`` is the primary key (unique and non-null).
    ``label`` is the column displayed in place of the key, and ``sort_descending`` is the default
    sort column. ``parents`` maps each foreign key column to the table it references. A valid row
    must have values for its primary key and the ``required`` columns.
    """

    name: str
    description: str
    columns: Mapping[str, str]
    key: str | None = None
    label: str | None = None
    sort_descending: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    json_columns: tuple[str, ...] = ()
    unique_slug: str | None = None
    required: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def annotated_columns(self) -> set[str]:
        names = {
            self.key,
            self.label,
            self.sort_descending,
            self.unique_slug,
            *self.parents,
            *self.json_columns,
        }
        return names - {None}


Catalog = Mapping[str, TableSpec]


def build_catalog(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


EDITORIAL = build_catalog(
    TableSpec(
        "posts",
        "Articles of the old publishing system, as HTML with layout comments.",
        {
            "post_id": "bigint",
            "slug": "string",
            "title": "string",
            "legacy_kind": "string",
            "published": "boolean",
            "user_id": "bigint",
            "published_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
            "content_html": "string",
        },
        key="post_id",
        label="title",
        sort_descending="post_id",
        parents={"user_id": "users"},
        unique_slug="slug",
    ),
    TableSpec(
        "posts_gdocs",
        "Articles of the new publishing system, as JSON documents made of blocks.",
        {
            "gdoc_id": "string",
            "slug": "string",
            "title": "string",
            "post_type": "string",
            "published": "boolean",
            "user_id": "bigint",
            "published_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
            "content_json": "string",
        },
        key="gdoc_id",
        label="title",
        sort_descending="gdoc_id",
        parents={"user_id": "users"},
        json_columns=("content_json",),
        unique_slug="slug",
    ),
    TableSpec(
        "charts",
        "Charts, each with the JSON config it is drawn from.",
        {
            "chart_id": "bigint",
            "slug": "string",
            "title": "string",
            "published": "boolean",
            "user_id": "bigint",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
            "config": "string",
        },
        key="chart_id",
        label="title",
        sort_descending="chart_id",
        parents={"user_id": "users"},
        json_columns=("config",),
        unique_slug="slug",
    ),
    TableSpec(
        "slug_redirects",
        "Former slugs of charts and posts, and where each one leads now.",
        {
            "redirect_id": "bigint",
            "kind": "string",
            "slug": "string",
            "chart_id": "bigint",
            "to_slug": "string",
        },
        key="redirect_id",
        sort_descending="redirect_id",
        parents={"chart_id": "charts"},
        required=("kind", "slug"),
    ),
    TableSpec(
        "variables",
        "Names and display settings of indicators, without their values.",
        {
            "variable_id": "bigint",
            "variable_name": "string",
            "dataset_id": "bigint",
            "unit": "string",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
            "display": "string",
        },
        key="variable_id",
        label="variable_name",
        sort_descending="variable_id",
        parents={"dataset_id": "datasets"},
        json_columns=("display",),
    ),
    TableSpec(
        "datasets",
        "Groups of variables that were uploaded or imported together.",
        {
            "dataset_id": "bigint",
            "dataset_name": "string",
            "namespace_name": "string",
            "source_id": "bigint",
            "user_id": "bigint",
            "created_at": "timestamp_ntz",
        },
        key="dataset_id",
        label="dataset_name",
        sort_descending="dataset_id",
        parents={"source_id": "sources", "user_id": "users"},
    ),
    TableSpec(
        "sources",
        "Where datasets come from, with notes in JSON.",
        {"source_id": "bigint", "source_name": "string", "description": "string"},
        key="source_id",
        label="source_name",
        sort_descending="source_id",
        json_columns=("description",),
    ),
    TableSpec(
        "tags",
        "Subjects under which charts, datasets and posts are filed.",
        {"tag_id": "bigint", "tag_name": "string"},
        key="tag_id",
        label="tag_name",
        sort_descending="tag_id",
    ),
    TableSpec(
        "tag_links",
        "Which chart, dataset or legacy post carries which tag.",
        {
            "tag_id": "bigint",
            "chart_id": "bigint",
            "dataset_id": "bigint",
            "post_id": "bigint",
        },
        parents={
            "tag_id": "tags",
            "chart_id": "charts",
            "dataset_id": "datasets",
            "post_id": "posts",
        },
        required=("tag_id",),
    ),
    TableSpec(
        "users",
        "Staff who may edit the site.",
        {
            "user_id": "bigint",
            "full_name": "string",
            "email": "string",
            "last_login_at": "timestamp_ntz",
        },
        key="user_id",
        label="full_name",
        sort_descending="user_id",
    ),
)

DERIVED = build_catalog(
    TableSpec(
        "post_links",
        "Every link and image in the HTML of legacy posts.",
        {"post_id": "bigint", "position": "int", "kind": "string", "url": "string"},
        sort_descending="post_id",
        parents={"post_id": "posts"},
    ),
    TableSpec(
        "post_charts",
        "Every chart that a legacy post embeds.",
        {"post_id": "bigint", "position": "int", "chart_slug": "string"},
        sort_descending="post_id",
        parents={"post_id": "posts"},
    ),
    TableSpec(
        "posts_unified",
        "The pages that readers see, whichever system they were written in.",
        {
            "slug": "string",
            "title": "string",
            "post_type": "string",
            "wordpress_id": "bigint",
            "gdoc_id": "string",
        },
        label="title",
        parents={"wordpress_id": "posts", "gdoc_id": "posts_gdocs"},
    ),
    TableSpec(
        "charts_broken_origin_url",
        "Charts that claim to belong to a page which is not published under that address.",
        {"chart_id": "bigint", "slug": "string", "origin_url": "string"},
        key="chart_id",
    ),
)


def _tag_bridge_spec(item: str) -> TableSpec:
    columns = {f"{item}_id": "bigint", "tag_id": "bigint"}
    parents = {f"{item}_id": f"{item}s", "tag_id": "tags"}
    return TableSpec(
        f"{item}_tags", f"Which {item} carries which tag.", columns, parents=parents
    )


# Views are not stored in snapshots. They are computed on demand when requested by name.
VIEWS = build_catalog(
    TableSpec(
        "posts_unified_with_content",
        "The pages that readers see, with their parsed document and their markdown.",
        {
            **DERIVED["posts_unified"].columns,
            "archieml": "string",
            "markdown": "string",
        },
        label="title",
        parents=DERIVED["posts_unified"].parents,
    ),
    TableSpec(
        "variable_statistics",
        "Counts, spans and averages of each variable's observations.",
        {
            "variable_id": "bigint",
            "n_rows": "bigint",
            "n_values": "bigint",
            "n_entities": "bigint",
            "min_year": "int",
            "max_year": "int",
            "min_value": "double",
            "max_value": "double",
            "mean_value": "double",
            "stddev_value": "double",
            "median_value": "double",
        },
        key="variable_id",
        parents={"variable_id": "variables"},
    ),
    TableSpec(
        "chart_slug_redirects",
        "Former slugs of charts.",
        {"redirect_id": "bigint", "slug": "string", "chart_id": "bigint"},
        key="redirect_id",
        sort_descending="redirect_id",
        parents={"chart_id": "charts"},
    ),
    TableSpec(
        "namespaces",
        "Groups of datasets: the publisher's own uploads, and one group per provider of bulk imports.",
        {"namespace_name": "string", "upload_kind": "string", "n_datasets": "bigint"},
        key="namespace_name",
        label="namespace_name",
    ),
    *map(_tag_bridge_spec, ("chart", "dataset", "post")),
)

OBSERVATIONS = build_catalog(
    TableSpec(
        "data_values",
        "Observations of the variables in order of arrival, revisions included.",
        {
            "variable_id": "bigint",
            "entity_id": "bigint",
            "obs_year": "int",
            "obs_value": "double",
            "loaded_at": "timestamp_ntz",
        },
        parents={"variable_id": "variables"},
    ),
)

ANALYTICS = build_catalog(
    TableSpec(
        "pageviews",
        "The site's view log, in which a view may be delivered more than once.",
        {
            "view_id": "bigint",
            "viewed_at": "timestamp_ntz",
            "received_at": "timestamp_ntz",
            "page_path": "string",
            "visitor_id": "bigint",
            "referrer": "string",
            "device": "string",
        },
    ),
)


def _revisions(table: str) -> TableSpec:
    columns = {
        "revision_id": "bigint",
        "deleted": "boolean",
        **EDITORIAL[table].columns,
    }
    description = f"Saves and deletions of {table}. A higher revision is newer, and each may be delivered more than once."
    return TableSpec(
        f"{table}_revisions",
        description,
        columns,
        required=("revision_id", "deleted", EDITORIAL[table].key),
    )


def _dump_spec(name: str) -> TableSpec:
    columns = {
        column: sql_type
        for table in TABLES_BY_DUMP[name]
        for column, sql_type in EDITORIAL[table].columns.items()
    }
    description = f"A later state of {', '.join(TABLES_BY_DUMP[name])}, one table below the other."
    columns = {"entry_id": "bigint", "table_name": "string", **columns}
    return TableSpec(
        name, description, columns, key="entry_id", required=("table_name",)
    )


# Posts are updated incrementally from revisions. Other editorial tables are full loads, unioned into two dumps.
TABLES_BY_DUMP = {
    "records_later": (
        "charts",
        "slug_redirects",
        "variables",
        "datasets",
        "sources",
        "tag_links",
    ),
    "lookups_later": ("tags", "users"),
}
UPDATES = build_catalog(
    _revisions("posts"), _revisions("posts_gdocs"), *map(_dump_spec, TABLES_BY_DUMP)
)

INPUTS = EDITORIAL | OBSERVATIONS | ANALYTICS | UPDATES
ALL_TABLES = INPUTS | DERIVED | VIEWS
