"""Jobs that join rows to their parent and child records through foreign keys and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    size,
    sort_array,
)

from pressmark import scratch
from pressmark.catalog import EDITORIAL, TableSpec
from pressmark.functions import variants
from pressmark.functions.columns import literal_columns
from pressmark.operators import charts, graphs, labels, tagging
from pressmark.operators.filters import published_only
from pressmark.operators.joins import (
    skew_aware_join,
    flag_matches,
    lookup,
    union_by_name,
    with_counts,
    filter_matched,
)
from pressmark.plans import derived
from pressmark.sources.tables import Database

LINKED_TABLES = ("charts", "variables", "datasets", "tags", "posts", "posts_gdocs")


def expand_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the parent label for each foreign key of every keyed table, and flag whether the parent exists."""
    db = Database(spark, folder)

    def resolve_foreign_key(
        child: TableSpec, column: str, parent: TableSpec
    ) -> DataFrame:
        keys = db[child.name].selectExpr(
            f"string({child.key}) AS row_id", f"{column} AS parent_id"
        )
        labelled = labels.with_parent(
            keys, "parent_id", db[parent.name], parent.key, [parent.label]
        )
        return labelled.selectExpr(
            f"'{child.name}' AS table_name",
            f"'{column}' AS column_name",
            "row_id",
            "parent_id",
            "parent IS NOT NULL AS found",
            f"parent.{parent.label} AS label",
        )

    keyed_specs = (spec for spec in EDITORIAL.values() if spec.key)
    return union_by_name(
        resolve_foreign_key(spec, column, EDITORIAL[parent])
        for spec in keyed_specs
        for column, parent in spec.parents.items()
    )


def preview_parent(
    spark: SparkSession,
    folder: str,
    table: str = "slug_redirects",
    column: str = "chart_id",
    fields: Sequence[str] = ("slug", "title", "published"),
) -> DataFrame:
    """Join each row to its parent by foreign key and add the selected fields as ``parent_FIELD`` columns."""
    db = Database(spark, folder)
    child = db.catalog[table]
    parent = db.catalog[child.parents[column]]
    joined = labels.with_parent(db[table], column, db[parent.name], parent.key, fields)
    parent_columns = (col("parent")[field].alias(f"parent_{field}") for field in fields)
    return joined.select(
        *db[table].columns, isnotnull("parent").alias("found"), *parent_columns
    )


def entity_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Build the site or admin URL for every recognized id and slug."""
    db = Database(spark, folder)
    tables = {name: db[name] for name in LINKED_TABLES} | {
        "slug_redirects": db["slug_redirects"].where("kind = 'chart'")
    }
    return union_by_name(
        labels.url_cells(df, EDITORIAL[name], db.site) for name, df in tables.items()
    )


def variables_with_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each variable with its dataset, namespace, upload kind and source notes."""
    db = Database(spark, folder)
    additional_info = variants.string_at("description", "$.additionalInfo").alias(
        "additional_info"
    )
    sources = variants.parse_json_column(db["sources"], "description").select(
        "source_id", "source_name", additional_info
    )
    upload_kind = derived.upload_kind(db)
    datasets = db["datasets"].select(
        "dataset_id", "dataset_name", "namespace_name", upload_kind, "source_id"
    )
    variables = db["variables"].select("variable_id", "variable_name", "dataset_id")
    return lookup(variables, lookup(datasets, sources, "source_id"), "dataset_id")


def items_with_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Join existing charts, datasets and legacy posts to their tags, deduplicating the tag links."""
    db = Database(spark, folder)

    def select_item_labels(kind: str, spec: TableSpec) -> DataFrame:
        return (
            db[spec.name]
            .select(*literal_columns(item_kind=kind), spec.key, spec.label)
            .toDF(*tagging.ITEM_KEY, "item_label")
        )

    items = union_by_name(
        select_item_labels(kind, EDITORIAL[table])
        for kind, table in tagging.TAGGED_TABLES.items()
    )
    return skew_aware_join(
        skew_aware_join(tagging.item_links(db["tag_links"]), items, tagging.ITEM_KEY),
        db["tags"],
        "tag_id",
    )


def tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Collect each chart's distinct tag names into a sorted list, bounded by the size of the tags table."""
    db = Database(spark, folder)
    chart_tags = tagging.chart_tags(db["tag_links"], db["tags"]).where(
        "tag_name IS NOT NULL"
    )
    tag_names = chart_tags.groupBy("chart_id").agg(
        sort_array(collect_set("tag_name")).alias("names")
    )
    tag_summary = tag_names.select(
        "chart_id",
        size("names").cast("bigint").alias("n_tags"),
        array_join("names", "|").alias("tag_list"),
    )
    return (
        db["charts"]
        .select("chart_id")
        .join(tag_summary, "chart_id", "left")
        .fillna(0, "n_tags")
    )


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-occurring tags as candidates for merging."""
    return tagging.cooccurrence(Database(spark, folder)["tag_links"])


def reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the references to each chart: embeds, distinct embedding posts, redirects and tags."""
    db = Database(spark, folder)
    embeds = derived.resolved_embeds(db).groupBy("chart_id")
    return with_counts(
        db["charts"].select("chart_id"),
        "chart_id",
        embeds.agg(
            count("*").alias("n_embeds"), count_distinct("post_id").alias("n_posts")
        ),
        db["slug_redirects"]
        .where("kind = 'chart'")
        .groupBy("chart_id")
        .agg(count("*").alias("n_redirects")),
        db["tag_links"]
        .groupBy("chart_id")
        .agg(count_distinct("tag_id").alias("n_tags")),
    )


def dataset_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the downstream variables, charts and published legacy posts that updating each dataset would affect.

    A post is counted once per dataset, even if it is reachable through multiple paths.
    """
    db = Database(spark, folder)
    variables = (
        db["variables"]
        .where("dataset_id IS NOT NULL")
        .select("variable_id", "dataset_id")
    )
    chart_variables = scratch.materialize(
        skew_aware_join(charts.chart_variables(db["charts"]), variables, "variable_id")
    )
    embeds = filter_matched(
        derived.resolved_embeds(db), published_only(db["posts"]), "post_id"
    )
    post_counts = graphs.count_two_hop_neighbours(
        chart_variables.selectExpr("dataset_id AS source", "chart_id AS target"),
        embeds.selectExpr("chart_id AS source", "post_id AS target"),
    )
    return with_counts(
        db["datasets"].select("dataset_id"),
        "dataset_id",
        variables.groupBy("dataset_id").agg(count("*").alias("n_variables")),
        chart_variables.groupBy("dataset_id").agg(
            count_distinct("variable_id").alias("n_used_variables"),
            count_distinct("chart_id").alias("n_charts"),
        ),
        post_counts.toDF("dataset_id", "n_posts"),
    )


def unused_variables(spark: SparkSession, folder: str) -> DataFrame:
    """Find variables that have data but appear in no chart, with the number of used variables in the same dataset."""
    db = Database(spark, folder)
    variables = db["variables"].select("variable_id", "variable_name", "dataset_id")
    variables = flag_matches(
        variables, charts.chart_variables(db["charts"]), "variable_id", "is_used"
    )
    used_counts = variables.groupBy("dataset_id").agg(
        count_if("is_used").alias("n_used_siblings")
    )
    unused = filter_matched(
        variables.where("NOT is_used").drop("is_used"), db["data_values"], "variable_id"
    )
    return lookup(unused, used_counts, "dataset_id").fillna(0, "n_used_siblings")
