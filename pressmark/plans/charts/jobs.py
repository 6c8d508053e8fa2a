"""Jobs that parse, validate and compare chart configs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    date_diff,
    expr,
    inline,
    length,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    weekday,
    year,
)

from pressmark import scratch
from pressmark.functions import json_text, text, times, variants
from pressmark.functions.columns import alias_columns, evaluate_once
from pressmark.operators import charts
from pressmark.operators.as_of import as_of_join
from pressmark.operators.components import connected_components
from pressmark.operators.filters import published_only
from pressmark.operators.joins import (
    skew_aware_join,
    flag_matches,
    lookup,
    with_group_totals,
)
from pressmark.plans import derived
from pressmark.sources.tables import Database


def chart_config_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed columns from every chart's config. Values of the wrong JSON type become null."""
    columns = {
        "chart_type": variants.string_at("config", "$.type"),
        "origin_url": variants.string_at("config", "$.originUrl"),
        "version": variants.integer_at("config", "$.version"),
        "has_map_tab": variants.boolean_at("config", "$.hasMapTab"),
        "y_max": variants.number_at("config", "$.yAxis.max"),
        "first_variable_id": variants.integer_at(
            "config", "$.dimensions[0].variableId"
        ),
        "n_dimensions": array_size(variants.array_at("config", "$.dimensions")),
    }
    return variants.parse_json_column(
        Database(spark, folder)["charts"], "config"
    ).select("chart_id", *alias_columns(columns))


def chart_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """List each chart dimension with its axis and variable, and flag whether that variable still exists."""
    db = Database(spark, folder)
    dimensions = variants.array_at(variants.parse_fields("config"), "$.dimensions")
    exploded = db["charts"].select(
        "chart_id", posexplode(dimensions).alias("position", "dimension")
    )
    exploded = exploded.select(
        "chart_id",
        "position",
        variants.string_at("dimension", "$.axis").alias("axis"),
        variants.integer_at("dimension", "$.variableId").alias("variable_id"),
    )
    return flag_matches(exploded, db["variables"], "variable_id", "variable_exists")


def config_with_defaults(
    spark: SparkSession,
    folder: str,
    defaults: Mapping[str, Any] = charts.DEFAULT_CONFIG,
) -> DataFrame:
    """Merge every chart's config over the defaults to produce its effective config."""
    return charts.apply_defaults(Database(spark, folder)["charts"], defaults)


def validate_chart_configs(spark: SparkSession, folder: str) -> DataFrame:
    """List the config schema violations of each chart."""
    return charts.config_violations(Database(spark, folder)["charts"])


def config_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Count charts by creation year, config key and JSON type.

    Each chart is also counted once under a null key, so the yearly totals come from the same pass.
    """
    configs = (
        Database(spark, folder)
        .for_parsing("charts")
        .withColumn("config", evaluate_once(expr(json_text.root("config"))))
    )
    json_type = json_text.json_type("entry.value")
    typed_keys = expr(
        f"transform({json_text.members('config')}, entry -> (entry.key, {json_type}))"
    )
    entries = configs.where(col("config").startswith("{")).select(
        struct(year(times.day("created_at")).alias("created_year")).alias("cohort"),
        inline(array_append(typed_keys, lit(None))).alias("config_key", "json_type"),
    )
    counts = scratch.materialize(
        entries.groupBy(*entries.columns).agg(count("*").alias("n_charts"))
    )
    totals = counts.where("config_key IS NULL").selectExpr(
        "cohort", "n_charts AS n_cohort"
    )
    return skew_aware_join(
        counts.where("config_key IS NOT NULL"), totals, "cohort"
    ).selectExpr(
        "cohort.created_year",
        "config_key",
        "json_type",
        "n_charts",
        "n_charts / n_cohort AS share",
    )


def duplicate_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Find charts with identical variable sets, mapping each to its group's lowest chart id instead of listing pairs."""
    variable_sets = charts.with_variable_ids(Database(spark, folder)["charts"]).select(
        "chart_id", "variable_ids"
    )
    grouped = with_group_totals(
        variable_sets.where("size(variable_ids) > 0"),
        "variable_ids",
        first_chart_id=F.min("chart_id"),
        n_charts=count("*"),
    )
    return grouped.where("n_charts > 1").selectExpr(
        "chart_id", "first_chart_id", "n_charts", "size(variable_ids) AS n_variables"
    )


def chart_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group the charts that are connected through shared variables, and so must be reviewed together.

    Graph nodes are variables, not charts: each chart adds edges from its lowest variable id to its other
    variables. A widely used variable is then a single node instead of a quadratic number of chart pairs.
    """
    variable_sets = charts.with_variable_ids(Database(spark, folder)["charts"])
    variable_sets = scratch.materialize(
        variable_sets.selectExpr(
            "chart_id", "get(variable_ids, 0) AS node", "variable_ids"
        )
    )
    components = connected_components(
        variable_sets.selectExpr("node AS source", "explode(variable_ids) AS target")
    )
    members = lookup(variable_sets, components, "node").selectExpr(
        "chart_id",
        "(coalesce(component, node) AS variable, IF(node IS NULL, chart_id, NULL) AS lone_chart) AS family",
    )
    return with_group_totals(
        members, "family", family_id=F.min("chart_id"), n_charts=count("*")
    ).drop("family")


def stale_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the published charts whose variables received data after the chart was last edited."""
    db = Database(spark, folder)
    published = published_only(db["charts"]).withColumn(
        "edited_at", coalesce("updated_at", "created_at")
    )
    latest_loads = (
        db["data_values"]
        .groupBy("variable_id")
        .agg(F.max("loaded_at").alias("loaded_at"))
    )
    return (
        skew_aware_join(
            charts.chart_variables(published, "edited_at"), latest_loads, "variable_id"
        )
        .where("loaded_at > edited_at")
        .groupBy("chart_id", "edited_at")
        .agg(count("*").alias("n_newer"), F.max("loaded_at").alias("last_loaded_at"))
    )


def loads_as_of_chart_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest load of each chart variable as of the chart's creation and last edit.

    Also returns the next load and the cumulative row count at the edit. All three are null if the edit has no timestamp.
    """
    db = Database(spark, folder)
    edits = charts.chart_variables(db["charts"], "created_at", "updated_at").selectExpr(
        "chart_id",
        "variable_id",
        "stack(2, 'created', created_at, 'updated', updated_at) AS (event, edited_at)",
    )
    return as_of_join(
        edits,
        derived.data_loads(db),
        "variable_id",
        "edited_at",
        "loaded_at",
        ["n_rows"],
    ).selectExpr(
        *edits.columns,
        "current.loaded_at",
        "next.loaded_at AS next_loaded_at",
        "IF(edited_at IS NULL, NULL, coalesce(total_n_rows, 0)) AS n_rows_known",
    )


def tidy_titles(spark: SparkSession, folder: str, width: int = 30) -> DataFrame:
    """Normalize whitespace in chart titles, and derive searchable and truncated versions."""
    normalized = Database(spark, folder)["charts"].select(
        "chart_id", text.tidy("title").alias("tidy_title")
    )
    return normalized.withColumns(
        {
            "search_title": lower("tidy_title"),
            "n_chars": length("tidy_title"),
            "first_word": substring_index("tidy_title", " ", 1),
            "short_title": text.truncate("tidy_title", width),
        }
    )


def chart_ages(spark: SparkSession, folder: str, review_months: int = 18) -> DataFrame:
    """Derive each chart's calendar fields, days from creation to last edit, and review due date."""
    created = times.day("created_at")
    updated = times.day("updated_at")
    columns = {
        "created_on": created,
        "created_month": times.period(created, "month"),
        "weekday": weekday(created) + 1,
        "days_to_update": date_diff(updated, created),
        "review_on": add_months(coalesce(updated, created), review_months),
    }
    return Database(spark, folder)["charts"].select("chart_id", *alias_columns(columns))
