"""Jobs that index or cluster a table once, so facet counts and lookups avoid full scans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, transform, year

from pressmark import scratch
from pressmark.functions import times, variants
from pressmark.functions.columns import literal_columns
from pressmark.operators import filters
from pressmark.operators.filters import Filter
from pressmark.operators.joins import union_by_name
from pressmark.operators.statistics import with_finite_value
from pressmark.plans import derived
from pressmark.session import run_concurrently
from pressmark.sources.clustered import ROWS_PER_FILE, ClusteredTable, Lookup, ScanStats
from pressmark.sources.facet_index import FacetIndex
from pressmark.sources.tables import Database

FOREST_CHARTS = (
    {"all_of": {"published": [True]}},
    {"any_of": {"type": ["line", "bar"]}},
    {"none_of": {"year": [2024]}},
    {"all_of": {"keyword": ["forest"]}},
)
LOAD_DATE_RANGE = ("2024-04-01", "2024-07-01")
CREATION_DATE_RANGE = ("2024-01-01", "2024-07-01")


def facet_drill_down(
    spark: SparkSession,
    folder: str,
    steps: Sequence[Mapping[str, Any]] = FOREST_CHARTS,
    index: str | None = None,
) -> DataFrame:
    """Index charts by published status, author, year, type, keyword and tag, and count all facets at each step.

    See ``drill_down`` for the format of ``steps``; it serves later queries from the index alone.
    """
    db = Database(spark, folder)
    index = index or scratch.new_folder(spark, "facet-index")
    facets = {
        "published": col("published"),
        "user": col("user_id"),
        "year": year(times.day("created_at")),
        "type": variants.string_at("config", "$.type"),
        "keyword": transform(
            variants.array_at("config", "$.keywords"),
            lambda keyword: variants.string_at(keyword),
        ),
    }
    tags = {
        "tag": db["tag_links"]
        .where("chart_id IS NOT NULL")
        .select("chart_id", "tag_id")
    }
    FacetIndex(spark, index).build(
        variants.parse_json_column(db["charts"], "config"), facets, "chart_id", tags
    )
    return drill_down(spark, index, steps)


def index_facets(
    spark: SparkSession, folder: str, table: str, facets: Mapping[str, str], index: str
) -> DataFrame:
    """Index a table and return its facet counts. ``facets`` maps names to scalar or array SQL expressions."""
    expressions = {name: expr(expression) for name, expression in facets.items()}
    return (
        FacetIndex(spark, index)
        .build(derived.table(Database(spark, folder), table), expressions)
        .drill_down(())
    )


def drill_down(
    spark: SparkSession,
    index: str,
    steps: Sequence[Mapping[str, Any]],
    facets: Sequence[str] | None = None,
) -> DataFrame:
    """Count the values of all or selected ``facets`` from an index, first unfiltered and then after each filter step.

    A step can contain "all_of", "any_of" and "none_of", for example {"any_of": {"type": ["line", "bar"]}}.
    """
    return FacetIndex(spark, index).drill_down(steps, facets)


def _scan_stats_report(
    spark: SparkSession, scan_stats: ScanStats, **labels: str
) -> DataFrame:
    metrics = (
        lit(value).cast("bigint").alias(name)
        for name, value in scan_stats._asdict().items()
    )
    return spark.range(1, numPartitions=1).select(*literal_columns(**labels), *metrics)


def _observation_lookups(db: Database, output: str | None) -> dict[str, Lookup]:
    """Cluster the observations and run four lookups: unfiltered, by load date, by variable creation date, and both."""
    clustered = ClusteredTable(
        db.spark, output or scratch.new_folder(db.spark, "clustered")
    )
    clustered.write(db["data_values"], ["variable_id", "loaded_at"])
    date_filters = filters.time_range_filters("loaded_at", *LOAD_DATE_RANGE)
    keys = filters.apply_filters(
        db["variables"], filters.time_range_filters("created_at", *CREATION_DATE_RANGE)
    ).select("variable_id")
    requests = {
        "all": ((), None),
        "dates": (date_filters, None),
        "keys": ((), keys),
        "both": (date_filters, keys),
    }
    return dict(
        zip(
            requests,
            run_concurrently(
                db.spark, lambda request: clustered.lookup(*request), requests.values()
            ),
        )
    )


def store_for_lookups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the observations clustered by variable and load time, and summarize four lookups per variable.

    Scan statistics for each lookup are logged; use ``lookup_readings`` to get them as a DataFrame.
    """
    lookups = _observation_lookups(Database(spark, folder), output)
    combined = union_by_name(
        lookup.rows.select(*literal_columns(lookup=name), "*")
        for name, lookup in lookups.items()
    )
    return (
        with_finite_value(combined)
        .groupBy("lookup", "variable_id")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def lookup_readings(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Report the files, rows and bytes scanned, and the rows matched, by each lookup in ``store_for_lookups``."""
    return union_by_name(
        _scan_stats_report(spark, scan_stats, lookup=name).withColumn(
            "n_found", df.select(count("*")).scalar()
        )
        for name, (df, scan_stats) in _observation_lookups(
            Database(spark, folder), output
        ).items()
    )


def cluster_table(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: Sequence[str],
    output: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write a table to ``output``, clustered by ``columns`` to enable file pruning, and report its size."""
    clustered = ClusteredTable(spark, output).write(
        derived.table(Database(spark, folder), table), columns, rows_per_file
    )
    return _scan_stats_report(spark, clustered.lookup().reading).select(
        "n_files", "n_rows", "n_bytes"
    )


def look_up(spark: SparkSession, copy: str, where: Sequence[Filter]) -> DataFrame:
    """Return the rows matching all filters from a table written by ``cluster_table``, and log scan statistics."""
    return ClusteredTable(spark, copy).lookup(where).rows
