"""Jobs that process variable observations. They are scheduled independently of snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, when

from pressmark import scratch
from pressmark.functions import numbers, times, variants
from pressmark.operators import series, statistics
from pressmark.operators.as_of import validity_intervals
from pressmark.operators.joins import flag_matches, salted_join
from pressmark.plans import derived
from pressmark.sources.stored_statistics import StoredStatistics
from pressmark.sources.tables import Database

DEFAULT_DISPLAY = {"factor": 1.0, "decimals": 2}
MAX_DECIMALS = 10


def _stored_statistics(spark: SparkSession, output: str | None) -> StoredStatistics:
    return StoredStatistics(spark, output or scratch.new_folder(spark, "statistics"))


def variable_statistics(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute and write the counts, ranges, mean, standard deviation and exact median of every variable."""
    return _stored_statistics(spark, output).rebuild(
        Database(spark, folder)["data_values"]
    )


def refresh_variable_statistics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    since: str = "2024-01-01",
) -> DataFrame:
    """Incrementally refresh stored statistics, recomputing only variables loaded at or after ``since``.

    If ``since`` is empty, recomputes the variables whose row count differs from the stored count.
    """
    return _stored_statistics(spark, output).refresh(
        Database(spark, folder)["data_values"], since
    )


def variables_missing_statistics(
    spark: SparkSession,
    folder: str,
    computed_at: str = "2024-01-01",
    stored: str | None = None,
) -> DataFrame:
    """List variables without statistics, with a reason of ``pending`` or ``no_data``.

    Reads the statistics from ``stored`` if given; otherwise assumes they cover all loads before ``computed_at``.
    """
    db = Database(spark, folder)
    is_covered = (F.min("loaded_at") < times.moment(computed_at)).alias("is_covered")
    loads_df = (
        db["data_values"]
        .groupBy("variable_id")
        .agg(is_covered, F.count("*").alias("n_rows"))
    )
    if stored:
        loads_df = flag_matches(
            loads_df.drop("is_covered"),
            StoredStatistics(spark, stored).read(),
            "variable_id",
            "is_covered",
        )
    missing_df = (
        db["variables"]
        .join(loads_df, "variable_id", "left")
        .where("is_covered IS NOT TRUE")
    )
    return missing_df.selectExpr(
        "variable_id",
        "variable_name",
        "created_at",
        "coalesce(n_rows, 0) AS n_waiting",
        "IF(n_rows > 0, 'pending', 'no_data') AS reason",
    )


def approx_variable_quantiles(
    spark: SparkSession, folder: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate the quantiles of every variable in one pass, using a bounded-size sketch."""
    return statistics.approximate_quantiles(
        Database(spark, folder)["data_values"], percents
    )


def value_histograms(spark: SparkSession, folder: str, bins: int = 20) -> DataFrame:
    """Compute a histogram for each variable over its own value range."""
    return statistics.histograms(Database(spark, folder)["data_values"], bins)


def entity_coverage(
    spark: SparkSession, folder: str, min_variables: int = 2
) -> DataFrame:
    """Summarise data coverage by entity and decade, keeping groups with at least ``min_variables`` variables."""
    decade = (floor(col("obs_year") / 10) * 10).try_cast("int").alias("decade")
    return (
        statistics.with_finite_value(Database(spark, folder)["data_values"])
        .groupBy("entity_id", decade)
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("variable_id").alias("n_variables"),
            F.count("value").alias("n_values"),
            (F.count("value") / F.count("*")).alias("filled_share"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(col("n_variables") >= min_variables)
    )


def _current(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    return series.current_values(Database(spark, folder)["data_values"], partition_by)


def rank_entities(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Rank the entities with the highest current values for every variable and year."""
    return series.top_entities(
        _current(spark, folder, series.RANK_PARTITION_COLUMNS), count
    )


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each current value with the previous and first values in its series."""
    return series.with_changes(_current(spark, folder))


def moving_averages(
    spark: SparkSession, folder: str, years: int = 5, points: int = 3
) -> DataFrame:
    """Compute moving averages per series over calendar-year and row-based windows. Missing years are not filled."""
    return series.moving_averages(_current(spark, folder), years, points)


def diff_data_versions(
    spark: SparkSession, folder: str, since: str = "2024-01-01"
) -> DataFrame:
    """Report each variable's additions, removals and changes from loads at or after ``since``."""
    return series.changes_since(Database(spark, folder)["data_values"], since)


def display_values(spark: SparkSession, folder: str) -> DataFrame:
    """Scale and round each observation using its variable's display settings, falling back to the defaults."""
    db = Database(spark, folder)
    decimals = variants.integer_at("display", "$.decimals")
    settings_df = variants.parse_json_column(db["variables"], "display").select(
        "variable_id",
        variants.number_at("display", "$.conversionFactor").alias("factor"),
        when(decimals.between(0, MAX_DECIMALS), decimals).cast("int").alias("decimals"),
    )
    df = salted_join(
        db["data_values"].drop("loaded_at"), settings_df, "variable_id", "left"
    ).fillna(DEFAULT_DISPLAY)
    scaled = (numbers.finite("obs_value") * col("factor")).alias("scaled")
    scaled_df = df.select(*series.OBSERVATION_KEY, "factor", "decimals", scaled)
    return scaled_df.withColumn(
        "shown", numbers.round_to(col("scaled"), col("decimals"))
    )


def variable_load_history(spark: SparkSession, folder: str) -> DataFrame:
    """List each variable's loads with the time each was superseded and the cumulative row count."""
    loads_df = validity_intervals(
        derived.data_loads(Database(spark, folder)),
        "variable_id",
        "loaded_at",
        ["n_rows"],
    )
    return loads_df.selectExpr(
        "variable_id",
        "loaded_at",
        "valid_until AS superseded_at",
        "n_rows",
        "total_n_rows AS n_rows_known",
    )
