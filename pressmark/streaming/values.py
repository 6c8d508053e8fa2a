"""Streaming jobs that ingest incremental loads of observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressmark.catalog import OBSERVATIONS
from pressmark.operators import series, statistics
from pressmark.streaming.job import StreamJob


class CurrentValues(StreamJob):
    """Upserts observations, keeping one per variable, entity and year.

    The row from the latest load is kept, with ties broken by the greatest finite value. Because this is a maximum,
    the merge is idempotent and independent of batch order. Rows with an incomplete key are quarantined.
    """

    source = "data_values"
    schema = OBSERVATIONS["data_values"].ddl
    keys = series.OBSERVATION_KEY
    # A load contains entire variables, so it touches only a few of these partitions.
    partition_by = "pmod(xxhash64(variable_id), 1024)"
    usable = series.HAS_COMPLETE_KEY

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return series.latest_observations(batch_df)

    def merge(self, df: DataFrame) -> DataFrame:
        return series.latest_observations(df)


class LiveVariableStatistics(StreamJob):
    """Maintains the per-variable statistics that need only fixed-size state, which excludes the median.

    Each batch writes the variables it updated. Row counts only increase, so the highest identifies the latest record.
    """

    source = "data_values"
    schema = (
        "variable_id bigint, n_rows bigint, n_values bigint, min_year int, max_year int, min_value double, "
        "max_value double, mean_value double, stddev_value double, last_loaded_at timestamp_ntz"
    )
    keys = ("variable_id",)
    partition_by = "pmod(xxhash64(variable_id), 16)"
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        by_variable = statistics.with_finite_value(stream_df).groupBy("variable_id")
        return by_variable.agg(
            *statistics.bounded_state_aggregates(),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return statistics.latest_per_key(df, "variable_id", "n_rows")
