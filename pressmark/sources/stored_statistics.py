"""The stored table of variable statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pressmark.errors import NoCompleteVersionError
from pressmark.functions import times
from pressmark.operators.joins import salted_join
from pressmark.operators.statistics import (
    STATISTICS_VIEW,
    latest_per_key,
    variable_statistics,
)
from pressmark.sources.running_table import RunningTable


class StoredStatistics:
    """A stored table of variable statistics that supports incremental refresh.

    Each run upserts only the rows it computed and commits them atomically. The ``run`` column
    identifies the run that produced each row.
    """

    def __init__(self, spark: SparkSession, output: str):
        root = f"{output}/{STATISTICS_VIEW.name}"
        schema = f"{STATISTICS_VIEW.ddl}, run int"
        merge = partial(latest_per_key, key="variable_id", order="run")
        self.table = RunningTable(
            spark,
            root,
            schema,
            merge,
            ["variable_id"],
            "pmod(xxhash64(variable_id), 8)",
        )

    def rebuild(self, values_df: DataFrame) -> DataFrame:
        """Recompute all statistics from ``values_df``, overwrite the table and return it."""
        run_id = self.table.next_batch()
        return self.table.replace(
            run_id, variable_statistics(values_df).withColumn("run", lit(run_id))
        ).drop("run")

    def read(self) -> DataFrame:
        if not self.table.exists():
            raise NoCompleteVersionError(
                "no variable statistics have been stored there yet"
            )
        return self.table.read().drop("run")

    def refresh(self, values_df: DataFrame, since: str | None) -> DataFrame:
        """Recompute changed variables from all their rows and return the table with them flagged as ``refreshed``.

        A variable has changed if it has a row loaded at or after ``since``. If the table does not exist yet,
        it is first backfilled from the earlier rows so that no variable is missing. Without ``since``,
        changes are detected by comparing row counts, which also catches late-arriving data.
        """

        def filter_changed_counts(counts_df: DataFrame) -> DataFrame:
            return counts_df.join(
                self.table.read(), ["variable_id", "n_rows"], "left_anti"
            )

        if since:
            is_recent = col("loaded_at") >= times.moment(since)
            if not self.table.exists():
                self.rebuild(values_df.where(~is_recent))
            changed_ids_df = values_df.where(is_recent).select("variable_id").distinct()
            updates_df = variable_statistics(
                salted_join(values_df, changed_ids_df, "variable_id")
            )
        else:
            updates_df = variable_statistics(values_df, filter_changed_counts)
        run_id = self.table.next_batch()
        self.table.apply(run_id, updates_df.withColumn("run", lit(run_id)))
        return self.table.read().select(
            *STATISTICS_VIEW.columns, (col("run") == run_id).alias("refreshed")
        )
