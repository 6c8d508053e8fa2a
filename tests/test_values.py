"""Tests for exact and approximate statistics over the data values."""

import math
import random
import statistics as exact
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, raise_error

from pressmark.operators import medians, series, statistics
from pressmark.plans.plain_sql import plain_sql
from pressmark.plans.snapshots.jobs import build_snapshot
from pressmark.plans.values import jobs
from pressmark.session import settings
from pressmark.sources.stored_statistics import StoredStatistics
from pressmark.sources.tables import Database
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    parse_json,
    physical_plan,
    read_rows,
    collect_tuples,
)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def test_statistics_for_variables_over_group_limit_match_reference_sql(spark, small):
    stats_df = statistics.variable_statistics(
        Database(spark, small)["data_values"], group_limit=40
    )
    assert_matches_sql(stats_df, small, plain_sql("variable_statistics"))


@pytest.mark.parametrize(("n_small", "is_copied"), [(400, True), (4, False)])
def test_large_variables_are_materialized_once_unless_they_dominate_the_table(
    spark, tables, n_small, is_copied
):
    edge_values = [None, math.nan, math.inf, 2.0, 2.0, -1.0, 7.5]
    rows = [
        (variable_id, key % 9 or None, edge_values[key % 7])
        for variable_id in (1, None)
        for key in range(100)
    ]
    rows += [(2 + key // 2, key, edge_values[key % 7]) for key in range(n_small)] + [
        (0, None, None)
    ] * 60
    input_dir = tables(
        data_values=[
            dict(zip(("variable_id", "entity_id", "obs_value"), row)) for row in rows
        ]
    )
    values_df = Database(spark, input_dir)["data_values"]
    stats_df = statistics.variable_statistics(values_df, group_limit=50)
    assert_same_rows(
        collect_tuples(stats_df),
        collect_tuples(statistics.variable_statistics(values_df)),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        assert physical_plan(stats_df).count("data_values.parquet") == (
            1 if is_copied else 3
        )


@pytest.mark.parametrize("limit", [2, 1000])
def test_large_group_medians_are_exact(spark, limit):
    rng = random.Random(limit)
    groups = [
        [7.0],
        [1.0, 4.0],
        [5.0] * 3000,
        [0.0] * 1500 + [1.0] * 1500,
        [0.0] * 1500 + [rng.random() for _ in range(1500)],
        [1e9 + rng.random() for _ in range(20_001)] + [-1e300, 1e300],
        [float(rng.randrange(-3, 4)) for _ in range(5000)],
        *([rng.paretovariate(0.3) for _ in range(size)] for size in range(3, 420, 13)),
    ]
    values_df = spark.createDataFrame(
        [(key, v) for key, group in enumerate(groups) for v in (*group, None)],
        "key int, value double",
    )
    medians_df = medians.large_group_medians(
        values_df, values_df.select("key").distinct(), "key", limit
    )
    assert collect_tuples(medians_df) == [
        (key, exact.median(group)) for key, group in enumerate(groups)
    ]


def test_statistics_with_one_or_no_finite_values(spark, tables):
    rows = [(1, 3.0), (1, math.inf), (2, math.nan), (2, None)]
    input_dir = tables(
        data_values=[
            {"variable_id": variable_id, "obs_value": value}
            for variable_id, value in rows
        ]
    )
    assert collect_tuples(jobs.variable_statistics(spark, input_dir)) == [
        (1, 2, 1, 0, None, None, 3.0, 3.0, 3.0, None, 3.0),
        (2, 2, 0, 0, None, None, None, None, None, None, None),
    ]


def test_ranking_is_consistent_for_skewed_and_regular_groups_on_edge_cases(
    spark, tables
):
    rng = random.Random(0)
    rows = [
        {
            "variable_id": rng.choice([1, 1, *[rng.randrange(400)] * 7, None]),
            "entity_id": rng.choice([*range(30), None]),
            "obs_year": rng.choice([2000, 2000, -5, None]),
            "obs_value": rng.choice(
                [None, math.nan, math.inf, -1.0, 0.0, 2.0, 2.0, rng.random()]
            ),
            "loaded_at": datetime(2024, 1, rng.randrange(1, 4)),
        }
        for _ in range(4000)
    ]
    rows += [
        *rows[:500],
        {
            "entity_id": 1,
            "obs_year": 1990,
            "obs_value": 1.0,
            "loaded_at": datetime(2024, 1, 1),
        },
    ]
    input_dir = tables(data_values=rows)
    reference_sql = (
        f"SELECT * FROM ({plain_sql('rank_entities')}) WHERE variable_id IS NOT NULL"
    )
    assert_matches_sql(jobs.rank_entities(spark, input_dir), input_dir, reference_sql)
    current_df = series.current_values(Database(spark, input_dir)["data_values"])
    assert_matches_sql(series.top_entities(current_df, 3), input_dir, reference_sql)
    assert collect_tuples(jobs.rank_entities(spark, tables())) == []


def test_refresh_writes_only_changed_variables_and_recovers_from_failure(
    spark, tiny, tmp_path
):
    values_df = Database(spark, tiny)["data_values"]
    stored_stats = StoredStatistics(spark, str(tmp_path))
    initial_rows = collect_tuples(
        stored_stats.rebuild(values_df.where("year(loaded_at) < 2024"))
    )

    with pytest.raises(Exception, match="stopped"):
        stored_stats.refresh(
            values_df.withColumn(
                "obs_value", raise_error(lit("stopped")).cast("double")
            ),
            "2024-01-01",
        )
    assert collect_tuples(stored_stats.read()) == initial_rows

    changed_ids = {
        row["variable_id"]
        for row in read_rows(tiny, "data_values")
        if row["loaded_at"] >= datetime(2024, 1, 1)
    }
    for _ in range(2):
        refreshed_df = stored_stats.refresh(values_df, "2024-01-01")
        assert {
            row.variable_id for row in refreshed_df.where("refreshed").collect()
        } == changed_ids
        assert_matches_sql(
            refreshed_df.drop("refreshed"), tiny, plain_sql("variable_statistics")
        )
    stored_stats.rebuild(values_df.limit(1))
    assert stored_stats.read().count() == 1


def test_late_load_is_pending_until_refresh_by_row_count(spark, tables, tmp_path):
    def write_tables(*variable_ids: int) -> str:
        rows = [
            {"variable_id": key, "loaded_at": datetime(2020, 1, 1)}
            for key in variable_ids
        ]
        return tables(
            data_values=rows, variables=[{"variable_id": key} for key in (1, 2, 3, 4)]
        )

    output_dir = str(tmp_path)
    updated_dir = write_tables(1, 2, 2, 3)
    jobs.variable_statistics(spark, write_tables(1, 2), output_dir)
    missing_df = jobs.variables_missing_statistics(
        spark, updated_dir, stored=output_dir
    )
    assert collect_tuples(missing_df, "variable_id", "reason") == [
        (3, "pending"),
        (4, "no_data"),
    ]
    refreshed_df = jobs.refresh_variable_statistics(
        spark, updated_dir, output_dir, since=""
    )
    assert collect_tuples(refreshed_df, "variable_id", "n_rows", "refreshed") == [
        (1, 1, False),
        (2, 2, True),
        (3, 1, True),
    ]
    assert ("variable_statistics", 3) in collect_tuples(
        build_snapshot(spark, updated_dir, statistics=output_dir)
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, small):
    values_by_variable = defaultdict(list)
    for row in read_rows(small, "data_values"):
        if is_finite(row["obs_value"]):
            values_by_variable[row["variable_id"]].append(row["obs_value"])
    estimates = jobs.approx_variable_quantiles(spark, small).collect()
    assert {row.variable_id: row.n_values for row in estimates} == {
        key: len(group) for key, group in values_by_variable.items()
    }
    for variable_id, n_values, *quantiles in estimates:
        sorted_values = sorted(values_by_variable[variable_id])
        tolerance = 0.01 * n_values + 1
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_values
                <= max_rank + tolerance
            )


def test_display_values_applies_variable_display_settings(spark, tiny):
    display_configs = {
        row["variable_id"]: parse_json(row["display"])
        for row in read_rows(tiny, "variables")
    }
    expected = []
    for row in read_rows(tiny, "data_values"):
        config = display_configs.get(row["variable_id"])
        config = config if isinstance(config, dict) else {}
        factor = (
            config["conversionFactor"]
            if type(config.get("conversionFactor")) in (int, float)
            else 1
        )
        scaled = row["obs_value"] * factor if is_finite(row["obs_value"]) else None
        expected.append(
            (
                row["variable_id"],
                row["entity_id"],
                row["obs_year"],
                factor,
                config.get("decimals", 2),
                scaled,
            )
        )
    actual = jobs.display_values(spark, tiny).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    for row in actual:
        if row.scaled is not None:
            assert row.shown == round(row.shown, row.decimals)
            assert abs(row.shown - row.scaled) <= 0.5000001 * 10**-row.decimals


def test_invalid_display_settings_fall_back_to_defaults(spark, tables):
    display_configs = [
        '{"decimals":11}',
        '{"decimals":1.0,"conversionFactor":"2"}',
        '{"decimals":0,"conversionFactor":0}',
    ]
    input_dir = tables(
        variables=[
            {"variable_id": key, "display": config}
            for key, config in enumerate(display_configs)
        ],
        data_values=[{"variable_id": key, "obs_value": 1.237} for key in range(4)],
    )
    assert [
        row[-1] for row in collect_tuples(jobs.display_values(spark, input_dir))
    ] == [1.24, 1.24, 0.0, 1.24]
