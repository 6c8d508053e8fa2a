"""Test as-of joins against a nested-loop reference implementation."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pressmark.operators import as_of
from pressmark.operators.as_of import as_of_join
from pressmark.plans.charts.jobs import loads_as_of_chart_edits
from pressmark.plans.values.jobs import variable_load_history
from tests.support import sort_rows, physical_plan, collect_tuples


def nested_loop_as_of_join(
    events: list[tuple], records: list[tuple], strict: bool
) -> list[tuple]:
    rows = []
    for site, key, event_time in events:
        matches = [
            row[2:]
            for row in records
            if row[:2] == (site, key) and None not in (*row[:3], event_time)
        ]
        past = [
            row
            for row in matches
            if row[0] < event_time or (row[0] == event_time and not strict)
        ]
        future = [row for row in matches if row not in past]
        next_record = max(
            (row for row in future if row[0] == min(future)[0]), default=(None, None)
        )
        total = sum(amount for _, amount in past) if past else None
        rows.append(
            (
                site,
                key,
                event_time,
                *max(past, default=(None, None)),
                *next_record,
                total,
            )
        )
    return sort_rows(rows)


@pytest.mark.parametrize(
    ("strict", "rows_per_bucket"), [(False, 10**6), (False, 25), (True, 25)]
)
def test_ties_nulls_and_hot_keys_match_nested_loop_join(spark, strict, rows_per_bucket):
    rng = random.Random(1)

    def generate_row(times: list) -> tuple:
        return (
            rng.choice(["a", "a", "a", "b", None]),
            rng.choice([0] * 8 + [1, 2, None]),
            rng.choice(times),
        )

    events = [generate_row([None, *range(100), *[40] * 60]) for _ in range(700)] + [
        ("c", 0, 5)
    ] * 90
    records = [
        (*generate_row([None, 40, *range(20, 45), 80]), rng.randrange(9))
        for _ in range(120)
    ] + [("d", 0, 1, 1)]
    joined_df = as_of_join(
        spark.createDataFrame(events, "site string, key int, time int"),
        spark.createDataFrame(records, "site string, key int, since int, amount int"),
        ["site", "key"],
        "time",
        "since",
        ["amount"],
        strict,
        rows_per_bucket,
    )
    columns = (
        "site",
        "key",
        "time",
        "current.since",
        "current.amount",
        "next.since",
        "next.amount",
        "total_amount",
    )
    assert collect_tuples(joined_df, *columns) == nested_loop_as_of_join(
        events, records, strict
    )
    assert "NestedLoop" not in physical_plan(
        joined_df
    ) and "SortMergeJoin" not in physical_plan(joined_df)


def test_splits_hot_key_even_when_events_share_a_timestamp(spark):
    timeline_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 2, id, 0) AS key",
        "IF(id % 3 = 0, 7, id) AS time",
        "id AS event",
        "id DIV 3 AS serial",
    )
    bucket_sizes_df = (
        as_of._assign_buckets(timeline_df, 1000, strict=False)
        .groupBy("key", "bucket")
        .count()
    )
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 2500


def test_chart_edits_join_to_latest_load_as_of_edit_time(spark, tables):
    first_load, second_load, third_load = (
        datetime(2024, 3, day, 2, 30) for day in (1, 10, 20)
    )
    config = json.dumps(
        {"dimensions": [{"variableId": 1}, {"variableId": 1}, {"variableId": "2"}]}
    )
    folder = tables(
        charts=[
            {
                "chart_id": 1,
                "config": config,
                "created_at": datetime(2020, 1, 1),
                "updated_at": second_load,
            },
            {
                "chart_id": 2,
                "config": config.replace("1", "9"),
                "created_at": third_load,
            },
        ],
        data_values=[
            {"variable_id": 1, "loaded_at": loaded_at}
            for loaded_at in (third_load, second_load, first_load, second_load)
        ],
    )
    assert collect_tuples(loads_as_of_chart_edits(spark, folder).drop("edited_at")) == [
        (1, 1, "created", None, first_load, 0),
        (1, 1, "updated", second_load, third_load, 3),
        (2, 9, "created", None, None, 0),
        (2, 9, "updated", None, None, None),
    ]
    expected_history = [
        (1, first_load, second_load, 1, 1),
        (1, second_load, third_load, 2, 3),
        (1, third_load, None, 1, 4),
    ]
    assert collect_tuples(variable_load_history(spark, folder)) == expected_history
