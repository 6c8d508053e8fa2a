"""Tests that compare the facet index and clustered table with naive counting and filtering."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from pressmark.operators import filters
from pressmark.plans.lookups import jobs
from pressmark.session import settings
from pressmark.sources.clustered import LAYOUT_FILE, ClusteredTable
from pressmark.sources.facet_index import FacetIndex
from pressmark.sources.versions import Versions
from tests.support import sort_rows, rows_scanned, collect_tuples

FILTER_STEPS = [
    {"any_of": {"colour": ["red", "", "unheard of"], "tag": [1, 2, 3]}},
    {"none_of": {"words": ["oak", "Elm"], "flag": [False]}},
    {"all_of": {"words": ["elm", "ash"]}},
    {},
    {"any_of": {"colour": []}},
]
BOOLEAN_STRINGS = {"True": "true", "False": "false"}
START_TIME = datetime(2024, 1, 1)


def passes(facet_pairs: set[tuple], step: dict) -> bool:
    def match_clause(clause: str) -> list[list[bool]]:
        normalized = {
            facet: [BOOLEAN_STRINGS.get(repr(v), str(v)) for v in values]
            for facet, values in step.get(clause, {}).items()
        }
        return [
            [(facet, value) in facet_pairs for value in values]
            for facet, values in normalized.items()
        ]

    return (
        all(map(all, match_clause("all_of")))
        and all(map(any, match_clause("any_of")))
        and not any(map(any, match_clause("none_of")))
    )


def test_drill_down_matches_naive_counts(spark, tmp_path):
    rng = random.Random(1)
    words = ["oak", "elm", "elm", "ash", "ash", None]
    rows = [
        (
            f"k{key}",
            *map(rng.choice, (["red", "Red", "", None], [True, False, None])),
            rng.choices(words, k=4),
        )
        for key in range(1500)
    ] + [("bare", None, None, None)]
    links = [
        (f"k{rng.randrange(1600)}", rng.choice([1, 1, 2, 3, 4, None]))
        for _ in range(3000)
    ]
    df = spark.createDataFrame(
        rows, "block string, colour string, flag boolean, words array<string>"
    )
    facets = {name: col(name) for name in df.columns[1:]}
    linked_facets = {"tag": spark.createDataFrame(links, "a string, b int")}
    FacetIndex(spark, str(tmp_path)).build(df, facets, "block", linked_facets)

    pairs_by_key = {
        key: {("colour", colour), ("flag", BOOLEAN_STRINGS.get(repr(flag)))}
        for key, colour, flag, _ in rows
    }
    for key, pair in [
        (row[0], ("words", word)) for row in rows for word in row[3] or ()
    ]:
        pairs_by_key[key].add(pair)
    for key, tag in links:
        pairs_by_key.get(key, set()).add(("tag", tag and str(tag)))
    selected, expected = list(pairs_by_key.values()), []
    for step_index, step in enumerate([{}, *FILTER_STEPS]):
        selected = [row for row in selected if passes(row, step)]
        counts = Counter(
            pair for row in selected for pair in row if pair[1] is not None
        )
        expected += [
            (step_index, *pair, count, len(selected)) for pair, count in counts.items()
        ]
    assert {row[0] for row in expected} == {0, 1, 2, 3, 4}
    assert collect_tuples(
        jobs.drill_down(spark, str(tmp_path), FILTER_STEPS)
    ) == sort_rows(expected)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        tag_counts_df = jobs.drill_down(spark, str(tmp_path), FILTER_STEPS, ["tag"])
        assert collect_tuples(tag_counts_df) == sort_rows(
            row for row in expected if row[1] == "tag"
        )


def test_facet_index_serves_queries_without_reading_source_table(
    spark, tables, tmp_path
):
    folder = tables(
        tags=[
            {"tag_id": key, "tag_name": name}
            for key, name in enumerate(["a b", "b", None])
        ]
    )
    facets = {"word": "split(tag_name, ' ')", "even": "tag_id % 2 = 0"}
    assert (
        len(
            collect_tuples(
                jobs.index_facets(spark, folder, "tags", facets, str(tmp_path))
            )
        )
        == 4
    )
    counts_df = jobs.drill_down(spark, str(tmp_path), [{"none_of": {"word": ["a"]}}])
    expected = [("even", "false", 1, 2), ("even", "true", 1, 2), ("word", "b", 1, 2)]
    assert collect_tuples(counts_df.where("step = 1").drop("step")) == expected
    assert not any(folder in file for file in counts_df.inputFiles())
    with pytest.raises(ValueError, match="but not colour"):
        jobs.drill_down(spark, str(tmp_path), [{"none_of": {"colour": ["red"]}}])


@pytest.fixture(scope="module")
def table(spark):
    """Return a skewed DataFrame of independent, nullable keys and timestamps. A third of its rows are identical."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 10 WHEN id % 97 != 0 THEN 2 * pmod(xxhash64(id), 1000) END"
    minutes_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 89 != 0 THEN pmod(hash(id), 500000) END"
    )
    time_expr = f"TIMESTAMP_NTZ '{START_TIME}' + make_dt_interval(0, 0, {minutes_expr})"
    return spark.range(60_000, numPartitions=12).selectExpr(
        f"{key_expr} AS z", f"{time_expr} AS row", "string(id % 3) AS cells"
    )


@pytest.fixture(scope="module")
def clustered(spark, table, tmp_path_factory) -> ClusteredTable:
    return ClusteredTable(spark, str(tmp_path_factory.mktemp("clustered"))).write(
        table, ["z", "row"], 1000
    )


def test_clustering_preserves_rows_and_balances_file_sizes(table, clustered):
    df, scan_stats = clustered.lookup()
    assert (
        df.exceptAll(table).isEmpty()
        and scan_stats.n_rows == scan_stats.of_rows == 60_000
    )
    assert df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0] < 4000


def test_cluster_boundaries_are_deterministic(spark, table, tmp_path):
    for _ in range(2):
        ClusteredTable(spark, str(tmp_path)).write(table, ["z", "row"])
    first, second = (
        json.loads(path.read_text())["cuts"] for path in tmp_path.rglob(LAYOUT_FILE)
    )
    assert first == second


@pytest.mark.parametrize(
    ("where", "share"),
    [
        ([("z", "eq", 1200)], 0.25),
        ([("z", "in", [1200, 1204])], 0.25),
        ([("row", "ge", "2024-08-01"), ("row", "lt", "2024-08-08")], 0.25),
        (
            [
                ("z", "gt", 1900),
                ("row", "le", START_TIME + timedelta(20)),
                ("cells", "ne", "1"),
            ],
            0.1,
        ),
        ([("z", "lt", 0)], 0),
        ([("z", "null")], 1),
    ],
)
def test_lookup_matches_filter_and_prunes_files(table, clustered, where, share):
    df, scan_stats = clustered.lookup(where)
    assert collect_tuples(df) == collect_tuples(filters.apply_filters(table, where))
    assert rows_scanned(df) <= scan_stats.n_rows <= share * scan_stats.of_rows


def test_lookup_prunes_files_for_any_two_week_range(clustered):
    for day in range(7, 343, 12):
        predicates = [
            ("row", "ge", START_TIME + timedelta(day)),
            ("row", "lt", START_TIME + timedelta(day + 14)),
        ]
        scan_stats = clustered.lookup(predicates).reading
        assert 0 < scan_stats.n_rows <= 0.25 * scan_stats.of_rows, day


def test_lookup_accepts_key_dataframe_and_scans_no_rows_for_missing_key(
    spark, table, clustered
):
    df, scan_stats = clustered.lookup(
        keys=spark.range(200).selectExpr("nullif(1500 + id DIV 2, 1500) AS z")
    )
    assert collect_tuples(df) == collect_tuples(table.where("z BETWEEN 1501 AND 1599"))
    assert scan_stats.n_bytes < 0.35 * scan_stats.of_bytes
    missing_key_result = clustered.lookup([("z", "eq", 1201)])
    assert (
        missing_key_result.reading.n_files > 0
        and rows_scanned(missing_key_result.rows) == 0
    )


def test_failed_rewrite_leaves_previous_version_readable(
    spark, tables, tmp_path, monkeypatch
):
    tags = [
        {"tag_id": key, "tag_name": name}
        for key, name in enumerate(["Oak", "Élm", None])
    ]
    assert collect_tuples(
        jobs.cluster_table(
            spark, tables(tags=tags), "tags", ["tag_name"], str(tmp_path)
        ),
        "n_rows",
    ) == [(3,)]
    monkeypatch.setattr(Versions, "complete", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.cluster_table(spark, tables(), "tags", ["tag_name"], str(tmp_path))
    assert collect_tuples(
        jobs.look_up(spark, str(tmp_path), [("tag_name", "gt", "P")])
    ) == [(1, "Élm")]
