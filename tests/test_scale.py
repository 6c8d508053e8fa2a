"""Query plan properties that matter only on a large cluster, verified on small datasets."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from pressmark import scratch
from pressmark.cli import discover_all_jobs
from pressmark.operators import joins, series
from pressmark.operators.joins import fits_broadcast, salted_join
from pressmark.plans.plain_sql import plain_sql
from pressmark.session import settings
from pressmark.sources import tables as table_source
from tests.support import (
    assert_matches_sql,
    formatted_plan,
    sort_rows,
    physical_plan,
    collect_tuples,
    write_folder,
)

JOBS = discover_all_jobs()
HOT_KEY_ROW_COUNT = 30_000

# Disable broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(autouse=True)
def tables_count_as_large(monkeypatch):
    monkeypatch.setattr(table_source, "SMALL_TABLE_BYTES", 0)


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> str:
    """Write multi-file tables in which one variable, dataset, slug and origin each account for half of the rows."""

    def skew(key: int) -> int:
        return key % 2 and key % 1000

    keys = range(HOT_KEY_ROW_COUNT)
    start = datetime(2024, 1, 1)
    configs = (
        json.dumps(
            {"originUrl": f"/{skew(key)}", "dimensions": [{"variableId": skew(key)}]}
        )
        for key in keys
    )
    rows = {
        "data_values": [
            {
                "variable_id": skew(key),
                "obs_value": key / 7,
                "loaded_at": start + timedelta(1),
            }
            for key in keys
        ],
        "variables": [{"variable_id": key, "dataset_id": skew(key)} for key in keys],
        "datasets": [{"dataset_id": key} for key in range(1000)],
        "posts": [
            {"post_id": key, "slug": str(skew(key)), "published": True} for key in keys
        ],
        "posts_gdocs": [{"gdoc_id": "a", "slug": "1", "published": True}],
        "charts": [
            {
                "chart_id": key,
                "slug": str(key),
                "config": config,
                "published": True,
                "created_at": start,
            }
            for key, config in enumerate(configs)
        ],
        "pageviews": [
            {"view_id": key, "page_path": f"/grapher/{skew(key)}"} for key in keys
        ],
    }
    source = table_source.Database(
        spark, write_folder(tmp_path_factory.mktemp("whole"), rows)
    )
    folder = str(tmp_path_factory.mktemp("skewed"))
    table_source.write_tables(
        spark,
        {name: df.repartition(4) for name, df in source.as_stored().items()},
        folder,
    )
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "variables_with_provenance",
        "expand_labels",
        "chart_dimensions",
        "stale_charts",
        "duplicate_charts",
        "related_charts",
        "cross_database_post_traffic",
    ],
)
def test_aqe_splits_skewed_partitions(spark, skewed, name):
    with settings(spark, LARGE_CLUSTER_CONF):
        result_df = JOBS[name](spark, skewed)
        result_df.toArrow()
    assert "skew=true" in physical_plan(result_df)


@pytest.mark.parametrize(
    "hot_row", ["(7L AS key, id)", "(bigint(NULL) AS key, id)", "(7L AS key, 0L AS id)"]
)
def test_salted_join_balances_hot_keys_null_keys_and_duplicates_without_aqe(
    spark, hot_row
):
    fact_df = spark.range(HOT_KEY_ROW_COUNT, numPartitions=40).selectExpr(
        f"IF(id % 3 = 0, {hot_row}, (id % 900 AS key, id)) AS row"
    )
    fact_df = fact_df.select("row.*")
    dim_df = spark.range(600).selectExpr("nullif(id, 1) AS key", "-id AS detail")
    with settings(spark, LARGE_CLUSTER_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = (
            salted_join(fact_df, dim_df, "key", "left")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert (
        max(Counter(row.task for row in joined_rows).values()) < HOT_KEY_ROW_COUNT / 10
    )
    assert sort_rows(row[:-1] for row in joined_rows) == collect_tuples(
        fact_df.join(dim_df, "key", "left")
    )


@pytest.mark.parametrize(
    "name",
    [
        "value_histograms",
        "chart_traffic",
        "launch_week_views",
        "refresh_variable_statistics",
    ],
)
def test_salted_join_results_match_reference_sql(spark, small, name):
    with settings(spark, LARGE_CLUSTER_CONF):
        assert_matches_sql(JOBS[name](spark, small), small, plain_sql(name))


@pytest.fixture
def plans_of(spark, tiny, monkeypatch):
    """Provide a function that runs a job and returns the physical plans of its Parquet writes and its result."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, *args)

    def run_job(name: str) -> str:
        with settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            plans.append(physical_plan(JOBS[name](spark, tiny)))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return run_job


@pytest.mark.parametrize(
    "name",
    ["post_links", "post_charts", "layout_blocks", "html_to_markdown", "regex_rows"],
)
def test_html_parsing_avoids_python_udfs_and_shuffles(plans_of, name):
    assert not re.search("Exchange|EvalPython|MapInArrow", plans_of(name))


@pytest.mark.parametrize(
    "name", ["chart_series", "tag_cooccurrence", "dataset_impact", "click_depth"]
)
def test_plans_have_no_cartesian_product_or_forced_broadcast(plans_of, name):
    assert not re.search("Cartesian|Broadcast", plans_of(name))


@pytest.mark.parametrize("name", ["facet_columns", "rank_entities"])
def test_top_n_limit_is_applied_before_shuffle(plans_of, name):
    assert re.search("WindowGroupLimit .* Partial", plans_of(name))


def test_ranking_shuffles_each_observation_once(spark, tables):
    keys = [(key % 500, key // 500, 2000 + key % 7) for key in range(7000)]
    rows = [
        dict(
            zip(series.OBSERVATION_KEY, key),
            obs_value=1.0,
            loaded_at=datetime(2024, 1, 1),
        )
        for key in keys
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ranked_df = JOBS["rank_entities"](spark, tables(data_values=rows))
        assert len(ranked_df.collect()) == len(rows)
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\([^)]*rowCount=([^,)]+)",
        formatted_plan(ranked_df),
    )
    assert sum(map(float, row_counts)) == len(rows)


@pytest.mark.parametrize("hot_entity", ["id", "5L"])
def test_skewed_group_is_not_colocated_for_ranking(spark, hot_entity):
    row = f"IF(id % 5 = 0, (0L AS variable_id, {hot_entity} AS entity_id), (id % 3000 AS variable_id, id AS entity_id))"
    values_df = spark.range(HOT_KEY_ROW_COUNT).selectExpr(
        f"inline(array({row}))",
        "2000 AS obs_year",
        "double(id) AS obs_value",
        "TIMESTAMP_NTZ'2024' AS loaded_at",
    )
    current_df = series.current_values(values_df, series.RANK_PARTITION_COLUMNS)
    assert collect_tuples(
        current_df.where("variable_id = 0").select("is_gathered").distinct()
    ) == [(False,)]
    assert current_df.where("is_gathered").count() > HOT_KEY_ROW_COUNT * 0.75


@pytest.mark.parametrize(
    "name",
    ["chart_config_columns", "charts_broken_origin_url", "validate_chart_configs"],
)
def test_config_is_parsed_once(plans_of, name):
    assert plans_of(name).count("parseJson") == 1


def test_release_merges_each_revision_table_once(plans_of):
    plans = plans_of("release_public_database")
    scanned_tables = re.findall(
        r"FileScan parquet \[revision_id.*/(\w+)\.parquet", plans
    )
    assert sorted(scanned_tables) == ["posts_gdocs_revisions", "posts_revisions"]


def test_live_posts_are_derived_from_materialized_articles(plans_of):
    scans = re.findall(
        r"FileScan parquet .*/table/current/version=[1-9]",
        plans_of("stream_article_revisions"),
    )
    # One scan each for posts, documents, links, embeds and the result.
    assert len(scans) == 5


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    assert "config" not in plans_of("lookup_rows")
    assert "content_" not in plans_of("posts_unified")
    assert re.search(
        r"PushedFilters: \[[^]]*LessThan\(variable_id,800\)",
        plans_of("page_after_cursor"),
    )


@pytest.mark.parametrize(
    ("threshold", "fits"), [("-1", False), ("2047", False), ("2k", True), ("1MB", True)]
)
def test_fits_broadcast_respects_session_threshold(spark, threshold, fits):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(spark, 2048) == fits


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_scales_partition_count_with_input_size(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000, raising=False)
    key_expr = "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 901 END AS key"
    fact_df = spark.range(HOT_KEY_ROW_COUNT).selectExpr(key_expr, "id")
    dim_df = spark.range(700).selectExpr("nullif(id % 600, 1) AS key", "-id AS detail")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_rows = (
            salted_join(fact_df, dim_df, "key", how)
            .withColumn("task", spark_partition_id())
            .collect()
        )
        assert salted_join(fact_df.limit(0), dim_df, "key", how).isEmpty()
    assert (
        max(
            Counter(
                task for _, task in {(row.id, row.task) for row in joined_rows}
            ).values()
        )
        < 2500
    )
    assert sort_rows(row[:-1] for row in joined_rows) == collect_tuples(
        fact_df.join(dim_df, "key", how)
    )
