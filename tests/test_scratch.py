"""Loops and batches clean up only their own scratch tables in the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pressmark.operators.graphs import resolve_chains
from pressmark.scratch import IterationCheckpoints, freed_afterwards, materialize
from pressmark.session import run_concurrently
from tests.support import scratch_tables, collect_tuples


def test_scope_cleans_up_only_its_own_tables_on_failure(spark):
    source_df = materialize(spark.range(2))
    initial_tables = scratch_tables(spark)
    with pytest.raises(KeyError), freed_afterwards(), ThreadPoolExecutor() as pool:
        run_concurrently(spark, materialize, [source_df, source_df])
        other_job_df = pool.submit(materialize, source_df).result()
        assert len(scratch_tables(spark) - initial_tables) == 3
        raise KeyError
    assert len(scratch_tables(spark) - initial_tables) == 1
    assert collect_tuples(source_df) == collect_tuples(other_job_df) == [(0,), (1,)]


def test_loop_retains_only_latest_checkpoint_until_scope_exits(spark):
    df = spark.range(1)
    checkpoints = IterationCheckpoints()
    initial_tables = scratch_tables(spark)
    with freed_afterwards():
        for _ in range(3):
            with checkpoints.next():
                df = materialize(materialize(df).selectExpr("id + 1 AS id"))
            assert len(scratch_tables(spark) - initial_tables) == 1
        assert collect_tuples(df) == [(3,)]
    assert scratch_tables(spark) == initial_tables


def test_failed_or_noop_iteration_preserves_previous_checkpoint(spark):
    checkpoints = IterationCheckpoints()
    with checkpoints.next():
        df = materialize(spark.range(1))
    with checkpoints.next():
        pass
    with pytest.raises(KeyError), checkpoints.next():
        materialize(df)
        raise KeyError
    assert collect_tuples(df) == [(0,)]


def test_resolving_long_chain_retains_two_scratch_tables(spark):
    edges = spark.range(300).selectExpr("id source", "id + 1 target", "false is_goal")
    before = scratch_tables(spark)
    assert collect_tuples(resolve_chains(edges), "source", "hops") == [
        (source, 300 - source) for source in range(300)
    ]
    assert len(scratch_tables(spark) - before) == 2
