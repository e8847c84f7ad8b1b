"""Tests that scratch data is retained within its scope and cleaned up on exit."""

import pytest
from pyspark.sql.functions import assert_true, col

from nextstop.session import run_concurrently
from nextstop.sources.scratch import (
    ScratchSlot,
    materialize,
    scratch_result,
    scratch_scope,
    scratch_table,
)
from tests.support import Stopped, list_scratch_entries


@pytest.fixture
def n_new(spark):
    """Return a function that counts the existing scratch entries created since the test started."""
    initial_entries = list_scratch_entries(spark)
    return lambda: len(list_scratch_entries(spark) - initial_entries)


def test_scope_cleans_up_only_its_own_tables_and_checkpoints(spark, n_new):
    df = spark.range(3)
    with scratch_scope():
        outer_df = materialize(df)
        with scratch_scope():
            run_concurrently(
                spark,
                lambda: scratch_table(outer_df, "trial"),
                lambda: materialize(outer_df),
            )
            assert n_new() == 3
        assert n_new() == 1 and outer_df.count() == 3
    assert n_new() == 0


def test_scope_cleans_up_tables_on_failure(spark, n_new):
    @scratch_scope()
    def run_failing_step():
        scratch_table(spark.range(3), "trial")
        raise Stopped

    for _ in range(2):
        with pytest.raises(Stopped):
            run_failing_step()
    assert n_new() == 0


def test_result_remains_readable_after_intermediate_tables_are_deleted(spark, n_new):
    with scratch_scope():
        result_df = scratch_result(
            lambda: materialize(spark.range(5)).filter("id % 2 = 1"), "trial"
        )
        assert n_new() == 1 and sorted(result_df.collect()) == [(1,), (3,)]
    assert n_new() == 0


def test_slot_retains_only_latest_successful_version(spark, n_new):
    with scratch_scope():
        slot, df = ScratchSlot(), spark.range(1)
        for _ in range(3):
            df = slot.replace(lambda: materialize(df.selectExpr("id + 1 AS id")))
            assert n_new() == 1
        with pytest.raises(Exception, match="is not true"):
            failing_df = df.filter(assert_true(col("id") < 0).isNull())
            slot.replace(lambda: scratch_table(failing_df, "trial"))
        assert n_new() == 1 and df.collect() == [(3,)]
    assert n_new() == 0
