"""Tests that bucketed tables are joined and aggregated without a shuffle."""

import re

import pytest
from pyspark.sql.functions import lit

from nextstop.operators.features import join_distance
from nextstop.operators.joins import BROADCAST_BYTES_SETTING
from nextstop.operators.samples import candidates_with_state
from nextstop.plans.forecast import DISTANCES, stage_bucketed_distances
from nextstop.schemas import DAY_WAVE_KEY
from nextstop.sources.buckets import BucketSpec
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from nextstop.sources.tables import Stage
from tests.support import assert_same_rows, configured, get_query_plan


@pytest.mark.parametrize("broadcast_bytes", [0, 2_000, 10**6])
def test_join_does_not_shuffle_bucketed_distances(
    spark, odd_dir, stage, capsys, broadcast_bytes
):
    inputs = Inputs(spark, odd_dir)
    candidates_df = materialize(candidates_with_state(inputs.actions))
    stage_bucketed_distances(inputs.distances, stage, 3)
    conf = {
        BROADCAST_BYTES_SETTING: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, conf):
        joined_df = join_distance(
            candidates_df, stage.read(DISTANCES), is_bucketed=True
        )
        plan = get_query_plan(joined_df, capsys)
    [exchange] = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        "line_id" in exchange
        and "leg_distance" not in exchange
        and "Bucketed: true" in plan
    )
    expected_df = join_distance(candidates_df, inputs.distances)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_group_by_bucket_key_does_not_shuffle(spark, odd_dir, tmp_path, capsys):
    root = str(tmp_path / "it's a stage")
    distances_df = Inputs(spark, odd_dir).distances
    Stage(spark, root).table("legs", buckets=BucketSpec(DAY_WAVE_KEY, 4)).overwrite(
        distances_df
    )
    reopened_table = Stage(spark.newSession(), root).table("legs")
    counts_df = reopened_table.read().groupBy(*DAY_WAVE_KEY).count()
    assert (
        "Exchange" not in get_query_plan(counts_df, capsys)
        and len(counts_df.inputFiles()) == 4
    )
    assert_same_rows(
        counts_df.collect(), distances_df.groupBy(*DAY_WAVE_KEY).count().collect()
    )
    assert (
        reopened_table.commit.counts == {"all": distances_df.count()}
        and not spark.catalog.listTables()
    )


def test_bucketed_table_only_supports_full_overwrite(spark, stage):
    buckets = BucketSpec(["id"], 2)
    assert (
        stage.table("numbers", buckets=buckets).overwrite(spark.range(0)).collect()
        == []
    )
    with pytest.raises(ValueError, match="only be overwritten"):
        stage.table("numbers").append(spark.range(1))
    assert stage.overwrite("numbers", spark.range(1)).collect() == [(0,)]
    with pytest.raises(ValueError, match="not stored by day"):
        stage.table("numbers", lit(1), buckets)
