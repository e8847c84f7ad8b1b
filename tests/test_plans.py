"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from nextstop.operators.features import join_distance
from nextstop.operators.joins import BROADCAST_BYTES_SETTING
from nextstop.operators.samples import candidates_with_state
from nextstop.queries.catalog import QUERIES
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.support import configured, data_dir, get_query_plan

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    BROADCAST_BYTES_SETTING: 0,
}


@pytest.mark.parametrize(
    "name",
    [
        "nearest_pending_stop",
        "wave_integrity_report",
        "distance_matrix_audit",
        "feature_join_coverage",
        "late_delivery_rollup",
    ],
)
def test_reports_avoid_forced_broadcasts_and_python_udfs(spark, capsys, name):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(QUERIES[name](spark, data_dir("sf0.001")), capsys)
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_open_wave_date_filter_is_pushed_down_to_distance_scan(spark, capsys):
    plan = get_query_plan(
        QUERIES["nearest_pending_stop"](spark, data_dir("sf0.001")), capsys
    )
    assert re.search(r"PushedFilters: .*In\(file_date", plan)


def test_unused_order_note_column_is_pruned(spark, capsys):
    plan = get_query_plan(QUERIES["order_timeline"](spark, data_dir("sf0.001")), capsys)
    assert "promise_deliver_time" in plan and "order_note" not in plan


def test_wave_last_state_uses_single_shuffle(spark, capsys):
    plan = get_query_plan(
        QUERIES["wave_last_state"](spark, data_dir("sf0.001")), capsys
    )
    assert plan.count("hashpartitioning") == 1


def test_distance_join_shuffles_each_side_once_without_broadcast(spark, capsys):
    inputs = Inputs(spark, data_dir("sf0.001"))
    candidates_df = materialize(candidates_with_state(inputs.actions))
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(join_distance(candidates_df, inputs.distances), capsys)
    assert (
        plan.count("stop_distances.parquet") == 1
        and plan.count("hashpartitioning") == 2
    )


def test_matrix_audit_partition_count_scales_with_leg_count(
    spark, capsys, monkeypatch, odd_dir
):
    expected = QUERIES["distance_matrix_audit"](spark, odd_dir).collect()
    n_legs = spark.read.parquet(f"{odd_dir}/stop_distances.parquet").count()
    monkeypatch.setattr("nextstop.reports.lookups.LEGS_PER_TASK", n_legs / 22.5)
    audit_df = QUERIES["distance_matrix_audit"](spark, odd_dir)
    assert re.search(
        r"hashpartitioning\(.*low#\d+, 23\)", get_query_plan(audit_df, capsys)
    )
    assert sorted(audit_df.collect()) == sorted(expected)


def test_matrix_audit_shuffles_legs_once(spark, capsys):
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_query_plan(
            QUERIES["distance_matrix_audit"](spark, data_dir("sf0.001")), capsys
        )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        len(
            [
                columns
                for columns in exchanges
                if "low#" in columns and "high#" in columns
            ]
        )
        == 1
    )
