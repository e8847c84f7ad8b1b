"""Tests that incremental merges are unaffected by batch boundaries or crashes between commits."""

from contextlib import suppress

import pytest

from nextstop.operators.samples import filter_days
from nextstop.plans import incremental
from nextstop.queries import sql
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs
from tests.support import (
    ORDER_DDL,
    Database,
    CrashingStage,
    Stopped,
    create_actions_df,
    record_reads,
)


@pytest.fixture
def shaky(spark, tmp_path):
    return CrashingStage(spark, str(tmp_path))


def merge_with_restarts(merge_fn, stage, batches, *tables):
    for days in batches:
        for _ in range(10):
            with suppress(Stopped):
                merge_fn(stage, *[filter_days(table, days) for table in tables])
                break
        else:
            raise AssertionError("the merge keeps committing the same batch")


def test_upsert_orders_handles_out_of_order_and_replayed_batches(spark, odd_dir, stage):
    orders_df = Inputs(spark, odd_dir).orders
    db = Database(odd_dir)
    older_days, newer_days = incremental.day_batches(2, orders_df)
    for days in (newer_days, older_days, newer_days):
        incremental.upsert_orders(stage, filter_days(orders_df, days))
    db.assert_equal(
        stage.read(incremental.CURRENT_ORDERS),
        sql.load_statement("upsert_daily_orders"),
    )
    null_key_query = "FROM delivery_orders WHERE tracking_id IS NULL"
    db.assert_equal(stage.read(incremental.KEYLESS_ORDERS), null_key_query)


def test_daily_courier_history_merges_match_full_recompute(spark, odd_dir, shaky):
    couriers_df = Inputs(spark, odd_dir).couriers
    batches = incremental.day_batches(99, couriers_df)
    merge_with_restarts(incremental.merge_courier_history, shaky, batches, couriers_df)
    history_df = shaky.read(incremental.COURIER_HISTORY)
    Database(odd_dir).assert_equal(
        history_df, sql.load_statement("courier_attribute_history")
    )


def test_courier_history_rejects_out_of_order_batches(spark, odd_dir, stage):
    couriers_df = Inputs(spark, odd_dir).couriers
    older_days, newer_days = incremental.day_batches(2, couriers_df)
    incremental.merge_courier_history(stage, filter_days(couriers_df, newer_days))
    with pytest.raises(ValueError, match="arrived after"):
        incremental.merge_courier_history(stage, filter_days(couriers_df, older_days))


def test_candidate_update_recovers_from_crash_after_each_commit(spark, odd_dir, shaky):
    tables = Inputs(spark, odd_dir).actions, Inputs(spark, odd_dir).orders
    batches = incremental.day_batches(2, *tables)
    merge_with_restarts(incremental.update_daily_candidates, shaky, batches, *tables)
    candidates_df = shaky.read(incremental.DAILY_CANDIDATES)
    Database(odd_dir).assert_equal(
        candidates_df, sql.load_statement("incremental_daily_candidates")
    )


def test_late_arriving_order_rewrites_only_affected_partition(spark, stage):
    pending_actions = [("test", f"2024030{i}", 1, 0, i, "PICKUP", 0) for i in (1, 2)]
    actions_df = create_actions_df(spark, pending_actions)
    late_order_df = create_local_df(
        spark, [("20240305", 2, None, None, None, 99, None, None)], ORDER_DDL
    )
    incremental.update_daily_candidates(stage, actions_df, late_order_df.limit(0))
    files_before = set(stage.read(incremental.DAILY_CANDIDATES).inputFiles())
    incremental.update_daily_candidates(stage, actions_df.limit(0), late_order_df)

    candidates_df = stage.read(incremental.DAILY_CANDIDATES)
    assert dict(candidates_df.select("tracking_id", "order_date").collect()) == {
        1: None,
        2: "20240305",
    }
    assert (
        len(files_before) == 2
        and len(files_before & set(candidates_df.inputFiles())) == 1
    )


def test_single_day_batch_reads_only_affected_partitions(spark, stage, monkeypatch):
    def merge_batch(orders_by_day, pending_actions):
        order_rows = [
            (day, order_id, None, None, None, 99, None, None)
            for day, order_id in orders_by_day.items()
        ]
        incremental.upsert_orders(stage, create_local_df(spark, order_rows, ORDER_DDL))
        batch = create_actions_df(spark, pending_actions), create_local_df(
            spark, order_rows, ORDER_DDL
        )
        incremental.update_daily_candidates(stage, *batch)

    orders = {f"1970010{i + 1}": i << 22 for i in (1, 2, 3)}
    merge_batch(
        orders,
        [
            ("test", day, 1, 0, order_id, "PICKUP", 0)
            for day, order_id in orders.items()
        ],
    )
    partitions_read = record_reads(monkeypatch)
    merge_batch({"19700109": 2 << 22}, [])
    assert len(partitions_read) == 6 and set().union(*partitions_read.values()) == {
        2,
        8,
    }
