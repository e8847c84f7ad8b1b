"""Streaming results are independent of arrival order and of crashes between commits."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from nextstop.models.ensemble import Ensemble
from nextstop.models.settings import Boosting
from nextstop.queries import sql, streams
from nextstop.session import create_local_df
from nextstop.sources.inputs import Inputs
from nextstop.sources.tables import Stage
from nextstop.streaming import actions
from nextstop.streaming.files import ActionFileLoader, watch_action_folders
from nextstop.streaming.overdue import OverdueOrders
from nextstop.streaming.refresh import (
    CLASSIFIER,
    TIME_REGRESSOR,
    ModelRefresh,
    ModelRegistry,
)
from nextstop.streaming.replay import replay
from nextstop.streaming.sessions import CourierSessions
from tests.support import (
    ORDER_DDL,
    Database,
    CrashingStage,
    Stopped,
    create_actions_df,
    record_reads,
    submit_jobs,
)

JOBS = {
    "stream_wave_state": lambda stage, inputs: actions.WaveState(stage),
    "stream_hourly_actions": lambda stage, inputs: actions.HourlyActions(stage),
    "stream_distinct_actions": lambda stage, inputs: actions.DistinctActions(stage),
    "stream_pickup_delivery_pairs": lambda stage, inputs: actions.PickupDeliveryPairs(
        stage
    ),
    "stream_courier_sessions": lambda stage, inputs: CourierSessions(stage),
    "stream_overdue_orders": lambda stage, inputs: OverdueOrders(stage, inputs.orders),
}

WAVE = ("train", "20240201", 1, 0)
MIDNIGHT = 1_706_832_000


def run_with_restarts(job_factory, stream_df):
    """Run a job to completion, restarting after each simulated crash. Return the restart count."""
    for n_restarts in range(10):
        try:
            job_factory().start(stream_df).awaitTermination()
            return n_restarts
        except StreamingQueryException as error:
            assert Stopped.__name__ in str(error)
    raise AssertionError("the job keeps committing the same batch")


def run_micro_batch(job, rows, batch_id):
    job.update(job.narrow(create_actions_df(job.stage.spark, rows)), batch_id)
    return sorted(job.result().collect())


def assert_each_action_once(result_df, db):
    db.add("result", result_df)
    key = "courier_id, tracking_id, action_type, expect_time"
    completed_sql = f"SELECT DISTINCT {key} FROM wave_actions WHERE expect_time > 0"
    assert result_df.count() == len(
        [row for row in db.rows(completed_sql) if None not in row]
    )
    assert result_df.count() == len(
        db.rows(f"SELECT {key} FROM result INTERSECT {completed_sql}")
    )
    assert not db.rows(
        f"FROM result EXCEPT SELECT {key}, line_id, file_date FROM wave_actions"
    )


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory):
    def run_job(name, work_dir):
        inputs = Inputs(spark, odd_dir)
        stage = CrashingStage(spark, str(work_dir / "stage"))
        job_factory = partial(JOBS[name], stage, inputs)
        inbox = str(work_dir / "inbox")
        for batch_df in inputs.actions.randomSplit([6.0, 3.0, 0.3], seed=5):
            batch_df.write.parquet(inbox, mode="append")
            assert (
                run_with_restarts(
                    job_factory, spark.readStream.schema(batch_df.schema).parquet(inbox)
                )
                > 0
            )
        return job_factory().result()

    yield from submit_jobs(
        {name: partial(run_job, name, tmp_path_factory.mktemp(name)) for name in JOBS}
    )


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_input_with_crash_after_every_commit(results, odd_dir, name):
    if name in sql.names():
        Database(odd_dir).assert_equal(results[name].result(), sql.load_statement(name))
    else:
        assert_each_action_once(results[name].result(), Database(odd_dir))


def test_micro_batches_run_with_aqe_and_skew_join_enabled(spark, stage):
    class AqeCheckingJob(actions.WaveState):
        def update(self, batch_df, batch_id):
            for conf_key in (
                "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
            ):
                assert batch_df.sparkSession.conf.get(conf_key) == "true"
            super().update(batch_df, batch_id)

    actions_df = create_actions_df(spark, [(*WAVE, 1, "PICKUP", 1)])
    assert replay(actions_df, partial(AqeCheckingJob, stage)).count() == 1


def test_deduplicates_actions_across_daily_batches(spark, odd_dir):
    assert_each_action_once(
        streams.stream_distinct_actions(spark, odd_dir), Database(odd_dir)
    )


def test_late_action_merges_sessions_across_midnight(stage):
    job = CourierSessions(stage)
    start, end = MIDNIGHT - 1800, MIDNIGHT + 1800
    assert (
        len(
            run_micro_batch(
                job, [(*WAVE, 1, "PICKUP", start), (*WAVE, 1, "DELIVERY", end)], 0
            )
        )
        == 2
    )
    assert len(run_micro_batch(job, [], 1)) == 2
    late_action = ("train", "20240202", 1, 0, 2, "PICKUP", MIDNIGHT)
    assert run_micro_batch(job, [late_action], 2) == [(1, start, end, 3, 2)]


def test_overdue_alert_opens_as_event_time_advances_and_is_retracted_by_late_data(
    spark, stage
):
    order = ("20240201", 1, None, None, None, MIDNIGHT, None, None)
    job = OverdueOrders(stage, create_local_df(spark, [order], ORDER_DDL))
    assert run_micro_batch(job, [(*WAVE, 1, "PICKUP", MIDNIGHT - 600)], 0) == []
    later_action = (*WAVE, None, None, MIDNIGHT + 200_000)
    assert run_micro_batch(job, [later_action], 1) == [
        (1, MIDNIGHT, None, 200_000, "open")
    ]
    assert run_micro_batch(job, [(*WAVE, 1, "DELIVERY", MIDNIGHT)], 2) == []


def test_each_action_file_is_loaded_once(spark, tmp_path):
    stage = CrashingStage(spark, str(tmp_path / "stage"))
    stream_df = watch_action_folders(spark, {"test": str(tmp_path)})
    for day in ("20240302", "20240301"):
        # The third line is intentionally malformed.
        (tmp_path / "action" / f"action_{day}.txt").write_text(
            "courier_id\n5\nfive\n\n6\n"
        )
        assert run_with_restarts(partial(ActionFileLoader, stage), stream_df) > 0
    loader = ActionFileLoader(stage)
    counts_df = loader.actions.read().groupBy("line_no", "courier_id").count()
    assert sorted(counts_df.collect()) == [(2, 5, 2), (5, 6, 2)]
    assert [row.line_text for row in loader.quarantine.read().collect()] == [
        "five",
        "five",
    ]


def test_batch_reads_only_planned_time_partitions_for_its_orders(
    spark, stage, monkeypatch
):
    orders = [
        ("20240201", i << 22, None, None, None, MIDNIGHT, None, None) for i in range(4)
    ]
    job = OverdueOrders(stage, create_local_df(spark, orders, ORDER_DDL))
    assert run_micro_batch(job, [], 0) == []
    partitions_read = record_reads(monkeypatch)
    assert (
        len(run_micro_batch(job, [(*WAVE, 2 << 22, "DELIVERY", MIDNIGHT + 1)], 1)) == 1
    )
    assert partitions_read["planned_times"] == {2}


def test_labels_use_full_day_when_split_across_batches(spark, odd_dir, stage):
    job = ModelRefresh(stage, Inputs(spark, odd_dir).lookups)
    actions_df = create_actions_df(
        spark, [(*WAVE, 1000 + i, "PICKUP", MIDNIGHT + i) for i in range(10)]
    )
    for batch_id, predicate in enumerate(["line_id <= 6", "line_id > 6"]):
        job.update(job.narrow(actions_df.filter(predicate)), batch_id)
    labels = sorted(job.features.read().select("line_id", "target").collect())
    assert labels == [(6, 1), (7, 0), (8, 0), (9, 0), (10, 0)]


def test_live_scoring_switches_only_on_promotion(spark, odd_dir, stage):
    inputs = Inputs(spark, odd_dir)
    job = ModelRefresh(
        stage, inputs.lookups, n_test_days=1, boosting=Boosting(max_rounds=1)
    )
    registry = ModelRegistry(stage)
    live_job = registry.live_forecast(Stage(spark, stage.path("live")), inputs.lookups)
    with pytest.raises(LookupError):
        registry.live_model()

    def run_forecast(batch_id):
        """Resend a wave's completed action and return its only candidate's score and predicted time."""
        wave = ("test", "20240303", 12, 0, 5)
        actions_df = create_actions_df(
            spark, [(*wave, "PICKUP", MIDNIGHT), (*wave, "DELIVERY", 0)]
        )
        live_job.update(
            live_job.narrow(actions_df.limit(1) if batch_id else actions_df), batch_id
        )
        return live_job.result().select("score", "predicted_time").first()

    def promote_new_model(role, batch_id):
        labelled_df = role.labelled(job.features.read()).withColumn(
            role.task.label, lit(1)
        )
        new_model = Ensemble.fit(labelled_df, role.task, job.boosting)
        new_model.save((registry.models / role.name).path)
        job.registry.record(
            [registry.live_trial(role)._replace(folder=role.name)], batch_id
        )

    job.update(job.narrow(inputs.actions), 0)
    first = run_forecast(0)
    for batch_id in (0, 1):
        job.update(job.narrow(inputs.actions.limit(0)), batch_id)
    trials_df = job.result().select("version", "promoted")
    assert sorted(trials_df.collect()) == [(1, True), (1, True), (2, False), (2, False)]
    assert run_forecast(1) == first

    promote_new_model(CLASSIFIER, 2)
    second = run_forecast(2)
    assert second.score != first.score and second.predicted_time == first.predicted_time
    promote_new_model(TIME_REGRESSOR, 3)
    assert run_forecast(3) == (second.score, MIDNIGHT + 1) != second


def test_before_switch_hook_runs_after_save_and_before_promotion(spark, odd_dir, stage):
    inputs = Inputs(spark, odd_dir)
    registry = ModelRegistry(stage)
    snapshots = []

    def record_registry_state():
        models_dir = registry.models
        saved = [
            (models_dir / name / "model.json").exists() for name in models_dir.names()
        ]
        snapshots.append((saved, registry.is_ready()))

    job = ModelRefresh(
        stage,
        inputs.lookups,
        1,
        Boosting(max_rounds=1),
        before_switch=record_registry_state,
    )
    job.update(job.narrow(inputs.actions), 0)
    assert snapshots == [([True, True], False)] and registry.is_ready()
