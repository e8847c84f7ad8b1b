"""Queries that replay stored data through the streaming jobs, stopping after each batch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from nextstop.functions.actions import is_test, is_train
from nextstop.functions.days import file_date
from nextstop.models.ensemble import Ensemble
from nextstop.models.next_action import validate_classifier
from nextstop.models.settings import Boosting
from nextstop.queries.common import dataset_roots, feature_table, create_temp_stage
from nextstop.schemas import ACTION
from nextstop.sources.daily_files import is_data_file, empty_lines_df, escape_file_names
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import create_scratch_folder
from nextstop.sources.text_files import unpack_lines
from nextstop.streaming import actions
from nextstop.streaming.files import ActionFileLoader, watch_action_folders
from nextstop.streaming.overdue import OverdueOrders
from nextstop.streaming.refresh import ModelRefresh
from nextstop.streaming.replay import (
    N_REPLAY_BATCHES,
    stage_replay_batches,
    replay_batch_by_day,
    replay,
)
from nextstop.streaming.scoring import LiveForecast
from nextstop.streaming.sessions import CourierSessions


def stream_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each action file once as it arrives and return daily totals."""
    lines = Inputs(spark, data_dir).file_lines.filter(is_data_file(ACTION))
    lines = lines.withColumn(
        "file_date", coalesce(file_date(col("file_path")), lit(""))
    )
    stage = create_temp_stage(spark)
    landing_dir = create_scratch_folder(spark, "files")
    batch_col = replay_batch_by_day(lines)
    for batch_id in range(N_REPLAY_BATCHES):
        unpack_lines(
            escape_file_names(lines.filter(batch_col == batch_id)), landing_dir
        )
        stream = watch_action_folders(spark, dataset_roots(landing_dir))
        ActionFileLoader(stage).start(stream).awaitTermination()
    loader = ActionFileLoader(stage)
    if not loader.actions.exists():
        loader.update(empty_lines_df(spark), 0)
    return loader.result()


def stream_wave_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each wave's last known action and pending count as records arrive."""
    return replay(
        Inputs(spark, data_dir).actions,
        partial(actions.WaveState, create_temp_stage(spark)),
    )


def stream_distinct_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate completed actions, since the source resends some records."""
    job_factory = partial(actions.DistinctActions, create_temp_stage(spark))
    return replay(Inputs(spark, data_dir).actions, job_factory)


def stream_hourly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and deliveries per courier and hour, updating for late-arriving records."""
    return replay(
        Inputs(spark, data_dir).actions,
        partial(actions.HourlyActions, create_temp_stage(spark)),
    )


def stream_pickup_delivery_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pickups to their deliveries as they arrive to compute each order's time in transit."""
    job_factory = partial(actions.PickupDeliveryPairs, create_temp_stage(spark))
    return replay(Inputs(spark, data_dir).actions, job_factory)


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect orders that were delivered late or remain undelivered past their promised time."""
    inputs = Inputs(spark, data_dir)
    return replay(
        inputs.actions, partial(OverdueOrders, create_temp_stage(spark), inputs.orders)
    )


def stream_courier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize courier actions, ending a session after more than 30 minutes of inactivity."""
    return replay(
        Inputs(spark, data_dir).actions,
        partial(CourierSessions, create_temp_stage(spark)),
    )


def stream_next_action_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live next-action forecast per open wave using pretrained, saved models."""
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    validation = validate_classifier(feature_table(spark, data_dir), Boosting.of(spark))
    validation.model.save(stage.path("model"))
    model = Ensemble.load(spark, stage.path("model"))
    job_factory = partial(LiveForecast, stage, inputs.lookups, lambda: model)
    return replay(inputs.actions.filter(is_test()), job_factory)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain models as days complete, score with the promoted versions and return the trials.

    Open waves are scored while new versions train; promotion waits until that scoring finishes.
    """
    inputs = Inputs(spark, data_dir)
    stage = create_temp_stage(spark)
    train_df = inputs.actions.filter(is_train())
    test_df = inputs.actions.filter(is_test())
    scoring_queries: list[StreamingQuery] = []

    def await_scoring() -> None:
        while scoring_queries:
            scoring_queries.pop().awaitTermination()

    def iter_test_batches() -> Iterator[DataFrame]:
        for batch in stage_replay_batches(test_df):
            yield batch
            await_scoring()

    boosting = Boosting.of(spark)
    refresh_job = ModelRefresh(
        stage, inputs.lookups, boosting=boosting, before_switch=await_scoring
    )
    scoring_job = refresh_job.registry.live_forecast(
        create_temp_stage(spark), inputs.lookups
    )
    test_stream = None
    refresh_runs = (
        refresh_job.start(train_batch).awaitTermination()
        for train_batch in stage_replay_batches(train_df)
    )
    try:
        for _, test_batch in zip_longest(refresh_runs, iter_test_batches()):
            await_scoring()
            test_stream = test_batch or test_stream
            if test_stream and refresh_job.registry.is_ready():
                scoring_queries.append(scoring_job.start(test_stream))
    finally:
        await_scoring()
    if not refresh_job.registry.trials.exists():
        refresh_job.update(refresh_job.narrow(train_df), 0)
    return refresh_job.result()
