"""Command-line interface. Run `python -m nextstop --help` for usage."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from nextstop.functions.actions import is_test
from nextstop.models.lateness import predict_late_deliveries
from nextstop.models.settings import UNLIMITED_ROUNDS, Boosting
from nextstop.operators.samples import SplitRule, filter_days
from nextstop.plans import forecast, incremental, ingest, training
from nextstop.plans.closing import OpenWaves
from nextstop.queries.catalog import QUERIES
from nextstop.reports.outcomes import forecast_accuracy
from nextstop.schemas import TEST, TRAIN
from nextstop.session import build_session
from nextstop.sources.inputs import SCHEMAS, Inputs
from nextstop.sources.tables import FORMAT_OPTIONS, Stage
from nextstop.streaming import actions
from nextstop.streaming.job import StreamJob, create_file_stream_reader
from nextstop.streaming.overdue import OverdueOrders
from nextstop.streaming.refresh import ModelRefresh, ModelRegistry
from nextstop.streaming.sessions import CourierSessions

FEATURE_FLAGS = {
    "all_columns": "make features of undeclared action, distance and courier columns",
    "derived_features": "also learn from deadline slack and from pickup-before-delivery",
    "relative_time": "time each action from the courier's last known one",
    "compressed_copy": "also write the result files with gzip",
    "unique_lookups": "fail if repeated distance, order or courier rows multiply a candidate",
}

# Target table -> (function that merges a batch of full days, input tables for that batch).
MERGE_JOBS = {
    "orders": (incremental.upsert_orders, ["delivery_orders"]),
    "couriers": (incremental.merge_courier_history, ["courier_days"]),
    "candidates": (
        incremental.update_daily_candidates,
        ["wave_actions", "delivery_orders"],
    ),
}

STREAMING_JOBS = {
    "wave-state": lambda stage, inputs: actions.WaveState(stage),
    "hourly-actions": lambda stage, inputs: actions.HourlyActions(stage),
    "distinct-actions": lambda stage, inputs: actions.DistinctActions(stage),
    "pairs": lambda stage, inputs: actions.PickupDeliveryPairs(stage),
    "sessions": lambda stage, inputs: CourierSessions(stage),
    "overdue-orders": lambda stage, inputs: OverdueOrders(stage, inputs.orders),
    "model-refresh": lambda stage, inputs: ModelRefresh(
        stage, inputs.lookups, boosting=Boosting.of(stage.spark)
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(build_session(), args)


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    staging_options = {
        "split": SplitRule(args.ratio),
        "distance_buckets": args.distance_buckets,
    }
    settings = replace(_settings(args), **staging_options)
    paths = args.train, args.test, args.output, args.stage
    _print_forecast_summary(forecast.forecast_from_files(spark, *paths, settings))


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _settings(args)
    _print_forecast_summary(
        forecast.forecast_from_stage(spark, args.stage, args.output, settings)
    )


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data, args.all_columns)
    stage = Stage(spark, args.stage, args.stage_format)
    forecast.stage_tables(inputs, stage, distance_buckets=args.distance_buckets)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    stage = Stage(spark, args.stage)
    ingest.ingest_all({TRAIN: args.train, TEST: args.test}, stage)
    load_stats_df = stage.overwrite("file_accounts", ingest.file_accounts(stage))
    totals = (
        load_stats_df.selectExpr("count(*)", "sum(n_good)", "sum(n_bad)")
        .fillna(0)
        .first()
    )
    print("{} files: {} lines loaded, {} quarantined".format(*totals))


def _run_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    table_names = [*forecast.STAGED_INPUTS, *forecast.STEPS]
    forecast.staged_counts(Stage(spark, args.stage), table_names).show()


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    forecast.stage_features(Stage(spark, args.stage, args.stage_format))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data, args.all_columns)
    training_options = _build_boosting_config(args), args.until_stalled
    training.train_from_tables(
        inputs.actions, inputs.lookups, args.model, *training_options
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data, all_columns=True)
    training.score_from_tables(inputs.actions, inputs.lookups, args.model, args.output)


def _run_explain(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data, all_columns=True)
    training.explain_from_tables(
        inputs.actions, inputs.lookups, args.model, args.output
    )


def _run_late_risks(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    risks = predict_late_deliveries(
        inputs.actions, inputs.lookups, _build_boosting_config(args)
    )
    pending_df = (
        risks.rows.where(is_test()).drop("late", "fold").hint("rebalance", "file_date")
    )
    pending_df.write.parquet(args.output, partitionBy="file_date")
    print(f"out-of-fold ROC AUC: {risks.auc}")


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    report_df = forecast_accuracy(args.results, inputs.actions, inputs.outcomes)
    print(report_df.orderBy("file_date").toPandas().to_string(index=False))


def _run_close(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = Inputs(spark, args.data)
    waves = OpenWaves(Stage(spark, args.stage))
    waves.store(inputs.actions)
    waves.merge(inputs.outcomes)
    print(f"{waves.release(args.output)} files of closed waves in {args.output}")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    merge_fn, table_names = MERGE_JOBS[args.table]
    batch_dfs = [
        filter_days(Inputs(spark, args.data).read(name), args.days)
        for name in table_names
    ]
    merge_fn(Stage(spark, args.stage), *batch_dfs)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = STREAMING_JOBS[args.job](Stage(spark, args.stage), Inputs(spark, args.data))
    _run_file_stream(job, args)


def _run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    registry = ModelRegistry(Stage(spark, args.models))
    stage = Stage(spark, args.stage)
    lookups = Inputs(spark, args.data).lookups
    _run_file_stream(registry.live_forecast(stage, lookups), args)


def _run_file_stream(job: StreamJob, args: argparse.Namespace) -> None:
    stream_df = (
        create_file_stream_reader(job.stage.spark)
        .schema(SCHEMAS["wave_actions"])
        .parquet(args.inbox)
    )
    trigger = {"processingTime": args.every} if args.every else {}
    job.start(stream_df, **trigger).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _print_forecast_summary(result: forecast.Forecast) -> None:
    print(f"out-of-fold top-1 accuracy: {result.accuracy:.4f}")
    print(f"out-of-fold mean absolute error: {result.mae:.1f} seconds")
    print(f"{len(result.files.names)} result files in {result.files.folder}")


def _build_boosting_config(args: argparse.Namespace) -> Boosting:
    n_rounds = UNLIMITED_ROUNDS if args.until_stalled else args.trees
    return Boosting(max_rounds=n_rounds, max_leaves=args.leaves, seed=args.seed)


def _settings(args: argparse.Namespace) -> forecast.ForecastSettings:
    options = {name: getattr(args, name) for name in (*FEATURE_FLAGS, "stage_format")}
    return forecast.ForecastSettings(boosting=_build_boosting_config(args), **options)


def _build_parser() -> argparse.ArgumentParser:
    boosting_parser = argparse.ArgumentParser(add_help=False)
    boosting_parser.add_argument(
        "--trees", type=int, default=Boosting.max_rounds, help="trees per model"
    )
    boosting_parser.add_argument(
        "--leaves", type=int, default=Boosting.max_leaves, help="leaves per tree"
    )
    boosting_parser.add_argument(
        "--until-stalled",
        action="store_true",
        help="add trees for as long as validation improves",
    )
    boosting_parser.add_argument("--seed", type=int, default=Boosting.seed)

    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--stage-format", choices=FORMAT_OPTIONS, default="parquet"
    )

    bucket_parser = argparse.ArgumentParser(add_help=False)
    bucket_parser.add_argument(
        "--distance-buckets",
        type=int,
        default=0,
        help="stage the distances in so many buckets",
    )

    raw_input_parser = argparse.ArgumentParser(add_help=False)
    raw_input_parser.add_argument(
        "--train", required=True, help="folder of the finished days"
    )
    raw_input_parser.add_argument(
        "--test", required=True, help="folder of the days with open waves"
    )

    forecast_parser = argparse.ArgumentParser(
        add_help=False, parents=[boosting_parser, format_parser]
    )
    forecast_parser.add_argument(
        "--output", required=True, help="folder for the result folders"
    )
    for name, help_text in FEATURE_FLAGS.items():
        forecast_parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )

    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="folder of the Parquet input tables"
    )

    all_columns_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    all_columns_parser.add_argument(
        "--all-columns",
        action="store_true",
        help="also use further distance and courier columns",
    )

    streaming_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    streaming_parser.add_argument(
        "--inbox", required=True, help="folder where Parquet action rows land"
    )
    streaming_parser.add_argument(
        "--stage", required=True, help="this job's own folder of tables"
    )
    streaming_parser.add_argument(
        "--every", help="such as '1 minute' (default: catch up and stop)"
    )

    parser = argparse.ArgumentParser(
        prog="nextstop", description="Forecast courier actions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    parents = [raw_input_parser, forecast_parser, bucket_parser]
    command = subparsers.add_parser(
        "forecast", parents=parents, help="daily files to results"
    )
    command.add_argument(
        "--stage", help="folder that keeps the staged tables, for resume"
    )
    command.add_argument(
        "--ratio", type=float, default=SplitRule.ratio, help="candidate share"
    )
    command.set_defaults(run=_run_forecast)

    command = subparsers.add_parser(
        "resume", parents=[forecast_parser], help="staged tables to results"
    )
    command.add_argument("--stage", required=True, help="folder of the staged tables")
    command.set_defaults(run=_run_resume)

    command = subparsers.add_parser(
        "load", parents=[raw_input_parser], help="daily files to staged tables"
    )
    command.add_argument(
        "--stage", required=True, help="folder for the tables and their accounts"
    )
    command.set_defaults(run=_load)

    command = subparsers.add_parser(
        "counts", help="show the row counts of staged tables"
    )
    command.add_argument("--stage", required=True, help="folder of the staged tables")
    command.set_defaults(run=_run_counts)

    parents = [all_columns_parser, format_parser, bucket_parser]
    command = subparsers.add_parser("stage", parents=parents, help="tables to stages")
    command.add_argument(
        "--stage", required=True, help="folder for the five staged inputs"
    )
    command.set_defaults(run=_run_stage)

    command = subparsers.add_parser(
        "features", parents=[format_parser], help="stages to features"
    )
    command.add_argument("--stage", required=True, help="folder of the staged inputs")
    command.set_defaults(run=_run_features)

    command = subparsers.add_parser(
        "train", parents=[all_columns_parser, boosting_parser], help="save a classifier"
    )
    command.add_argument("--model", required=True, help="new folder for the model")
    command.set_defaults(run=_train)

    command = subparsers.add_parser(
        "score", parents=[data_parser], help="apply a saved classifier"
    )
    command.add_argument("--model", required=True, help="folder of the model")
    command.add_argument(
        "--output", required=True, help="new folder for the scores, by day"
    )
    command.set_defaults(run=_run_score)

    command = subparsers.add_parser(
        "explain", parents=[data_parser], help="explain a saved classifier"
    )
    command.add_argument(
        "--model", required=True, help="folder of a model of one booster"
    )
    command.add_argument(
        "--output", required=True, help="new folder for the contributions, by day"
    )
    command.set_defaults(run=_run_explain)

    command = subparsers.add_parser(
        "late-risks", parents=[data_parser, boosting_parser], help="predict lateness"
    )
    command.add_argument(
        "--output", required=True, help="new folder for the risks, by day"
    )
    command.set_defaults(run=_run_late_risks)

    command = subparsers.add_parser(
        "evaluate", parents=[data_parser], help="score results by outcomes"
    )
    command.add_argument(
        "--results", required=True, help="a published folder of result files"
    )
    command.set_defaults(run=_run_evaluate)

    command = subparsers.add_parser(
        "close", parents=[data_parser], help="close waves with outcomes"
    )
    command.add_argument(
        "--stage", required=True, help="folder of the stored open waves"
    )
    command.add_argument(
        "--output", required=True, help="root for the closed waves' action files"
    )
    command.set_defaults(run=_run_close)

    command = subparsers.add_parser(
        "merge", parents=[data_parser], help="merge days into a table"
    )
    command.add_argument("table", choices=MERGE_JOBS)
    command.add_argument("days", nargs="+", metavar="yyyyMMdd")
    command.add_argument("--stage", required=True, help="folder of the merged tables")
    command.set_defaults(run=_run_merge)

    command = subparsers.add_parser(
        "stream", parents=[streaming_parser], help="run a streaming job"
    )
    command.add_argument("job", choices=STREAMING_JOBS)
    command.set_defaults(run=_run_stream)

    command = subparsers.add_parser(
        "live", parents=[streaming_parser], help="keep a live forecast"
    )
    command.add_argument(
        "--models", required=True, help="stage folder of the model-refresh job"
    )
    command.set_defaults(run=_run_live)

    command = subparsers.add_parser(
        "query", parents=[data_parser], help="run a ready-made job"
    )
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--output", help="new folder for the result (default: show its start)"
    )
    command.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made jobs")
    return parser
