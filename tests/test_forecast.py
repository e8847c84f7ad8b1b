"""End-to-end tests for the forecast pipeline: CLI, file I/O and restarts."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from nextstop import cli
from nextstop.models.settings import CANDIDATE_FEATURES, Boosting
from nextstop.plans import forecast
from nextstop.schemas import ACTION
from nextstop.sources.inputs import Inputs
from nextstop.sources.tables import Stage
from nextstop.sources.text_files import unpack_lines
from tests.support import Database, assert_same_rows, options, list_scratch_entries

FAST_SETTINGS = forecast.ForecastSettings(boosting=Boosting(max_rounds=1, n_folds=2))


def get_table_versions(stage):
    return [stage.table(name).commit.version for name in forecast.STEPS]


def test_cli_writes_result_files_from_daily_inputs(spark, odd_dir, tmp_path, capsys):
    unpack_lines(Inputs(spark, odd_dir).file_lines, str(tmp_path))
    common_args = options(stage=tmp_path / "stage", output=tmp_path / "out", trees=1)
    common_args += ["--all-columns", "--derived-features"]
    scratch_before = list_scratch_entries(spark)
    input_args = options(train=tmp_path / "train", test=tmp_path / "test")
    cli.main(["forecast", *common_args, *input_args, *options(distance_buckets=3)])
    assert list_scratch_entries(spark) <= scratch_before
    cli.main(["resume", *common_args])
    assert "top-1 accuracy" in capsys.readouterr().out

    stage = Stage(spark, str(tmp_path / "stage"))
    assert get_table_versions(stage) == [1, 1, 1, 1]
    model_features = {
        row.feature for row in stage.read("importance/next_action").collect()
    }
    assert model_features > {
        *CANDIDATE_FEATURES,
        "vehicle",
        "export_batch",
        "is_blocked",
    }

    [output_dir] = (tmp_path / "out").iterdir()
    assert output_dir.name == str(int(stage.table(forecast.FORECAST).notes["mae"]))
    waves = []
    for path in output_dir.iterdir():
        header, *rows = csv.reader(path.read_text().splitlines())
        assert header == list(ACTION.columns)
        waves += [(path.name, int(row[0]), int(row[1])) for row in rows]
    expected = Database(odd_dir).rows(
        "SELECT DISTINCT 'action_' || file_date || '.txt', courier_id, wave_index "
        "FROM loaded_actions WHERE dataset = 'test' AND expect_time = 0"
    )
    assert_same_rows(waves, [wave for wave in expected if None not in wave])


def test_restart_reruns_only_incomplete_or_stale_steps(spark, odd_dir, stage, tmp_path):
    def run_forecast(stop_after=None):
        return forecast.forecast_from_stage(
            spark, stage.root, str(tmp_path), FAST_SETTINGS, stop_after
        )

    with pytest.raises(FileNotFoundError, match="candidates, history, distances"):
        run_forecast()
    inputs = Inputs(spark, odd_dir)
    forecast.stage_tables(inputs, stage)
    assert run_forecast(forecast.NEXT_ACTION_IDS) is None
    assert get_table_versions(stage) == [1, 1, 0, 0]

    # Simulate partial output left by an interrupted write.
    uncommitted_dir = Path(stage.path(forecast.NEXT_ACTIONS)) / "v1-0123"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("PAR1")
    chosen_ids_df = (
        stage.read(forecast.CHOICES).filter("dataset = 'test'").select("best_line_id")
    )
    assert_same_rows(
        run_forecast().rows.select("line_id").collect(), chosen_ids_df.collect()
    )
    assert get_table_versions(stage) == [1, 1, 1, 1]

    stage.overwrite("orders", inputs.orders.limit(0))
    run_forecast(forecast.FEATURES)
    assert get_table_versions(stage) == [2, 1, 1, 1]


def test_rejects_samples_from_different_runs(spark, stage):
    stage.overwrite(forecast.CANDIDATES, spark.range(1), split_id="new")
    stage.overwrite(forecast.HISTORY, spark.range(1), split_id="old")
    with pytest.raises(ValueError, match="different runs"):
        forecast.stage_features(stage)


def test_rejects_chosen_id_without_matching_candidate(spark, stage):
    stage.overwrite(
        forecast.CANDIDATES, spark.range(2).selectExpr("id", "'test' AS dataset")
    )
    stage.overwrite(forecast.NEXT_ACTION_IDS, spark.range(1, 3))
    with pytest.raises(ValueError, match="2 chosen ids fetched 1"):
        forecast.stage_next_actions(stage)
    assert not stage.table(forecast.NEXT_ACTIONS).exists()


def test_write_rejects_duplicate_keys_when_unique_lookups_is_enabled(
    spark, odd_dir, stage
):
    inputs = Inputs(spark, odd_dir)
    strict_settings = replace(FAST_SETTINGS, unique_lookups=True)
    forecast.stage_tables(inputs, stage)
    n_duplicates = Database(odd_dir).value(
        "SELECT count(*) - count(DISTINCT id) FROM feature_rows"
    )
    with pytest.raises(ValueError, match=f"add {n_duplicates} rows"):
        forecast.stage_features(stage, strict_settings)
    assert not stage.table(forecast.FEATURES).exists()

    for name, lookup_df in zip(("distances", "orders", "couriers"), inputs.lookups):
        stage.overwrite(name, lookup_df.limit(1))
    n_rows = forecast.stage_features(stage, strict_settings).count()
    assert n_rows == stage.table(forecast.CANDIDATES).commit.counts["all"] > 0
