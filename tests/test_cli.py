import pytest
from pyspark.sql.functions import lit

from nextstop import cli
from nextstop.models.ensemble import Ensemble
from nextstop.plans.incremental import COURIER_HISTORY
from nextstop.queries import sql
from nextstop.queries.catalog import QUERIES
from nextstop.sources.inputs import SCHEMAS, Inputs
from tests.support import Database, assert_same_rows, options, list_scratch_entries


def test_cli_trains_scores_and_explains_separately(spark, odd_dir, tmp_path):
    common_args = options(data=odd_dir, model=tmp_path / "model")
    cli.main(["train", *common_args, *options(trees=1)])
    cli.main(["score", *common_args, *options(output=tmp_path / "scores")])
    scored_df = spark.read.parquet(str(tmp_path / "scores")).dropna().select("line_id")
    expected = Database(odd_dir).rows(
        "SELECT line_id FROM candidates WHERE dataset = 'test'"
    )
    assert_same_rows(scored_df.collect(), expected)
    cli.main(["explain", *common_args, *options(output=tmp_path / "reasons")])
    top_ranked_df = spark.read.parquet(str(tmp_path / "scores")).filter("wave_rank = 1")
    explained_df = (
        spark.read.parquet(str(tmp_path / "reasons"))
        .groupBy("line_id", "score")
        .count()
    )
    assert_same_rows(
        explained_df.collect(),
        top_ranked_df.selectExpr("line_id", "score", "12").collect(),
    )


def test_cli_trains_on_extra_columns_and_requires_them_for_scoring(
    spark, odd_dir, tmp_path
):
    extra_columns = {
        "stop_distances": {"toll": lit(2.5)},
        "courier_days": {"team": lit("north")},
    }
    for table in SCHEMAS:
        df = (
            Inputs(spark, odd_dir).read(table).withColumns(extra_columns.get(table, {}))
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    model_args = options(model=tmp_path / "model")
    output_args = options(output=tmp_path / "scores")
    cli.main(["train", *model_args, "--all-columns", *options(data=tmp_path, trees=1)])
    assert {"toll", "team"} < set(
        Ensemble.load(spark, str(tmp_path / "model")).task.features
    )
    with pytest.raises(ValueError, match="toll"):
        cli.main(["score", *model_args, *output_args, *options(data=odd_dir)])
    cli.main(["score", *model_args, *output_args, *options(data=tmp_path)])


def test_cli_builds_features_from_csv_stages(odd_dir, stage, capsys):
    common_args = options(stage=stage.root, stage_format="csv")
    with pytest.raises(FileNotFoundError, match="candidates, history, distances"):
        cli.main(["features", *common_args])
    cli.main(["stage", *common_args, *options(data=odd_dir)])
    cli.main(["features", *common_args])
    for name in ("distances", "features"):
        assert {path[-4:] for path in stage.read(name).inputFiles()} == {".csv"}
    cli.main(["counts", *options(stage=stage.root)])
    assert (
        f"features|{stage.read('features').count()}|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_cli_lists_and_runs_catalog_queries(spark, odd_dir, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(["query", "split_counts", *options(data=odd_dir)])
    assert "n_keyless" in capsys.readouterr().out


def test_cli_merges_daily_records_into_courier_history(odd_dir, stage):
    db = Database(odd_dir)
    days = db.value("SELECT list(DISTINCT file_date) FROM courier_days")
    cli.main(["merge", "couriers", *days, *options(data=odd_dir, stage=stage.root)])
    db.assert_equal(
        stage.read(COURIER_HISTORY), sql.load_statement("courier_attribute_history")
    )


def test_cli_runs_live_scoring_with_refreshed_models(spark, odd_dir, stage, tmp_path):
    Inputs(spark, odd_dir).actions.write.parquet(str(tmp_path / "inbox"))
    common_args = options(data=odd_dir, inbox=tmp_path / "inbox")
    scratch_before = list_scratch_entries(spark)
    cli.main(
        ["stream", "model-refresh", *common_args, *options(stage=tmp_path / "models")]
    )
    cli.main(
        ["live", *common_args, *options(stage=stage.root, models=tmp_path / "models")]
    )
    assert (
        list_scratch_entries(spark) <= scratch_before
    ), "a batch has left a training set or another table"
    expected = Database(odd_dir).rows(
        "SELECT n_candidates, last_line_id FROM nearest_candidates"
    )
    forecasts_df = stage.read("live_forecasts").select("n_candidates", "last_line_id")
    assert_same_rows(forecasts_df.collect(), expected)
