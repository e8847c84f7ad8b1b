from pyspark.sql.functions import col

from nextstop.models import replay
from nextstop.operators.features import join_lookups, join_order
from nextstop.operators.samples import split_waves
from nextstop.schemas import CANDIDATE_KEY, STOP_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.support import assert_same_rows


def test_snapshot_features_join_orders_once_per_row_with_same_results(
    spark, odd_dir, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    join_row_counts = []
    train_df = inputs.actions.filter(col("dataset") == "train")
    split_df = split_waves(train_df.select(*CANDIDATE_KEY, *STOP_KEY, "expect_time"))
    df = materialize(split_df.drop("is_candidate", "target"))

    def spy_join_order(candidates, orders):
        join_row_counts.append(candidates.count())
        return join_order(candidates, orders)

    monkeypatch.setattr(replay, "join_order", spy_join_order)
    expected_df = join_lookups(replay.situations(df), inputs.lookups)
    actual = (
        replay.build_snapshot_features(df, inputs.lookups)
        .select(expected_df.columns)
        .collect()
    )
    assert_same_rows(actual, expected_df.collect())
    assert join_row_counts == [df.count()] and len(actual) > join_row_counts[0]
