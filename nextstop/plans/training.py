"""Train a classifier from typed tables and score later days with the saved model.

Every non-key column of the distance and courier lookups becomes a feature.

When given a `stage`, training and scoring persist their joined features there. Describing the
model on the same tables then reuses those features instead of repeating the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nextstop.models.ensemble import Ensemble
from nextstop.models.explain import explain_with_saved_model
from nextstop.models.next_action import score_with_saved, train_and_save
from nextstop.models.settings import NEXT_ACTION, Boosting
from nextstop.operators.features import features_from_actions, join_lookups
from nextstop.operators.joins import union_tables
from nextstop.operators.samples import filter_split, pending_candidates
from nextstop.schemas import CANDIDATE_KEY, STOP_KEY, TRAIN
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import scratch_scope, scratch_table
from nextstop.sources.tables import Stage

JOINED_TABLES = ("train_features", "test_features")
TRAIN_FEATURES, TEST_FEATURES = JOINED_TABLES


@scratch_scope()
def train_from_tables(
    actions: DataFrame,
    lookups: LookupTables,
    model_path: str,
    boosting: Boosting = Boosting(),
    validate: bool = False,
    stage: Stage | None = None,
) -> Ensemble:
    """Fit the model on the train waves and save it with its features and their vocabularies."""
    features = features_from_actions(
        filter_split(_select_core_columns(actions), TRAIN), lookups
    )
    if stage:
        features = stage.overwrite(TRAIN_FEATURES, features)
    else:
        features = scratch_table(features, "features")
    train_and_save(
        features, model_path, boosting, NEXT_ACTION.on_all(features), validate
    )
    return Ensemble.load(actions.sparkSession, model_path)


@scratch_scope()
def score_from_tables(
    actions: DataFrame,
    lookups: LookupTables,
    model_path: str,
    output: str,
    stage: Stage | None = None,
) -> None:
    """Write pending candidates' scores and ranks, partitioned by day. Fail on missing features."""
    features = join_lookups(pending_candidates(_select_core_columns(actions)), lookups)
    if stage:
        features = stage.overwrite(TEST_FEATURES, features)
    scores = score_with_saved(actions.sparkSession, model_path, features)
    scores.hint("rebalance", "file_date").write.parquet(output, partitionBy="file_date")


@scratch_scope()
def explain_from_tables(
    actions: DataFrame, lookups: LookupTables, model_path: str, output: str
) -> None:
    """Write the saved model's feature contributions to each open wave's top score, by day."""
    features = join_lookups(pending_candidates(_select_core_columns(actions)), lookups)
    contributions = explain_with_saved_model(actions.sparkSession, model_path, features)
    contributions.hint("rebalance", "file_date").write.parquet(
        output, partitionBy="file_date"
    )


@scratch_scope()
def describe_saved_model(
    actions: DataFrame,
    lookups: LookupTables,
    model_path: str,
    stage: Stage | None = None,
) -> DataFrame:
    """Return a saved model's features with their coverage in these tables and their split counts."""
    model = Ensemble.load(actions.sparkSession, model_path)
    if stage and all(stage.table(name).exists() for name in JOINED_TABLES):
        return model.describe_features(union_tables(*map(stage.read, JOINED_TABLES)))
    return model.describe_features(
        features_from_actions(_select_core_columns(actions), lookups)
    )


def _select_core_columns(actions: DataFrame) -> DataFrame:
    return actions.select(*CANDIDATE_KEY, *STOP_KEY, "expect_time")
