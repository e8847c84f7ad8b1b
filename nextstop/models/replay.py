"""Backtest live forecasting by replaying completed waves and forecasting after each action.

Once `n_known` rows of a wave are known, the last of them is the state and all later rows are
candidates. A wave of n rows therefore has n(n-1)/2 state-candidate pairs to score, about half its
number of distance rows. Pairs are generated in tiles to spread long waves across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, sequence

from nextstop.functions.actions import is_train, quoted
from nextstop.models.validation import CrossValidationResult
from nextstop.operators.features import join_courier, join_distance, join_order
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.samples import SplitRule, state_struct, split_waves
from nextstop.schemas import CANDIDATE_KEY, DAY_WAVE_KEY, STOP_KEY, WAVE_KEY
from nextstop.sources.inputs import LookupTables
from nextstop.sources.scratch import materialize, scratch_table

# Maximum number of states, and of candidates, per tile.
TILE_ROWS = 256

_SNAPSHOT_KEY = (*DAY_WAVE_KEY, "n_known")
_SNAPSHOT_COLUMNS = (*_SNAPSHOT_KEY, "fold", "last_line_id", "seq", "line_id")


def replay_waves(
    actions: DataFrame,
    lookups: LookupTables,
    cv_result: CrossValidationResult,
    split_rule: SplitRule = SplitRule(),
) -> DataFrame:
    """Rank the true next action among the candidates, per retained training wave and `n_known`.

    Each wave is scored by the fold model that held it out. `hit` is the probability that the
    top-scoring candidate is the true action when ties are broken at random.
    """
    wave_folds = cv_result.training.rows.select(*WAVE_KEY, "fold").distinct()
    split_df = split_waves(
        actions.filter(is_train()).select(*CANDIDATE_KEY, *STOP_KEY, "expect_time"),
        split_rule,
    )
    rows = materialize(
        lookup_join(
            split_df.drop("is_candidate", "target"), wave_folds, WAVE_KEY, "inner"
        )
    )
    required_cols = dict.fromkeys(
        [*_SNAPSHOT_COLUMNS, "leg_distance", *cv_result.model.task.features]
    )
    joined_df = build_snapshot_features(rows, lookups).select(
        *map(quoted, required_cols)
    )
    features_df = scratch_table(joined_df, "situations", ["fold"])
    vectors_df = cv_result.model.with_vector(features_df)
    scored_dfs = [
        booster.with_prediction(vectors_df.filter(col("fold") == fold), "score")
        for fold, booster in enumerate(cv_result.model.ready_boosters)
    ]
    candidates = scratch_table(
        union_tables(*scored_dfs)
        .groupBy(*_SNAPSHOT_COLUMNS)
        .agg(F.max("score").alias("score"), count("leg_distance").alias("n_legs")),
        "scored-situations",
    )
    ground_truth = candidates.filter("seq = n_known + 1").selectExpr(
        *_SNAPSHOT_KEY, "line_id AS next_line_id", "score AS next_score"
    )
    ranked_df = (
        lookup_join(candidates, ground_truth, _SNAPSHOT_KEY, "inner")
        .groupBy(*_SNAPSHOT_KEY, "fold", "last_line_id", "next_line_id")
        .agg(
            count("*").alias("n_candidates"),
            expr("count_if(n_legs > 0) AS n_with_leg"),
            F.max("next_score").alias("next_score"),
            expr("count_if(score > next_score) AS n_higher"),
            expr("count_if(score = next_score) - 1 AS n_tied"),
        )
    )
    return ranked_df.withColumn("hit", expr("if(n_higher = 0, 1 / (1 + n_tied), 0D)"))


def build_snapshot_features(rows: DataFrame, lookups: LookupTables) -> DataFrame:
    """Build state-candidate pairs from materialized rows and join all three lookup tables.

    Order attributes do not depend on the state, so they are joined once per row, not once per pair.
    """
    pairs_df = scratch_table(
        situations(rows, join_order(rows, lookups.orders)), "paired-rows"
    )
    with_distance = join_distance(pairs_df, lookups.distances, lookups.is_bucketed)
    return join_courier(with_distance, lookups.couriers)


def situations(rows: DataFrame, enriched_df: DataFrame | None = None) -> DataFrame:
    """Pair each materialized row with every preceding state in its wave, as ordered by `seq`.

    If given, `enriched_df` holds the same rows after a left join and supplies the candidates.
    """
    tile_id = expr(f"seq DIV {TILE_ROWS}")
    last_tiles = rows.groupBy(*WAVE_KEY).agg(F.max(tile_id).alias("last_tile"))
    states = lookup_join(rows, last_tiles, WAVE_KEY, "inner").select(
        *WAVE_KEY,
        col("seq").alias("n_known"),
        state_struct().alias("state"),
        tile_id.alias("state_tile"),
        explode(sequence(tile_id, "last_tile")).alias("tile"),
    )
    candidates = (enriched_df or rows).drop("expect_time").withColumn("tile", tile_id)
    candidates = candidates.withColumn("state_tile", explode(sequence(lit(0), "tile")))
    pairs_df = lookup_join(
        candidates, states, [*WAVE_KEY, "state_tile", "tile"], "inner"
    )
    return (
        pairs_df.filter("n_known < seq")
        .select("*", "state.*")
        .drop("state", "state_tile", "tile")
    )


def accuracy_by_candidates_left(replay_df: DataFrame) -> DataFrame:
    """The top-1 accuracy of `replay_waves` beside a blind guess's, by the number of candidates."""
    return replay_df.groupBy("n_candidates").agg(
        count("*").alias("n_forecasts"),
        avg("hit").alias("accuracy"),
        (1 / col("n_candidates")).alias("chance"),
    )
