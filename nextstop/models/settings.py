"""Prediction task definitions (`Task`) and training hyperparameters (`Boosting`)."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from nextstop.operators.encoding import select_features
from nextstop.operators.folds import N_FOLDS, SEED

ROUNDS_SETTING = "spark.nextstop.boostingRounds"

# High enough that only early stopping ends training.
UNLIMITED_ROUNDS = 10_000_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting and cross-validation.

    Each fold stops training after `patience` rounds without a better validation score, or after
    `max_rounds`, and its model is truncated at the best round. Without validation, training runs
    for all `max_rounds`.

    A split's gain must be at least `min_split_gain` times the label variance. Otherwise a converged
    model would keep making negligible improvements and take thousands of rounds to trigger early
    stopping.
    """

    max_rounds: int = 100
    patience: int = 50
    max_leaves: int = 64
    max_depth: int = 10
    learning_rate: float = 0.1
    feature_fraction: float = 0.8
    row_fraction: float = 1.0
    min_leaf_rows: int = 20
    min_split_gain: float = 1e-6
    max_bins: int = 255
    n_folds: int = N_FOLDS
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.max_rounds, self.patience, self.min_leaf_rows) < 1:
            raise ValueError(
                "max_rounds, patience and min_leaf_rows must be at least 1"
            )
        if min(self.n_folds, self.max_leaves, self.max_bins) < 2:
            raise ValueError("max_leaves, max_bins and n_folds must be at least 2")

    @classmethod
    def of(cls, spark: SparkSession) -> Boosting:
        """Return the defaults, taking `max_rounds` from the session config if it is set."""
        return cls(max_rounds=int(spark.conf.get(ROUNDS_SETTING, str(cls.max_rounds))))

    @property
    def depth(self) -> int:
        """The effective max depth. MLlib grows trees level-wise, so this enforces `max_leaves`."""
        return min(self.max_depth, self.max_leaves.bit_length() - 1)


@dataclass(frozen=True)
class Task:
    """A prediction task: its label, feature columns and pairwise difference features."""

    label: str
    is_classifier: bool
    features: tuple[str, ...]
    differences: tuple[tuple[str, str], ...] = ()

    @property
    def input_names(self) -> list[str]:
        """The model's input names, in feature vector order."""
        return [
            *self.features,
            *[f"{left} - {right}" for left, right in self.differences],
        ]

    def extended(
        self, features: Sequence[str] = (), differences: Sequence[tuple[str, str]] = ()
    ) -> Task:
        return replace(
            self,
            features=(*self.features, *features),
            differences=(*self.differences, *differences),
        )

    def on_all(self, df: DataFrame) -> Task:
        """Return a copy of the task that uses every eligible column of `df` as a feature."""
        return replace(self, features=tuple(select_features(df)))

    def without(self, excluded_cols: Collection[str]) -> Task:
        return replace(
            self,
            features=tuple(name for name in self.features if name not in excluded_cols),
            differences=tuple(
                pair for pair in self.differences if set(pair).isdisjoint(excluded_cols)
            ),
        )


CANDIDATE_FEATURES = (
    "courier_id",
    "action_type",
    "last_time",
    "last_tracking_id",
    "last_action_type",
    "leg_distance",
    "weather_grade",
    "aoi_id",
    "promise_deliver_time",
    "estimate_pick_time",
    "courier_level",
    "courier_speed",
)

# Time from the last known action until the order is due.
SLACK_DIFFERENCES = (
    ("promise_deliver_time", "last_time"),
    ("estimate_pick_time", "last_time"),
)

NEXT_ACTION = Task("target", True, CANDIDATE_FEATURES)
ACTION_TIME = Task("expect_time", False, ("courier_id", "action_type"))
TIME_OF_DAY = replace(ACTION_TIME, label="second_of_day")
SECONDS_TO_ACTION = Task("gap_seconds", False, CANDIDATE_FEATURES, SLACK_DIFFERENCES)
