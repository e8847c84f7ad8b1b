"""Everything needed to score raw feature rows: the feature list, vocabulary, bins and trees."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from operator import attrgetter
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count

from nextstop.functions.actions import quoted
from nextstop.models.bins import FeatureBins
from nextstop.models.block_scores import predict_all_boosters
from nextstop.models.boosting import Booster
from nextstop.models.growth import fit_booster
from nextstop.models.inputs import (
    VECTOR_COL,
    TrainingSet,
    input_expressions,
    numeric_name,
    with_numeric_features,
)
from nextstop.models.scorer import Forest, Scorer
from nextstop.models.settings import Boosting, Task
from nextstop.operators.encoding import Vocabulary, text_columns
from nextstop.schemas import DATASETS, TEST, TRAIN
from nextstop.session import map_concurrently, create_local_df, run_concurrently
from nextstop.sources.filesystem import Location

METADATA_FILE = "model.json"


@dataclass(frozen=True)
class Ensemble:
    """One or more boosters whose predictions are averaged."""

    task: Task
    vocabulary: Vocabulary
    bins: FeatureBins
    boosters: list[Booster]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, task: Task, boosting: Boosting = Boosting()
    ) -> Ensemble:
        """Fit the vocabulary, bins and one booster using only the materialized `labelled_df`."""
        training_set = TrainingSet.whole(labelled_df, task, boosting)
        booster = fit_booster(training_set, task, boosting)
        return cls(task, training_set.vocabulary, training_set.bins, [booster])

    @property
    def member_columns(self) -> list[str]:
        return [f"score_{i}" for i in range(len(self.boosters))]

    @cached_property
    def ready_boosters(self) -> list[Booster]:
        """The boosters, after preparing them concurrently for scoring."""
        map_concurrently(
            self.vocabulary.entries.sparkSession, Booster.prepare, self.boosters
        )
        return self.boosters

    @property
    def scores_by_columns(self) -> bool:
        """Whether every booster has enough trees to use vectorized scoring."""
        return all(booster.by_columns for booster in self.ready_boosters)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each booster's prediction (`member_columns`) and their mean, `prediction`.

        Rows with nulls or unseen categories are kept. A missing feature column raises an error.
        """
        numeric_df = with_numeric_features(df, self.task.features, self.vocabulary)
        return self.predict_numeric(numeric_df).drop(
            *map(numeric_name, self.task.features)
        )

    def predict_numeric(self, df: DataFrame) -> DataFrame:
        """Like `predict`, for rows already encoded by `with_numeric_features`."""
        df = self._with_bins(df)
        bin_indices = self.bins.numbers(self.task.input_names)
        if self.scores_by_columns:
            scores = predict_all_boosters(
                self.boosters, bin_indices, self.member_columns
            )
            member_scores = {name: col("_scores")[name] for name in self.member_columns}
            df = (
                df.withColumn("_scores", scores)
                .withColumns(member_scores)
                .drop("_scores")
            )
        else:
            for booster, name in zip(self.boosters, self.member_columns):
                df = booster.with_prediction(df, name, bin_indices)
        mean = sum(map(col, self.member_columns)) / len(self.boosters)
        return df.withColumn("prediction", mean).drop(VECTOR_COL, *self.bins.columns())

    def scorer(self) -> Scorer:
        """Return an equivalent of `predict_numeric` that can run inside a Spark task."""
        trees = map_concurrently(
            self.vocabulary.entries.sparkSession, attrgetter("trees"), self.boosters
        )
        source_columns = [
            *[[name] for name in self.task.features],
            *self.task.differences,
        ]
        return Scorer(
            self.task.is_classifier,
            [list(map(numeric_name, names)) for names in source_columns],
            list(map(self.bins.starts, self.task.input_names)),
            Forest.of(trees),
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the boosters' input vector, `VECTOR_COL`, to raw feature rows."""
        numeric_df = with_numeric_features(df, self.task.features, self.vocabulary)
        temp_columns = *map(numeric_name, self.task.features), *self.bins.columns()
        return self._with_bins(numeric_df).drop(*temp_columns)

    def feature_importance(self) -> DataFrame:
        """Return each input's split count per booster and its mean, ranked from 1 in `sort_no`."""
        spark = self.vocabulary.entries.sparkSession
        booster_counts = map_concurrently(spark, Booster.split_counts, self.boosters)
        splits = {
            name: [counts[name] for counts in booster_counts]
            for name in self.task.input_names
        }
        ranked_names = sorted(splits, key=lambda name: (-sum(splits[name]), name))
        splits_ddl = ", ".join(f"splits_{i} bigint" for i in range(len(booster_counts)))
        return create_local_df(
            spark,
            [
                (name, *splits[name], fmean(splits[name]), rank)
                for rank, name in enumerate(ranked_names, 1)
            ],
            f"feature string, {splits_ddl}, importance double, sort_no bigint",
        )

    def gain_importance(self) -> dict[str, float]:
        """Return each input's normalized impurity gain averaged over boosters, largest first."""
        names = self.task.input_names
        booster_importances = [
            dict(zip(names, b.model.featureImportances.toArray()))
            for b in self.boosters
        ]
        gains = [
            (
                name,
                fmean(
                    importances.get(name, 0.0) for importances in booster_importances
                ),
            )
            for name in names
        ]
        return dict(sorted(gains, key=lambda item: -item[1]))

    def describe_features(self, df: DataFrame) -> DataFrame:
        """Return each feature's text flag, non-null train and test counts, and split count."""
        spark, names = df.sparkSession, self.task.features
        counts_df = df.groupBy("dataset").agg(
            array(*[count(quoted(name)) for name in names])
        )
        non_null_counts = dict.fromkeys(DATASETS, [0] * len(names)) | dict(
            counts_df.collect()
        )
        booster_counts = map_concurrently(spark, Booster.split_counts, self.boosters)
        text_features = text_columns(df, names)
        return create_local_df(
            spark,
            [
                (
                    name,
                    name in text_features,
                    n_train,
                    n_test,
                    sum(counts[name] for counts in booster_counts),
                )
                for name, n_train, n_test in zip(
                    names, non_null_counts[TRAIN], non_null_counts[TEST]
                )
            ],
            "feature string, is_text boolean, n_train_filled bigint, n_test_filled bigint, "
            "n_splits bigint",
        )

    def save(self, path: str) -> None:
        """Save to a new directory. The metadata file is written last as a completion marker."""
        spark = self.vocabulary.entries.sparkSession
        run_concurrently(
            spark,
            partial(self.vocabulary.entries.write.parquet, f"{path}/vocabulary"),
            *[
                partial(b.save, f"{path}/booster_{i}")
                for i, b in enumerate(self.boosters)
            ],
        )
        metadata = {
            **asdict(self.task),
            **asdict(self.bins),
            "n_boosters": len(self.boosters),
        }
        (Location(spark, path) / METADATA_FILE).create_text(json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        metadata_file = Location(spark, path) / METADATA_FILE
        if not metadata_file.exists():
            raise FileNotFoundError(f"no complete model at {path}")
        metadata = json.loads(metadata_file.read_text())
        if "edges" not in metadata:
            raise ValueError(f"the model at {path} has no bin edges; train it again")
        differences = tuple(map(tuple, metadata["differences"]))
        task = Task(
            metadata["label"],
            metadata["is_classifier"],
            tuple(metadata["features"]),
            differences,
        )
        vocabulary_df, *boosters = run_concurrently(
            spark,
            partial(spark.read.parquet, f"{path}/vocabulary"),
            *[
                partial(Booster.load, f"{path}/booster_{i}", task)
                for i in range(metadata["n_boosters"])
            ],
        )
        return cls(
            task, Vocabulary(vocabulary_df), FeatureBins(metadata["edges"]), boosters
        )

    def _with_bins(self, numeric_df: DataFrame) -> DataFrame:
        """Add the bin indices as columns and as `VECTOR_COL`. Spark prunes whichever is unused."""
        binned_df = self.bins.with_bins(numeric_df, input_expressions(self.task))
        return binned_df.withColumn(VECTOR_COL, self.bins.vector(self.task.input_names))
