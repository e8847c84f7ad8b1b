"""Setup helpers shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextstop.operators.features import features_from_actions
from nextstop.schemas import DATASETS, Entity
from nextstop.sources.daily_files import is_data_file, escape_file_names
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import create_scratch_folder, scratch_table
from nextstop.sources.tables import Stage
from nextstop.sources.text_files import unpack_lines


def create_temp_stage(spark: SparkSession) -> Stage:
    return Stage(spark, create_scratch_folder(spark, "stage"))


def dataset_roots(folder: str) -> dict[str, str]:
    return {dataset: f"{folder}/{dataset}" for dataset in DATASETS}


def unpack_datasets(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> dict[str, str]:
    """Extract the archived daily files of `entities` (default: all) and return the dataset roots."""
    folder = create_scratch_folder(spark, "files")
    lines = Inputs(spark, data_dir).file_lines.filter(is_data_file(*entities))
    unpack_lines(escape_file_names(lines), folder)
    return dataset_roots(folder)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    actions = inputs.actions.drop("courier_wave_start_lng", "courier_wave_start_lat")
    return features_from_actions(actions, inputs.lookups)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize `feature_rows` so that a model's repeated passes do not recompute it."""
    return scratch_table(feature_rows(spark, data_dir).drop("shop_id"), "features")
