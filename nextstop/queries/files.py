"""Jobs that ingest and validate the raw daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextstop.plans import ingest
from nextstop.queries.common import create_temp_stage, unpack_datasets
from nextstop.reports import files
from nextstop.schemas import ACTION, COURIER, DISTANCE, ORDER, TRAIN
from nextstop.sources.daily_files import LINE_KEY, TextFiles
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import create_scratch_folder
from nextstop.sources.text_files import unpack_lines


def ingest_action_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all action files with their day, dataset and position in the wave."""
    return ingest.ingest_actions(
        unpack_datasets(spark, data_dir, ACTION), create_temp_stage(spark)
    )


def ingest_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all order files, preserving quoted free-text fields."""
    return ingest.ingest_orders(
        unpack_datasets(spark, data_dir, ORDER), create_temp_stage(spark)
    )


def ingest_distance_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all distance files, keyed by wave."""
    return ingest.ingest_distances(
        unpack_datasets(spark, data_dir, DISTANCE), create_temp_stage(spark)
    )


def ingest_courier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all courier files, aligning columns by name across schema changes."""
    staged = ingest.ingest_couriers(
        unpack_datasets(spark, data_dir, COURIER), create_temp_stage(spark)
    )
    return staged.select(*LINE_KEY, "file_date", *ingest.COURIER_WITH_VEHICLE.columns)


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the text files under the train folder, and also write it as CSV."""
    folder = create_scratch_folder(spark, "files")
    prefix = f"{TRAIN}/"
    lines = Inputs(spark, data_dir).file_lines
    unpack_lines(lines.filter(col("file_path").startswith(prefix)), folder)
    manifest = files.file_manifest(spark, f"{folder}/{TRAIN}", prefix)
    files.write_manifest(manifest, folder)
    return manifest


def validate_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header schema drift and malformed line counts for each daily file."""
    archive = TextFiles.from_lines(Inputs(spark, data_dir).file_lines)
    return files.validate_files(archive, create_temp_stage(spark).table("quarantine"))


def daily_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether files are missing, empty or OK for each entity and calendar day."""
    return files.daily_completeness(Inputs(spark, data_dir).file_lines)
