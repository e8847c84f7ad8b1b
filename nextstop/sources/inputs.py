"""Schemas and readers for the input tables, stored as Parquet in a single folder."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nextstop.schemas import ACTION, COURIER, DISTANCE, ORDER

SCHEMAS = {
    "wave_actions": f"line_id bigint, {ACTION.ddl}, file_date string, dataset string",
    "delivery_orders": f"{ORDER.ddl}, file_date string",
    "stop_distances": f"{DISTANCE.ddl}, file_date string",
    "courier_days": f"{COURIER.ddl}, file_date string",
    "action_outcomes": (
        "report_id bigint, courier_id bigint, wave_index bigint, tracking_id bigint, "
        "action_type string, done_time bigint, file_date string"
    ),
    "file_lines": "file_path string, line_no bigint, line_text string",
}


class LookupTables(NamedTuple):
    """Lookup tables that enrich a candidate with leg distance, order and courier attributes.

    `is_bucketed` indicates that the distances table is bucketed by `DISTANCE_KEY`.
    """

    distances: DataFrame
    orders: DataFrame
    couriers: DataFrame
    is_bucketed: bool = False


@dataclass(frozen=True)
class Inputs:
    """Lazily read `<data_dir>/<table>.parquet`, using its declared schema unless `all_columns`."""

    spark: SparkSession
    data_dir: str
    all_columns: bool = False

    @property
    def actions(self) -> DataFrame:
        return self.read("wave_actions")

    @property
    def orders(self) -> DataFrame:
        return self.read("delivery_orders")

    @property
    def distances(self) -> DataFrame:
        return self.read("stop_distances")

    @property
    def couriers(self) -> DataFrame:
        return self.read("courier_days")

    @property
    def outcomes(self) -> DataFrame:
        """Reports of completed stops, which arrive after the forecasts are made."""
        return self.read("action_outcomes")

    @property
    def file_lines(self) -> DataFrame:
        """An archive of raw daily files: `file_path`, `line_no` and `line_text`."""
        return self.read("file_lines")

    @property
    def lookups(self) -> LookupTables:
        return LookupTables(self.distances, self.orders, self.couriers)

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read
            if self.all_columns
            else self.spark.read.schema(SCHEMAS[table])
        )
        return reader.parquet(self.path(table))
