"""Bucketed Parquet folders, hash-partitioned by key in the same way as a shuffle.

Joins and aggregations on the bucket keys can then read the folder without a shuffle. Spark only
gets bucketing metadata from its catalog, so the folder is registered as a temporary table for each
write or read. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextstop.functions.actions import quoted
from nextstop.sources.filesystem import Location


class BucketSpec(NamedTuple):
    """The bucketing `keys` and the number of buckets, which is also the number of read tasks."""

    keys: Sequence[str]
    n_buckets: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each bucket is written as a single file."""
        return df.repartition(self.n_buckets, *map(quoted, self.keys))

    def write(self, partitioned_df: DataFrame, folder: Location) -> None:
        writer = partitioned_df.write.bucketBy(self.n_buckets, list(self.keys))
        with _temp_catalog_table(partitioned_df.sparkSession) as table_name:
            writer.saveAsTable(table_name, "parquet", path=unquote(folder.uri))

    def read(self, folder: Location, schema: StructType) -> DataFrame:
        column_defs = [
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        ]
        escaped_path = unquote(folder.uri).replace("\\", "\\\\").replace("'", "\\'")
        with _temp_catalog_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({', '.join(column_defs)}) USING parquet "
                f"CLUSTERED BY ({', '.join(map(quoted, self.keys))}) "
                f"INTO {self.n_buckets} BUCKETS LOCATION '{escaped_path}'"
            )
            return folder.spark.table(table_name)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"nextstop_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
