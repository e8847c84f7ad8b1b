"""Publish forecasts as one file per day, in the same format as the action files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    lit,
    regexp_count,
    when,
)

from nextstop.functions.days import file_date
from nextstop.operators.joins import union_tables
from nextstop.schemas import ACTION
from nextstop.session import create_local_df
from nextstop.sources.filesystem import Location
from nextstop.sources.scratch import materialize, scratch_scope
from nextstop.sources.text_files import GZIP_SUFFIX, write_csv_files

COMPRESSED_FOLDER = "compressed"

RESULT_NAME_PATTERN = re.compile(rf"{ACTION.name}_[0-9]{{8}}\.txt")

# Predicted times have fractional seconds.
RESULT = ACTION.extended(expect_time="double")


@dataclass(frozen=True)
class ResultFiles:
    """The files written to `folder` by one run, and which of them contain multiline values."""

    spark: SparkSession
    folder: str
    names: list[str]
    multi_line_names: frozenset[str]

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> ResultFiles:
        """Discover all result files in a published folder, regardless of which run wrote them."""
        location = Location(spark, folder)
        if not location.exists():
            raise FileNotFoundError(f"no result folder at {folder}")
        names = list(filter(RESULT_NAME_PATTERN.fullmatch, location.names()))
        if not names:
            return cls(spark, folder, names, frozenset())
        # An odd number of quotes on a line indicates a multiline value.
        lines_df = spark.read.text([f"{folder}/{name}" for name in names], lineSep="\n")
        unbalanced_df = lines_df.filter(regexp_count("value", lit('"')) % 2 == 1)
        multi_line_files = (
            unbalanced_df.select("_metadata.file_name").distinct().collect()
        )
        return cls(
            spark, folder, names, frozenset(name for (name,) in multi_line_files)
        )

    def read(self) -> DataFrame:
        """Read the results as a consumer would, prepending `file_name` and its `file_date`.

        Files are splittable across tasks unless they contain multiline values.
        """
        if not self.names:
            return create_local_df(
                self.spark, [], f"file_name string, file_date string, {RESULT.ddl}"
            )
        multi_line_modes = {name in self.multi_line_names for name in self.names}
        return union_tables(*map(self._read_kind, multi_line_modes))

    def _read_kind(self, multi_line: bool) -> DataFrame:
        names = [
            name for name in self.names if (name in self.multi_line_names) == multi_line
        ]
        df = self.spark.read.csv(
            [f"{self.folder}/{name}" for name in names],
            schema=RESULT.ddl,
            header=True,
            escape='"',
            lineSep="\n",
            multiLine=multi_line,
            mode="FAILFAST",
        )
        name = col("_metadata.file_name")
        return df.select(name, file_date(name).alias("file_date"), *ACTION.columns)


def result_folder(output_root: str, mae: float) -> str:
    """Return the output folder, named after the validation MAE truncated to whole seconds."""
    return f"{output_root}/{int(mae)}"


@scratch_scope()
def write_daily(
    results_df: DataFrame, folder: str, compressed_copy: bool = False
) -> ResultFiles:
    """Write `action_<file_date>.txt` for each day with results, overwriting that day's file.

    Files for other days are unchanged. With `compressed_copy`, gzip copies of this run's files are
    written to the `compressed` subfolder. Existing copies are kept in sync regardless of the flag.
    """
    spark = results_df.sparkSession
    path = col("file_path")
    name = concat(lit(f"{ACTION.name}_"), "file_date", lit(".txt"))
    output_df = materialize(results_df.select(name.alias("file_path"), *ACTION.columns))
    multi_line_count = count_if(col("action_type").contains("\n"))
    counts_by_file = dict(output_df.groupBy(path).agg(multi_line_count).collect())

    gzip_names = (Location(spark, folder) / COMPRESSED_FOLDER).names()
    to_compress = [
        name
        for name in counts_by_file
        if compressed_copy or name + GZIP_SUFFIX in gzip_names
    ]
    gzip_path = concat(lit(f"{COMPRESSED_FOLDER}/"), path, lit(GZIP_SUFFIX))
    output_paths = when(path.isin(to_compress), array(path, gzip_path)).otherwise(
        array(path)
    )
    output_df = output_df.withColumn("file_path", explode(output_paths))
    write_csv_files(
        output_df, folder, list(ACTION.columns), order=["courier_id", "wave_index"]
    )
    multi_line_names = frozenset(filter(counts_by_file.get, counts_by_file))
    return ResultFiles(spark, folder, sorted(counts_by_file), multi_line_names)
