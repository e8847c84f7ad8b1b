"""Data quality checks for the raw daily files, run before loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    when,
)

from nextstop.functions.days import parse_day, format_day, file_date, file_stem
from nextstop.operators.joins import union_tables
from nextstop.operators.ordering import number_rows
from nextstop.schemas import ENTITIES
from nextstop.sources.daily_files import (
    BAD_NUMBER,
    BAD_WIDTH,
    TextFiles,
    is_data_file,
    parse_lines,
    path_dataset,
    path_entity,
)
from nextstop.sources.scratch import materialize
from nextstop.sources.tables import Table
from nextstop.sources.text_files import list_files, write_csv_files

MANIFEST_NAME = "manifest.csv"


def file_manifest(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """List the `.txt` files under `folder` as `path` (with `prefix`), `category` and `sort_no`."""
    text_files = list_files(spark, folder).filter(col("path").endswith(".txt"))
    entries = text_files.select(
        concat(lit(prefix), "path").alias("path"),
        file_stem(col("path")).alias("category"),
    )
    return number_rows(materialize(entries), ["category", "path"], "sort_no", start=1)


def write_manifest(manifest: DataFrame, folder: str) -> None:
    """Write `path` and `category`, in sort order, to `manifest.csv` in `folder`."""
    rows = manifest.withColumn("file_path", lit(MANIFEST_NAME))
    write_csv_files(rows, folder, ["path", "category"], order=["sort_no"])


def validate_files(files: TextFiles, quarantine: Table) -> DataFrame:
    """Report header schema mismatches and malformed line counts for each data file."""
    bad_lines = quarantine.overwrite(
        union_tables(*[parse_lines(files, e).bad for e in ENTITIES])
    )
    error_counts = bad_lines.groupBy("file_path").agg(
        count_if(col("reason") == BAD_WIDTH).alias("n_bad_width"),
        count_if(col("reason") == BAD_NUMBER).alias("n_bad_number"),
    )
    line_counts = (
        files.lines.filter("line_no > 1")
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("line_text") == "").alias("n_blank"),
            count_if(col("line_text") == "\r").alias("n_return_only"),
        )
    )
    file_stats = (
        files.headers.filter(is_data_file())
        .join(line_counts.join(error_counts, "file_path", "left"), "file_path", "left")
        .fillna(0)
        .withColumn("n_empty", expr("n_blank + if(has_returns, n_return_only, 0)"))
    )
    actual = col("names")
    expected = _expected_columns(path_entity())
    in_order = array_intersect(actual, expected) == array_intersect(expected, actual)
    return file_stats.select(
        "file_path",
        path_entity().alias("entity"),
        _join_sorted_names(array_except(expected, actual)).alias("missing_columns"),
        _join_sorted_names(array_except(actual, expected)).alias("extra_columns"),
        (~in_order).alias("reordered"),
        "n_empty",
        "n_bad_width",
        "n_bad_number",
        expr("n_lines - n_empty - n_bad_width - n_bad_number").alias("n_good"),
    )


def daily_completeness(lines: DataFrame) -> DataFrame:
    """Report the file status (`missing`, `empty` or `ok`) per dataset, entity and calendar day."""
    is_data_line = (col("line_no") > 1) & (col("line_text") != "")
    per_file = lines.groupBy("file_path").agg(count_if(is_data_line).alias("n_lines"))
    daily_counts = materialize(
        per_file.filter(is_data_file())
        .groupBy(
            path_dataset().alias("dataset"),
            path_entity().alias("entity"),
            parse_day(file_date(col("file_path"))).alias("day"),
        )
        .agg(count("*").alias("n_files"), F.sum("n_lines").alias("n_lines"))
    )
    calendar = (
        daily_counts.groupBy("dataset")
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
        .select("dataset", explode("days").alias("day"))
        .withColumn("entity", explode(lit([entity.name for entity in ENTITIES])))
    )
    status = when(col("n_files") == 0, "missing").when(col("n_lines") == 0, "empty")
    return (
        calendar.join(daily_counts, ["dataset", "entity", "day"], "left")
        .fillna(0)
        .select(
            "dataset",
            "entity",
            format_day(col("day")).alias("file_date"),
            "n_files",
            "n_lines",
            status.otherwise("ok").alias("status"),
        )
    )


def _expected_columns(entity_name: Column) -> Column:
    return coalesce(
        *[when(entity_name == e.name, lit(list(e.columns))) for e in ENTITIES]
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")
