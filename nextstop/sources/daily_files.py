"""Read the daily CSV files line by line and validate them against a declared schema.

Files are stored in `<root>/<entity>/`, under a train and a test root. Column positions come from
each file's header. A line is malformed if it has the wrong number of fields or a number that is
invalid for its type; malformed lines are quarantined with a reason and never fail a load.
"""

from __future__ import annotations

import logging
import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    left,
    length,
    lit,
    map_from_arrays,
    map_keys,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    to_json,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from nextstop.functions.csv_text import parse_field, split_fields
from nextstop.functions.days import file_date
from nextstop.operators.joins import broadcast_if_small, union_tables
from nextstop.schemas import DATASETS, ENTITIES, Entity
from nextstop.session import create_local_df
from nextstop.sources.filesystem import Location
from nextstop.sources.scratch import materialize
from nextstop.sources.skipped_files import (
    CHECKSUM_NAME_PATTERN,
    SKIPPED_NAME_PATTERN,
    read_skipped_files,
)
from nextstop.sources.text_files import list_files

log = logging.getLogger(__name__)

BAD_WIDTH = "bad_width"
BAD_NUMBER = "bad_number"
UNREADABLE_NAME = "unreadable_name"

# Column holding a JSON object of the fields that are not in the entity's schema.
UNDECLARED = "undeclared"

# Names that do not match are escaped as `=<name>=`, with `%` and `:` percent-encoded.
READABLE_NAME_PATTERN = r"\A[A-Za-z0-9][^:]*\.txt\z"

MIN_SPLITS_SETTING = "spark.sql.files.minPartitionNum"

LINE_KEY = ("file_path", "line_no")
QUARANTINE_COLUMNS = (*LINE_KEY, "reason", "line_text")
ADDED_COLUMNS = (
    *QUARANTINE_COLUMNS,
    "file_date",
    "dataset",
    "wave_key",
    "seq",
    "line_id",
    "id",
)


def is_data_file(*entities: Entity) -> Column:
    """True where `file_path` is directly under `<dataset>/<entity>/`; defaults to all entities."""
    path = col("file_path")
    prefixes = [
        f"{dataset}/{e.name}/" for dataset in DATASETS for e in entities or ENTITIES
    ]
    has_prefix = reduce(operator.or_, map(path.startswith, prefixes))
    return has_prefix & (substring_index(path, "/", 3) == path)


def path_dataset() -> Column:
    return substring_index("file_path", "/", 1)


def path_entity() -> Column:
    return get(split("file_path", "/"), 1)


def escape_file_names(lines_df: DataFrame) -> DataFrame:
    """Escape file names in a line archive that Spark might skip. They are unescaped on read."""
    name = substring_index("file_path", "/", -1)
    encoded = regexp_replace(regexp_replace(name, "%", "%25"), ":", "%3A")
    escaped = _replace_file_name(col("file_path"), concat(lit("="), encoded, lit("=")))
    path = when(name.rlike(READABLE_NAME_PATTERN), col("file_path")).otherwise(escaped)
    return lines_df.withColumn("file_path", path)


def find_unreadable_files(
    spark: SparkSession,
    roots: Mapping[str, str],
    entity: Entity,
    by_stream: bool = False,
) -> list[str]:
    """Return the paths excluded because Spark skips their names, logging a warning for each.

    Streaming reads exclude all such files. Batch loads exclude only those Arrow cannot access.
    """
    paths = [
        f"{prefix}/{name}"
        for prefix, folder in _find_entity_folders(spark, roots, [entity]).items()
        if by_stream or not folder.arrow_reaches()
        for name in _list_skipped_names(folder)
    ]
    for path in paths:
        log.warning("not loaded, as Spark cannot read a file of this name: %s", path)
    return paths


def list_data_files(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Return the `file_path` of every file in the entity folders, including empty files."""
    listing_dfs = [
        list_files(spark, root).select(
            concat(lit(f"{dataset}/"), "path").alias("file_path")
        )
        for dataset, root in roots.items()
    ]
    is_checksum = substring_index("file_path", "/", -1).rlike(
        rf"\A{CHECKSUM_NAME_PATTERN.pattern}\z"
    )
    files_df = union_tables(*listing_dfs).filter(is_data_file() & ~is_checksum)
    return files_df.select(_unescape_path(col("file_path")).alias("file_path"))


def scan_folder(
    reader: DataFrameReader | DataStreamReader, folder: Location, prefix: str
) -> DataFrame:
    """Read raw lines from the files directly in `folder`, with paths of the form `<prefix>/<name>`.

    Files whose names Spark skips are excluded; see `scan_skipped_files`.
    """
    encoded_name = col("_metadata.file_name")
    uri_path = folder.uri.split(":", 1)[1].lstrip("/")
    is_child = col("_metadata.file_path").endswith(
        concat(lit(f"/{uri_path}/"), encoded_name)
    )
    raw_df = reader.text(folder.path, lineSep="\n", recursiveFileLookup=True)
    has_colon = encoded_name.contains(":") | encoded_name.contains("%3A")
    return raw_df.filter(is_child & ~has_colon).select(
        concat(lit(f"{prefix}/"), encoded_name).alias("encoded_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def scan_skipped_files(folder: Location, prefix: str) -> DataFrame:
    """Read the files that `scan_folder` skips, with the same output schema."""
    path = concat(lit(f"{prefix}/"), "encoded_name").alias("encoded_path")
    return read_skipped_files(folder).select(path, "split_start", "line_text")


def empty_lines_df(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the output schema of `scan_folder`."""
    return create_local_df(
        spark, [], "encoded_path string, split_start bigint, line_text string"
    )


@dataclass(frozen=True)
class TextFiles:
    """Numbered `lines` (`file_path`, `line_no`, `line_text`) and each file's parsed header.

    `headers_size` is an upper bound on the headers' row count and text size in bytes.
    """

    lines: DataFrame
    headers: DataFrame
    headers_size: tuple[int, int]

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> TextFiles:
        """Build from a DataFrame that already has line numbers."""
        headers_df = materialize(
            lines_df.filter("line_no = 1").select("file_path", "line_text")
        )
        return cls(lines_df, _parse_headers(headers_df), _measure_lines(headers_df))

    @classmethod
    def from_scan(cls, raw_df: DataFrame) -> TextFiles:
        """Build from `scan_folder` output, numbering the lines without shuffling them.

        Large files are read in multiple splits. A first pass counts the lines per split; a line's
        number is then its position in its split plus the line count of the file's earlier splits.
        """
        split_key = ["encoded_path", "split_start"]
        indexed_df = raw_df.withColumn("place", monotonically_increasing_id())
        file_window = Window.partitionBy("encoded_path").orderBy("split_start")
        decoded_path = url_decode(replace("encoded_path", lit("+"), lit("%2B")))
        splits_df = materialize(
            indexed_df.groupBy(split_key)
            .agg(
                F.min("place").alias("first_place"),
                count("*").alias("n_lines"),
                min_by("line_text", "place").alias("line_text"),
            )
            .withColumn("n_before", F.sum("n_lines").over(file_window) - col("n_lines"))
            .withColumn("file_path", _unescape_path(decoded_path))
        )
        splits_size = _measure_lines(splits_df)
        offsets_df = broadcast_if_small(splits_df.drop("line_text"), *splits_size)
        position = col("place") - col("first_place") + 1
        line_no = when(
            position.between(1, col("n_lines")), col("n_before") + position
        ).otherwise(
            raise_error(concat(lit("changed while being read: "), "encoded_path"))
        )
        lines_df = indexed_df.join(offsets_df, split_key, "left").select(
            "file_path", line_no.alias("line_no"), "line_text"
        )
        return cls(
            lines_df, _parse_headers(splits_df.filter("n_before = 0")), splits_size
        )

    @classmethod
    def from_folders(
        cls, spark: SparkSession, roots: Mapping[str, str], *entities: Entity
    ) -> TextFiles:
        """Read the entity folders under each dataset root. Missing folders are treated as empty."""
        _pin_file_splits(spark)
        scans = []
        for prefix, folder in _find_entity_folders(spark, roots, entities).items():
            scans.append(scan_folder(spark.read, folder, prefix))
            if _list_skipped_names(folder) and folder.arrow_reaches():
                scans.append(scan_skipped_files(folder, prefix))
        return cls.from_scan(union_tables(*scans) if scans else empty_lines_df(spark))


@dataclass(frozen=True)
class ParsedLines:
    """An entity's non-empty data lines. Malformed lines carry a `reason` and their raw text."""

    checked: DataFrame

    @property
    def good(self) -> DataFrame:
        return self._filterable().filter("reason IS NULL").drop("reason", "line_text")

    @property
    def bad(self) -> DataFrame:
        return (
            self._filterable().filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)
        )

    def _filterable(self) -> DataFrame:
        # The explode blocks predicate pushdown on `reason`. A filter pushed below the parsing
        # step would split each line once per column.
        return self.checked.withColumn("reason", explode(array("reason")))


def parse_lines(
    files: TextFiles, entity: Entity, keep_undeclared: bool = False
) -> ParsedLines:
    """Parse an entity's lines into typed columns. Missing columns and empty fields become null.

    With `keep_undeclared`, fields outside the schema are collected in the `UNDECLARED` column.
    """
    fields_df = _extract_fields(files, entity)
    indexed_types = list(enumerate(entity.columns.values()))
    values = {
        f"value_{i}": parse_field(col(f"text_{i}"), dtype) for i, dtype in indexed_types
    }
    cast_errors = [
        f"(text_{i} IS NOT NULL AND value_{i} IS NULL)" for i, _ in indexed_types
    ]
    reason = when(~col("fits_header"), BAD_WIDTH).when(
        expr(" OR ".join(cast_errors)), BAD_NUMBER
    )
    typed_cols = [col(value).alias(name) for value, name in zip(values, entity.columns)]
    if keep_undeclared:
        extra_values = expr("transform(others_at, at -> nullif(get(fields, at), ''))")
        typed_cols.append(
            to_json(map_from_arrays("others", extra_values)).alias(UNDECLARED)
        )
    bad_text = when(isnotnull("reason"), col("line_text")).alias("line_text")
    parsed_df = fields_df.withColumns(values).withColumn("reason", reason)
    return ParsedLines(
        parsed_df.select(*LINE_KEY, "file_date", *typed_cols, "reason", bad_text)
    )


def scan_daily(
    spark: SparkSession,
    roots: Mapping[str, str],
    entity: Entity,
    keep_undeclared: bool = False,
) -> ParsedLines:
    """Read one entity from every root; `roots` maps a dataset to its folder."""
    return parse_lines(
        TextFiles.from_folders(spark, roots, entity), entity, keep_undeclared
    )


def with_undeclared_columns(df: DataFrame) -> DataFrame:
    """Expand `UNDECLARED` into one column per key, casting all-numeric columns to double."""
    fields = from_json(UNDECLARED, "map<string, string>")
    df = df.withColumn(UNDECLARED, explode(array(fields)))
    keys_df = df.select(explode(map_keys(UNDECLARED))).distinct()
    header_names = sorted(name for (name,) in keys_df.collect())
    col_names = _normalize_column_names(header_names, df.columns)
    extra_cols = {
        name: col(UNDECLARED)[key] for name, key in zip(col_names, header_names)
    }
    return with_inferred_numbers(df.withColumns(extra_cols).drop(UNDECLARED), col_names)


def with_inferred_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to double if all its non-null values are numeric."""
    if not columns:
        return df
    casts = {name: parse_field(col(name), "double") for name in columns}
    numeric_flags = df.agg(
        *[count(name) == count(casts[name]) for name in columns]
    ).first()
    return df.withColumns(
        {name: casts[name] for name, flag in zip(columns, numeric_flags) if flag}
    )


def _find_entity_folders(
    spark: SparkSession, roots: Mapping[str, str], entities: Sequence[Entity]
) -> dict[str, Location]:
    """Return the existing entity folders, keyed by `<dataset>/<entity>`."""
    return {
        f"{dataset}/{entity.name}": folder
        for dataset, root in roots.items()
        for entity in entities
        if (folder := Location(spark, root) / entity.name).exists()
    }


def _list_skipped_names(folder: Location) -> list[str]:
    return list(filter(SKIPPED_NAME_PATTERN.search, folder.names()))


def _replace_file_name(path: Column, name: Column) -> Column:
    return concat(substring_index(path, "/", 2), lit("/"), name)


def _unescape_path(path: Column) -> Column:
    encoded_name = regexp_extract(substring_index(path, "/", -1), r"(?s)\A=(.+)=\z", 1)
    name = regexp_replace(regexp_replace(encoded_name, "%3A", ":"), "%25", "%")
    return when(encoded_name == "", path).otherwise(_replace_file_name(path, name))


def _pin_file_splits(spark: SparkSession) -> None:
    """Keep file splits identical across both passes, even if executors are added or removed.

    Without this setting, Spark sizes splits by the number of cores currently available.
    """
    if spark.conf.get(MIN_SPLITS_SETTING, None) is None:
        spark.conf.set(MIN_SPLITS_SETTING, spark.sparkContext.defaultParallelism)


def _measure_lines(lines_df: DataFrame) -> tuple[int, int]:
    bytes_expr = F.sum(octet_length("file_path") + octet_length("line_text"))
    n_rows, n_bytes = lines_df.agg(count("*"), bytes_expr).first()
    return n_rows, n_bytes or 0


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _parse_headers(headers_df: DataFrame) -> DataFrame:
    """Return each file's column `names` and whether it uses CRLF line endings."""
    header = col("line_text")
    return headers_df.select(
        "file_path",
        split_fields(_strip_carriage_return(header)).alias("names"),
        header.endswith("\r").alias("has_returns"),
    )


def _extract_fields(files: TextFiles, entity: Entity) -> DataFrame:
    """Split each data line, adding `fits_header` and the n-th column's raw value as `text_<n>`."""

    def get_header_index(name: Column | str) -> Column:
        return array_position("names", name).cast("int") - 1

    col_names = list(entity.columns)
    extra_names = array_except("names", lit(col_names))
    layouts_df = files.headers.filter(is_data_file(entity)).select(
        "file_path",
        file_date(col("file_path")).alias("file_date"),
        "has_returns",
        size("names").alias("width"),
        *[get_header_index(name).alias(f"at_{i}") for i, name in enumerate(col_names)],
        extra_names.alias("others"),
        transform(extra_names, get_header_index).alias("others_at"),
    )
    stripped_line = when(col("has_returns"), _strip_carriage_return(col("line_text")))
    tokenized_df = (
        files.lines.filter(col("line_no") > 1)
        .join(broadcast_if_small(layouts_df, *files.headers_size), "file_path")
        .withColumn("line_text", stripped_line.otherwise(col("line_text")))
        .filter(col("line_text") != "")
        .withColumn("fields", split_fields(col("line_text")))
    )
    fields = {f"text_{i}": get("fields", col(f"at_{i}")) for i in range(len(col_names))}
    fields_df = tokenized_df.withColumns(
        {**fields, "fits_header": size("fields") == col("width")}
    )
    return fields_df.withColumns(
        {name: when(col(name) != "", col(name)) for name in fields}
    )


def _normalize_column_names(
    header_names: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Sanitize header names, prefixing `extra_` to resolve case-insensitive name collisions."""
    used_names = {"", *ADDED_COLUMNS, *columns}
    normalized_names = []
    for header_name in header_names:
        name = re.sub(r"\W", "_", header_name)
        while name.lower() in used_names:
            name = f"extra_{name}"
        used_names.add(name.lower())
        normalized_names.append(name)
    return normalized_names
