"""Staging tables with atomic writes.

Each write goes to a new folder and then publishes a small commit file listing the table's data
folders. A failure before the commit leaves the previous version readable. Tables partitioned by
day can overwrite individual partitions without touching the others. Only one writer per table is
supported at a time.

A full overwrite collects row counts during the write. The counts can be validated to abort the
commit, and are stored in the commit metadata.
"""

from __future__ import annotations

import json
import re
from collections import Counter, deque
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from nextstop.functions.days import UNKNOWN_DAY
from nextstop.schemas import ALL
from nextstop.sources.buckets import BucketSpec
from nextstop.sources.counts import ObservedRows, Counts
from nextstop.sources.filesystem import Location, ManagedFolder

# CSV treats empty fields as null, so empty strings are read back as null. Other values round-trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Multiline CSV files are not splittable, so each file is read by a single task.
MAX_CSV_FILE_ROWS = 250_000

# Number of recent versions retained so in-flight reads can finish during later writes.
RETAINED_VERSIONS = 5

MAX_FOLDERS_PER_DAY = 64

_PARTITION_COLUMN = "storage_day"
_VERSION_FOLDER_PATTERN = re.compile(r"v\d+-[0-9a-f]+")


@dataclass(frozen=True)
class Commit:
    """A table version: its data folders by day partition and the writer's progress metadata.

    Folder paths are relative to the table, or full URIs for external data. `counts` is populated
    only by a full overwrite.
    """

    version: int = 0
    write_id: str = ""
    file_format: str = "parquet"
    schema: dict[str, Any] = field(default_factory=dict)
    folders: list[tuple[int, str]] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    counts: Counts = field(default_factory=dict)
    buckets: BucketSpec | None = None


class Table:
    """A staging table, optionally partitioned by the `day` expression.

    Alternatively, `buckets` creates a bucketed table, which supports only full overwrites.
    Readers get the bucket spec from the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: Column | None = None,
        file_format: str = "parquet",
        buckets: BucketSpec | None = None,
    ) -> None:
        if file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"format must be one of {sorted(FORMAT_OPTIONS)}: {file_format}"
            )
        if buckets and (day is not None or file_format != "parquet"):
            raise ValueError(
                "only a Parquet table that is not stored by day can have buckets"
            )
        self.spark = spark
        self.day = day
        self.buckets = buckets
        self.file_format = file_format
        self.location = Location(spark, path)
        self._commits = self.location / "_commits"
        self._recent = deque([Commit()], maxlen=RETAINED_VERSIONS)
        self._written: list[ManagedFolder] = []
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        if commit_files:
            self._load(self._commits / commit_files[-1])

    @property
    def commit(self) -> Commit:
        """The latest commit, or version 0 if the table has never been written."""
        while (next_file := self._commit_file(self._recent[-1].version + 1)).exists():
            self._load(next_file)
        return self._recent[-1]

    @property
    def notes(self) -> dict[str, Any]:
        return self.commit.notes

    def exists(self) -> bool:
        return self.commit.version > 0

    def days(self) -> set[int]:
        """Return the day partitions that contain data."""
        return {day for day, _ in self.commit.folders}

    def days_of(self, rows: DataFrame) -> set[int]:
        """Return the day partitions of `rows`. Collects only one value per calendar day."""
        return {day for (day,) in rows.select(self.day).distinct().collect()}

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given day partitions."""
        commit = self.commit
        if not commit.version:
            raise FileNotFoundError(f"no finished table at {self.location.path}")
        schema = StructType.fromJson(commit.schema)
        folders = [
            folder for day, folder in commit.folders if days is None or day in days
        ]
        if not folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        if commit.buckets:
            return BucketSpec(*commit.buckets).read(self.location / folders[0], schema)
        reader = self.spark.read.schema(schema).options(
            **FORMAT_OPTIONS[commit.file_format]
        )
        paths = [
            name if ":" in name else f"{self.location.path}/{name}" for name in folders
        ]
        return reader.load(paths, commit.file_format)

    def read_like(
        self, template: DataFrame, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with `template`'s schema."""
        return self.read(days) if self.exists() else template.limit(0)

    def overwrite(
        self,
        rows: DataFrame,
        validate: Callable[[Counts], None] | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Overwrite all rows and notes, and return a DataFrame that reads the new version.

        `validate` receives the written row counts. If it raises, the table is left unchanged.
        """
        folder = self._new_folder()
        observed = ObservedRows(self._arranged(rows))
        try:
            folders = self._write(observed.rows, folder)
            if validate:
                validate(observed.counts())
        except Exception:
            folder.remove()
            raise
        metadata = {"counts": observed.counts(), "buckets": self.buckets}
        self._commit(folder, self.file_format, rows.schema, folders, notes, **metadata)
        return self.read()

    def point_to(self, parquet_path: str, schema: StructType) -> None:
        """Overwrite the table with a reference to external Parquet files, without copying them."""
        folders = [(UNKNOWN_DAY, unquote(Location(self.spark, parquet_path).uri))]
        self._commit(self._new_folder(), "parquet", schema, folders, {})

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, update notes and compact fragmented partitions in a single commit."""
        folder_counts = Counter(
            day for day, _ in self.commit.folders if self.day is not None
        )
        days_to_compact = {
            day for day, n in folder_counts.items() if n >= MAX_FOLDERS_PER_DAY
        }
        if days_to_compact:
            rows = rows.unionByName(self.read(days_to_compact))
        self.replace_days(rows, days_to_compact, **notes)

    def replace_days(
        self, rows: DataFrame, days: Collection[int], **notes: Any
    ) -> None:
        """Drop the `days` partitions, append `rows` and update notes in a single commit."""
        commit = self.commit
        if self.buckets or commit.buckets:
            raise ValueError(
                f"a table with buckets can only be overwritten: {self.location.path}"
            )
        retained_folders = [
            (day, folder) for day, folder in commit.folders if day not in days
        ]
        folder = self._new_folder()
        folders = retained_folders + self._write(self._arranged(rows), folder)
        self._commit(
            folder, self.file_format, rows.schema, folders, {**commit.notes, **notes}
        )

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the current version, for a retention job to delete."""
        versions = set(filter(_VERSION_FOLDER_PATTERN.fullmatch, self.location.names()))
        unused = sorted(versions - _top_level_folders(self.commit))
        return [f"{self.location.path}/{name}" for name in unused]

    def _adopt(
        self, source: Location, schema: StructType, counts: Counts, notes: dict
    ) -> DataFrame:
        """Overwrite the table by moving in a Parquet folder; a missing folder empties the table."""
        if self.file_format != "parquet" and source.exists():
            return self.overwrite(
                self.spark.read.schema(schema).parquet(source.path), **notes
            )
        folder, folders = self._new_folder(), []
        if source.exists():
            self.location.make_folder()
            source.rename(folder)
            folders.append((UNKNOWN_DAY, folder.name))
        counts = counts if "dataset" in schema.names else {ALL: counts[ALL]}
        self._commit(folder, "parquet", schema, folders, notes, counts=counts)
        return self.read()

    def _new_folder(self) -> ManagedFolder:
        return ManagedFolder(self.location, f"v{self.commit.version + 1}")

    def _commit(
        self,
        folder: ManagedFolder,
        file_format: str,
        schema: StructType,
        folders: list,
        notes: dict,
        **metadata: Any,
    ) -> None:
        """Commit the next version; fail if a concurrent writer has already committed it."""
        version = self._recent[-1].version + 1
        commit_fields = file_format, schema.jsonValue(), folders, notes
        commit = Commit(version, folder.name, *commit_fields, **metadata)
        self._commit_file(version).create_text(json.dumps(asdict(commit)))
        self._recent.append(commit)
        self._written.append(folder)
        self._remove_own_superseded_folders()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        if self.day is None:
            return self.buckets.arrange(rows) if self.buckets else rows
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return rows.withColumn(_PARTITION_COLUMN, self.day).hint(
            "rebalance", _PARTITION_COLUMN
        )

    def _write(self, df: DataFrame, folder: ManagedFolder) -> list[tuple[int, str]]:
        partition_cols = [] if self.day is None else [_PARTITION_COLUMN]
        options = FORMAT_OPTIONS[self.file_format]
        if self.file_format == "csv":
            options = {**options, "maxRecordsPerFile": MAX_CSV_FILE_ROWS}
        if self.buckets:
            self.buckets.write(df, folder)
        else:
            df.write.save(
                folder.path, self.file_format, partitionBy=partition_cols, **options
            )
        if not partition_cols:
            return [(UNKNOWN_DAY, folder.name)]
        names = [
            name for name in folder.names() if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
        return [(int(name.split("=")[1]), f"{folder.name}/{name}") for name in names]

    def _remove_own_superseded_folders(self) -> None:
        referenced = set().union(*map(_top_level_folders, self._recent))
        for folder in [
            folder for folder in self._written if folder.name not in referenced
        ]:
            folder.remove()
            self._written.remove(folder)

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def _load(self, commit_file: Location) -> None:
        self._recent.append(Commit(**json.loads(commit_file.read_text())))


def _top_level_folders(commit: Commit) -> set[str]:
    return {folder.split("/")[0] for _, folder in commit.folders}


@dataclass(frozen=True)
class Stage:
    """A staging folder of named tables that hold a job's intermediate results."""

    spark: SparkSession
    root: str
    file_format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(
        self, name: str, day: Column | None = None, buckets: BucketSpec | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), day, self.file_format, buckets)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def overwrite(self, name: str, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the new version."""
        return self.table(name).overwrite(rows, **notes)

    def overwrite_several(
        self,
        rows: DataFrame,
        table_index: Column,
        schemas: Mapping[str, StructType],
        **notes: Any,
    ) -> list[DataFrame]:
        """Overwrite the tables in `schemas` in one pass, routing each row by `table_index`."""
        temp_dir = ManagedFolder(Location(self.spark, self.root), "_writing")
        conditions = [col("table_no") == i for i in range(len(schemas))]
        observed = ObservedRows(rows.withColumn("table_no", table_index), conditions)
        try:
            observed.rows.write.parquet(temp_dir.path, partitionBy="table_no")
            return [
                self.table(name)._adopt(
                    temp_dir / f"table_no={i}", schema, observed.counts(i), notes
                )
                for i, (name, schema) in enumerate(schemas.items())
            ]
        finally:
            temp_dir.remove()
