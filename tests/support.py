"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
import os
import re
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb

from nextstop.queries import sql
from nextstop.schemas import COURIER, DISTANCE, ORDER
from nextstop.session import create_local_df
from nextstop.sources.filesystem import Location
from nextstop.sources.inputs import SCHEMAS
from nextstop.sources.scratch import get_checkpoint_dir
from nextstop.sources.tables import Stage, Table

ACTION_DDL = (
    "line_id bigint, dataset string, file_date string, courier_id bigint, wave_index bigint, "
    "tracking_id bigint, action_type string, expect_time bigint"
)
ORDER_DDL = f"file_date string, {ORDER.ddl}"
DISTANCE_DDL = f"file_date string, {DISTANCE.ddl}"
COURIER_DDL = f"file_date string, {COURIER.ddl}"

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def data_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_actions_df(spark, rows):
    """Create an actions DataFrame, assigning `line_id` sequentially in input order."""
    return create_local_df(
        spark, [(i, *row) for i, row in enumerate(rows, 1)], ACTION_DDL
    )


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def submit_jobs(jobs):
    """Run independent jobs concurrently and yield their futures by name, for use in a fixture.

    On small inputs Spark is mostly idle between stages, so this speeds up the suite considerably.
    """
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(job) for name, job in jobs.items()}
    pool.shutdown(cancel_futures=True)


def selected_parameters(request, name):
    """Return a parameter's values across the selected tests in the current module."""
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    param_sets = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]
    return [params[name] for params in param_sets if name in params]


def record_reads(monkeypatch):
    """Patch `Table.read` to record the day partitions it reads, keyed by table name."""
    partitions_read = defaultdict(set)
    original_read = Table.read

    def read_and_record(table, days=None):
        df = original_read(table, days)
        name = table.location.path.split("/stage/")[-1]
        partitions_read[name] |= {
            int(Path(path).parent.name.split("=")[1]) for path in df.inputFiles()
        }
        return df

    monkeypatch.setattr(Table, "read", read_and_record)
    return partitions_read


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@dataclass(frozen=True)
class CrashingStage(Stage):
    """A stage that raises `Stopped` right after a table first commits each new state."""

    states: set = field(default_factory=set)

    def table(self, name, day=None, buckets=None):
        table = super().table(name, day, buckets)
        replace_days = table.replace_days

        def replace_days_and_crash(df, days, **notes):
            replace_days(df, days, **notes)
            state = name, str(table.notes), frozenset(table.days())
            if state not in self.states:
                self.states.add(state)
                raise Stopped(name)

        table.replace_days = replace_days_and_crash
        return table


class Database:
    """In-process DuckDB over a directory of Parquet tables, with the library's shared SQL views."""

    def __init__(self, folder):
        self.connection = duckdb.connect()
        for table in SCHEMAS:
            self.connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )

    def add(self, name, df):
        self.connection.register(name, df.toArrow())

    def rows(self, query):
        return self.connection.sql(sql.with_views(query)).fetchall()

    def value(self, query):
        [(value,)] = self.rows(query)
        return value

    def assert_equal(self, df, query):
        """Assert that the DataFrame matches the query's column names, types and rows."""
        expected = self.connection.sql(query)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, dtypes))
        assert_same_rows(df.collect(), expected.fetchall())


def options(**values):
    """Format keyword arguments as command-line options."""
    return [f"--{name.replace('_', '-')}={value}" for name, value in values.items()]


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def measure_shuffle_bytes(df, capsys):
    """Execute a DataFrame and return its total shuffle size in bytes."""
    df.collect()
    size_pattern = r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)"
    units = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}
    matches = re.findall(size_pattern, get_query_plan(df, capsys))
    return sum(float(size) * units[unit] for size, unit in matches)


@contextmanager
def counted_jobs(spark):
    """Yield a function that returns the number of Spark jobs started in this block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def list_scratch_entries(spark):
    """Return the names of all entries in the checkpoint directory."""
    return set(Location(spark, get_checkpoint_dir(spark)).names())


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
        assert len(left) == len(right)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row):
    rounded = [
        float(f"{value:.10g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is not None, value) for value in rounded]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
