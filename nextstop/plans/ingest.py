"""Load daily files into staged tables, writing invalid lines to `quarantine/<entity>`.

With `keep_undeclared`, columns that are not in the schema are also staged, in a single JSON string
column. Files are loaded regardless of their names, except on file systems that Arrow cannot
access. There, a file that Spark skips because of its name is quarantined without a line number.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, when
from pyspark.sql.types import StructType

from nextstop.functions.actions import all_not_null, wave_key
from nextstop.functions.days import file_date
from nextstop.operators.joins import union_tables
from nextstop.operators.ordering import OrderedGroups, row_position
from nextstop.schemas import ACTION, COURIER, DISTANCE, ORDER, WAVE_KEY, Entity
from nextstop.session import create_local_df, run_concurrently
from nextstop.sources.daily_files import (
    LINE_KEY,
    UNDECLARED,
    UNREADABLE_NAME,
    list_data_files,
    path_dataset,
    path_entity,
    scan_daily,
    find_unreadable_files,
    with_undeclared_columns,
)
from nextstop.sources.scratch import scratch_scope
from nextstop.sources.tables import Stage

ACTION_LINES = "action_lines"
ACTIONS = "actions"
ORDERS = "orders"
DISTANCES = "distances"
COURIERS = "couriers"
FILES = "files"

# Newer rosters add a `vehicle` column, which is null for earlier days.
COURIER_WITH_VEHICLE = COURIER.extended(vehicle="string")

# Maps each dataset name to its root folder.
DatasetRoots = Mapping[str, str]


def ingest_all(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = False
) -> None:
    """Stage every file of all four entities and record the discovered file paths in `FILES`."""
    loaders = (ingest_actions, ingest_orders, ingest_distances, ingest_couriers)
    run_concurrently(
        stage.spark,
        partial(stage.overwrite, FILES, list_data_files(stage.spark, roots)),
        *[partial(loader, roots, stage, keep_undeclared) for loader in loaders],
    )


def file_accounts(stage: Stage) -> DataFrame:
    """Return per-file load statistics for the tables staged by `ingest_all`.

    `n_good` counts loaded lines and `n_bad` quarantined lines. `line_no_sum` is a checksum of the
    loaded line numbers, and `n_null` counts their empty or missing values in the declared columns.
    """
    dfs = [stage.read(FILES)]
    entity_by_table = {
        ACTIONS: ACTION,
        ORDERS: ORDER,
        DISTANCES: DISTANCE,
        COURIERS: COURIER,
    }
    for table_name, entity in entity_by_table.items():
        null_count_expr = " + ".join(f"int({name} IS NULL)" for name in entity.columns)
        dfs.append(
            stage.read(table_name).selectExpr(*LINE_KEY, f"{null_count_expr} AS n_null")
        )
        quarantined = stage.read(f"quarantine/{entity.name}")
        dfs.append(quarantined.selectExpr("file_path", "line_no AS bad_line_no"))
    file_stats = (
        union_tables(*dfs)
        .groupBy("file_path")
        .agg(
            count("line_no").alias("n_good"),
            count("bad_line_no").alias("n_bad"),
            expr("coalesce(sum(line_no), 0) AS line_no_sum"),
            expr("coalesce(sum(n_null), 0) AS n_null"),
        )
    )
    return file_stats.select(
        "file_path",
        path_dataset().alias("dataset"),
        path_entity().alias("entity"),
        file_date(col("file_path")).alias("file_date"),
        *file_stats.columns[1:],
    )


def ingest_action_lines(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = False
) -> DataFrame:
    """Stage the actions with their `dataset`. Only file path and line number define their order."""
    dataset = path_dataset()
    return ingest_entity(
        roots, stage, ACTION, ACTION_LINES, keep_undeclared, dataset=dataset
    )


@scratch_scope()
def ingest_actions(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = False
) -> DataFrame:
    """Stage the actions with their `dataset` and `seq`, the position within the wave."""
    lines = ingest_action_lines(roots, stage, keep_undeclared)
    sequenced = OrderedGroups(lines, WAVE_KEY, LINE_KEY).annotate(
        lines, seq=row_position()
    )
    actions = sequenced.withColumn(
        "seq", when(all_not_null("courier_id", "wave_index"), col("seq"))
    )
    columns = dict.fromkeys([*LINE_KEY, "file_date", "dataset", "seq", *lines.columns])
    return stage.overwrite(ACTIONS, actions.select(*columns))


def ingest_orders(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = False
) -> DataFrame:
    """Stage all order listings without deduplicating them."""
    return ingest_entity(roots, stage, ORDER, ORDERS, keep_undeclared)


def ingest_distances(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = False
) -> DataFrame:
    """Stage the distances with their `wave_key`. This is the largest input and is not shuffled."""
    return ingest_entity(
        roots, stage, DISTANCE, DISTANCES, keep_undeclared, wave_key=wave_key()
    )


def ingest_couriers(
    roots: DatasetRoots, stage: Stage, keep_undeclared: bool = True
) -> DataFrame:
    """Stage the courier rosters. Their schema evolves, so all columns are kept by default."""
    return ingest_entity(roots, stage, COURIER_WITH_VEHICLE, COURIERS, keep_undeclared)


@scratch_scope()
def ingest_entity(
    roots: DatasetRoots,
    stage: Stage,
    entity: Entity,
    table_name: str,
    keep_undeclared: bool,
    **key_columns: Column,
) -> DataFrame:
    """Parse an entity's files in one pass into its staged table and its quarantine table.

    `key_columns` are added after `file_date` in the staged table.
    """
    parsed = scan_daily(stage.spark, roots, entity, keep_undeclared)
    df = parsed.checked.withColumns(key_columns)
    columns = dict.fromkeys(
        [*LINE_KEY, "file_date", *key_columns, *parsed.good.columns]
    )
    quarantine_name = f"quarantine/{entity.name}"
    schemas = {
        quarantine_name: parsed.bad.schema,
        table_name: StructType([df.schema[name] for name in columns]),
    }
    is_valid = isnull("reason").cast("int")
    quarantined, staged = stage.overwrite_several(df, is_valid, schemas)
    if unreadable_paths := find_unreadable_files(stage.spark, roots, entity):
        error_rows = [(path, None, UNREADABLE_NAME, None) for path in unreadable_paths]
        stage.table(quarantine_name).append(
            create_local_df(stage.spark, error_rows, quarantined.schema.toDDL())
        )
    return staged


def read_staged_table(stage: Stage, name: str, use_undeclared: bool) -> DataFrame:
    """Read a staged table, dropping its undeclared columns or expanding them with numeric casts."""
    df = stage.read(name)
    if use_undeclared and UNDECLARED in df.columns:
        return with_undeclared_columns(df)
    return df.drop(UNDECLARED)
