"""Update tables incrementally from batches of whole days, overwriting only affected partitions.

Every function here is idempotent, so a batch can be replayed after a failure or by mistake.
Each order table has an index from order to day partitions, so that a batch can find the affected
partitions without a full table scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
)

from nextstop.functions.actions import all_not_null
from nextstop.functions.days import UNKNOWN_DAY, storage_day_from_string
from nextstop.operators.joins import lookup_join, union_tables
from nextstop.operators.samples import (
    SplitRule,
    candidate_rows,
    distinct_dates,
    filter_days,
    split_waves,
)
from nextstop.schemas import CANDIDATE_KEY, COURIER_DAY_KEY, STOP_KEY
from nextstop.session import run_concurrently
from nextstop.sources.by_order import read_matching_ranges, get_order_range_table
from nextstop.sources.scratch import materialize, scratch_scope
from nextstop.sources.tables import Stage, Table

CURRENT_ORDERS = "current_orders"
KEYLESS_ORDERS = "quarantine/keyless_orders"
COURIER_HISTORY = "courier_history"
LATEST_LISTINGS = "latest_listings"
DAILY_CANDIDATES = "daily_candidates"

# Sort key for deduplicating an order's listings: the highest-sorting listing is the current one.
LISTING_PRECEDENCE = (
    "file_date",
    "promise_deliver_time",
    "estimate_pick_time",
    "weather_grade",
    "aoi_id",
    "shop_id",
    "order_note",
)

COURIER_ATTRIBUTES = ("courier_level", "courier_speed")
PLANNED_TIMES = ("promise_deliver_time", "estimate_pick_time")


class PartitionedOrders:
    """A `table` partitioned by `file_date`, with an index of the days that may hold each order.

    Orders are indexed before they are written. A stale entry only costs an extra partition rewrite.
    """

    def __init__(self, stage: Stage, name: str) -> None:
        self.table = _table_by_file_date(stage, name)
        self._index = get_order_range_table(stage, f"index/{name}")
        if self.table.exists() and not self._index.exists():
            self.note(self.table.read())

    def note(self, df: DataFrame) -> None:
        valid_rows = df.filter(all_not_null("tracking_id"))
        self._index.append(valid_rows.select("tracking_id", "file_date").distinct())

    def days_with(self, orders: DataFrame) -> set[int]:
        """Return the day partitions that may contain any of the given orders."""
        if not self.table.exists():
            return set()
        ids = (
            orders.select("tracking_id").filter(all_not_null("tracking_id")).distinct()
        )
        return self.table.days_of(
            read_matching_ranges(self._index, ids).join(ids, "tracking_id", "left_semi")
        )


def day_batches(n_batches: int, *tables: DataFrame) -> list[list[str]]:
    """Split the tables' distinct days, oldest first, into 1 to `n_batches` consecutive batches."""
    days = distinct_dates(
        union_tables(*[table.select("file_date") for table in tables])
    )
    n_batches = max(1, min(n_batches, len(days)))
    boundaries = [len(days) * i // n_batches for i in range(n_batches + 1)]
    return [days[start:end] for start, end in zip(boundaries, boundaries[1:])]


@scratch_scope()
def upsert_orders(stage: Stage, listings: DataFrame) -> None:
    """Upsert listings into `current_orders`, one row per order. Batches may arrive in any order."""
    current_orders = PartitionedOrders(stage, CURRENT_ORDERS)
    quarantine = _table_by_file_date(stage, KEYLESS_ORDERS)
    null_key_rows = listings.filter(isnull("tracking_id"))
    run_concurrently(
        stage.spark,
        lambda: _merge_listings(current_orders, listings),
        lambda: quarantine.replace_days(null_key_rows, quarantine.days_of(listings)),
    )


@scratch_scope()
def merge_courier_history(stage: Stage, roster: DataFrame) -> None:
    """Merge a roster batch into `courier_history`, an SCD Type 2 table of courier attributes.

    Batches must arrive oldest first. Closed versions are partitioned by end date and never
    rewritten. A batch reads and replaces only the open versions.
    """
    table = stage.table(COURIER_HISTORY, storage_day_from_string(col("valid_to")))
    completed_days, new_days = _split_completed_days(table, roster)
    if table.exists() and not new_days:
        return
    if completed_days and new_days[0] < completed_days[-1]:
        raise ValueError(
            f"day {new_days[0]} arrived after {completed_days[-1]} was merged"
        )

    daily_snapshots = (
        filter_days(roster, new_days)
        .filter(all_not_null("courier_id"))
        .groupBy(*COURIER_DAY_KEY)
        .agg(F.max(struct(*COURIER_ATTRIBUTES)).alias("attributes"))
        .select(
            "courier_id",
            col("file_date").alias("valid_from"),
            lit(None).cast("string").alias("valid_to"),
            "attributes.*",
            lit(1).cast("long").alias("n_days"),
        )
    )
    stored = table.read_like(daily_snapshots, {UNKNOWN_DAY})
    versions = _merge_unchanged_periods(
        stored.filter(isnull("valid_to")).unionByName(daily_snapshots)
    )
    merged = versions.unionByName(stored.filter(isnotnull("valid_to")))
    table.replace_days(merged, {UNKNOWN_DAY}, finished_days=completed_days + new_days)


@scratch_scope()
def update_daily_candidates(
    stage: Stage, actions: DataFrame, listings: DataFrame, rule: SplitRule = SplitRule()
) -> None:
    """Add a batch's new days to `daily_candidates` and update the days affected by its listings."""
    stored_candidates = PartitionedOrders(stage, DAILY_CANDIDATES)
    latest_listings = PartitionedOrders(stage, LATEST_LISTINGS)
    table = stored_candidates.table
    completed_days, new_days = _split_completed_days(table, actions, listings)
    if table.exists() and not new_days:
        return

    listings = filter_days(listings, new_days).select(
        "tracking_id", "file_date", *PLANNED_TIMES
    )
    _, affected_days, split = run_concurrently(
        stage.spark,
        lambda: _merge_listings(latest_listings, listings),
        lambda: stored_candidates.days_with(listings),
        lambda: split_waves(filter_days(actions, new_days), rule),
    )
    new_candidates = materialize(
        candidate_rows(split).select(*CANDIDATE_KEY, *STOP_KEY, "target")
    )
    candidates = new_candidates.union(
        table.read_like(new_candidates, affected_days).select(new_candidates.columns)
    )
    _, listing_days = run_concurrently(
        stage.spark,
        lambda: stored_candidates.note(new_candidates),
        lambda: latest_listings.days_with(candidates),
    )
    order_date = col("file_date").alias("order_date")
    planned_times = latest_listings.table.read(listing_days).select(
        "tracking_id", order_date, *PLANNED_TIMES
    )
    table.replace_days(
        lookup_join(candidates, planned_times, ["tracking_id"]),
        affected_days,
        finished_days=sorted(completed_days + new_days),
    )


def _table_by_file_date(stage: Stage, name: str) -> Table:
    return stage.table(name, storage_day_from_string(col("file_date")))


def _split_completed_days(
    table: Table, *batch_dfs: DataFrame
) -> tuple[list[str], list[str]]:
    """Return the table's completed days and the days in the batch that are not yet processed."""
    completed_days = table.notes.get("finished_days", [])
    return completed_days, [
        day for day in day_batches(1, *batch_dfs)[0] if day not in completed_days
    ]


def _merge_listings(orders: PartitionedOrders, listings: DataFrame) -> None:
    table = orders.table
    valid_listings = listings.filter(all_not_null("tracking_id"))
    updates = valid_listings.withColumn("first_date", col("file_date"))
    batch_days, stored_days = run_concurrently(
        table.spark, lambda: table.days_of(updates), lambda: orders.days_with(updates)
    )
    orders.note(updates)
    days = batch_days | stored_days
    sort_columns = [name for name in LISTING_PRECEDENCE if name in listings.columns]
    listing_struct = struct(*dict.fromkeys([*sort_columns, *listings.columns]))
    merged = (
        table.read_like(updates, days)
        .unionByName(updates)
        .groupBy("tracking_id")
        .agg(
            F.max(listing_struct).alias("winner"),
            F.min("first_date").alias("first_date"),
        )
    )
    latest_columns = [col("winner")[name].alias(name) for name in listings.columns]
    table.replace_days(merged.select(*latest_columns, "first_date"), days)


def _merge_unchanged_periods(periods: DataFrame) -> DataFrame:
    """Merge a courier's consecutive periods with equal attributes. Expects one per start day."""
    courier_window = Window.partitionBy("courier_id").orderBy("valid_from")
    attributes = struct(*COURIER_ATTRIBUTES)
    return (
        periods.withColumn(
            "changed", ~attributes.eqNullSafe(lag(attributes).over(courier_window))
        )
        .withColumn("version", count_if("changed").over(courier_window))
        .groupBy("courier_id", "version", *COURIER_ATTRIBUTES)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("n_days").alias("n_days"))
        .withColumn("valid_to", lead("valid_from").over(courier_window))
        .select(*periods.columns)
    )
