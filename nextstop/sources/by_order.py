"""Tables partitioned by order id range, so that a batch of orders reads only matching partitions.

Order ids are assigned in increasing order, so one day's orders fall into a few adjacent ranges.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from nextstop.sources.tables import Stage, Table

IDS_PER_RANGE = 1 << 22

# Ranges map to partitions modulo this value, which bounds the partition count for any ids.
N_RANGE_PARTITIONS = 4096


def get_order_range_table(stage: Stage, name: str) -> Table:
    """Return a table partitioned by `tracking_id` range instead of by day. Ids must not be null."""
    return stage.table(
        name, expr(f"int(pmod(tracking_id DIV {IDS_PER_RANGE}, {N_RANGE_PARTITIONS}))")
    )


def read_matching_ranges(table: Table, orders: DataFrame) -> DataFrame:
    """Read only the partitions whose id ranges contain at least one of the `orders`."""
    return table.read(table.days_of(orders))


def copy_to_order_range_table(stage: Stage, name: str, lookup_df: DataFrame) -> Table:
    """Copy a static lookup to an order range table, rewriting only when its source files change."""
    table = get_order_range_table(stage, name)
    files = sorted(lookup_df.inputFiles())
    fingerprint_input = repr((files, lookup_df.count())) if files else uuid.uuid4().hex
    fingerprint = hashlib.sha256(fingerprint_input.encode()).hexdigest()
    if table.notes.get("source") != fingerprint:
        table.overwrite(lookup_df.filter(isnotnull("tracking_id")), source=fingerprint)
    return table
