"""Update open waves with late-arriving reports and export closed waves as training data.

Each pending row is matched to the earliest report for its stop. Taking the minimum makes the merge
idempotent and independent of batch order. Each batch overwrites only its own day partitions, in a
single commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from nextstop.functions.actions import in_wave, is_pending, is_test
from nextstop.functions.days import storage_day_from_string
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import annotate_groups, group_min, row_position
from nextstop.reports.outcomes import WAVE_STOP, stop_outcomes
from nextstop.schemas import ACTION, DAY_WAVE_KEY
from nextstop.sources.scratch import materialize, scratch_scope
from nextstop.sources.tables import Stage
from nextstop.sources.text_files import write_csv_files


class OpenWaves:
    """Table of test waves. `seq` is the visit order so far, and `closed` marks completed waves."""

    def __init__(self, stage: Stage) -> None:
        self.table = stage.table(
            "open_waves", storage_day_from_string(col("file_date"))
        )

    @scratch_scope()
    def store(self, actions: DataFrame) -> None:
        """Insert new test wave rows, including late-arriving rows for days already stored.

        Reports are not persisted. If a row arrives after its report, merge that report again.
        """
        incoming = actions.filter(is_test() & in_wave()).select(
            "line_id",
            "file_date",
            *ACTION.columns,
            is_pending().alias("was_pending"),
            lit(None).cast("long").alias("report_id"),
        )
        existing = self.table.read_like(incoming, self.table.days_of(incoming))
        new_rows = materialize(
            incoming.join(existing.select("line_id"), "line_id", "left_anti")
        )
        days = self.table.days_of(new_rows)
        stored = self.table.read_like(new_rows, days).select(new_rows.columns)
        self.table.replace_days(
            _sequence_by_visit_order(stored.unionByName(new_rows)), days
        )

    @scratch_scope()
    def merge(self, reports: DataFrame) -> None:
        """Merge a batch of reports, ignoring those that match no stored wave and stop."""
        days = self.table.days_of(reports) & self.table.days()
        stored = self.table.read(days).drop("seq", "closed")
        new_report = struct("done_time", "report_id").alias("offer")
        joined = lookup_join(
            stored, stop_outcomes(reports).select(*WAVE_STOP, new_report), WAVE_STOP
        )
        stored_values = struct(col("expect_time").alias("done_time"), "report_id")
        stored_report = when(isnotnull("report_id"), stored_values)
        earliest_report = when(col("was_pending"), least("offer", stored_report))
        updates = {
            "expect_time": coalesce(earliest_report["done_time"], "expect_time"),
            "report_id": earliest_report["report_id"],
        }
        self.table.replace_days(
            _sequence_by_visit_order(joined.withColumns(updates).drop("offer")), days
        )

    def release(self, root: str) -> int:
        """Write the closed waves as daily action files under `root` and return the file count."""
        path = concat(lit(f"{ACTION.name}/{ACTION.name}_"), "file_date", lit(".txt"))
        closed_waves = self.table.read().filter("closed").withColumn("file_path", path)
        return write_csv_files(
            closed_waves, root, list(ACTION.columns), [*DAY_WAVE_KEY, "seq"]
        )


def _sequence_by_visit_order(df: DataFrame) -> DataFrame:
    """Add `seq` and `closed`, ordering known rows by line, then reported by time, then pending."""
    still_pending = col("was_pending") & isnull("report_id")
    done_time = when(col("was_pending"), col("expect_time"))
    sort_key = struct("was_pending", still_pending, done_time, "report_id", "line_id")
    sequenced = annotate_groups(
        df.withColumn("turn", sort_key),
        DAY_WAVE_KEY,
        ["turn"],
        seq=row_position(),
        closed=group_min(~still_pending),
    )
    return sequenced.drop("turn")
