"""Match web captures against blocklists and allowlists as of each page's fetch time.

A list is a changelog of timestamped entries: `pattern`, `action` (`block`, `allow` or `remove`),
`effective_at`, and optionally `expires_at` and `category`. A pattern is a host with an optional
path. It matches the host's subdomains and everything under the path. Scheme, user, port, query and
fragment are ignored, and hosts are case-insensitive. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    trim,
    unix_micros,
)

from nextstop.functions.arrays import array_literal
from nextstop.operators.joins import broadcast_if_small, lookup_join
from nextstop.operators.ordering import annotate_groups, max_before
from nextstop.sources.scratch import scratch_table

# In ascending precedence, used to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

PERIOD_DAYS = 90

MAX_TIMESTAMP = (1 << 63) - 1

URL_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and user
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"  # host (group 1) and port
    r"([^?#\s]*)"  # path (group 2)
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return one row per validity interval, with its `rule`, `action`, `category` and bounds.

    An entry is valid over [`valid_from`, `valid_to`), both in epoch microseconds. The interval ends
    at the entry's expiry or the rule's next entry, whichever comes first. Duplicate entries have no
    effect. Entries without a host, a timestamp or a known action are ignored.
    """
    optional_cols = {"expires_at": "timestamp", "category": "string"}
    missing_cols = {
        name: dtype
        for name, dtype in optional_cols.items()
        if name not in entries.columns
    }
    entries = entries.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    )
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    action = lower(trim("action"))
    change = struct(
        array_position(lit(list(ACTIONS)), action).alias("precedence"),
        coalesce(_to_epoch_micros("expires_at"), lit(MAX_TIMESTAMP)).alias("expiry"),
        action.alias("action"),
        "category",
    )
    # Negate the timestamps so that a rule's next change is the maximum over its preceding rows.
    changes = (
        entries.filter(action.isin(*ACTIONS) & (size(labels) > 0))
        .filter(_to_epoch_micros("effective_at").isNotNull())
        .groupBy(
            _build_rule_key(labels, segments).alias("rule"),
            (-_to_epoch_micros("effective_at")).alias("ago"),
        )
        .agg(F.max(change).alias("change"))
    )
    changes_with_next = annotate_groups(
        changes, ["rule"], ["ago"], next_ago=max_before(col("ago"))
    )
    intervals = changes_with_next.selectExpr(
        "rule",
        "change.action",
        "change.category",
        "-ago AS valid_from",
        "least(-next_ago, change.expiry) AS valid_to",
    )
    return intervals.filter("action != 'remove' AND valid_from < valid_to")


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Add `blocked`, plus the best-matching `rule` and its `action`, `category` and `listed_at`.

    `captures` must have `url` and `fetched_at`. Among the rules active at fetch time, the longest
    host takes precedence, then the longest path. A capture with no host, timestamp or matching rule
    is not blocked, and its other added columns are null. URLs may be of any length. Each input row,
    including duplicates, yields one output row and keeps its other columns. Either input may be
    empty.

    The as-of join is keyed on rule and time bin, so a capture is compared only with the intervals
    that overlap its bin of `period_days`, regardless of the length of the rule's history.
    """
    intervals = scratch_table(build_validity_intervals(entries), "list-intervals")
    capture_key = struct(
        col("url").alias("url"), _to_epoch_micros("fetched_at").alias("time")
    )
    keyed_df = captures.select(capture_key.alias("capture"), struct("*").alias("row"))
    timestamped_df = keyed_df.select("capture").filter("capture.time IS NOT NULL")

    def to_period(time_col: str) -> Column:
        return expr(f"{time_col} DIV {period_days * 86_400_000_000}")

    # The calendar range bounds the number of periods. Only those with captures are needed.
    periods = [
        period
        for (period,) in timestamped_df.select(to_period("capture.time"))
        .distinct()
        .collect()
    ]
    overlapping_periods = F.filter(
        array_literal(periods, "array<bigint>"),
        lambda period: period.between(to_period("valid_from"), to_period("valid_to")),
    )
    binned_df = _materialize_join_side(
        intervals.withColumn("period", explode(overlapping_periods)), "binned-intervals"
    )
    candidates = _expand_candidate_rules(timestamped_df, intervals).withColumn(
        "period", to_period("capture.time")
    )
    active_matches = lookup_join(
        candidates, binned_df, ["rule", "period"], "inner"
    ).filter("valid_from <= capture.time AND capture.time < valid_to")
    ranked_rule = struct(
        "n_labels", "n_segments", "rule", "action", "category", "valid_from"
    )
    best_matches = _materialize_join_side(
        active_matches.groupBy("capture").agg(F.max(ranked_rule).alias("by")),
        "verdicts",
    )

    output_row = (
        col("row")
        .withField("blocked", col("by.action").eqNullSafe("block"))
        .withField("rule", col("by.rule"))
        .withField("action", col("by.action"))
        .withField("category", col("by.category"))
        .withField("listed_at", timestamp_micros("by.valid_from"))
    )
    return (
        keyed_df.join(best_matches, "capture", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _expand_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into all (host suffix, path prefix) keys, up to the max rule depth."""
    rule, url = col("rule"), col("capture.url")
    max_depths = intervals.select(
        F.max(size(_host_labels(rule))), F.max(size(_path_segments(rule)))
    )
    max_labels, max_segments = max_depths.first()
    host_suffix = expr("slice(labels, -n_labels, n_labels)")
    return (
        captures.select(
            "capture",
            _host_labels(url).alias("labels"),
            _path_segments(url).alias("segments"),
        )
        .filter("size(labels) > 0")
        .withColumn("n_labels", _explode_depths(1, "labels", max_labels or 1))
        .withColumn("n_segments", _explode_depths(0, "segments", max_segments or 0))
        .withColumn(
            "rule", _build_rule_key(host_suffix, expr("slice(segments, 1, n_segments)"))
        )
        .drop("labels", "segments")
    )


def _explode_depths(min_depth: int, array_col: str, max_depth: int) -> Column:
    return explode(sequence(lit(min_depth), least(size(array_col), lit(max_depth))))


def _materialize_join_side(df: DataFrame, table_name: str) -> DataFrame:
    """Materialize one side of a join, and broadcast it if it is small enough."""
    df = scratch_table(df, table_name)
    n_rows, n_bytes = df.selectExpr(
        "count(*)", "sum(octet_length(to_json(struct(*))))"
    ).first()
    return broadcast_if_small(df, n_rows, n_bytes or 0)


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _build_rule_key(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _to_epoch_micros(time_col: str) -> Column:
    return unix_micros(col(time_col).try_cast("timestamp"))
