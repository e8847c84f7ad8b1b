"""Tests for URL filtering. All URLs and rule entries are synthetic."""

import random
import re

from pyspark.sql.functions import col, timestamp_seconds

from nextstop.llm.url_filter import (
    MAX_TIMESTAMP,
    apply_url_rules,
    build_validity_intervals,
)
from nextstop.session import create_local_df
from tests.llm.corpus import assert_preserves_input_columns, with_conflicting_columns
from tests.support import assert_same_rows, get_query_plan

SECONDS_PER_DAY = 86_400


def days_to_timestamps(df, *columns):
    """Convert the given columns from days since the epoch to timestamps."""
    return df.withColumns(
        {name: timestamp_seconds(col(name) * SECONDS_PER_DAY) for name in columns}
    )


def entries(spark, rows):
    ddl = "pattern string, action string, effective_at bigint, expires_at bigint"
    return days_to_timestamps(
        create_local_df(spark, rows, ddl), "effective_at", "expires_at"
    )


def create_captures_df(spark, rows):
    df = create_local_df(spark, rows, "url string, fetched_at bigint, expected string")
    return days_to_timestamps(df, "fetched_at")


def assert_expected_verdicts(result_df, n_rows):
    rows = result_df.collect()
    assert len(rows) == n_rows
    for row in rows:
        assert (row.rule and f"{row.action} {row.rule}") == row.expected, row
        assert row.blocked == (row.action == "block")


def test_builds_validity_intervals_from_rule_entries(spark):
    rows = [
        ("a.test", "block", 10, None),
        ("a.test", "block", 10, None),
        ("http://A.test/", "allow", 10, None),
        ("a.test", "remove", 20, None),
        ("a.test", " Block", 30, 35),
        ("a.test", "allow", 40, 90),
        ("a.test", "block", 50, None),
        ("b.test", "block", 10, 5),
        (None, "block", 10, None),
        ("/path", "block", 10, None),
        ("a.test", None, 15, None),
        ("a.test", "block", None, None),
    ]
    day_micros = SECONDS_PER_DAY * 10**6
    expected = [("block", 10, 20), ("block", 30, 35), ("allow", 40, 50)]
    assert_same_rows(
        build_validity_intervals(entries(spark, rows)).drop("category").collect(),
        [
            ("a.test", action, start * day_micros, end * day_micros)
            for action, start, end in expected
        ]
        + [("a.test", "block", 50 * day_micros, MAX_TIMESTAMP)],
    )


def test_applies_most_specific_active_rule(spark, capsys):
    rules = [
        ("bad.test", "block", 10, None),
        ("bad.test", "remove", 1000, None),
        ("bad.test/docs/", "allow", 20, 30),
        ("shop.bad.test", "block", 25, None),
        ("[::1]", "block", -500, None),
    ]
    rows = [
        ("https://bad.test", 9, None),
        ("https://bad.test", 10, "block bad.test"),
        ("https://bad.test", 10, "block bad.test"),
        ("https://bad.test", 1000, None),
        (" HTTP://me:x@WWW.Bad.Test.:8080/a?b=/docs#c", 999, "block bad.test"),
        ("//bad.test//docs/page", 29, "allow bad.test/docs"),
        ("bad.test/docs?page=2", 30, "block bad.test"),
        ("bad.test/docsets", 29, "block bad.test"),
        ("shop.bad.test/docs", 29, "block shop.bad.test"),
        ("shop.bad.test", 2_000_000, "block shop.bad.test"),
        ("notbad.test", 29, None),
        ("https://bad.test@good.test/bad.test", 29, None),
        ("http://[::1]:80/", -1, "block [::1]"),
        ("a." * 20_000 + "bad.test" + "/b" * 20_000, 29, "block bad.test"),
        ("bad.test", None, None),
        ("", 29, None),
        (None, 29, None),
    ]
    captures_df = with_conflicting_columns(
        create_captures_df(spark, rows), "rule", "capture", "by"
    )
    result_df = apply_url_rules(
        captures_df, with_conflicting_columns(entries(spark, rules), "rule", "ago")
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop", get_query_plan(result_df, capsys)
    )
    assert_expected_verdicts(result_df, len(rows))
    assert_preserves_input_columns(result_df.collect())


def test_random_rule_histories_match_reference_implementation(strained):
    rng = random.Random(7)
    patterns = [
        host + path for host in ("a.test", "x.a.test") for path in ("", "/p", "/p/q")
    ]
    rules = [
        (
            pattern,
            rng.choice(["block", "allow", "remove"]),
            day,
            rng.choice([None, day + 9]),
        )
        for pattern in patterns
        for day in sorted(rng.sample(range(400), 25))
    ]

    def get_expected_verdict(host, path, day):
        latest_rules = {rule[0]: rule for rule in rules if rule[2] <= day}
        for pattern, action, _, expiry in reversed(latest_rules.values()):
            rule_host, slash, rule_path = pattern.partition("/")
            is_match = host.endswith(rule_host) and path.startswith(slash + rule_path)
            if is_match and action != "remove" and day < (expiry or MAX_TIMESTAMP):
                return f"{action} {pattern}"

    hosts = ("a.test", "x.a.test", "y.x.a.test", "b.test")
    paths = ("", "/p", "/p/q/r", "/z")
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(420)) for _ in range(600)
    ]
    rows = [
        (host + path, day, get_expected_verdict(host, path, day))
        for host, path, day in captures
    ]
    result_df = apply_url_rules(
        create_captures_df(strained, rows), entries(strained, rules), period_days=7
    )
    assert_expected_verdicts(result_df, len(rows))


def test_handles_empty_captures_or_rules(spark):
    rules_df = entries(spark, [("a.test", "block", 0, None)]).drop("expires_at")
    assert_expected_verdicts(
        apply_url_rules(create_captures_df(spark, []), rules_df), 0
    )
    captures_df = create_captures_df(spark, [("a.test", 1, None)])
    assert_expected_verdicts(apply_url_rules(captures_df, entries(spark, [])), 1)
