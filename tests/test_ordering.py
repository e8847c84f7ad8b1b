import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from nextstop.operators import ordering
from nextstop.session import create_local_df
from tests.support import assert_same_rows, configured, group_rows

MEASURES = {
    "place": lambda _: ordering.row_position(),
    "size": lambda _: ordering.group_size(),
    "so_far": ordering.running_sum,
    "least": ordering.group_min,
    "most": ordering.group_max,
    "most_before": ordering.max_before,
}


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 200 + [None] * 100 + [f"cold {i % 60}" for i in range(300)]
    values = [None, None, *range(-5, 6)]
    return [
        (key, None if i == 0 else -i, rng.choice(values)) for i, key in enumerate(keys)
    ]


def reference_window_values(rows):
    for group in group_rows(rows, 0).values():
        group.sort(key=lambda row: (row[1] is not None, row[1]))
        values = [value for _, _, value in group]
        for row_number, row in enumerate(group, 1):
            non_null, running, prior = (
                [value for value in frame if value is not None]
                for frame in (values, values[:row_number], values[: row_number - 1])
            )
            extrema = (
                min(non_null, default=None),
                max(non_null, default=None),
                max(prior, default=None),
            )
            yield (
                *row,
                row_number,
                len(group),
                sum(running) if running else None,
                *extrema,
            )


@pytest.mark.parametrize("session_name", ["spark", "strained"])
def test_window_measures_match_reference_with_and_without_slicing(
    request, session_name, skewed
):
    df = create_local_df(
        request.getfixturevalue(session_name), skewed, "k string, at int, v int"
    )
    measures = {name: factory(col("v")) for name, factory in MEASURES.items()}
    result_df = ordering.OrderedGroups(df, ["k"], ["at"]).annotate(df, **measures)
    assert_same_rows(result_df.collect(), reference_window_values(skewed))


def test_only_skewed_groups_are_split_across_partitions(strained, skewed):
    df = create_local_df(strained, skewed, "k string, at int, v int")
    with configured(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = ordering.annotate_groups(
            df, ["k"], ["at"], place=ordering.row_position()
        )
        groups = group_rows(
            ranked_df.withColumn("task", spark_partition_id()).collect(), "k", "task"
        )
    partitions_per_key = Counter(key for key, _ in groups)
    assert partitions_per_key["hot"] >= 5
    assert partitions_per_key["cold 1"] == 1


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).select(
        (col("id") * 37 % 1000).alias("value")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordering.number_rows(df, [desc("value")], "no", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df.collect(), [(value, 1000 - value) for value in range(1000)]
    )


def test_head_rows_returns_all_rows_when_below_limit(spark):
    df = create_local_df(spark, [("b",), ("a",)], "name string")
    assert ordering.head_rows(df, ["name"]).collect() == [(1, "a"), (2, "b")]
    assert ordering.head_rows(df.limit(0), ["name"]).collect() == []
