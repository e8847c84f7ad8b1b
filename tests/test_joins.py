import pytest
from pyspark.sql.functions import spark_partition_id

from nextstop.operators.joins import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    skew_safe_lookup_join,
    filter_by_keys,
)
from nextstop.session import create_local_df
from tests.support import assert_same_rows, configured, get_query_plan


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(spark.range(1), create_local_df(spark, [(0,)], "id int"), ["id"])


def test_skew_join_optimization_applies_to_aggregated_lookup(spark, capsys):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": 64,
    }
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id DIV 2 AS key").groupBy("key").count()
    with configured(spark, skew_conf):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(joined_df, capsys)


def test_skewed_lookup_key_is_salted_without_changing_results(strained):
    df = create_local_df(strained, enumerate([1, 1, 2, 3, None]), "no int, key int")
    lookup_rows = [(1, "copy")] * 300 + [(2, None)] + [(None, "keyless")] * 100
    lookup_df = create_local_df(strained, lookup_rows, "key int, text string")
    with configured(
        strained, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_rows = (
            skew_safe_lookup_join(df, lookup_df, ["key"])
            .select("*", spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:3] for row in joined_rows], lookup_join(df, lookup_df, ["key"]).collect()
    )
    assert len({row[3] for row in joined_rows if row.key == 1}) >= 5


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_filter_keys_are_broadcast_only_within_size_limit(
    spark, capsys, limit, is_broadcast
):
    with configured(spark, {BROADCAST_BYTES_SETTING: limit}):
        filtered_df = filter_by_keys(
            spark.range(100), spark.range(98, 108), ["id"], n_wanted=10
        )
    assert ("BroadcastHashJoin" in get_query_plan(filtered_df, capsys)) == is_broadcast
    assert_same_rows(filtered_df.collect(), [(98,), (99,)])


def test_filter_keys_are_deduplicated_before_shuffle(strained, capsys):
    keys_df = strained.range(1000).selectExpr("nullif(id % 2, 0) AS id")
    filtered_df = filter_by_keys(
        create_local_df(strained, [(1,), (None,)], "id bigint"), keys_df, ["id"], 1000
    )
    assert "HashAggregate" in get_query_plan(
        filtered_df, capsys
    ) and filtered_df.collect() == [(1,)]
