"""Tests for the Bloom filter and the distance join that uses it as a prefilter."""

import pytest
from pyspark.sql.functions import xxhash64

from nextstop.operators import bloom, features
from nextstop.operators.bloom import BloomFilter
from nextstop.operators.features import join_distance, rekey_distance
from nextstop.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    lookup_join,
)
from nextstop.operators.samples import candidates_with_state
from nextstop.queries.quality import leg_filter_sizing
from nextstop.schemas import LEG_KEY
from nextstop.sources.inputs import Inputs
from nextstop.sources.scratch import materialize
from tests.support import (
    Database,
    assert_same_rows,
    configured,
    data_dir,
    measure_shuffle_bytes,
)


@pytest.mark.parametrize(("max_bytes", "most_wrong"), [(10**6, 0.002), (7_500, 0.28)])
def test_no_false_negatives_and_few_false_positives(
    spark, capsys, monkeypatch, max_bytes, most_wrong
):
    monkeypatch.setattr(bloom, "PAGE_WORDS", 100)
    bloom_filter = BloomFilter.within(max_bytes + 8, 20_000)
    key_hash = xxhash64("id")
    pages_df = bloom_filter.build(spark.range(20_000), key_hash)
    assert pages_df.selectExpr("8 * sum(size(_words))").first()[0] <= max_bytes + 8
    filtered_df = bloom_filter.keep(spark.range(120_000), key_hash, pages_df)
    assert (
        filtered_df.columns == ["id"]
        and measure_shuffle_bytes(filtered_df, capsys) == 0
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < most_wrong * 100_000


def test_filter_is_not_built_when_size_limit_is_too_small():
    assert (
        BloomFilter.within(5_000, 20_000) is None and BloomFilter.within(-96, 0) is None
    )


def test_prefilter_minimizes_shuffle_when_join_keys_exceed_broadcast_threshold(
    spark, capsys, monkeypatch
):
    inputs = Inputs(spark, data_dir("sf0.01"))
    keys_df = materialize(candidates_with_state(inputs.actions).select(*LEG_KEY))
    legs_df = rekey_distance(inputs.distances)
    matched_df = materialize(legs_df.join(keys_df, list(LEG_KEY), "left_semi"))
    monkeypatch.setattr(features, "materialize", lambda df: df)
    conf = {BROADCAST_BYTES_SETTING: 20_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with configured(spark, conf):
        assert not fits_broadcast(spark, keys_df.count())
        joined_dfs = join_distance(keys_df, inputs.distances), lookup_join(
            keys_df, matched_df, LEG_KEY
        )
        unfiltered_df = lookup_join(keys_df, legs_df, LEG_KEY)
        filtered_bytes, ideal_bytes, unfiltered_bytes = (
            measure_shuffle_bytes(df, capsys) for df in (*joined_dfs, unfiltered_df)
        )
    assert_same_rows(joined_dfs[0].collect(), unfiltered_df.collect())
    assert ideal_bytes <= filtered_bytes < 1.03 * ideal_bytes < unfiltered_bytes / 5


def test_larger_filters_produce_fewer_false_positives(spark):
    rows = sorted(leg_filter_sizing(spark, data_dir("sf0.01")).collect())
    count_query = f"SELECT count(*) FROM leg_rows SEMI JOIN candidates USING ({', '.join(LEG_KEY)})"
    assert {row.n_needed for row in rows} == {
        Database(data_dir("sf0.01")).value(count_query)
    }
    pass_counts = [row.n_passed for row in rows]
    assert (
        pass_counts == sorted(pass_counts, reverse=True)
        and pass_counts[-1] < 1.05 * rows[0].n_needed
    )


def test_probe_hashes_key_once(spark):
    df, key_hash = spark.range(1000), xxhash64("id")
    bloom_filter = BloomFilter.within(1 << 20, 10)
    filtered_df = bloom_filter.keep(
        df, key_hash, bloom_filter.build(df.limit(10), key_hash)
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("xxhash64(id")
        == 1
    )
