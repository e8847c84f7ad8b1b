import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit

from nextstop.llm import line_dedup
from nextstop.llm.line_buckets import (
    LineBuckets,
    JaccardThreshold,
    difference_lower_bound,
    build_line_sketches,
)
from nextstop.sources.scratch import scratch_table
from tests.llm.corpus import generate_small_vocab_lines

JACCARD_THRESHOLD = JaccardThreshold(4, 5)


def create_sketches_df(spark, lines):
    """Build line sketches with words in hash order, since the filters hold for any global order."""
    words = spark.createDataFrame(
        list(enumerate(lines)), "line bigint, words array<string>"
    )
    hashed = words.selectExpr(
        "line", "transform(array_distinct(words), w -> hash(w)) AS tokens"
    )
    return scratch_table(build_line_sketches(hashed, JACCARD_THRESHOLD), "lines")


def count_candidate_pairs(buckets, sketches):
    bucket_sizes = buckets.entries(sketches, "line").groupBy("bucket").count()
    return bucket_sizes.selectExpr("sum(count * (count - 1) DIV 2)").first()[0]


@pytest.mark.parametrize("middle", [-(2**31), -3, 0, 500])
def test_sketch_lower_bounds_symmetric_difference_for_any_split_point(spark, middle):
    rng = random.Random(middle)
    tokens = [
        [],
        [middle],
        *(rng.sample(range(-99, 99), size) for size in range(1, 120, 4)),
    ]
    lines = spark.createDataFrame(
        list(enumerate(tokens)), "line bigint, tokens array<int>"
    )
    sketches = build_line_sketches(lines, JACCARD_THRESHOLD, middle)
    other_sketches = sketches.toDF(*[f"other_{name}" for name in sketches.columns])
    pairs = sketches.join(
        other_sketches, expr(f"other_line = (line + 1) % {len(tokens)}")
    )
    rows = pairs.withColumn("bound", difference_lower_bound()).collect()
    assert len(rows) == len(tokens) and max(row.bound for row in rows) > 20
    for row in rows:
        assert row.size == len(tokens[row.line])
        assert row.prefix == sorted(tokens[row.line])[: row.size // 5 + 3]
        assert row.bound <= len(set(tokens[row.line]) ^ set(tokens[row.other_line]))


def test_every_similar_pair_shares_a_bucket_keyed_by_up_to_three_words(spark):
    lines = generate_small_vocab_lines(700, seed=1)
    similar_pairs = {
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(map(set, lines)), 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    sketches = create_sketches_df(spark, lines)
    buckets = LineBuckets(JACCARD_THRESHOLD)
    for size_class in (7, 6):
        bucket_keys = (
            buckets._placed(sketches)
            .filter(f"size_class < {size_class}")
            .select("bucket")
        )
        split_buckets = scratch_table(
            bucket_keys.distinct().withColumn("is_split", lit(True)), "full"
        )
        buckets = LineBuckets(JACCARD_THRESHOLD, (*buckets.full, split_buckets))
    entries = buckets.entries(sketches, "line")
    join_condition = JACCARD_THRESHOLD.may_match("a.", "b.") & expr(
        "a.bucket = b.bucket AND a.line < b.line AND NOT coalesce(a.previous = b.previous, false)"
    )
    candidate_pairs = (
        entries.alias("a")
        .join(entries.alias("b"), join_condition)
        .select("a.line", "b.line")
    )
    assert len(similar_pairs) > 200
    assert similar_pairs <= set(map(tuple, candidate_pairs.distinct().collect()))


def test_bucket_splitting_limits_candidate_pairs_as_corpus_grows(spark):
    rng = random.Random(2)
    vocab = [f"w{i}" for i in range(400)]
    for n_lines in (2000, 8000):
        sketches = create_sketches_df(
            spark, [rng.sample(vocab, rng.randint(8, 30)) for _ in range(n_lines)]
        )
        n_pairs = count_candidate_pairs(
            LineBuckets.plan(sketches, JACCARD_THRESHOLD, 16), sketches
        )
        assert (
            n_pairs
            < count_candidate_pairs(LineBuckets(JACCARD_THRESHOLD), sketches) / 5
        )
        assert n_pairs < 60 * n_lines


def test_near_duplicate_buckets_are_flagged_as_skewed_instead_of_split(spark):
    shared_words = [f"w{i}" for i in range(30)]
    sketches = create_sketches_df(
        spark, [[*shared_words, f"own{i}"] for i in range(300)]
    )
    buckets = LineBuckets.plan(sketches, JACCARD_THRESHOLD, 16)
    entries = buckets.entries(sketches, "line").collect()
    assert (
        len(entries) == LineBuckets(JACCARD_THRESHOLD).entries(sketches, "line").count()
    )
    unskewed_sizes = Counter(entry.bucket for entry in entries if not entry.is_crowded)
    assert max(unskewed_sizes.values()) <= 16

    candidate_buckets = line_dedup._find_candidate_buckets(sketches, buckets)
    candidate_entries = set(map(tuple, candidate_buckets.collect()))
    assert len({line for line, _ in candidate_entries}) == 300
    assert {
        (entry.line, entry.bucket) for entry in entries if entry.is_crowded
    } <= candidate_entries
    plan = candidate_buckets._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in node and "(bucket" in node for node in plan.splitlines()
    )


def test_join_tiles_are_bounded_and_cover_every_pair_once(spark):
    def create_entries_df(n_rows):
        sketch_columns = [
            "1L size",
            "0L parity_a",
            "0L parity_b",
            "0 position",
            "0 previous",
        ]
        return spark.range(n_rows).selectExpr(
            "id rank", "1L bucket", "true is_crowded", *sketch_columns
        )

    probes, candidates = line_dedup._assign_join_tiles(
        create_entries_df(200), create_entries_df(300), ["bucket"], 50
    )
    pairs = probes.join(
        candidates.selectExpr("tile", "rank AS other"), "tile"
    ).collect()
    assert len(pairs) == len({(pair.rank, pair.other) for pair in pairs}) == 200 * 300
    assert max(Counter(pair.tile for pair in pairs).values()) < 2 * 50 * 50
