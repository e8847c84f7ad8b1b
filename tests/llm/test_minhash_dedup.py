import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextstop.llm import hyperminhash, minhash_dedup, queries
from nextstop.llm.batches import sizes_to_offsets, make_list_array
from nextstop.llm.minhash_dedup import SimilarityConfig, group_near_duplicates
from nextstop.llm.shingles import Shingles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_simhash import reference_components
from tests.support import assert_same_rows, data_dir

BIGRAM_SIMILARITY = queries.WORD_PAIR_SIMILARITY


def reference_shingles(text, shingle_size):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {" ".join(words[i : i + shingle_size]) for i in starts}


def reference_groups(rows, similarity):
    """Group near-duplicates by brute force, comparing every pair of documents."""
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for _, text in rows
    ]

    def is_similar(left, right):
        n_common = len(left & right)
        return left and 100 * n_common >= similarity.percent * (
            len(left) + len(right) - n_common
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    components = reference_components(range(len(rows)), edges)
    for i, (doc_id, _) in enumerate(rows):
        canonical_id = min(
            {rows[member][0] for member in components[i]} - {None}, default=None
        )
        yield doc_id, len(shingle_sets[i]), canonical_id, doc_id == canonical_id


def apply_random_edits(words, rng, n_edits):
    edit_positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def random_sketches(rng, n_common, n_unique, n_pairs):
    """Return the sketches and sizes of random set pairs that share `n_common` elements."""
    common, left, right = (
        rng.integers(2**64, size=(n_pairs, n), dtype=np.uint64)
        for n in (n_common, n_unique, n_unique)
    )
    sizes = np.full(n_pairs, n_common + n_unique)
    sets = [np.hstack([common, unique]).ravel() for unique in (left, right)]
    return (
        *[
            hyperminhash.compute_sketches(hashes, sizes_to_offsets(sizes))
            for hashes in sets
        ],
        sizes,
    )


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n", max_size=14), min_size=1, max_size=5), st.integers(1, 4)
)
def test_shingles_are_distinct_word_ngrams(texts, shingle_size):
    shingles = Shingles.of(pa.array(texts), shingle_size)
    shingle_strings = make_list_array(shingles.spelled(), shingles.bounds).to_pylist()
    assert list(map(sorted, shingle_strings)) == [
        sorted(reference_shingles(text, shingle_size)) for text in texts
    ]
    shingle_hash_pairs = set(
        zip(shingles.spelled().to_pylist(), shingles.hashes().tolist())
    )
    assert (
        len(shingle_hash_pairs)
        == len(dict(shingle_hash_pairs))
        == len(set(shingles.hashes().tolist()))
    )


def test_register_stores_leading_zeros_and_mantissa_of_min_hash():
    hashes = np.array([3 << 56 | 0b00010110000001 << 42, 3 << 56 | 1 << 55], np.uint64)
    sketch, empty_sketch = hyperminhash.compute_sketches(hashes, np.array([0, 2, 2]))
    assert sketch[3] == (3 + 1) << 10 | 0b0110000001
    assert np.count_nonzero(sketch) == 1 and not empty_sketch.any()


def test_estimate_corrects_for_random_collisions_between_disjoint_sets():
    left, right, sizes = random_sketches(np.random.default_rng(1), 0, 1500, 4000)
    estimate, _ = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    uncorrected = ((left == right) & (left > 0)).mean()
    assert abs(estimate.mean()) < uncorrected / 4 and uncorrected > 1e-4


@pytest.mark.parametrize("n_own", [1, 5, 40, 300])
def test_sets_at_threshold_share_a_band_and_have_unbiased_estimates(n_own):
    left, right, sizes = random_sketches(
        np.random.default_rng(n_own), 8 * n_own, n_own, 2000
    )
    estimate, n_used_registers = hyperminhash.estimate_jaccard(
        left, right, sizes, sizes
    )
    assert estimate.mean() == pytest.approx(0.8, abs=0.003)
    assert (
        estimate
        > 0.8 - minhash_dedup.ESTIMATE_DEVIATIONS * 0.4 / np.sqrt(n_used_registers)
    ).all()
    rows_per_band = hyperminhash.rows_per_band(0.8, BIGRAM_SIMILARITY.max_miss)
    left_keys, right_keys = (
        hyperminhash.band_keys(sketches, rows_per_band) for sketches in (left, right)
    )
    assert (left_keys == right_keys).any(axis=1).all() and not (
        left_keys[1:] == right_keys[:-1]
    ).any()


def test_groups_match_brute_force_on_sample_corpus(spark):
    rows = CorpusDatabase(data_dir("sf0.01")).rows("SELECT doc_id, text FROM documents")
    result = queries.jaccard_groups(spark, data_dir("sf0.01"))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(result.collect(), reference_groups(rows, BIGRAM_SIMILARITY))


def test_groups_match_brute_force_on_edge_cases_chains_and_large_clusters(
    strained, monkeypatch
):
    rng = random.Random(3)
    words = generate_text(9, 400).split()
    distinct_words = [f"w{i}" for i in range(99)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, 120, 4)]
    texts += [
        apply_random_edits(words[300:], rng, rng.randint(2, 8)) for _ in range(150)
    ]
    texts += [
        "a b c d e",
        "A b c d e f",
        " ".join(distinct_words),
        " ".join(distinct_words[:79]),
        "one",
    ]
    rows = [*EDGE_CASE_ROWS, (99, generate_text(1, 69_000)), *enumerate(texts, 100)]
    # A single leader and tiny blocks force the cross-group search to find many of the edges.
    monkeypatch.setattr(minhash_dedup, "LEADERS_TRIED", 1)
    monkeypatch.setattr(minhash_dedup, "BLOCK_MEMBERS", 4)
    docs = with_conflicting_columns(
        create_documents_df(strained, rows), "size", "digest", "node", "kept"
    )
    assert_same_rows(
        group_near_duplicates(docs, BIGRAM_SIMILARITY).collect(),
        reference_groups(rows, BIGRAM_SIMILARITY),
    )


def test_near_duplicates_and_templated_documents_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(4)
    words = generate_text(7, 300).split()
    template = generate_text(8, 100)
    row_counts = {}
    texts = [apply_random_edits(words, rng, 1) for _ in range(1500)]
    texts += [f"{template} {generate_text(f'own {i}', 25)}" for i in range(1500)]
    original_scratch_table = minhash_dedup.scratch_table
    original_verify = minhash_dedup._verified

    def materialize_and_count(df, name):
        row_counts[name] = (df := original_scratch_table(df, name)).count()
        return df

    monkeypatch.setattr(minhash_dedup, "scratch_table", materialize_and_count)
    monkeypatch.setattr(
        minhash_dedup,
        "_verified",
        lambda pairs, *args: original_verify(
            materialize_and_count(pairs, "pairs"), *args
        ),
    )
    canonical_docs = group_near_duplicates(
        create_documents_df(spark, enumerate(texts))
    ).filter("kept")
    assert sorted(row.doc_id for row in canonical_docs.collect()) == [
        0,
        *range(1500, 3000),
    ]
    assert row_counts["pairs"] + row_counts["asks"] < 2 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="at least one word"):
        SimilarityConfig(shingle_words=0)
    with pytest.raises(ValueError, match="miss links"):
        hyperminhash.rows_per_band(0.01, 1e-8)
