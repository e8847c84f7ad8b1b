import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from nextstop.llm import golay, queries
from nextstop.llm.components import connected_components
from nextstop.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_fingerprint_links,
)
from nextstop.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    assert_preserves_input_columns,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, group_rows


def reference_fingerprint(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    majority = ["01"[2 * column.count("1") > len(bits)] for column in zip(*bits)]
    return int("0" + "".join(majority), 2)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_members(rows):
    """Yield each component's minimum doc_id and the (doc_id, fingerprint) pairs of its members."""
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    for group in set(
        map(frozenset, reference_components(range(len(rows)), edges).values())
    ):
        min_id = min({rows[i][0] for i in group} - {None}, default=None)
        yield min_id, [(rows[i][0], f"{fingerprints[i]:016x}") for i in group]


def reference_groups(rows):
    return [
        (*member, min_id)
        for min_id, members in reference_members(rows)
        for member in members
    ]


def get_bucket_keys(fingerprints, max_distance):
    keys, sizes = golay.fuzzy_keys(np.array(fingerprints, np.uint64), max_distance)
    return [
        set(row_keys.tolist()) for row_keys in np.split(keys, np.cumsum(sizes)[:-1])
    ]


@pytest.fixture(scope="module")
def rows():
    """Return the edge-case rows plus a chain of near-duplicates, each dropping one more word."""
    words = generate_text(9, 1500).split()
    return [*EDGE_CASE_ROWS, *[(100 + i, " ".join(words[i:])) for i in range(60)]]


def test_golay_code_is_perfect_and_buckets_are_bounded():
    weights = np.bitwise_count(golay.ERROR_TABLE[:, 0])
    assert np.bincount(weights).tolist() == [1, 23, 253, 1771]
    assert (golay.ERROR_TABLE >= 0).sum() == 10_903


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fingerprints_at_max_distance_share_a_bucket_key(max_distance):
    rng = random.Random(max_distance)
    patterns = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), max_distance)
    ]
    for base in (0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(4)]):
        errors = rng.sample(patterns, min(len(patterns), 2016))
        base_keys, *neighbor_keys = get_bucket_keys(
            [base, *[base ^ error for error in errors]], max_distance
        )
        assert all(base_keys & keys for keys in neighbor_keys)


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_dense_cluster_links_match_all_pairs_comparison(spark, max_distance):
    rng = random.Random(4)
    masks = [sum({1 << rng.randrange(0, 63, 3) for _ in range(4)}) for _ in range(250)]
    fingerprints = sorted(
        {center ^ mask for center in (-77, 2**62 + 12_345) for mask in masks}
    )
    df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    pairs = combinations(fingerprints, 2)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert_same_rows(
        find_fingerprint_links(df, max_distance).distinct().collect(), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(strained):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)] + [(500, i) for i in range(400, 500)]
    edges += [tuple(rng.sample(range(-200, 0), 2)) for _ in range(90)]
    actual = connected_components(
        create_local_df(strained, edges, "a bigint, b bigint")
    ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    groups = [
        {row.node for row in group}
        for group in group_rows(actual, "component").values()
    ]
    assert len(actual) == len(expected) and all(
        expected[min(group)] == group for group in groups
    )


def test_sample_corpus_groups_match_reference(spark):
    texts = CorpusDatabase(data_dir("sf0.01")).rows(
        "SELECT doc_id, text FROM documents"
    )
    result_df = queries.near_duplicate_groups(spark, data_dir("sf0.01"))
    assert_same_rows(result_df.collect(), reference_groups(texts))


def test_edge_case_and_transitive_duplicate_groups_match_reference(strained, rows):
    docs = with_conflicting_columns(
        create_documents_df(strained, rows), "fingerprint", "first"
    )
    actual = find_near_duplicates(docs).collect()
    assert_same_rows(actual, reference_groups(rows))
    groups = [
        {int(row[1], 16) for row in members}
        for members in group_rows(actual, "component_id").values()
    ]
    assert any(
        (a ^ b).bit_count() > 2 for group in groups for a, b in combinations(group, 2)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows), "stays")
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_preserves_input_columns(deduped := deduped.collect())
    assert_same_rows(
        [row[:1] for row in deduped], [group[:1] for group in reference_members(rows)]
    )


def test_empty_input_produces_empty_output(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
