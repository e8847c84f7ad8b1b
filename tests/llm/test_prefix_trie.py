"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextstop.llm.prefix_trie import build_prefix_trie
from nextstop.llm.queries import read_table
from nextstop.llm.radix_tree import RadixTree
from nextstop.session import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, data_dir


def create_turns_df(spark, rows):
    df = create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(df, "depth", "id", "place", "layer")


def collect_nodes(trie):
    return trie.with_ending_digests().drop("node_id").collect()


def reference_nodes(rows, empty_conv_ids=()):
    """Yield the expected trie nodes by enumerating every prefix of every conversation."""

    def sort_key(message):
        turn, role, text = message
        return (
            turn is not None,
            turn,
            sha256(f"{len(role)}:{role}:{text}".encode()).digest(),
        )

    conversations = defaultdict(list, {conv_id: [] for conv_id in empty_conv_ids})
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    ids_by_prefix = defaultdict(set)
    ending_ids = defaultdict(set)
    for conv_id, messages in conversations.items():
        path = tuple(message[1:] for message in sorted(messages, key=sort_key))
        ending_ids[path].add(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].add(conv_id)

    n_children = Counter(path[:-1] for path in ids_by_prefix if path)
    n_leaves, words_saved = Counter(), Counter()
    for path, conv_ids in ids_by_prefix.items():
        n_words = len(re.findall("[^ \t-\r]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            n_leaves[path[:depth]] += not n_children[path]
            words_saved[path[:depth]] += (len(conv_ids) - 1) * n_words
    min_ids = {
        path: min(conv_ids - {None}, default=None)
        for path, conv_ids in ids_by_prefix.items()
    }
    for path, conv_ids in ids_by_prefix.items():
        digest = sha256(
            ",".join(map(str, sorted(ending_ids[path] - {None}))).encode()
        ).hexdigest()
        totals = len(conv_ids), n_children[path], n_leaves[path], words_saved[path]
        yield min_ids[path], len(path), (
            min_ids[path[:-1]] if path else None
        ), *totals, digest


def collect_subtree_keys(node, prefix=b""):
    """Return the subtree's (key, value) pairs in traversal order, validating each node's layout."""
    children = node.children()
    key = prefix + node.path
    assert all(node.find(child.path[0]) is child for child in children)
    if key:
        assert node.capacity == min(
            size for size in (0, 4, 16, 48, 256) if size >= len(children)
        )
        assert len(children) > 1 or node.value is not None
    entries = [] if node.value is None else [(key, node.value)]
    return entries + [
        entry for child in children for entry in collect_subtree_keys(child, key)
    ]


@given(
    st.lists(
        st.binary(max_size=2) | st.text("ab", max_size=6).map(str.encode), max_size=80
    )
)
def test_radix_tree_sorts_keys_and_compresses_paths(keys):
    tree = RadixTree()
    expected = {key: i for i, key in enumerate(keys)}
    for i, key in enumerate(keys):
        tree.insert(key, i)
    assert collect_subtree_keys(tree.root) == sorted(expected.items())


def test_node_grows_through_each_layout():
    tree, layouts = RadixTree(), Counter()
    for byte in random.Random(1).sample(range(256), 256):
        tree.insert(b"stem" + bytes([byte]) + b"end", byte)
        layouts[type(tree.root.find(ord("s"))).__name__] += 1
        assert len(collect_subtree_keys(tree.root)) == layouts.total()
    assert layouts == {
        "Node": 1,
        "Node4": 3,
        "Node16": 12,
        "Node48": 32,
        "Node256": 208,
    }


def test_builds_expected_nodes_and_endings(spark):
    greeting = (0, "user", "good morning")
    answer = (1, "bot", "how can I help")
    rows = [(7, *greeting), (7, *answer), (3, *greeting), (3, *answer), (5, *greeting)]
    trie = build_prefix_trie(
        create_turns_df(spark, [*rows, (9, 0, "bot", "good morning")])
    )
    nodes = {row.node_id: row[:7] for row in trie.nodes.collect()}
    assert sorted(nodes.values(), key=lambda row: (row[1], row[0])) == [
        (3, 0, None, 4, 2, 2, 8),
        (3, 1, 3, 3, 1, 1, 8),
        (9, 1, 3, 1, 0, 1, 0),
        (3, 2, 3, 2, 0, 1, 4),
    ]
    endings = {row.conv_id: nodes[row.node_id][:2] for row in trie.endings.collect()}
    assert endings == {7: (3, 2), 3: (3, 2), 5: (3, 1), 9: (9, 1)}


@pytest.mark.parametrize(("session", "sizes"), [("spark", ()), ("strained", (3, 32))])
def test_edge_case_and_branching_conversations_match_reference(request, session, sizes):
    spark = request.getfixturevalue(session)
    rng = random.Random(5)
    conversations = [[]]
    for _ in range(150):
        prefix = rng.choice(conversations)[: rng.randrange(14)]
        conversations.append(
            prefix + rng.choices(["yes", "no no", "a b c"], k=rng.randrange(5))
        )
    conversations.append(["on and on"] * 300)
    rows = [
        (70_000 * i - 10**6, turn, "user", text)
        for i, messages in enumerate(conversations)
        for turn, text in enumerate(messages)
    ]
    rows += [
        (conv_id, turn, None, text)
        for conv_id in (1, 2, None)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, "ab", "c"),
        *[(4, 0, "a", "bc")] * 2,
        (4, 0, "", ""),
        (2, 3, "", ""),
    ]
    conv_ids_df = create_local_df(spark, [(-(2**63),), (1,), (1,)], "conv_id bigint")
    trie = build_prefix_trie(
        create_turns_df(spark, rng.sample(rows, len(rows))), conv_ids_df, *sizes
    )
    assert_same_rows(collect_nodes(trie), reference_nodes(rows, [-(2**63)]))


def test_sample_conversations_match_reference(spark):
    turns_df = read_table(spark, data_dir("sf0.1"), "conversations")
    assert_same_rows(
        collect_nodes(build_prefix_trie(turns_df)), reference_nodes(turns_df.collect())
    )


def test_empty_input_has_no_root_node(spark):
    assert collect_nodes(build_prefix_trie(create_turns_df(spark, []))) == []
    with pytest.raises(ValueError, match="keys"):
        build_prefix_trie(create_turns_df(spark, []), keys_per_tree=10)
