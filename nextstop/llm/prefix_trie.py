"""Build a prefix trie over conversations and count the words that prefix sharing would save.

Each turn is identified by a 128-bit hash of its role and text, so the text is never shuffled. A
conversation's key is its turn ids concatenated as big-endian bytes. Keys are deduplicated and
sorted, and each task inserts them in bounded chunks into an adaptive radix tree. A trie node is
emitted at every byte depth that is a multiple of the id length.

A node on the path to the first or last key of a chunk may span other chunks. It is deferred, with
the partial aggregates of its finalized descendants, to a much smaller pass of the same algorithm.

Long conversations are split into segments. Each segment key starts with an anchor, a hash of all
preceding segments, so the segments of one `layer` form separate tries below the previous layer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    expr,
    isnotnull,
    lit,
    lpad,
    octet_length,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextstop.llm.radix_tree import RadixTree
from nextstop.operators.joins import broadcast_if_small, lookup_join, union_tables
from nextstop.operators.ordering import (
    annotate_groups,
    group_size,
    row_position,
    running_sum,
    running_xor,
)
from nextstop.sources.scratch import scratch_result, scratch_table

Batches = Iterator[pa.RecordBatch]

ID_BYTES = 16

TURNS_PER_SEGMENT = 256
KEYS_PER_TREE = 20_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

# Finalized nodes use the fields from `node_id` on. Rows with a `key` are deferred to the next pass.
_FOLD_SCHEMA = (
    f"conv_id bigint, {', '.join(f'{name} bigint' for name in _AGGREGATE_COLUMNS)}, layer bigint, "
    "key binary, words array<int>, "
    "node_id binary, n_turns bigint, parent_conv_id bigint, open_parent binary"
)
_ROWS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, and `endings`, which maps each `conv_id` to its terminal `node_id`.

    A node is a distinct prefix of turns, and its members are the conversations that start with
    that prefix. In addition to `node_id` and `depth`, each node has:

        conv_id, parent_conv_id   minimum member id of the node and of its parent (null for the root)
        n_convs, n_children       number of members and number of children
        n_leaves                  number of leaves in its subtree, including the node itself
        saved_tokens              subtree sum of (words in the node's last turn) * (n_convs - 1)
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        Ids are concatenated in blocks and hashed incrementally, so the full list is never in memory.
        """
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        non_null_endings = self.endings.where(isnotnull("conv_id"))
        blocks = non_null_endings.groupBy(
            "node_id", shiftright("conv_id", 16).alias("block")
        )
        blocks = blocks.agg(joined_ids.alias("ids")).repartition("node_id")
        digests = blocks.sortWithinPartitions("node_id", "block").mapInArrow(
            _digest_blocks, "node_id binary, ends_sha256 string"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return lookup_join(self.nodes, digests, ["node_id"]).fillna(
            empty_digest, "ends_sha256"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = TURNS_PER_SEGMENT,
    keys_per_tree: int = KEYS_PER_TREE,
) -> PrefixTrie:
    """Build the prefix trie from `turns`, with columns `conv_id`, `turn`, `role` and `text`.

    `conversations` may supply additional `conv_id`s; those with no turns belong only to the root.
    Turns are ordered by `turn`, nulls first, with ties broken by turn id. A null role or text is
    treated as empty, long texts are not truncated, and duplicate rows count as separate turns. Rows
    with a null `conv_id` form one conversation, and a node's `conv_id` is null only if that is its
    sole member. Other columns are ignored. Empty input produces no nodes, not even a root.

    `segment_turns` and `keys_per_tree` bound memory per task. In the output they affect only the
    `node_id` values.
    """
    if segment_turns < 1 or keys_per_tree < 8 * (segment_turns + 1):
        raise ValueError(
            "a segment needs a turn, and a tree 8 * (segment_turns + 1) keys"
        )
    build_segments = partial(_build_segments, turns, conversations, segment_turns)
    segments = scratch_result(build_segments, "segments")
    is_long = col("n_turns") >= segment_turns
    keys = _build_segment_keys(segments.where(~is_long), lit(bytes(ID_BYTES)))
    if not segments.where(is_long).isEmpty():
        link_segments = partial(_link_segments, segments.where(is_long), keys_per_tree)
        keys = keys.unionByName(scratch_result(link_segments, "long-conversations"))

    depth = (col("layer") * segment_turns + col("n_turns")).alias("depth")
    nodes = _build_nodes(keys, keys_per_tree).where("layer = 0 OR n_turns > 0")
    terminal_keys = keys.where(f"layer = greatest(n_turns - 1, 0) DIV {segment_turns}")
    return PrefixTrie(
        nodes.select(
            "conv_id", depth, "parent_conv_id", *_AGGREGATE_COLUMNS, "node_id"
        ),
        terminal_keys.select("conv_id", _truncated_sha256(col("key")).alias("node_id")),
    )


def _truncated_sha256(content: Column) -> Column:
    return substring(unhex(sha2(content, 256)), 1, ID_BYTES)


def _build_segments(
    turns: DataFrame, conversations: DataFrame | None, size: int
) -> DataFrame:
    """Split conversations into segments of `size` turns, one row per `conv_id` and `layer`.

    Each row has the turn `ids`, their word counts in `words`, and the conversation's `n_turns`.
    An end marker follows the last turn, so the last segment is never full and may be empty.
    """
    conv_id = col("conv_id").cast("long")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    hashed_turns = turns.select(
        conv_id,
        lit(False).alias("is_end"),
        "turn",
        _truncated_sha256(concat_ws(":", octet_length(role), role, text)).alias("id"),
        regexp_count(text, lit(WORD_PATTERN)).alias("n_words"),
    )
    conv_id_dfs = [
        df.select(conv_id) for df in (turns, conversations) if df is not None
    ]
    end_markers = union_tables(*conv_id_dfs).distinct().withColumn("is_end", lit(True))
    order_by = ["is_end", "turn", "id"]
    numbered_turns = annotate_groups(
        union_tables(hashed_turns, end_markers),
        ["conv_id"],
        order_by,
        place=row_position(),
        n_places=group_size(),
    )
    turn_struct = when(
        ~col("is_end"), struct("place", F.hex("id").alias("id"), "n_words")
    )
    layer = expr(f"(place - 1) DIV {size}").alias("layer")
    segments = numbered_turns.groupBy(
        "conv_id", layer, (col("n_places") - 1).alias("n_turns")
    )
    return segments.agg(
        sort_array(collect_list(turn_struct)).alias("steps")
    ).selectExpr(
        "conv_id",
        "layer",
        "n_turns",
        "unhex(array_join(steps.id, '')) AS ids",
        "steps.n_words AS words",
    )


def _build_segment_keys(segments: DataFrame, anchor: Column) -> DataFrame:
    """Build each segment's `key` and initialize its aggregates as one conversation ending there."""
    aggregates = [
        lit(int(name == "n_convs")).cast("long").alias(name)
        for name in _AGGREGATE_COLUMNS
    ]
    key = concat(anchor, "ids").alias("key")
    return segments.select("conv_id", "layer", "n_turns", key, "words", *aggregates)


def _link_segments(segments: DataFrame, keys_per_tree: int) -> DataFrame:
    """Build segment keys for long conversations, with aggregates that include deeper layers.

    Each trie in a deeper layer is aggregated independently, and the result is propagated up through
    the segments of its minimum `conv_id`. The number of steps is thus independent of the layer count.
    """
    digest = sha2(concat_ws(":", "layer", F.hex("ids")), 256)
    hash_parts = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    running_xors = {
        f"anchor_{i}": running_xor(part) for i, part in enumerate(hash_parts)
    }
    anchor_parts = [
        part.bitwiseXOR(col(name)) for name, part in zip(running_xors, hash_parts)
    ]
    anchor = unhex(concat(*[lpad(F.hex(part), 8, "0") for part in anchor_parts]))
    chained_segments = annotate_groups(segments, ["conv_id"], ["layer"], **running_xors)
    keys = scratch_table(
        _build_segment_keys(chained_segments, anchor), "anchored-segments"
    )

    subtrie_roots = _build_nodes(keys.where("layer > 0"), keys_per_tree).where(
        "n_turns = 0"
    )
    subtrie_aggregates = subtrie_roots.selectExpr(
        "struct(conv_id, layer - 1 AS layer) AS segment",
        "struct(n_children, n_leaves, saved_tokens) AS below",
    )
    indexed_keys = keys.selectExpr(
        "*", "struct(conv_id, layer) AS segment", "-layer AS height"
    )
    accumulated = annotate_groups(
        indexed_keys.join(subtrie_aggregates, "segment", "left"),
        ["conv_id"],
        ["height"],
        n_more_leaves=running_sum(expr("coalesce(below.n_leaves - 1, 0)")),
        saved_below=running_sum(expr("coalesce(below.saved_tokens, 0)")),
    )
    aggregates = {
        "n_children": expr("coalesce(below.n_children, 0)"),
        "n_leaves": expr("n_more_leaves + int(below IS NOT NULL)"),
        "saved_tokens": col("saved_below"),
    }
    return accumulated.withColumns(aggregates).select(keys.columns)


def _build_nodes(keys: DataFrame, keys_per_tree: int) -> DataFrame:
    """Build the finalized trie nodes for `keys`. `n_turns` is the depth below the layer's anchor."""
    schema = StructType.fromDDL(_FOLD_SCHEMA)
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS],
    ]
    nodes_by_pass, n_trees = [], None
    while n_trees != 0:
        distinct_keys = keys.groupBy("key", "layer", "words").agg(*agg_exprs)
        if n_trees is None:
            partitioned_keys = distinct_keys.orderBy("key")
        elif n_trees > 1:
            partitioned_keys = distinct_keys.repartitionByRange(
                n_trees, "key"
            ).sortWithinPartitions("key")
        else:
            partitioned_keys = distinct_keys.repartition(1)
        fold = partial(
            _fold_key_batches, keys_per_tree, n_trees == 1, to_arrow_schema(schema)
        )
        pass_output = scratch_table(
            partitioned_keys.mapInArrow(fold, schema), "trie-nodes"
        )
        nodes_by_pass.append(pass_output.where("key IS NULL").drop("key", "words"))
        keys = pass_output.where("key IS NOT NULL")
        n_trees = 0 if n_trees == 1 else math.ceil(keys.count() / keys_per_tree)

    deferred_nodes = union_tables(nodes_by_pass[0].limit(0), *nodes_by_pass[1:])
    parents = deferred_nodes.selectExpr(
        "node_id AS open_parent", "conv_id AS first_member"
    )
    parents = broadcast_if_small(parents, deferred_nodes.count())
    nodes = lookup_join(union_tables(*nodes_by_pass), parents, ["open_parent"])
    return nodes.withColumn(
        "parent_conv_id", coalesce("parent_conv_id", "first_member")
    )


@dataclass(slots=True)
class _Subtree:
    """Aggregates over the finalized part of a subtree, plus an arbitrary `entry` from it.

    `tops` holds its topmost nodes, whose parent has not been resolved yet.
    """

    entry: dict
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    tops: list[dict] = field(default_factory=list)

    def add(self, other: _Subtree) -> _Subtree:
        self.conv_id = min({self.conv_id, other.conv_id} - {None}, default=None)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens
        self.tops += other.tops
        return self

    def row(self, **fields: object) -> dict:
        aggregates = {
            name: getattr(self, name) for name in ("conv_id", *_AGGREGATE_COLUMNS)
        }
        return {**aggregates, "layer": self.entry["layer"], **fields}


def _fold_key_batches(
    n_keys: int, is_final_pass: bool, schema: pa.Schema, batches: Batches
) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    while chunk := list(islice(entries, n_keys)):
        rows = _fold_tree(
            chunk, () if is_final_pass else (chunk[0]["key"], chunk[-1]["key"])
        )
        while batch := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch, schema)


def _fold_tree(entries: list[dict], boundary_keys: tuple[bytes, ...]) -> Iterator[dict]:
    """Yield one tree's finalized nodes, deferring prefixes of `boundary_keys` as new keys."""
    tree = RadixTree()
    for entry in entries:
        tree.insert(
            entry["key"],
            _Subtree(entry, *itemgetter("conv_id", *_AGGREGATE_COLUMNS)(entry)),
        )

    for node, parent, byte_depth in tree.bottom_up():
        subtree = node.value
        # A compressed path may span zero or more complete turns. The first id is the anchor.
        for n_turns in reversed(
            range(byte_depth // ID_BYTES, (byte_depth + len(node.path)) // ID_BYTES)
        ):
            prefix, word_counts = (
                subtree.entry["key"][: (1 + n_turns) * ID_BYTES],
                subtree.entry["words"],
            )
            node_id = hashlib.sha256(prefix).digest()[:ID_BYTES]
            if any(key.startswith(prefix) for key in boundary_keys):
                yield from ({**child, "open_parent": node_id} for child in subtree.tops)
                if subtree.n_convs:
                    yield subtree.row(key=prefix, words=word_counts[:n_turns])
                subtree = _Subtree(subtree.entry)
            else:
                yield from (
                    {**child, "parent_conv_id": subtree.conv_id}
                    for child in subtree.tops
                )
                subtree.n_leaves = max(subtree.n_leaves, 1)
                subtree.saved_tokens += (subtree.n_convs - 1) * (
                    word_counts[n_turns - 1] if n_turns else 0
                )
                subtree.tops = [subtree.row(node_id=node_id, n_turns=n_turns)]
                subtree.n_children = 1
        parent.value = parent.value.add(subtree) if parent.value else subtree
    yield from tree.root.value.tops


def _digest_blocks(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[dict]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for node_id, node_blocks in groupby(blocks, itemgetter("node_id")):
            digest = hashlib.sha256(next(node_blocks)["ids"].encode())
            for block in node_blocks:
                digest.update(f",{block['ids']}".encode())
            yield {"node_id": node_id, "ends_sha256": digest.hexdigest()}

    rows = iter_digests()
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)
