"""Find near-duplicate documents by the Jaccard similarity of their shingles, using HyperMinHash.

1. Sketch every text in a single pass, and deduplicate identical texts into one node.
2. Bucket nodes by LSH bands of their registers. Nodes that share a small bucket are candidates.
3. Use the collision-corrected estimate to drop most false positives before any text is shuffled.
4. Verify the remaining pairs on the actual shingles and compute connected components.

Near-identical texts, or texts that share a template, produce oversized ("crowded") buckets. Nodes
are not paired within those buckets. They go through an exact prefix filter instead: each node is
first compared with a few leaders, then only with the other groups that it could match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from nextstop.llm import hyperminhash
from nextstop.llm.batches import (
    make_list_array,
    apply_text_udf,
    sanitize_text,
    make_struct_array,
    texts_to_bytes,
)
from nextstop.llm.components import connected_components
from nextstop.llm.shingles import Shingles
from nextstop.operators.joins import lookup_join, prefilter_by_keys
from nextstop.sources.scratch import scratch_result, scratch_table

# Buckets with more nodes than this are treated as crowded.
MAX_SMALL_BUCKET_SIZE = 8

# Reject a candidate if its estimate is more than this many standard deviations below the threshold.
ESTIMATE_DEVIATIONS = 6.5

LEADERS_TRIED = 3

# Groups are split into blocks of about this many members for comparison with non-members.
BLOCK_MEMBERS = 256

_SIZE_FILTER_SQL = "size <= other_reach AND other_size <= reach"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match settings: texts match if their shingles' Jaccard similarity is at least `percent`%.

    The LSH bands are sized so that a pair exactly at the threshold is missed with a probability of
    about `max_miss` or less. There are no false positives.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and percent must be 1 to 100"
            )

    def sketch(self, text: Column) -> Column:
        """Return a struct of the shingle set's exact `size` and its HyperMinHash `registers`."""
        schema = "size bigint, registers binary"
        return apply_text_udf(partial(_sketch_texts, self.shingle_words), schema, text)

    def band_keys(self, registers: Column) -> Column:
        rows_per_band = hyperminhash.rows_per_band(self.percent / 100, self.max_miss)

        def compute_band_keys(batch: pa.Array) -> pa.Array:
            keys = hyperminhash.band_keys(_decode_sketches(batch), rows_per_band).view(
                np.int64
            )
            return make_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
            )

        return arrow_udf(compute_band_keys, "array<bigint>")(registers)

    def is_plausible(self) -> Column:
        """Check whether two sets could meet the threshold, based on their sketches and sizes."""
        threshold = self.percent / 100

        def check_estimate(
            left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array
        ) -> pa.Array:
            estimate, n_used = hyperminhash.estimate_jaccard(
                _decode_sketches(left),
                _decode_sketches(right),
                n_left.to_numpy(),
                n_right.to_numpy(),
            )
            std_dev = np.sqrt(max(threshold * (1 - threshold), 0.05) / n_used)
            return pa.array(estimate >= threshold - ESTIMATE_DEVIATIONS * std_dev)

        return arrow_udf(check_estimate, "boolean")(
            "registers", "other_registers", "size", "other_size"
        )

    def shingle_hashes(self, text: Column) -> Column:
        return apply_text_udf(
            partial(_get_shingle_hashes, self.shingle_words), "array<bigint>", text
        )

    def shingles(self, text: Column) -> Column:
        return apply_text_udf(
            partial(_get_shingle_strings, self.shingle_words), "array<string>", text
        )

    def holds(self, shingles: Column, other_shingles: Column) -> Column:
        """Check whether two full shingle sets, of `size` and `other_size`, meet the threshold."""
        n_common = size(array_intersect(shingles, other_shingles)).cast("long")
        return (100 + self.percent) * n_common >= self.percent * expr(
            "size + other_size"
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` is true if
    that is the row's own ID. Null or blank text has no shingles and matches nothing; long text is
    never truncated. Duplicate input rows are preserved. `component_id` is null only if the
    component has no non-null `doc_id`. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    texts = docs.select("doc_id", sanitize_text(col("text")).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketch = inline(array(similarity.sketch(col("text"))))
    sketches = scratch_table(texts.select("doc_id", "digest", sketch), "sketches")
    min_ids = scratch_result(
        partial(_get_component_min_ids, sketches, texts, similarity), "first-ids"
    )

    component_id = when(col("size") > 0, col("first")).otherwise(col("doc_id"))
    return lookup_join(sketches.drop("registers"), min_ids, ["digest"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def _get_component_min_ids(
    rows: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each non-blank text's `digest` to the smallest `doc_id` in its component (`first`)."""
    nodes = rows.filter("size > 0").groupBy("digest", "size", "registers")
    nodes = nodes.agg(F.min("doc_id").alias("first"))
    nodes = scratch_table(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    members = _get_bucket_members(nodes, similarity)
    candidate_nodes = _get_candidate_nodes(members, nodes, texts)
    crowded_nodes = candidate_nodes.filter("is_crowded")
    prefix_index = _build_prefix_index(crowded_nodes, similarity)

    candidate_pairs = _small_bucket_pairs(members, candidate_nodes).union(
        _leader_pairs(prefix_index)
    )
    groups = _groups(_verified(candidate_pairs, nodes, candidate_nodes, similarity))
    merged_groups = _groups(
        _find_cross_group_links(prefix_index, groups, crowded_nodes, similarity)
    )

    labeled_nodes = nodes.select("node", "digest", "first")
    for group_mapping in (groups, merged_groups):
        labeled_nodes = _with_group(labeled_nodes, group_mapping).selectExpr(
            "group.id AS node", "digest", "first"
        )
    labeled_nodes = scratch_table(labeled_nodes, "roots")
    min_ids = labeled_nodes.groupBy("node").agg(F.min("first").alias("first"))
    return lookup_join(labeled_nodes.drop("first"), min_ids, ["node"], "inner").drop(
        "node"
    )


def _get_bucket_members(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node`, band `key` and bucket size `count` for buckets with more than one node."""
    entries = nodes.select(
        "node", explode(similarity.band_keys(col("registers"))).alias("key")
    )
    shared_buckets = entries.groupBy("key").count().filter("count > 1")
    return _prefiltered_inner_join(entries, shared_buckets, "key", "bucket-members")


def _get_candidate_nodes(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return nodes that share a bucket, with `size`, `text` and whether any bucket `is_crowded`."""
    crowded_flags = members.groupBy("node").agg(
        (F.max("count") > MAX_SMALL_BUCKET_SIZE).alias("is_crowded")
    )
    candidate_nodes = crowded_flags.join(nodes.select("node", "digest", "size"), "node")
    return _prefiltered_inner_join(
        texts.select("digest", "text"),
        candidate_nodes,
        "digest",
        "suspects",
        distinct=True,
    )


def _prefiltered_inner_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    scratch_name: str,
    distinct: bool = False,
) -> DataFrame:
    """Materialize an inner join with a much smaller table, prefiltering to reduce the shuffle."""
    table = scratch_table(table, f"{scratch_name}-keys")
    rows = prefilter_by_keys(rows, table, [key], table.count()) or rows
    rows = rows.distinct() if distinct else rows
    return scratch_table(lookup_join(rows, table, [key], "inner"), scratch_name)


def _small_bucket_pairs(members: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return (`node`, `other_node`) pairs that share a small bucket.

    Pairs of two crowded nodes are skipped because the prefix filter handles them.
    """
    crowded_flags = suspects.select("node", "is_crowded")
    small_bucket_members = members.filter(col("count") <= MAX_SMALL_BUCKET_SIZE).join(
        crowded_flags, "node"
    )
    sorted_nodes = sort_array(collect_list(struct(crowded_flags.columns))).alias(
        "nodes"
    )
    buckets = (
        small_bucket_members.groupBy("key").agg(sorted_nodes).select("nodes").distinct()
    )
    pairs = buckets.withColumn("a", explode("nodes")).withColumn("b", explode("nodes"))
    pairs = pairs.filter("a.node < b.node AND NOT (a.is_crowded AND b.is_crowded)")
    return pairs.selectExpr("a.node", "b.node AS other_node").distinct()


def _verified(
    pairs: DataFrame,
    nodes: DataFrame,
    suspects: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges (`a`, `b`) for pairs that pass the sketch estimate and then the exact check."""
    with_sketches = _join_both_sides(pairs, nodes.select("node", "size", "registers"))
    plausible_pairs = with_sketches.filter(similarity.is_plausible()).drop(
        "registers", "other_registers"
    )
    with_texts = _join_both_sides(plausible_pairs, suspects.select("node", "text"))
    shingle_sets = [similarity.shingles(col(name)) for name in ("text", "other_text")]
    # The generator blocks predicate pushdown, so the joins shuffle texts instead of shingle sets.
    checked_pairs = with_texts.select(
        "*", explode(array(similarity.holds(*shingle_sets))).alias("is_link")
    )
    return checked_pairs.filter("is_link").selectExpr("node AS a", "other_node AS b")


def _join_both_sides(pairs: DataFrame, table: DataFrame) -> DataFrame:
    other_table = table.toDF(*[f"other_{name}" for name in table.columns])
    return lookup_join(
        lookup_join(pairs, table, ["node"], "inner"),
        other_table,
        ["other_node"],
        "inner",
    )


def _build_prefix_index(
    crowded_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Index each shingle hash (`token`) that could be the rarest one a node shares with a match.

    All other shared shingles must then be more frequent. This bounds the overlap, and therefore the
    size of the matching node, which is at most `reach`. A text with enough unique content gets no
    entries, regardless of any template it shares.
    """
    hashes = explode(similarity.shingle_hashes(col("text"))).alias("token")
    tokens = crowded_nodes.select("node", "size", hashes)
    shared_tokens = lookup_join(
        tokens, tokens.groupBy("token").count().filter("count > 1"), ["token"], "inner"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "token")
    percent = similarity.percent
    entries = shared_tokens.withColumn(
        "overlap", row_number().over(frequency_window)
    ).selectExpr(
        "node",
        "size",
        "token",
        f"{100 + percent}L * overlap DIV {percent} - size AS reach",
    )
    return scratch_table(
        entries.filter(f"100 * reach >= {percent} * size"), "prefix-entries"
    )


def _leader_pairs(prefix_index: DataFrame) -> DataFrame:
    """Pair each node with up to `LEADERS_TRIED` leaders, preferring those that lead most tokens.

    A token's leader is the node with the highest `reach / size` ratio.
    """
    leader = expr("max(struct(reach / size AS spare, node, size, reach))")
    leaders = (
        prefix_index.groupBy("token")
        .agg(leader.alias("lead"))
        .select("token", "lead.*")
    )
    leaders = leaders.toDF("token", "spare", "other_node", "other_size", "other_reach")
    with_leaders = lookup_join(prefix_index, leaders, ["token"], "inner")
    with_leaders = with_leaders.filter(
        f"node != other_node AND {_SIZE_FILTER_SQL}"
    ).groupBy("node", "other_node")
    scored = with_leaders.agg(
        count("*").alias("n_tokens"), F.max("spare").alias("spare")
    )
    score_window = Window.partitionBy("node").orderBy(
        desc("n_tokens"), desc("spare"), "other_node"
    )
    ranked = scored.withColumn("place", row_number().over(score_window))
    return ranked.filter(col("place") <= LEADERS_TRIED).select("node", "other_node")


def _find_cross_group_links(
    prefix_index: DataFrame,
    groups: DataFrame,
    crowded_nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return all matches missed by the leader pass, as edges (`a`, `b`) between group IDs.

    Each node probes every larger group that passes the prefix filter. The semi join stops scanning
    a block at the first matching member, so it never emits individual pairs.
    """
    prefix_index = scratch_table(_with_group(prefix_index, groups), "grouped-entries")
    group_index = prefix_index.groupBy("token", col("group").alias("asked")).agg(
        F.min("size").alias("other_size"), F.max("reach").alias("other_reach")
    )
    probes = lookup_join(prefix_index, group_index, ["token"], "inner").filter(
        f"group < asked AND {_SIZE_FILTER_SQL}"
    )
    probes = scratch_table(probes.select("node", "group", "asked").distinct(), "asks")

    shingles = similarity.shingles(col("text"))
    n_blocks = ceil(col("asked.n_members") / BLOCK_MEMBERS)
    probe_nodes = lookup_join(probes, crowded_nodes, ["node"], "inner").withColumn(
        "shingles", shingles
    )
    probe_nodes = probe_nodes.withColumn(
        "block", explode(sequence(lit(0), n_blocks - 1))
    )
    members = _with_group(crowded_nodes, groups).withColumnRenamed("group", "asked")
    members = lookup_join(
        members, probes.select("asked").distinct(), ["asked"], "inner"
    ).select(
        col("asked.id").alias("other_group"),
        pmod(xxhash64("node"), n_blocks).alias("other_block"),
        col("size").alias("other_size"),
        shingles.alias("other_shingles"),
    )
    same_block = expr("asked.id = other_group AND block = other_block")
    is_match = similarity.holds(col("shingles"), col("other_shingles"))
    matched = probe_nodes.join(
        members.hint("merge"), same_block & is_match, "left_semi"
    )
    return matched.selectExpr("group.id AS a", "asked.id AS b")


def _groups(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` to a `group`: its component's `n_members` and lowest node `id`."""

    def label_components() -> DataFrame:
        labels = scratch_table(connected_components(edges), "components")
        group = struct(count("*").alias("n_members"), F.min("node").alias("id")).alias(
            "group"
        )
        component_groups = labels.groupBy("component").agg(group)
        return lookup_join(labels, component_groups, ["component"], "inner").drop(
            "component"
        )

    return scratch_result(label_components, "groups")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    singleton_group = expr("struct(1L AS n_members, node AS id)")
    return lookup_join(rows, groups, ["node"]).withColumn(
        "group", coalesce("group", singleton_group)
    )


def _sketch_texts(width: int, texts: pa.StringArray) -> pa.StructArray:
    shingles = Shingles.of(texts, width)
    sketches = hyperminhash.compute_sketches(shingles.hashes(), shingles.bounds)
    registers = pa.array([sketch.tobytes() for sketch in sketches], pa.binary())
    return make_struct_array(size=np.diff(shingles.bounds), registers=registers)


def _decode_sketches(registers: pa.Array) -> np.ndarray:
    data, _ = texts_to_bytes(registers.cast(pa.binary()))
    return data.view(hyperminhash.REGISTER_DTYPE).reshape(-1, hyperminhash.N_BUCKETS)


def _get_shingle_hashes(width: int, texts: pa.StringArray) -> pa.ListArray:
    shingles = Shingles.of(texts, width)
    return make_list_array(shingles.hashes().view(np.int64), shingles.bounds)


def _get_shingle_strings(width: int, texts: pa.StringArray) -> pa.ListArray:
    shingles = Shingles.of(texts, width)
    return make_list_array(shingles.spelled(), shingles.bounds)
