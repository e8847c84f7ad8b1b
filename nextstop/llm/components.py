"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

Each round contracts every node into the member of its neighbourhood with the smallest hash. This
removes a constant fraction of the nodes, so the number of rounds is logarithmic in the size of the
largest component, regardless of its topology. To tolerate skew, the edges of high-degree nodes only
go through partial aggregations and splittable joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from nextstop.operators.joins import broadcast_if_small, lookup_join
from nextstop.sources.scratch import scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return `node` and `component` for every endpoint of the edges (`a`, `b`), ignoring self-loops.

    The component ID is an opaque struct.
    """
    both_directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    edges = scratch_table(
        edge_list.filter("a != b").select(inline(both_directions)).distinct(), "links"
    )
    rounds: list[tuple[DataFrame, int]] = []
    while n_edges := edges.count():
        seed = lit(len(rounds))
        hashed_endpoints = [
            struct(xxhash64(seed, endpoint), col(endpoint).alias("to"))
            for endpoint in "ab"
        ]
        representative = F.min(least(*hashed_endpoints))["to"].alias("to")
        mapping = scratch_table(
            edges.groupBy(col("a").alias("node")).agg(representative), "moves"
        )
        rounds.append((mapping, n_edges))
        for endpoint in "ab":
            lookup = broadcast_if_small(
                mapping.withColumnRenamed("node", endpoint), n_edges
            )
            edges = (
                lookup_join(edges, lookup, [endpoint], "inner")
                .withColumn(endpoint, col("to"))
                .drop("to")
            )
        edges = scratch_table(edges.filter("a != b").distinct(), "links")

    # A component's ID is its final representative and the round in which its last edge was removed.
    labels = edges.select(
        col("a").alias("node"), _make_component_id(0, "a").alias("component")
    )
    n_labels = 0
    for round_no, (mapping, n_edges) in reversed(list(enumerate(rounds))):
        next_labels = broadcast_if_small(
            labels.withColumnRenamed("node", "to"), n_labels
        )
        component = coalesce("component", _make_component_id(round_no, "to")).alias(
            "component"
        )
        labels = lookup_join(mapping, next_labels, ["to"]).select("node", component)
        n_labels = n_edges
    return labels


def _make_component_id(round_no: int, node_col: str) -> Column:
    return struct(lit(round_no).alias("round"), col(node_col).alias("node"))
