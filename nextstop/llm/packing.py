"""Pack documents into fixed-length training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with g tokens of remaining capacity. Each piece is placed
to minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps many different gap sizes available, so later pieces often fit exactly. Since all
pieces are known up front, they are placed longest first, and a new sequence is opened only when a
piece fits in no existing one.
"""

from __future__ import annotations

import math
import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from nextstop.llm.batches import (
    sizes_to_offsets,
    make_list_array,
    apply_text_udf,
    offsets_to_row_indices,
    make_struct_array,
)
from nextstop.llm.tokenizing import ENCODE_CHUNK_BYTES, Encoder
from nextstop.operators.joins import lookup_join
from nextstop.operators.ordering import number_rows
from nextstop.sources.scratch import scratch_table

PIECES_PER_SHARD = 50_000


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Return the rows of `split_documents`, each with a `sequence_id` and an `offset` within it.

    Null or empty text encodes to just the EOS token. Every input row is packed, including
    duplicates and rows with a null `doc_id`. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return pack_pieces(split_documents(docs, encoder, capacity), capacity, shard_pieces)


def split_documents(
    docs: DataFrame, encoder: Encoder, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if
    `with_ids` is set, `ids`. Only documents longer than `capacity` are split, and only the first
    piece can be shorter than `capacity`.
    """
    fields = (
        "piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids binary" * with_ids
    )
    split_batch = partial(_split_into_pieces, encoder, capacity, with_ids)
    pieces = apply_text_udf(
        split_batch, f"array<struct<{fields}>>", col("text"), ENCODE_CHUNK_BYTES
    )
    return docs.select("doc_id", inline(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    Pieces are ranked by length, with ties broken by their other columns, and assigned round-robin
    to shards of at most `shard_pieces`. Each shard therefore has the same length distribution and
    is packed independently.
    """
    pieces = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    materialized = scratch_table(
        pieces.withColumn("copy", monotonically_increasing_id()), "pieces"
    )
    length = col("row.length")
    n_short, n_invalid = materialized.select(
        count_if(length < capacity),
        count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    ranked = number_rows(materialized, [length.desc(), "row", "copy"], "rank")
    single_piece_sequences = ranked.selectExpr(
        "row", "rank AS sequence_id", "0L AS offset"
    )
    n_shards = max(1, math.ceil(n_short / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = pack_sum_of_squares(shard["length"].to_numpy(), capacity)
        assignments = {"sequence_id": shard["rank"].take(bin_ids), "offset": offsets}
        return pa.table({"row": shard["row"], **assignments})

    short_pieces = ranked.filter(length < capacity).select("row", "rank", length)
    packed = short_pieces.groupBy(col("rank") % n_shards).applyInArrow(
        pack_shard, single_piece_sequences.schema
    )
    all_pieces = packed.unionByName(single_piece_sequences.filter(length == capacity))
    return all_pieces.select("row.*", "sequence_id", "offset")


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in the given order and return each item's bin ID and offset.

    A bin's ID is the index of its first item. Ties are broken in favor of the smallest gap.
    """
    bin_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a bin with each gap size. Full bins are
    # excluded from the sum.
    removal_cost = np.full(capacity + 1, np.inf)
    insertion_cost = np.ones(capacity)
    insertion_cost[0] = 0

    def update_costs(gap: int) -> None:
        n_bins = len(bins_by_gap[gap])
        removal_cost[gap] = 1 - 2 * n_bins if n_bins else np.inf
        insertion_cost[gap] = 1 + 2 * n_bins

    for item, length in enumerate(lengths.tolist()):
        gap = length + int(
            (removal_cost[length:] + insertion_cost[: capacity - length + 1]).argmin()
        )
        if removal_cost[gap] == np.inf:
            gap, bin_ids[item] = capacity, item
        else:
            bin_ids[item] = bins_by_gap[gap].pop()
            update_costs(gap)
        offsets[item] = capacity - gap
        if gap > length:
            bins_by_gap[gap - length].append(bin_ids[item])
            update_costs(gap - length)
    return bin_ids, offsets


def build_sequences(
    docs: DataFrame, plan: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Execute a `pack_documents` plan, returning `sequence_id`, `n_tokens` and unpadded `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Texts are tokenized again here so that token
    IDs do not have to be stored or shuffled during planning.

    `docs` must be the same rows that were packed. Null or empty text encodes to just the EOS token,
    and long text spans several sequences. Duplicate rows and rows with a null `doc_id` each fill
    their own positions. Other columns are ignored, and an empty plan returns no sequences.
    """
    join_key = struct("doc_id", "piece", "ids_crc32").alias("key")
    pieces = split_documents(docs, encoder, capacity, with_ids=True).select(
        join_key, "ids"
    )
    assignments = plan.select(join_key, "sequence_id", "offset", "length")
    joined = lookup_join(assignments, pieces.dropDuplicates(["key"]), ["key"], "inner")
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return joined.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )


def _split_into_pieces(
    encoder: Encoder, capacity: int, with_ids: bool, texts: pa.StringArray
) -> pa.ListArray:
    ids, token_offsets = encoder.encode(texts)
    n_tokens = np.diff(token_offsets)
    n_pieces = -(-n_tokens // capacity)
    piece_offsets = sizes_to_offsets(n_pieces)
    doc_index = offsets_to_row_indices(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
    start = np.maximum(end - capacity, 0)
    token_chunks = [
        ids[lo:hi] for lo, hi in pairwise(sizes_to_offsets(end - start).tolist())
    ]
    fields = {"ids_crc32": np.fromiter(map(zlib.crc32, token_chunks), np.int64)}
    if with_ids:
        fields["ids"] = pa.array(
            [chunk.tobytes() for chunk in token_chunks], pa.binary()
        )
    rows = make_struct_array(
        piece=piece_index.astype(np.int32), start=start, length=end - start, **fields
    )
    return make_list_array(rows, piece_offsets)
