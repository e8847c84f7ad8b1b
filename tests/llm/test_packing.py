import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nextstop.llm import queries
from nextstop.llm.packing import (
    build_sequences,
    pack_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from nextstop.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_dir, group_rows


def reference_chunks(rows, plain_ids, capacity):
    for doc_id, text in rows:
        ids = np.array(plain_ids(text), "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_idx, start, end - start, zlib.crc32(
                ids[start:end].tobytes()
            )


def count_sequences(plan, capacity):
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequences = group_rows(sorted(plan, key=lambda row: row.offset), "sequence_id")
    for chunks in sequences.values():
        *offsets, total = accumulate([row.length for row in chunks], initial=0)
        assert [row.offset for row in chunks] == offsets and total <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    gaps = {}
    for item_idx, (bin_id, offset) in enumerate(
        zip(*pack_sum_of_squares(np.array(lengths, int), 12))
    ):
        size = lengths[item_idx]
        candidates = [
            {**gaps, key: gap - size} for key, gap in gaps.items() if gap >= size
        ]
        assert (bin_id == item_idx) == (not candidates) and offset == 12 - gaps.get(
            bin_id, 12
        )
        gaps[bin_id] = 12 - offset - size
        assert not candidates or sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_sum_of_squares_differs_from_best_fit():
    bin_ids, _ = pack_sum_of_squares(np.array([7, 6, 6, 6, 2]), 10)
    assert bin_ids[-1] != 0


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, plain_ids):
    plan = queries.packed_sequences(spark, data_dir("sf0.01")).collect()
    texts = CorpusDatabase(data_dir("sf0.01")).rows(
        "SELECT doc_id, text FROM documents"
    )
    assert_same_rows(
        [row[:5] for row in plan], reference_chunks(texts, plain_ids, 1024)
    )
    assert count_sequences(plan, 1024) < 1.01 * sum(row.length for row in plan) / 1024


def test_packs_edge_case_rows_and_preserves_token_ids(spark, encoder, plain_ids):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "length", "offset", "rank"
    )
    plan = pack_documents(docs, encoder, 200, shard_pieces=4).checkpoint()
    plan_rows = plan.collect()
    assert_same_rows(
        [row[:5] for row in plan_rows], reference_chunks(EDGE_CASE_ROWS, plain_ids, 200)
    )

    sequences = {
        row[0]: row for row in build_sequences(docs, plan, encoder, 200).collect()
    }
    assert len(sequences) == count_sequences(plan_rows, 200)
    assert all(len(row.ids) == 4 * row.n_tokens for row in sequences.values())
    for row in plan_rows:
        assert (
            zlib.crc32(
                sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            )
            == row[4]
        )


def test_document_at_exact_capacity_is_not_split(spark, encoder):
    plan = pack_documents(
        create_documents_df(spark, [(1, "a b c"), (2, "a b c d")]), encoder, 4
    )
    assert sorted(row[:4] for row in plan.collect()) == [
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
    ]


def test_plan_is_independent_of_input_partitioning(spark, encoder):
    docs = create_documents_df(
        spark, [(i % 30, generate_text(i % 30, i % 30)) for i in range(90)]
    )
    plans = [
        pack_documents(docs.repartition(n), encoder, 64, 20).collect() for n in (1, 5)
    ]
    assert_same_rows(*plans)


def test_empty_input_produces_empty_plan(spark, encoder):
    assert pack_documents(create_documents_df(spark, []), encoder, 8).count() == 0


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(spark, [(0,), (8,), (9,), (None,)], "length bigint"), 8
        )
