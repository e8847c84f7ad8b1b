import math
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from nextstop.llm import queries, token_files
from nextstop.llm.elias_fano import EliasFano
from nextstop.llm.token_files import ShardReader, read_token_files, write_token_files
from nextstop.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    CorpusDatabase,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, configured, data_dir


def read_back(spark, path):
    """Return (doc_id, token IDs) pairs in storage order, asserting that offsets are contiguous."""
    rows = sorted(
        read_token_files(spark, str(path)).collect(), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 40)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_range(values, n_copies, data):
    values = sorted(values * n_copies)
    serialized = b"abc" + EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    encoded, end = EliasFano.from_bytes(serialized + b"rest", 3)
    assert end == len(serialized) and encoded.values(0, len(values)).tolist() == values
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_elias_fano_encoded_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    assert [encoded[i] for i in (0, 255, 256, 99_999)] == offsets[
        [0, 255, 256, -1]
    ].tolist()


def test_elias_fano_rejects_decreasing_values_and_out_of_range_index():
    with pytest.raises(ValueError, match="non-decreasing"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1]))[1]


def test_stored_sample_corpus_matches_tokenizer_output(spark, plain_ids):
    db = CorpusDatabase(data_dir("sf0.01"))
    expected = []
    start = 0
    for doc_id, text in db.rows("SELECT doc_id, text FROM documents ORDER BY 1"):
        ids = np.array(plain_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(
        queries.stored_tokens(spark, data_dir("sf0.01")).collect(), expected
    )


def test_edge_case_rows_round_trip_across_shards(spark, encoder, plain_ids, tmp_path):
    rows = [*EDGE_CASE_ROWS, (2**63 - 1, "last"), (-(2**63), "first")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "id", "start", "shard"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest = write_token_files(
            docs, encoder, str(tmp_path), shard_tokens=100
        ).collect()
    actual = read_back(spark, tmp_path)
    expected = [
        (doc_id, plain_ids(text)) for doc_id, text in rows if doc_id is not None
    ]
    assert len(manifest) > 5 and sorted(actual) == sorted(expected)
    assert [doc_id for doc_id, _ in actual] == sorted(doc_id for doc_id, _ in expected)

    raw = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("*.ids")))
    assert np.frombuffer(raw, "<u2").tolist() == [
        token_id for _, ids in actual for token_id in ids
    ]


def test_shard_supports_random_access_with_32_bit_token_ids(
    spark, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "READ_TOKENS", 3)
    texts = {-(2**63): "first of all", 7: "", 2**63 - 1: "last"}
    expected = {
        doc_id: [*plain_ids(text)[:-1], 70_000] for doc_id, text in texts.items()
    }
    encoder = Encoder(resolve_tokenizer_path(queries.BPE_FILE), 70_000)
    [manifest_row] = write_token_files(
        create_documents_df(spark, texts.items()), encoder, str(tmp_path)
    ).collect()
    reader = ShardReader(tmp_path.as_uri(), manifest_row.shard)
    assert {doc_id: reader.document(doc_id).tolist() for doc_id in texts} == expected
    assert dict(read_back(spark, tmp_path)) == expected
    with pytest.raises(KeyError):
        reader.document(8)


def test_ignores_files_from_failed_task_attempt(
    spark, encoder, plain_ids, tmp_path, monkeypatch
):
    write_shards = token_files._write_shards

    def fail_first_attempt(*args):
        yield from write_shards(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stands for a lost executor")

    monkeypatch.setattr(token_files, "_write_shards", fail_first_attempt)
    write_token_files(create_documents_df(spark, [(1, "once")]), encoder, str(tmp_path))
    assert len(list(tmp_path.glob("*.ids"))) == 2
    assert read_back(spark, tmp_path) == [(1, plain_ids("once"))]


def test_empty_corpus_is_readable_and_overwrite_is_rejected(spark, encoder, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), encoder, str(tmp_path)
        ).count()
        == 0
    )
    assert read_back(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, [(1, "more")]), encoder, str(tmp_path)
        )
