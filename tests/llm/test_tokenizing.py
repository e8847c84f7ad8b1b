import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextstop.llm import queries, tokenizing
from nextstop.llm.batches import iter_text_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS

SPACES = " \n\t\r\x1c\x85\xa0 ᠎    　"
FRAGMENTS = [*SPACES, *"  aZ9,.'é漢à🙂", "'s", "'re", "<|endoftext|>"]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.fixture(scope="module")
def warm_encoder():
    return queries.default_encoder()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_segmented_encoding_matches_full_text_encoding(warm_encoder, plain_ids, texts):
    assert encode_texts(warm_encoder, texts) == [*map(plain_ids, texts)]


def test_full_cache_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 0)
    for text in [*EDGE_CASE_TEXTS[1:], *EDGE_CASE_TEXTS[1:]]:
        assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokenizing.Encoder(tokenizing.resolve_tokenizer_path("word_bpe_49k.json"), 2)


def test_chunking_preserves_order_without_splitting_texts():
    texts = ["", "abc", "d" * 20, "", "ef", "gh", "ij"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 4)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 4 for chunk in chunks)
