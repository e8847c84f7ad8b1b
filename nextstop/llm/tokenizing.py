"""Encode text as token IDs with a byte-level BPE file from the `tokenizers` library.

Texts are split only where the tokenizer would split them anyway, and each distinct part is encoded
once per task. The resulting IDs are identical to those from encoding the whole text.
"""

from __future__ import annotations

import json
import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nextstop.llm.batches import (
    sizes_to_offsets,
    split_at_byte_positions,
    texts_to_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_CHUNK_BYTES = 4 << 20

CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 150
PARTS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes documents and appends `end_id` to each.

    The tokenizer file is read on the driver and serialized to the executors with the job.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        _validate_byte_level_tokenizer(config)
        added_lengths = {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        byte_lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        } | added_lengths
        self.end_id = end_id
        self.n_ids = max(*byte_lengths, end_id) + 1
        self._token_bytes = np.array(
            [byte_lengths.get(token_id, 0) for token_id in range(self.n_ids)], np.int32
        )
        self._tokenizer: Tokenizer | None = None
        self._cache: dict[str, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as one flat array, with each text's offsets into it."""
        parts = split_at_byte_positions(texts, _find_safe_split_points)
        distinct_parts = parts.distinct.to_numpy(zero_copy_only=False)
        encoded_parts = list(map(self._cache.get, distinct_parts))
        cache_misses = [idx for idx, ids in enumerate(encoded_parts) if ids is None]
        if self._cache_bytes > CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        for start in range(0, len(cache_misses), PARTS_PER_CALL):
            batch_indices = cache_misses[start : start + PARTS_PER_CALL]
            for idx, ids in zip(
                batch_indices,
                self._encode_parts(distinct_parts[batch_indices].tolist()),
            ):
                encoded_parts[idx] = ids

        data, part_offsets = texts_to_bytes(
            pa.array(encoded_parts, pa.binary()).take(parts.codes)
        )
        offsets = part_offsets[parts.bounds] // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(TOKEN_ID_DTYPE), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        if self._tokenizer is None:
            # A task has one core, so the library's thread pool would only add overhead.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
        [encoding] = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        part_offsets = sizes_to_offsets([len(part.encode()) for part in parts])
        split_offsets = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), part_offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        data = ids.tobytes()
        encoded_parts = [
            data[start:end] for start, end in pairwise(split_offsets.tolist())
        ]
        self._cache.update(zip(parts, encoded_parts))
        self._cache_bytes += (
            len(data) + part_offsets[-1] + CACHE_ENTRY_BYTES * len(parts)
        )
        return encoded_parts


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace starts or a comma or period follows a word."""
    prev_bytes = data[:-1]
    spaces = np.flatnonzero(
        ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (prev_bytes > 0x20)
    )
    after_space = (data[spaces] >= 0x80) & np.isin(data[spaces - 1], WIDE_SPACE_BYTES)
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    after_word = np.isin(
        data[punctuation], list((string.ascii_letters + string.digits).encode())
    )
    return np.concatenate([spaces[~after_space], punctuation[after_word]]) + 1


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    spans_split_points = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n,.")
        for token in config["added_tokens"]
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or spans_split_points
    ):
        raise ValueError(
            "a byte-level tokenizer that leaves the text unchanged is needed"
        )
