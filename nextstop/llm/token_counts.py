"""Count tokens under a unigram language model without materializing them.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct pre-tokens of a chunk of texts into a trie and computes Viterbi forward scores once per
node, level by level. A pre-token's count is read from its terminal node. No shuffle is needed.

Pre-tokens are first split between any two characters that are never adjacent in a vocabulary
piece. Every segmentation has a boundary there, so counts remain exact and the trie stays shallow,
even for scripts written without spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from nextstop.llm.batches import (
    texts_to_code_points,
    split_at_byte_positions,
    is_first_occurrence,
    offsets_to_row_indices,
    factorize_pairs,
    make_struct_array,
    with_text_fields,
)

COUNT_CHUNK_BYTES = 4 << 20

# An out-of-vocabulary character scores this much below the least likely piece.
UNKNOWN_PENALTY = 10.0

SPACE_MARKER = "▁"

_NO_PIECE, _ROOT = 0, 1
_RESULT_SCHEMA = "n_pretokens bigint, n_tokens bigint, log_prob double"


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_pretokens`, and the `n_tokens` and `log_prob` of each text's best segmentation.

    Each text is prefixed with a space but is not otherwise normalized or truncated. A pre-token is
    a run of spaces plus the characters up to the next space. Ties between segmentations are broken
    by the shortest last piece. Null and empty texts yield zeros. Rows are counted independently,
    including duplicates, and other columns are preserved. Empty input returns an empty result.
    """
    return with_text_fields(docs, model.count, _RESULT_SCHEMA, COUNT_CHUNK_BYTES)


class TrieLevel(NamedTuple):
    """The nodes at one depth of a trie, and the words that terminate at them."""

    parent: np.ndarray
    char: np.ndarray
    ended_words: np.ndarray
    terminals: np.ndarray


def trie_levels(words: pa.StringArray) -> Iterator[TrieLevel]:
    """Build a trie of all words and yield it level by level. Node indices are local to a level."""
    chars, offsets = texts_to_code_points(words)
    word_idx = np.flatnonzero(np.diff(offsets))
    node = np.zeros_like(word_idx)
    pos = offsets[word_idx]
    while len(word_idx):
        child = factorize_pairs(node, chars[pos])
        is_new = is_first_occurrence(child)
        is_terminal = pos + 1 == offsets[word_idx + 1]
        yield TrieLevel(
            node[is_new], chars[pos[is_new]], word_idx[is_terminal], child[is_terminal]
        )
        word_idx = word_idx[~is_terminal]
        node = child[~is_terminal]
        pos = pos[~is_terminal] + 1


class UnigramModel:
    """A vocabulary of pieces with log probabilities.

    Unknown characters use byte fallback and count as one token per UTF-8 byte.
    """

    def __init__(self, log_probs: Mapping[str, float]) -> None:
        self.log_probs = dict(log_probs)
        self.unknown = min(log_probs.values()) - UNKNOWN_PENALTY
        chars, offsets = texts_to_code_points(pa.array(list(log_probs)))
        within_piece = np.diff(offsets_to_row_indices(offsets)) == 0
        self._joins = np.unique(_edge_key(chars[:-1], chars[1:])[within_piece])

        # Store the vocabulary in a separate trie, as sorted (state, character) edges.
        piece_scores = np.array(list(log_probs.values()))
        edges = []
        scores = [np.full(2, -np.inf)]
        parent_offset = _ROOT
        n_states = 2
        for level in trie_levels(pa.array(list(log_probs))):
            edges.append(_edge_key(parent_offset + level.parent, level.char))
            scores.append(np.full(len(level.char), -np.inf))
            scores[-1][level.terminals] = piece_scores[level.ended_words]
            parent_offset = n_states
            n_states = n_states + len(level.char)
        self._edges, order = np.unique(np.concatenate(edges), return_index=True)
        self._targets = order + 2
        self._scores = np.concatenate(scores)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the non-special pieces from a SentencePiece model file.

        A BPE model stores merge ranks instead of log probabilities. Its pieces are assigned
        probabilities by Zipf's law, so the counts only approximate those of the BPE tokenizer.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        pieces = [
            piece.replace(SPACE_MARKER, " ") for piece in processor.id_to_piece(ids)
        ]
        return cls(dict(zip(pieces, scores.tolist())))

    def count(self, texts: pa.StringArray) -> pa.StructArray:
        prefix = pc.if_else(pc.equal(texts, ""), "", " ")
        pretokens = split_at_byte_positions(
            pc.binary_join_element_wise(prefix, texts, ""), _find_space_run_starts
        )
        segments = split_at_byte_positions(pretokens.distinct, self._certain_boundaries)
        n_tokens, log_prob = self._forward_over_trie(segments.distinct)
        return make_struct_array(
            n_pretokens=np.diff(pretokens.bounds),
            n_tokens=pretokens.total(segments.total(n_tokens)),
            log_prob=pretokens.total(segments.total(log_prob)),
        )

    def _certain_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets of the character boundaries that no piece can span."""
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        is_known_bigram = pc.is_in(
            pa.array(_edge_key(chars[:-1], chars[1:])), pa.array(self._joins)
        )
        return np.flatnonzero(data & 0xC0 != 0x80)[1:][
            ~is_known_bigram.to_numpy(zero_copy_only=False)
        ]

    def _forward_over_trie(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_tokens = np.zeros(len(words), np.int64)
        log_prob = np.zeros(len(words))
        # One row per node in the current level. Column k holds the best score and token count of
        # the ancestor k levels up, and the vocabulary trie state reached from that ancestor.
        scores = np.zeros((1, 1))
        counts = np.zeros((1, 1), np.int32)
        state = np.full((1, 1), _ROOT)
        for parent, char, ended_words, terminals in trie_levels(words):
            scores = scores[parent]
            counts = counts[parent]
            state = self._step(state[parent], char)
            piece_scores = self._scores[state]
            is_unknown = np.isinf(piece_scores[:, 0])
            piece_scores[is_unknown, 0] = self.unknown
            path_scores = scores + piece_scores
            best_col = path_scores.argmax(axis=1)
            best_idx = np.arange(len(char)), best_col
            n_bytes = 1 + np.searchsorted([0x80, 0x800, 0x10000], char, side="right")
            node_counts = counts[best_idx] + np.where(
                is_unknown & (best_col == 0), n_bytes, 1
            )
            node_scores = path_scores[best_idx]
            n_tokens[ended_words], log_prob[ended_words] = (
                node_counts[terminals],
                node_scores[terminals],
            )

            active_cols = np.flatnonzero(state.any(axis=0))
            scores = np.column_stack([node_scores, scores[:, active_cols]])
            counts = np.column_stack([node_counts, counts[:, active_cols]])
            state = np.column_stack([np.full(len(char), _ROOT), state[:, active_cols]])
        return n_tokens, log_prob

    def _step(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        active = np.nonzero(state)
        edge_keys = _edge_key(state[active], char[active[0]])
        edge_idx = np.searchsorted(self._edges, edge_keys) % len(self._edges)
        state[active] = np.where(
            self._edges[edge_idx] == edge_keys, self._targets[edge_idx], _NO_PIECE
        )
        return state


def _edge_key(state: np.ndarray, char: np.ndarray) -> np.ndarray:
    return state.astype(np.int64) << 32 | char


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
