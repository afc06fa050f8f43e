"""Split texts into content-defined chunks and reassemble the chunks' token ids."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from ledger_spark.llm.texts import (
    as_bytes,
    as_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from ledger_spark.llm.tokenizer import EncodeFn, find_word_boundaries

# The Gear rolling hash shifts left and adds a value per byte, so 16 bits cover the last 16 bytes.
_WINDOW = 16
_GEAR = np.array(
    [xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


class _FlatTokenIds:
    """Lists of token ids stored as flat arrays."""

    def __init__(self, lists: pa.ListArray):
        self.lengths = lists.value_lengths().to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        # The sentinel keeps lookups in bounds when the first or last list is empty.
        self.values = np.append(lists.flatten().to_numpy(), np.int32(-1))

    def have(
        self, rows: np.ndarray, affixes: _FlatTokenIds, at_end: bool
    ) -> np.ndarray:
        """Check whether each list in ``rows`` starts with its affix (ends with it if ``at_end``)."""
        length_diffs = self.lengths[rows] - affixes.lengths
        positions = concat_ranges(
            self.offsets[rows] + at_end * length_diffs, affixes.lengths
        )
        mismatches = self.values.take(positions, mode="clip") != affixes.values[:-1]
        return (length_diffs >= 0) & (
            np.bincount(
                offsets_to_parent_indices(affixes.offsets), mismatches, len(rows)
            )
            == 0
        )

    def share_token(self, other: _FlatTokenIds, at_end: bool) -> np.ndarray:
        """Check whether corresponding lists have the same first token (last token if ``at_end``)."""
        tokens, other_tokens = (
            lists.values[lists.offsets[1:] - 1 if at_end else lists.offsets[:-1]]
            for lists in (self, other)
        )
        return (self.lengths > 0) & (other.lengths > 0) & (tokens == other_tokens)


class _BoundarySpans(NamedTuple):
    """Spans around chunk boundaries: the indices of their first and last chunks, their token ids,
    and the token ids of their overlap with those two chunks.
    """

    before: np.ndarray
    after: np.ndarray
    ids: _FlatTokenIds
    tails: _FlatTokenIds
    heads: _FlatTokenIds


class Chunks:
    """Content-defined chunks of a batch of texts. A passage gets the same boundaries in any text."""

    def __init__(self, texts: pa.Array, mean_bytes: int):
        self._data, self._bounds = as_bytes(texts)
        hashes = _GEAR.take(self._data)
        for shift in (1, 2, 4, 8):
            hashes[shift:] += hashes[:-shift] << shift
        candidates = np.flatnonzero(hashes[:-1] < 2**_WINDOW // mean_bytes) + 1
        text_starts = self._bounds[
            self._bounds.searchsorted(candidates, side="right") - 1
        ]
        is_char_boundary = self._data[candidates] & 0xC0 != 0x80
        candidates = candidates[
            is_char_boundary & (candidates - text_starts >= _WINDOW)
        ]
        # Enforce a minimum gap so that text with a short period is not split at every repetition.
        self._joins = candidates[np.diff(candidates, prepend=0) >= _WINDOW]
        self._edges = np.union1d(self._bounds, self._joins)
        self.texts = as_texts(self._data, self._edges)
        self.offsets = self._edges.searchsorted(self._bounds).astype(np.int32)

    def splice(self, ids: pa.ListArray, encode: EncodeFn) -> pa.ListArray:
        """Assemble each text's token ids from the ``ids`` of its independently encoded chunks."""
        chunks = _FlatTokenIds(ids)
        first_chunks, last_chunks, spans, tails, heads = self._repair(chunks, encode)
        # Emit each chunk's tokens outside boundary spans, then the span that starts in it, if any.
        starts, lengths = np.zeros((2, len(chunks.lengths), 2), np.int64)
        starts[:, 0], lengths[:, 0] = chunks.offsets[:-1], chunks.lengths
        starts[last_chunks, 0] += heads.lengths
        lengths[last_chunks, 0] -= heads.lengths
        lengths[first_chunks, 0] -= tails.lengths
        lengths[concat_ranges(first_chunks + 1, last_chunks - first_chunks - 1), 0] = 0
        starts[first_chunks, 1] = len(chunks.values) + spans.offsets[:-1]
        lengths[first_chunks, 1] = spans.lengths
        tokens = np.append(chunks.values, spans.values)[
            concat_ranges(starts.ravel(), lengths.ravel())
        ]
        offsets = lengths_to_offsets(lengths.sum(axis=1))[self.offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), tokens)

    def _repair(self, chunks: _FlatTokenIds, encode: EncodeFn) -> _BoundarySpans:
        """Re-encode a span of words around each chunk boundary, where per-chunk ids can be wrong.

        On each side, the span's overlap with the chunk must encode to exactly the chunk's tokens
        there, and the outermost token must also match the span's. Until both hold, the span doubles
        in width and merges with overlapping spans. In the worst case it covers the whole text.
        """
        splits = self._joins
        text_bounds = self._bounds
        word_bounds = find_word_boundaries(self._data, self._bounds)
        next_word = word_bounds.searchsorted(splits)
        next_text = text_bounds.searchsorted(splits)
        n_words = np.full(len(splits), 2)
        while True:
            starts = np.maximum(
                word_bounds.take(next_word - n_words, mode="clip"),
                text_bounds[next_text - 1],
            )
            ends = np.minimum(
                word_bounds.take(next_word + n_words - 1, mode="clip"),
                text_bounds[next_text],
            )
            starts, ends = np.minimum.accumulate(starts[::-1])[
                ::-1
            ], np.maximum.accumulate(ends)
            is_disjoint = np.ones(len(splits) + 1, bool)
            is_disjoint[1:-1] = starts[1:] >= ends[:-1]
            is_first = is_disjoint[:-1]
            is_last = is_disjoint[1:]
            starts, first_splits, last_splits, ends = (
                starts[is_first],
                splits[is_first],
                splits[is_last],
                ends[is_last],
            )
            first_chunks = self._edges.searchsorted(first_splits) - 1
            last_chunks = self._edges.searchsorted(last_splits)
            ids = encode(
                self._between(
                    np.r_[starts, starts, last_splits], np.r_[ends, first_splits, ends]
                )
            )
            spans, tails, heads = (
                _FlatTokenIds(ids.slice(n * len(starts), len(starts))) for n in range(3)
            )
            left_matches = chunks.have(
                first_chunks, tails, at_end=True
            ) & spans.share_token(tails, at_end=False)
            right_matches = chunks.have(
                last_chunks, heads, at_end=False
            ) & spans.share_token(heads, at_end=True)
            is_valid = (left_matches | np.isin(starts, text_bounds)) & (
                right_matches | np.isin(ends, text_bounds)
            )
            if is_valid.all():
                return _BoundarySpans(first_chunks, last_chunks, spans, tails, heads)
            n_words[~is_valid[np.cumsum(is_first) - 1]] *= 2

    def _between(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return as_texts(
            self._data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )
