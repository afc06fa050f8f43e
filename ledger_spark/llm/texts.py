"""Utilities for processing batches of whole texts as flat NumPy arrays inside Spark tasks.

Throughout this module, ``offsets`` has ``n + 1`` entries for ``n`` items, and item ``i`` occupies
``offsets[i]:offsets[i + 1]`` of a flat array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# This byte never occurs in valid UTF-8, so it is safe as a separator and as padding.
PAD = 0xFF
# Word delimiters: tab through carriage return, and space.
WHITE_SPACE = "\t\n\v\f\r "

BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets of contiguous items with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of the flat array."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start:start + length`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1].astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.string()
) -> pa.Array:
    """Wrap ``data`` as an Arrow array split at ``offsets``, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def batch_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each no larger than ``batch_bytes`` plus its last text."""
    byte_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    batch_starts = np.flatnonzero(np.diff(byte_starts // batch_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(texts)])
    )


class EncodedWords(NamedTuple):
    """The words of a batch of texts, encoded as indices into a batch-local ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ``WHITE_SPACE`` and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.values, words.offsets.to_numpy().astype(np.int64)


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split texts with ``split_words`` and dictionary-encode the words."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class Tiles:
    """Texts split into fixed-length windows (tiles) for batched input to a neural network.

    Each tile has ``stride`` bytes plus ``margin`` bytes of context from each neighbour. Positions
    outside the text are filled with ``PAD``. Every text produces at least one tile.
    """

    def __init__(self, texts: pa.Array, stride: int, margin: int):
        data, byte_offsets = as_bytes(texts)
        self.counts = np.maximum(1, -(-np.diff(byte_offsets) // stride))
        self._offsets = lengths_to_offsets(self.counts)
        self._owners = offsets_to_parent_indices(self._offsets)
        self._starts = np.arange(len(self._owners)) * stride + self._owners * margin
        padded = np.full(
            len(self._owners) * stride + (len(texts) + 1) * margin, PAD, np.uint8
        )
        for dest, (start, end) in zip(
            self._starts[self._offsets[:-1]] + margin, pairwise(byte_offsets)
        ):
            padded[dest : dest + end - start] = data[start:end]
        self._windows = np.lib.stride_tricks.sliding_window_view(
            padded, stride + 2 * margin
        )

    def groups(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and bytes of all tiles in batches of ``batch_size``."""
        for start in range(0, len(self._starts), batch_size):
            batch = slice(start, start + batch_size)
            yield self._owners[batch], self._windows[self._starts[batch]]

    def pick(self, text_indices: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the bytes of one randomly sampled tile from each of the given texts."""
        tile_indices = self._offsets[text_indices] + rng.integers(
            self.counts[text_indices]
        )
        return self._windows[self._starts[tile_indices]]
