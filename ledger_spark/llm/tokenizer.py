"""Batch text encoding and decoding inside Spark tasks, using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from ledger_spark.llm.texts import (
    WHITE_SPACE,
    as_bytes,
    as_texts,
    batch_slices,
    lengths_to_offsets,
)

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ENCODED_SCHEMA = pa.schema({"text": pa.string(), "ids": TOKEN_IDS_TYPE})
ENCODE_BATCH_BYTES = 2 << 20

EncodeFn = Callable[[pa.Array], pa.ListArray]

_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 40
# The tokenizers library needs roughly 100 times the input size in memory.
_LIBRARY_BATCH_BYTES = 1 << 13
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"
_PUNCTUATION = b'!"#$%&)*,.:;?'
# Contains a word boundary, so it can never occur inside a word.
_WORD_SEPARATOR = "~\n~"
_PROBE_TEXT = "It's  one of the\n\n 1,000 CAFÉS\tin town.\r\nYes"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return a vocabulary's path in a directory present on all nodes (default ``TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set)).take(data)


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and unambiguous word boundaries.

    A word ends where whitespace follows non-whitespace, or where punctuation follows a letter.
    """
    positions = np.flatnonzero(data[1:] < ord("A")) + 1
    prev2 = data[positions - 2]
    prev = data[positions - 1]
    current = data[positions]
    may_follow_space = (prev <= ord(" ")) | (prev >= 0x80) & _is_in_byte_set(
        prev2, _MULTIBYTE_SPACE_BYTES
    )
    at_space = _is_in_byte_set(current, WHITE_SPACE.encode()) & ~may_follow_space
    at_punctuation = _is_in_byte_set(current, _PUNCTUATION) & _is_in_byte_set(
        prev, ascii_letters.encode()
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[positions[at_space | at_punctuation]] = True
    return np.flatnonzero(is_boundary)


def encode_with_cache(
    texts: pa.Array, cached: pa.RecordBatch, encode: EncodeFn
) -> tuple[pa.ListArray, pa.RecordBatch]:
    """Return each text's token ids, encoding only the distinct texts missing from ``cached``.

    ``cached`` holds unique ``text, ids`` rows. New cache entries are also returned in that schema.
    """
    dict_encoded = texts.dictionary_encode()
    dict_indices = pc.index_in(cached["text"], dict_encoded.dictionary)
    hit_indices = dict_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(dict_encoded.dictionary)), hit_indices)
    uncached_texts = dict_encoded.dictionary.take(miss_indices)
    new_entries = pa.record_batch(
        [uncached_texts, encode(uncached_texts)], ENCODED_SCHEMA
    )
    ids = pa.concat_arrays(
        [cached["ids"].filter(dict_indices.is_valid()), new_entries["ids"]]
    )
    row_indices = np.empty(len(ids), np.int32)
    row_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(len(ids))
    return ids.take(row_indices[dict_encoded.indices.to_numpy()]), new_entries


class _WordEncoder:
    """Encodes each distinct word in a batch once, keeping a bounded cache across batches."""

    def __init__(self, tokenizer: Tokenizer):
        # Add a separator token to encode many words per call, which is cheaper than one call each.
        tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id(_WORD_SEPARATOR)
        self._known = pa.RecordBatch.from_pylist([], ENCODED_SCHEMA)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = as_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        ids, new_entries = encode_with_cache(
            as_texts(data, boundaries), self._known, self._encode
        )
        # No eviction is needed: frequent words appear early, so a full cache already holds them.
        if remaining_capacity := _REMEMBERED_WORDS - len(self._known):
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["text"]), _LONGEST_REMEMBERED
            )
            self._known = pa.concat_batches(
                [
                    self._known,
                    new_entries.filter(is_cacheable).slice(0, remaining_capacity),
                ]
            )
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        parts = [np.array([self._separator], np.int32)]
        for batch in batch_slices(words, _LIBRARY_BATCH_BYTES):
            text = _WORD_SEPARATOR.join(
                [*words[batch].to_numpy(zero_copy_only=False), ""]
            )
            parts.append(_encode_with_library(self._tokenizer, text))
        ids = np.concatenate(parts)
        separators = np.flatnonzero(ids == self._separator)
        offsets = (separators - np.arange(len(separators))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separators))


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_with_library(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32
    )


class Codec:
    """Produces the same ids as ``tokenizers``, with no added special tokens, truncation or padding.

    Most vocabularies never merge across word boundaries, so texts are encoded word by word. If that
    changes the ids of a probe text, the codec falls back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = _load_tokenizer(path)
        vocab_size = self._tokenizer.get_vocab_size()
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " and ".join([*added_tokens, _PROBE_TEXT])
        expected = _encode_with_library(self._tokenizer, probe)
        self._by_word = _WordEncoder(self._tokenizer)
        if not np.array_equal(self._by_word(pa.array([probe])).flatten(), expected):
            self._tokenizer = _load_tokenizer(path)
            self._by_word = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_word:
            return self._by_word(texts)
        return pa.array(
            [_encode_with_library(self._tokenizer, text) for text in texts.tolist()],
            TOKEN_IDS_TYPE,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_positions = np.flatnonzero(
            (flat_ids >= 0) & (flat_ids < len(self._tokens))
        )
        offsets = valid_positions.searchsorted(
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ).astype(np.int32)
        if self._tokenizer.decoder is None:
            tokens = self._tokens.take(flat_ids[valid_positions])
            return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")
        rows = np.split(flat_ids[valid_positions], offsets[1:-1])
        texts = [
            self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
            for row in rows
        ]
        return pa.array(texts, pa.string())


@cache
def load_codec(path: str) -> Codec:
    """Load the codec for a vocabulary file, cached per Python worker."""
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Codec(path)
