"""Quality rules for repetition within a text, measured with a word-level suffix array."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    greatest,
    lit,
    regexp_count,
    size,
    split,
)

from ledger_spark.llm.columns import annotate, sanitized_text
from ledger_spark.llm.suffix_array import find_maximal_repeats
from ledger_spark.llm.texts import (
    WHITE_SPACE,
    EncodedWords,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_repeat_words bigint, repeated_chars bigint, "
    "longest_repeat bigint, repeated_spans array<struct<start: bigint, end: bigint>>"
)
_BATCH_BYTES = 1 << 18


class RepetitionRules(NamedTuple):
    """Thresholds a text must meet to be kept. All lengths are in words."""

    min_words: int = 50
    # Short phrases repeat in normal prose, so they get a higher threshold than passages.
    phrase_length: int = 3
    max_phrase_percent: int = 50
    passage_length: int = 8
    max_repeated_fraction: float = 0.4
    max_repeat_length: int = 250


def _find_repeats(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Find maximal repeats within each text, giving each a disjoint alphabet and end sentinel."""
    n_texts = len(words.offsets) - 1
    offsets = words.offsets + np.arange(n_texts + 1)
    text_indices = offsets_to_parent_indices(offsets).astype(np.int64)
    starts, ends = find_maximal_repeats(
        text_indices << 32 | np.insert(words.ids + 1, words.offsets[1:], 0)
    )
    return starts - text_indices[starts], ends - text_indices[starts]


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Drop intervals shorter than ``min_length`` and merge the remaining ones that overlap."""
    long_enough = ends - starts >= min_length
    starts = starts[long_enough]
    ends = ends[long_enough]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> list:
    words = dictionary_encode_words(texts)
    text_indices = offsets_to_parent_indices(words.offsets)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    )
    starts, ends = _find_repeats(words)
    phrase_starts, phrase_ends = _merge_intervals(starts, ends, rules.phrase_length)
    passage_starts, passage_ends = _merge_intervals(starts, ends, rules.passage_length)

    def aggregate_by_text(
        ufunc: np.ufunc, positions: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        aggregates = np.zeros(len(texts), np.int64)
        ufunc.at(aggregates, text_indices[positions], values)
        return aggregates

    text_starts = words.offsets[text_indices[passage_starts]]
    spans = pa.StructArray.from_arrays(
        [passage_starts - text_starts, passage_ends - text_starts], ["start", "end"]
    )
    return [
        np.diff(words.offsets),
        np.diff(char_offsets[words.offsets]),
        aggregate_by_text(np.add, phrase_starts, phrase_ends - phrase_starts),
        aggregate_by_text(
            np.add,
            passage_starts,
            char_offsets[passage_ends] - char_offsets[passage_starts],
        ),
        aggregate_by_text(np.maximum, starts, ends - starts),
        pa.ListArray.from_arrays(
            passage_starts.searchsorted(words.offsets).astype(np.int32), spans
        ),
    ]


def check_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag for texts that pass the rules.

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their characters, and ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in repeated phrases, including the first occurrence.
      ``base_failed`` is true if their percentage is too high or the text has too few words.
    - ``repeated_spans`` holds the word ranges covered by repeated passages, ``repeated_chars``
      counts their characters, and ``repeated_fraction`` divides that count by ``word_chars``.
    - ``longest_repeat`` is the word count of the longest repeat; occurrences may overlap.

    Null and empty texts have no words and are not kept. Texts are never truncated, and thresholds
    are inclusive. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with the same names are overwritten.
    """
    metrics_df = annotate(
        docs,
        lambda texts: _compute_metrics(texts, rules),
        _METRICS_SCHEMA,
        _BATCH_BYTES,
    )
    lines = F.filter(
        split(sanitized_text(), "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )
    n_words = col("n_words")
    exceeds_phrase_limit = (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    base_failed = (n_words < rules.min_words) | exceeds_phrase_limit
    repeated_fraction = col("repeated_chars") / greatest("word_chars", lit(1))
    repeat_too_long = col("longest_repeat") > rules.max_repeat_length
    return metrics_df.withColumns(
        {
            "n_symbols": regexp_count(sanitized_text(), lit("[#*$%&|<>]")).cast(
                "bigint"
            ),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("bigint"),
            "repeated_fraction": repeated_fraction,
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | repeat_too_long
                | (repeated_fraction > rules.max_repeated_fraction)
            ),
        }
    )
