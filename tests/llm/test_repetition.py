from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledger_spark.llm import queries
from ledger_spark.llm.repetition import check_repetition
from ledger_spark.llm.suffix_array import (
    build_lcp_array,
    find_maximal_repeats,
    build_suffix_array,
)
from tests.llm.support import make_documents_df, split_words


def find_covered_positions(symbols, length):
    ngrams = [tuple(symbols[i : i + length]) for i in range(len(symbols) - length + 1)]
    counts = Counter(ngrams)
    starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(length)}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_lcp_and_repeats_match_brute_force(sequence):
    symbols = [*sequence, 0]
    suffix_array = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(symbols), suffix_array).tolist() == [
        0,
        *expected_lcp,
    ]
    repeats = list(map(range, *find_maximal_repeats(np.array(symbols))))
    for length in (1, 3, 8):
        positions = {
            pos for repeat in repeats if len(repeat) >= length for pos in repeat
        }
        assert positions == find_covered_positions(symbols, length)


def make_distinct_words(prefix, count):
    return " ".join(f"{prefix}{i:04}" for i in range(count))


def test_each_threshold_applies_independently(spark):
    def repeat_passage(length, gap):
        passage = make_distinct_words("a", length)
        return f"{passage} {make_distinct_words('b', gap)} {passage}"

    texts = [
        repeat_passage(20, 60),
        repeat_passage(21, 58),
        repeat_passage(250, 2000),
        repeat_passage(251, 2000),
        "w " * 300_000,
    ]
    rows = check_repetition(make_documents_df(spark, enumerate(texts))).collect()
    assert [(row.base_failed, row.kept, row.longest_repeat) for row in rows] == [
        (False, True, 20),
        (False, False, 21),
        (False, True, 250),
        (False, False, 251),
        (True, False, 299_999),
    ]
    assert (rows[0].repeated_spans, rows[0].repeated_fraction) == (
        [(0, 20), (80, 100)],
        0.4,
    )


def test_query_matches_brute_force_ngram_counts(spark, mixed_dir, mixed_texts):
    rows = queries.document_repetition(spark, mixed_dir).collect()
    assert len(rows) == len(mixed_texts)
    for row in rows:
        text = mixed_texts[row.doc_id] or ""
        words, lines = split_words(text), [
            line for line in text.split("\n") if split_words(line)
        ]
        n_chars = sum(map(len, words))
        n_repeated = len(find_covered_positions(words, 3))
        failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        assert row[1:6] == (
            len(words),
            n_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        fraction = sum(
            len(words[pos]) for pos in find_covered_positions(words, 8)
        ) / max(n_chars, 1)
        assert (row.base_failed, row.repeated_fraction) == (failed, fraction)
        assert row.kept == (
            not failed and fraction <= 0.4 and row.longest_repeat <= 250
        )
