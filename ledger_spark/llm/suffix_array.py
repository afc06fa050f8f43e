"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences.

A sequence must end with a unique sentinel so that comparisons never run past its end.
"""

from __future__ import annotations

import numpy as np

_COMPARE_BATCH_SIZE = 1 << 20


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass doubles the prefix length and
    sorts only the suffixes that are still tied.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    pending = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(pending):
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[pending] = suffixes = suffix_array[pending[sort_order]]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(pending * is_boundary[:-1])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        pending = pending[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def _matching_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, pending, width = np.zeros(len(left), np.int64), np.arange(len(left)), 1
    while len(pending):
        offsets = lengths[pending, None] + np.arange(width)
        left_window, right_window = (
            symbols.take(x[pending, None] + offsets, mode="clip") for x in (left, right)
        )
        mismatches = left_window != right_window
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, 1 + _COMPARE_BATCH_SIZE // (len(pending) + 1))
    return lengths


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``.

    For two suffixes preceded by the same symbol, the LCP is one less than that of the pair starting
    there, so only the other pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(suffix_array))
    preceding = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(preceding[1:] != preceding[:-1]) + 1
    ends = positions.copy()
    ends[suffix_array[irreducible]] += _matching_lengths(
        symbols, suffix_array[irreducible], suffix_array[irreducible - 1]
    )
    return (np.maximum.accumulate(ends) - positions)[suffix_array]


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted starts and ends of repeats not contained in a longer repeat.

    Suffixes that begin with the same repeat form an LCP interval of the suffix array. The depth of
    a suffix's innermost interval is the larger of its LCPs with its two neighbours.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    ends = np.empty_like(suffix_array)
    ends[suffix_array] = suffix_array + np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero(
        (np.diff(ends, prepend=0) > 0) & (ends > np.arange(len(ends)))
    )
    return starts, ends[starts]
