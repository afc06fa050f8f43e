"""Exact top-k maximum inner product search between two blocks of integer vectors.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product"
(2015). Items are bucketed by norm and scanned in descending norm order. A query's *threshold* is a
lower bound on its k-th best score. Dividing it by the query norm and a bucket's maximum norm gives
the minimum cosine similarity an item in that bucket needs. Above 1 the bucket is skipped, close to 1
candidates are pruned by their coordinates, and otherwise they are pruned by norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledger_spark.llm.texts import concat_ranges

_COORDINATE_PRUNING_FROM = 0.95
_FOCUS_COORDINATES = 8
_QUERIES_AT_ONCE, _NUMBERS_AT_ONCE = 256, 1 << 20
# Pruning bounds are relaxed by a margin well above floating-point rounding error.
FLOAT_TOLERANCE = 1e-9


class Vectors(NamedTuple):
    """A block of vectors: ids, integer and float matrices with one row per vector, and L2 norms."""

    ids: np.ndarray
    exact: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of_tables(cls, *tables: pa.Table) -> list[Vectors]:
        """Build one block per ``vec_id, vector`` table, zero-padded to a common dimension."""
        columns = [table["vector"].combine_chunks() for table in tables]
        lengths = [column.value_lengths().to_numpy() for column in columns]
        dimension = max(sizes.max(initial=1) for sizes in lengths)
        blocks = []
        for table, column, sizes in zip(tables, columns, lengths):
            exact = np.zeros((len(table), dimension), np.int64)
            exact[np.arange(dimension) < sizes[:, None]] = column.flatten().to_numpy()
            values = exact.astype(np.float64)
            ids = table["vec_id"].to_numpy()
            blocks.append(cls(ids, exact, values, np.linalg.norm(values, axis=1)))
        return blocks

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.norms, 1)[:, None]


_Pairs = tuple[np.ndarray, np.ndarray]


def _iter_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _prune_by_length(
    queries: Vectors, rows: np.ndarray, thresholds: np.ndarray, bucket: Vectors, k: int
) -> Iterator[_Pairs]:
    """Prune items by norm, then yield the pairs whose inner product could reach the top k."""
    min_norms = thresholds / np.maximum(queries.norms, 1) * (1 - FLOAT_TOLERANCE)
    for batch in _iter_batches(rows[np.argsort(min_norms[rows])], _QUERIES_AT_ONCE):
        n_candidates = np.count_nonzero(bucket.norms >= min_norms[batch[0]])
        products = queries.values[batch] @ bucket.values[:n_candidates].T
        tolerance = FLOAT_TOLERANCE * queries.norms[batch] * bucket.norms[0]
        cutoffs = thresholds[batch]
        if n_candidates > k and np.isinf(cutoffs).any():
            products[queries.ids[batch, None] == bucket.ids[:n_candidates]] = -np.inf
            cutoffs = np.maximum(cutoffs, np.partition(products, -k, axis=1)[:, -k])
        query_idx, item_idx = np.nonzero(products >= (cutoffs - tolerance)[:, None])
        yield batch[query_idx], item_idx


def _prune_by_coordinates(
    queries: Vectors, rows: np.ndarray, cosines: np.ndarray, bucket: Vectors
) -> Iterator[_Pairs]:
    """Yield the pairs whose normalized coordinates are compatible with the cosine threshold.

    If an item is within some angle of the query, their angles to any axis differ by at most that
    much. The query's largest-magnitude coordinate selects a range of the items sorted on that axis,
    and the next largest coordinates filter it further.
    """
    if not len(rows):
        return
    item_coords = bucket.directions().T
    # Offset the values of axis ``a`` by ``4 * a`` so one sorted index covers all axes.
    flat_coords = (item_coords + 4 * np.arange(len(item_coords))[:, None]).ravel()
    order = np.argsort(flat_coords)
    for batch in _iter_batches(rows, _QUERIES_AT_ONCE):
        directions = queries.take(batch).directions()
        axes = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES]
        angles = np.arccos(np.take_along_axis(directions, axes, axis=1).clip(-1, 1))
        max_angle = np.arccos(np.minimum(cosines[batch, None], 1) - FLOAT_TOLERANCE)
        low = np.cos(np.minimum(angles + max_angle, np.pi)) - FLOAT_TOLERANCE
        high = np.cos(np.maximum(angles - max_angle, 0)) + FLOAT_TOLERANCE
        start, end = (
            flat_coords.searchsorted((x + 4 * axes)[:, 0], sorter=order)
            for x in (low, high)
        )
        query_idx = np.arange(len(batch)).repeat(end - start)
        item_idx = order[concat_ranges(start, end - start)] % len(bucket.ids)
        for axis_rank in range(1, axes.shape[1]):
            values = item_coords[axes[query_idx, axis_rank], item_idx]
            in_range = (low[query_idx, axis_rank] <= values) & (
                values <= high[query_idx, axis_rank]
            )
            query_idx = query_idx[in_range]
            item_idx = item_idx[in_range]
        yield batch[query_idx], item_idx


class Matches(NamedTuple):
    """Scored pairs, stored as parallel arrays of query row index, item id and score."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, places: np.ndarray) -> Matches:
        return Matches(*(column[places] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each match's zero-based rank within its query. Matches must be sorted by query."""
        return np.arange(len(self.rows)) - self.rows.searchsorted(self.rows)

    def best(self, k: int, thresholds: np.ndarray) -> Matches:
        """Return each query's top ``k`` matches meeting its threshold, by descending score then id."""
        eligible = self.take(self.scores >= thresholds[self.rows])
        ordered = eligible.take(
            np.lexsort([eligible.ids, ~eligible.scores, eligible.rows])
        )
        return ordered.take(ordered.ranks() < k)


def _score_candidates(
    queries: Vectors, bucket: Vectors, pairs: _Pairs
) -> Iterator[Matches]:
    """Compute exact inner products clamped to the int64 range, skipping pairs with equal ids."""
    non_self_pairs = np.flatnonzero(queries.ids[pairs[0]] != bucket.ids[pairs[1]])
    for batch in _iter_batches(
        non_self_pairs, 1 + _NUMBERS_AT_ONCE // queries.exact.shape[1]
    ):
        query_idx = pairs[0][batch]
        item_idx = pairs[1][batch]
        left = queries.exact[query_idx]
        right = bucket.exact[item_idx]
        scores = np.einsum("ij,ij->i", left, right)
        may_overflow = queries.norms[query_idx] * bucket.norms[item_idx] > 2.0**62
        exact_scores = (left[may_overflow].astype(object) * right[may_overflow]).sum(
            axis=1
        )
        scores[may_overflow] = exact_scores.clip(-(2**63), 2**63 - 1)
        yield Matches(query_idx, bucket.ids[item_idx], scores)


def search(
    queries: Vectors, thresholds: np.ndarray, items: Vectors, k: int, bucket_size: int
) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` items that meet its threshold, and the updated thresholds."""
    top_k, thresholds = Matches(*np.zeros((3, 0), np.int64)), thresholds.copy()
    for bucket_rows in _iter_batches(np.argsort(-items.norms), bucket_size):
        bucket = items.take(bucket_rows)
        cosines = thresholds / np.maximum(queries.norms * bucket.norms[0], 0.5)
        low_cosine_rows = np.flatnonzero(cosines < _COORDINATE_PRUNING_FROM)
        high_cosine_rows = np.flatnonzero(
            (cosines >= _COORDINATE_PRUNING_FROM) & (cosines <= 1 + FLOAT_TOLERANCE)
        )
        if not len(low_cosine_rows) and not len(high_cosine_rows):
            break
        candidates = chain(
            _prune_by_length(queries, low_cosine_rows, thresholds, bucket, k),
            _prune_by_coordinates(queries, high_cosine_rows, cosines, bucket),
        )
        scored = (
            part
            for pairs in candidates
            for part in _score_candidates(queries, bucket, pairs)
        )
        parts = [top_k, *(part.best(k, thresholds) for part in scored)]
        top_k = Matches(*map(np.concatenate, zip(*parts))).best(k, thresholds)
        kth_best = top_k.take(top_k.ranks() == k - 1)
        thresholds[kth_best.rows] = kth_best.scores
    return top_k, thresholds
