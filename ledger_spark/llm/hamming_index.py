"""Link 64-bit fingerprints within a small Hamming distance, using a Gray-ordered tree index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (2015). Neighbours in Gray order share most of their leading bits, so a node
stores the bits common to its descendants, and mismatches in those bits can prune the whole subtree.

Matching fingerprints are identical in at least one of ``max_distance + 1`` segments. There is one
tree per segment, with that segment rotated into the leading bits, where any mismatch prunes. The
sorted fingerprints are range-partitioned into equal-sized blocks regardless of skew. Spark
traverses the levels above the blocks, and each task traverses the levels within a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from ledger_spark.scratch import materialize
from ledger_spark.session import ship_package

_FAN_OUT, _FAN_OUT_ABOVE_BLOCKS = 4, 32
_VISIT_BATCH_SIZE = 1 << 16


class HammingThreshold(NamedTuple):
    """Match criterion: at most ``max_distance`` differing bits, none in the leading segment."""

    max_distance: int

    @property
    def segment_bits(self) -> int:
        return 64 // (self.max_distance + 1)


class GrayIndex:
    """Tree index over Gray-ordered fingerprints. Each bit appears once on a root-to-leaf path:
    in the mask of the highest node whose fingerprints all share it.
    """

    def __init__(self, fingerprints: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        ones, zeros = fingerprints, ~fingerprints
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FAN_OUT)
            parent_ones, parent_zeros = (
                np.bitwise_and.reduceat(x, group_starts) for x in (ones, zeros)
            )
            parent_masks = np.repeat(parent_ones | parent_zeros, _FAN_OUT)[: len(ones)]
            self._levels.append(((ones | zeros) & ~parent_masks, ones))
            ones, zeros = parent_ones, parent_zeros
        self._levels.append((ones | zeros, ones))

    def search(
        self, probes: np.ndarray, threshold: HammingThreshold
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching probes and fingerprints in batches of bounded size."""
        initial_zeros = np.zeros(len(probes), np.int64)
        stack = [
            (
                len(self._levels) - 1,
                np.arange(len(probes)),
                initial_zeros,
                initial_zeros,
            )
        ]
        while stack:
            level, probe_indices, nodes, distances = stack.pop()
            masks, patterns = (x.take(nodes, mode="clip") for x in self._levels[level])
            diff_bits = (probes[probe_indices] ^ patterns) & masks
            distances = distances + np.bitwise_count(diff_bits)
            matches = (distances <= threshold.max_distance) & (
                nodes < len(self._levels[level][0])
            )
            matches = np.flatnonzero(
                matches & (diff_bits >> 64 - threshold.segment_bits == 0)
            )
            if level == 0:
                yield probe_indices[matches], nodes[matches]
                continue
            for offset in range(0, len(matches), _VISIT_BATCH_SIZE):
                visits = matches[offset : offset + _VISIT_BATCH_SIZE].repeat(_FAN_OUT)
                children = nodes[visits] * _FAN_OUT + np.arange(len(visits)) % _FAN_OUT
                stack.append(
                    (level - 1, probe_indices[visits], children, distances[visits])
                )


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _find_spanning_edges(
    rotation: int, blocks: list[np.ndarray], threshold: HammingThreshold
) -> pa.RecordBatch:
    """Return a spanning forest of the matches between two blocks (at most one edge per fingerprint)."""
    probes, indexed = (ranks ^ ranks >> 1 for ranks in blocks)
    vertices, vertex_ids = np.unique_inverse(np.concatenate([probes, indexed]))
    roots = np.arange(len(vertices))
    for probe_indices, match_indices in GrayIndex(indexed).search(probes, threshold):
        _union_components(
            roots, vertex_ids[probe_indices], vertex_ids[len(probes) + match_indices]
        )
    vertices = (vertices >> rotation | vertices << -rotation % 64).view(np.int64)
    has_parent = vertices[roots] != vertices
    return pa.record_batch(
        {"fingerprint": vertices[has_parent], "other": vertices[roots[has_parent]]}
    )


def _rank_by_gray_order(
    fingerprints: DataFrame, threshold: HammingThreshold
) -> DataFrame:
    """Return ``turn, bits, rank`` per fingerprint and segment, with that segment rotated to lead."""
    rotations = [
        segment * threshold.segment_bits
        for segment in range(threshold.max_distance + 1)
    ]
    bits = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    exploded = fingerprints.withColumn("turn", explode(lit(rotations)))
    ranked = exploded.select("turn", bits.alias("bits"), bits.alias("rank"))
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    return ranked


def _aggregate_nodes(
    df: DataFrame, node: Column, ones: Column, zeros: Column, child: Column
) -> DataFrame:
    """Group rows into nodes, with masks of the bits that are set or clear in all of their children."""
    return df.groupBy("turn", node.alias("node")).agg(
        bit_and(ones).alias("ones"),
        bit_and(zeros).alias("zeros"),
        sort_array(collect_list(child)).alias("children"),
    )


def _expand_node_pairs(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace the ``left`` and ``right`` node ids of each pair with those nodes' children."""
    for side in ("left", "right"):
        children = nodes.select("turn", col("node").alias(side), "children")
        pairs = (
            pairs.join(children, ["turn", side])
            .drop(side)
            .withColumnRenamed("children", side)
        )
    return pairs


def _find_candidate_node_pairs(
    nodes: DataFrame, n_nodes: int, threshold: HammingThreshold
) -> DataFrame:
    """Return ``turn, left, right`` for node pairs that may match; ids must be below ``n_nodes``."""
    node = col("node")
    ones = col("ones")
    zeros = col("zeros")
    if n_nodes == 1:
        return nodes.select("turn", node.alias("left"), node.alias("right"))
    parent_id = floor(node / _FAN_OUT_ABOVE_BLOCKS)
    parents = _aggregate_nodes(nodes, parent_id, ones, zeros, struct(node, ones, zeros))
    diff_bits = expr("left.ones & right.zeros | left.zeros & right.ones")
    return (
        _expand_node_pairs(
            _find_candidate_node_pairs(
                parents, -(-n_nodes // _FAN_OUT_ABOVE_BLOCKS), threshold
            ),
            parents,
        )
        .withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .filter(col("left.node") <= col("right.node"))
        .filter(bit_count(diff_bits) <= threshold.max_distance)
        .filter(shiftrightunsigned(diff_bits, 64 - threshold.segment_bits) == 0)
        .select(
            "turn", col("left.node").alias("left"), col("right.node").alias("right")
        )
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return ``fingerprint, other`` edges with the same connected components as all matching pairs.

    The ``fingerprint`` column must be deduplicated, and is scanned several times.
    """
    spark = fingerprints.sparkSession
    threshold = HammingThreshold(max_distance)
    n_entries = fingerprints.count() * (max_distance + 1)
    n_blocks = max(spark.sparkContext.defaultParallelism, -(-n_entries // block_size))
    partitioned = _rank_by_gray_order(fingerprints, threshold).repartitionByRange(
        n_blocks, "turn", "rank"
    )
    partitioned = partitioned.withColumn("block", spark_partition_id())
    bits = col("bits")
    blocks = materialize(
        _aggregate_nodes(
            partitioned, col("block"), bits, bitwise_not(bits), col("rank")
        )
    )

    def search_block_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *pair in zip(batch["turn"], batch["left"], batch["right"]):
                ranks = [block.values.to_numpy().view(np.uint64) for block in pair]
                yield _find_spanning_edges(rotation.as_py(), ranks, threshold)

    ship_package(spark)
    pairs = _expand_node_pairs(
        _find_candidate_node_pairs(blocks, n_blocks, threshold), blocks
    )
    return pairs.repartition(n_blocks).mapInArrow(
        search_block_pairs, "fingerprint bigint, other bigint"
    )
