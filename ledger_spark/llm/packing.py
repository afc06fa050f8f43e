"""Pack tokenized documents into training sequences, splitting only those too long to fit in one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from ledger_spark.llm.columns import temp_column_name, sanitized_text
from ledger_spark.llm.texts import (
    as_texts,
    batch_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from ledger_spark.llm.tokenizer import ENCODE_BATCH_BYTES, load_codec
from ledger_spark.scratch import materialize
from ledger_spark.session import ship_package

_NO_BIN = 1 << 30


def split_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``, with ids encoded as little-endian 32-bit integers.
    A null or empty text yields one piece containing only ``end_id``. Rows with duplicate or null ids
    are processed normally. Reads only ``doc_id`` and ``text`` and does not shuffle.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["text"], ENCODE_BATCH_BYTES):
                encoded = load_codec(vocabulary).encode(
                    batch["text"][rows].cast(pa.string())
                )
                doc_lengths = encoded.value_lengths().to_numpy() + 1
                ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(doc_lengths - 1), end_id
                )
                piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
                doc_indices = offsets_to_parent_indices(piece_offsets)
                piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                lengths = np.minimum(
                    capacity, doc_lengths[doc_indices] - piece_indices * capacity
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids": as_texts(
                            ids.astype("<u4"),
                            4 * lengths_to_offsets(lengths),
                            pa.binary(),
                        ),
                    }
                )

    ship_package(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items in input order and return each item's bin and offset within it.

    Uses the Sum-of-Squares algorithm (Csirik et al., 2006): count the open bins by gap (remaining
    capacity) and place each item to minimize the sum of squared counts. Ties go to the tightest fit.
    """
    bins_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the objective from removing or adding a bin at each gap. New and full bins cost 0.
    remove_cost = np.full(capacity + 1, _NO_BIN, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    bins, offsets, n_bins = [], [], 0
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            bins_by_gap[gap].append(n_bins)
            n_bins += 1
        bins.append(bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        bins_by_gap[new_gap].append(bins[-1])
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_cost[changed_gap] = 1 - 2 * count if count else _NO_BIN
                add_cost[changed_gap] = 1 + 2 * count
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    """Pack a group in both longest-first and random order, and keep the result with fewer bins.

    Longest-first works better for small groups and random order for large ones.
    """
    packings = []
    for sort_keys in ([("length", "descending")], [("draw", "ascending")]):
        pieces = group.sort_by([*sort_keys, ("row", "ascending")])
        packings.append(
            (
                *pack_by_sum_of_squares(pieces["length"].to_numpy(), capacity),
                pieces["row"],
            )
        )
    bins, offsets, row_ids = min(packings, key=lambda packing: packing[0].max())
    sequence_ids = group["group"][0].as_py() << 32 | bins
    return pa.table({"row": row_ids, "sequence_id": sequence_ids, "offset": offsets})


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 100_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``length`` must be between 1 and ``capacity``. Pieces are hash-partitioned by a generated row id
    into groups of about ``group_size``, which are packed independently. This gives each group a
    similar length distribution and avoids skew from frequent sources or rows. Duplicate rows are each
    placed once, and empty input gives empty output. Existing columns with the same names are
    overwritten.
    """
    row_id_col = temp_column_name()
    # Materialize to pin the row ids, which could change if the DataFrame were recomputed.
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed = materialize(indexed)
    n_groups = max(1, -(-indexed.count() // group_size))
    ship_package(pieces.sparkSession)
    assignments = (
        indexed.select(
            col(row_id_col).alias("row"), "length", xxhash64(row_id_col).alias("draw")
        )
        .withColumn("group", pmod("draw", lit(n_groups)))
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity),
            "row bigint, sequence_id bigint, offset bigint",
        )
    )
    return indexed.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows: ``sequence_id, doc_ids, offsets, ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )
