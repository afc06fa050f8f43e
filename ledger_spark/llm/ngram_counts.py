"""Compute training-set counts for the n-grams ending at each token of a corpus.

Logically this is an aggregation and a join on n-gram. One row per token and order would shuffle many
times the corpus size, so documents are processed in blocks and rows hold arrays. For each order:

1. Each block counts its n-grams locally and sends each distinct one to the shard that owns it.
2. Each shard sums the counts and responds to each block, preserving the request's key order.
3. Responses are joined back to their block, which maps the counts to token positions.

An n-gram can occur in another block only if both of its (n-1)-grams do, so no others are requested
(Apriori pruning; Berberich and Bedathur, "Computing n-Gram Statistics in MapReduce", 2013).

With very many blocks, step 2 becomes a multi-level aggregation, as in Zhao and Canny, "Kylix: A
Sparse Allreduce for Commodity Clusters" (2014): a shard merges the requests from one group of blocks
(a ``team``) and forwards them to finer-grained shards. This keeps rows large and limits skew: no
task receives more requests for an n-gram than the group size, however frequent the n-gram is.
N-grams are identified by 64-bit hashes, and none are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledger_spark.llm.columns import sanitized_text
from ledger_spark.llm.texts import (
    batch_slices,
    dictionary_encode_words,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from ledger_spark.session import ship_package

LARGEST_TEAM = 2048

_ROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "order": pa.int32(),
        "shard": pa.int64(),
        "arrays": pa.list_(pa.binary()),
    }
)
_START_KEY = xxhash.xxh64_intdigest(" start")
_END_KEY = xxhash.xxh64_intdigest(" end")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SHARD_GROUP_KEY = ("team", "shard")


def _compress(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes, least significant first, and compress them with zstd."""
    numbers = numbers.astype("<u8")
    width = max(1, -(-int(numbers.max()).bit_length() // 8))
    stream = zstandard.ZstdCompressor(level=1).compressobj(width * len(numbers))
    parts = [bytes([width])]
    for plane in numbers.view(np.uint8).reshape(-1, 8).T[:width]:
        parts += [
            stream.compress(plane.copy()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def _decompress(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def _serialize_row(
    block_id: int, order: int, shard_id: int, *arrays: np.ndarray
) -> dict:
    return {
        "block": block_id,
        "order": order,
        "shard": shard_id,
        "arrays": list(map(_compress, arrays)),
    }


def _steps(keys: np.ndarray) -> np.ndarray:
    """Delta-encode keys. Sorted keys give small deltas; decode with ``cumsum``."""
    return np.diff(keys.view(np.int64), prepend=0)


class _NgramRuns(NamedTuple):
    """Token positions sorted by n-gram key, with offsets delimiting each run of equal keys."""

    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_keys(cls, keys: np.ndarray) -> _NgramRuns:
        # Pack positions into the low bits and sort directly, so the slower argsort is rarely needed.
        low_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        positions = keys & ~low_mask
        positions |= np.arange(len(keys), dtype=np.uint32)
        positions.sort()
        positions = np.bitwise_and(positions, low_mask, out=positions).view(np.int64)
        sorted_keys = keys.take(positions)
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            positions = positions.take(np.argsort(sorted_keys, kind="stable"))
            sorted_keys = keys.take(positions)
        return cls(
            positions,
            np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1], True]),
        )

    def first(self, token_values: np.ndarray) -> np.ndarray:
        return token_values.take(self.places.take(self.offsets[:-1]))

    def count(self, token_mask: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            token_mask.take(self.places), dtype=np.int32, include_initial=True
        )
        return np.diff(prefix_sums.take(self.offsets))

    def spread(self, run_values: np.ndarray) -> np.ndarray:
        token_values = np.empty(len(self.places), run_values.dtype)
        token_values[self.places] = run_values.repeat(np.diff(self.offsets))
        return token_values

    def split_by(self, token_values: np.ndarray) -> _NgramRuns:
        is_boundary = np.r_[True, np.diff(token_values.take(self.places)) != 0, True]
        is_boundary[self.offsets] = True
        return _NgramRuns(self.places, np.flatnonzero(is_boundary))


@dataclass(frozen=True)
class Block:
    """A batch of documents, each tokenized into ASCII-lowercased words plus an end token."""

    doc_ids: pa.Array
    training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    token_keys: np.ndarray

    @classmethod
    def of_texts(cls, docs: pa.RecordBatch) -> Block:
        words = dictionary_encode_words(pc.ascii_lower(docs["text"].cast(pa.string())))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        keys = np.array([*map(xxhash.xxh64_intdigest, vocabulary), _END_KEY], np.uint64)
        tokens = np.insert(words.ids, words.offsets[1:], len(vocabulary))
        # Give frequent words the lowest ids so most tokens are small integers that compress well.
        ranked = np.lexsort([keys, -np.log2(np.bincount(tokens)).astype(int)])
        offsets = words.offsets + np.arange(len(words.offsets))
        training = docs["training"].to_numpy(zero_copy_only=False)
        return cls(
            docs["doc_id"], training, offsets, np.argsort(ranked)[tokens], keys[ranked]
        )

    @classmethod
    def of_arrays(cls, arrays: list[np.ndarray]) -> Block:
        doc_ids, null_mask, training, lengths, tokens, deltas = arrays
        doc_ids = pa.array(doc_ids, mask=null_mask == 1)
        keys = np.cumsum(deltas).view(np.uint64)
        return cls(
            doc_ids,
            training == 1,
            lengths_to_offsets(lengths),
            tokens.astype(np.int32),
            keys,
        )

    def arrays(self) -> list[np.ndarray]:
        ids = self.doc_ids.fill_null(0).to_numpy(), self.doc_ids.is_null().to_numpy(
            False
        )
        return [
            *ids,
            self.training,
            np.diff(self.offsets),
            self.tokens,
            _steps(self.token_keys),
        ]

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, starting with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def keys(self, lower_order_keys: np.ndarray | None) -> np.ndarray:
        """Hash the n-gram ending at each token from the (n-1)-gram keys (``None`` for unigrams)."""
        if lower_order_keys is None:
            return self.token_keys.take(self.tokens)
        keys = self.previous(lower_order_keys, _START_KEY)
        keys ^= keys >> 29
        return keys * np.uint64(_HASH_MULTIPLIER) + self.token_keys.take(self.tokens)

    def counted(self) -> np.ndarray:
        """Return a mask of the tokens that belong to training documents."""
        return np.repeat(self.training, np.diff(self.offsets))


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks of roughly equal size.

    A small remainder block would deduplicate poorly and send many requests for its size.
    """
    block_id = TaskContext.get().partitionId()
    for batch in batches:
        n_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
        for rows in batch_slices(
            batch["text"], n_bytes // max(1, n_bytes // block_bytes) + 1
        ):
            row = _serialize_row(0, 0, 0, *Block.of_texts(batch[rows]).arrays())
            # Hash the content into the id so responses are never joined to the wrong block.
            block_id = xxhash.xxh64_intdigest(b"".join(row["arrays"]), block_id) >> 1
            yield pa.RecordBatch.from_pylist([row | {"block": block_id}], _ROW_SCHEMA)


def _build_count_requests(
    sender_id: int, order: int, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> Iterator[dict]:
    """Range-partition sorted keys and their counts into one request row per non-empty shard."""
    shard_ids = ((keys >> 32) * n_shards >> 32).view(np.int64)
    for start, end in pairwise(
        np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
    ):
        yield _serialize_row(
            sender_id,
            order,
            shard_ids[start],
            _steps(keys[start:end]),
            counts[start:end],
        )


class _ShardCounts:
    """Counts aggregated from one sender group's requests to one shard."""

    def __init__(self, requests: pa.Table):
        self._rows = requests.sort_by("block").to_pylist()
        counts = [_decompress(row["arrays"][1]) for row in self._rows]
        keys = np.concatenate(
            [np.cumsum(_decompress(row["arrays"][0])) for row in self._rows]
        )
        encoded = pa.array(keys.view(np.uint64)).dictionary_encode()
        self._keys = encoded.dictionary.to_numpy()
        self._numbers = encoded.indices.to_numpy()
        self._counts = np.bincount(self._numbers, np.concatenate(counts)).astype(
            np.int64
        )
        self._ends = np.cumsum(list(map(len, counts)))

    def pass_on(self, n_shards: int) -> pa.Table:
        """Build the group's merged requests for the next level of shards."""
        key_order = np.argsort(self._keys)
        first_row = self._rows[0]
        args = (
            first_row["team"],
            first_row["order"],
            self._keys[key_order],
            self._counts[key_order],
        )
        return pa.Table.from_pylist(
            list(_build_count_requests(*args, n_shards)), _ROW_SCHEMA
        )

    def answer(self, child_responses: pa.Table | None = None) -> pa.Table:
        """Return each requested key's total count plus one, or 0 if no other sender requested it."""
        values = (self._counts + 1) * (np.bincount(self._numbers) > 1)
        # Report the distinct n-gram count in only one response so it can be summed across blocks.
        n_distinct = np.zeros((len(self._rows), 1), np.int64)
        if child_responses is None:
            n_distinct[0] = np.count_nonzero(self._counts)
        else:
            key_order, (global_values, n_distinct[0]) = np.argsort(
                self._keys
            ), _merge_responses(child_responses)
            values[key_order] = np.maximum(values[key_order], global_values)
        responses = np.split(values[self._numbers], self._ends[:-1])
        headers = ((row["block"], row["order"], row["shard"]) for row in self._rows)
        rows = [
            _serialize_row(*header, *arrays)
            for header, *arrays in zip(headers, responses, n_distinct)
        ]
        return pa.Table.from_pylist(rows, _ROW_SCHEMA)


def _merge_responses(responses: pa.Table) -> tuple[np.ndarray, int]:
    """Merge the shard responses for one sender and n-gram order.

    Returns the per-key response values and the sender's share of the distinct training n-gram count.
    """
    rows = responses.sort_by("shard")["arrays"].to_pylist()
    values = np.concatenate(
        [np.zeros(0, np.int64), *(_decompress(values) for values, _ in rows)]
    )
    return values, sum(_decompress(n_distinct).item() for _, n_distinct in rows)


def _answers(
    requests: DataFrame,
    n_groups: int,
    group_size: int,
    n_shards: int,
    n_partitions: int,
) -> DataFrame:
    """Return one response row per request row, recursing through the remaining aggregation levels."""
    schema = from_arrow_schema(_ROW_SCHEMA)
    keyed_requests = requests.withColumn("team", col("block") % n_groups)
    grouped = keyed_requests.repartition(n_partitions, *_SHARD_GROUP_KEY).groupBy(
        *_SHARD_GROUP_KEY
    )
    if n_groups == 1:
        return grouped.applyInArrow(lambda group: _ShardCounts(group).answer(), schema)
    child_requests = grouped.applyInArrow(
        lambda group: _ShardCounts(group).pass_on(n_shards * group_size), schema
    )
    child_responses = _answers(
        child_requests,
        -(-n_groups // group_size),
        group_size,
        n_shards * group_size,
        n_partitions,
    )
    join_keys = "block", "coarse_shard"
    keyed_responses = child_responses.withColumn(
        "coarse_shard", floor(col("shard") / group_size)
    )
    cogrouped = grouped.cogroup(
        keyed_responses.repartition(n_partitions, *join_keys).groupBy(*join_keys)
    )
    return cogrouped.applyInArrow(
        lambda group, responses: _ShardCounts(group).answer(responses), schema
    )


class _OrderCounts(NamedTuple):
    """Per-token keys, their runs, per-run counts and the runs to request for one n-gram order."""

    keys: np.ndarray
    runs: _NgramRuns
    counts: np.ndarray
    asked: np.ndarray


class CountedBlock:
    """A block joined with the count responses for its n-grams up to ``order``."""

    def __init__(self, documents: pa.Table, responses: pa.Table, order: int):
        (row,) = documents.select(_ROW_SCHEMA.names).to_pylist()
        self._name = row["block"]
        self.block = Block.of_arrays(list(map(_decompress, row["arrays"])))
        by_order = [
            _merge_responses(responses.filter(pc.field("order") == n + 1))
            for n in range(order)
        ]
        self._replies = [values for values, _ in by_order]
        # Summed over all blocks, this is the number of distinct training tokens.
        self.vocabulary_share = by_order[0][1] if by_order else None

    def _orders(self) -> Iterator[_OrderCounts]:
        """Yield counts for each order from 1. The last has no responses yet, only local counts."""
        keys = None
        may_be_shared = np.ones(len(self.block.tokens), bool)
        for response_values in [*self._replies, 0]:
            runs = _NgramRuns.of_keys(keys := self.block.keys(keys))
            totals = runs.count(self.block.counted()).astype(np.int64)
            requested = np.flatnonzero(runs.first(may_be_shared))
            totals[requested] = np.maximum(totals[requested], response_values - 1)
            yield _OrderCounts(keys, runs, totals, requested)
            is_shared = np.zeros(len(totals), bool)
            is_shared[requested] = response_values > 1
            may_be_shared = runs.spread(is_shared)
            may_be_shared &= self.block.previous(may_be_shared, True)

    def questions(self, n_shards: int) -> pa.Table:
        """Build the count requests for the next n-gram order."""
        current_order = len(self._replies)
        keys, runs, counts, requested = next(
            islice(self._orders(), current_order, None)
        )
        rows = _build_count_requests(
            self._name,
            current_order + 1,
            runs.first(keys)[requested],
            counts[requested],
            n_shards,
        )
        return pa.Table.from_pylist(list(rows), _ROW_SCHEMA)

    def counts(self, without_own: bool = False) -> list[np.ndarray]:
        """Return the training count of the n-gram ending at each token, for each order from 1.

        ``without_own`` gives leave-one-out counts that exclude the token's own document.
        """
        counts = []
        for _, runs, totals, _ in islice(self._orders(), len(self._replies)):
            counts.append(runs.spread(totals))
            if without_own:
                doc_runs = runs.split_by(offsets_to_parent_indices(self.block.offsets))
                counts[-1] -= doc_runs.spread(doc_runs.count(self.block.counted()))
        return counts


class CountedCorpus:
    """A corpus's blocks and their count responses, reusable across multiple passes of a query.

    Each aggregation level has one request group per ``block_bytes`` of text, so neither block size
    nor request group size grows with the corpus.
    """

    def __init__(self, docs: DataFrame, training: Column, order: int, block_bytes: int):
        texts = docs.select(
            coalesce(training, lit(False)).alias("training"),
            col("doc_id").cast("bigint").alias("doc_id"),
            sanitized_text().alias("text"),
        )
        n_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
        min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_partitions = max(min_partitions, n_bytes // block_bytes)
        n_levels = max(1, math.ceil(math.log(n_partitions, LARGEST_TEAM)))
        n_shards = group_size = math.ceil(n_partitions ** (1 / n_levels))
        ship_package(docs.sparkSession)
        schema = from_arrow_schema(_ROW_SCHEMA)
        self._documents = (
            # Sort so that a retried task produces the same blocks.
            texts.sortWithinPartitions(*texts.columns)
            .mapInArrow(
                lambda batches: _split_into_blocks(batches, block_bytes), schema
            )
            .repartition(n_partitions, "block")
        )
        self._order = 0
        self._answers = docs.sparkSession.createDataFrame([], schema).limit(0)
        while self._order < order:
            requests = self.map(lambda block: block.questions(n_shards), schema)
            responses = _answers(
                requests,
                -(-n_partitions // group_size),
                group_size,
                n_shards,
                n_partitions,
            )
            self._answers = responses.repartition(n_partitions, "block").union(
                self._answers
            )
            self._order += 1

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        **constants: Column,
    ) -> DataFrame:
        """Apply ``func`` to each ``CountedBlock``, passing the values of ``constants`` by keyword."""

        def process_block(documents: pa.Table, responses: pa.Table) -> pa.Table:
            values = {name: documents[name][0].as_py() for name in names}
            return func(CountedBlock(documents, responses, order), **values)

        names, order = list(constants), self._order
        blocks = self._documents.withColumns(constants).groupBy("block")
        return blocks.cogroup(self._answers.groupBy("block")).applyInArrow(
            process_block, schema
        )
