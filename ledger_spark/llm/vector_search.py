"""Exact maximum inner product search (MIPS) over vectors partitioned by norm."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    xxhash64,
)

from ledger_spark.llm.norm_buckets import FLOAT_TOLERANCE, Vectors, search
from ledger_spark.llm.texts import lengths_to_offsets
from ledger_spark.operators.ordering import top_per_key
from ledger_spark.scratch import materialize
from ledger_spark.session import ship_package

_TILE_KEY = ("band", "block")
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class BlockingConfig(NamedTuple):
    """Batch sizes for the search, in vectors. These do not affect the results."""

    # Each task holds one band of items and one block of queries.
    band_size: int = 1 << 15
    query_block_size: int = 1 << 13
    bucket_size: int = 1 << 10
    # Number of largest-norm items sent to every task to initialise each query's score lower bound.
    seed_size: int = 1 << 11


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``embedding`` value ``x`` to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(col("vec_id").isNotNull() & all_finite).select(
        col("vec_id").cast("bigint").alias("vec_id"),
        transform(components, lambda x: floor(scale * x)).alias("vector"),
    )


def _assign_norm_bands(items: DataFrame, k: int, band_size: int) -> DataFrame:
    """Range-partition the top-k candidates into evenly sized bands by descending norm."""
    # Among identical vectors only the k smallest ids can rank. Keep one extra for self-matches.
    distinct_items = items.select("vec_id", "vector").distinct()
    candidates = top_per_key(
        distinct_items, ["vector"], ["vec_id"], k + 1, "copy"
    ).drop("copy")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    with_norms = materialize(candidates.withColumn("norm", sqrt(squared_norm)))
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    n_bands = max(parallelism, -(-with_norms.count() // band_size))
    bands = with_norms.repartitionByRange(
        n_bands, desc("norm"), xxhash64("vec_id", "vector")
    )
    return materialize(bands.withColumn("band", spark_partition_id()))


def _with_score_lower_bounds(
    queries: DataFrame, bands: DataFrame, k: int, blocking: BlockingConfig
) -> DataFrame:
    """Add each query's score lower bound, ``floor``, and the ``last_band`` that could reach it."""
    aggregates = F.max("norm").alias("norm"), count("*").alias("size")
    stats = bands.groupBy("band").agg(*aggregates).toArrow().sort_by("band")
    band_ids = np.append(0, stats["band"].to_numpy())
    max_norms = stats["norm"].to_numpy()
    n_seed_bands = np.count_nonzero(
        lengths_to_offsets(stats["size"].to_numpy())[:-1] < blocking.seed_size
    )
    seed_bands = bands.filter(col("band") <= int(band_ids[n_seed_bands]))
    seeds = seed_bands.orderBy(desc("norm")).limit(blocking.seed_size).toArrow()

    def add_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_vecs, seed_vecs = Vectors.of_tables(pa.table(batch), seeds)
            _, bounds = search(
                query_vecs,
                np.full(len(batch), -np.inf),
                seed_vecs,
                k,
                blocking.bucket_size,
            )
            required_norms = (
                bounds / np.maximum(query_vecs.norms, 1) * (1 - FLOAT_TOLERANCE)
            )
            last_bands = band_ids[
                np.searchsorted(-max_norms, -required_norms, side="right")
            ].astype(np.int32)
            yield batch.append_column("floor", bounds).append_column(
                "last_band", last_bands
            )

    schema = "vec_id bigint, vector array<bigint>, floor double, last_band int"
    return queries.select("vec_id", "vector").distinct().mapInArrow(add_bounds, schema)


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs use the output schema of ``quantize``; other columns are ignored. Items with the
    query's id are excluded, and ties go to the smaller id. Duplicate rows count once, and different
    queries with the same id share one ranking. Shorter vectors are zero-padded, and scores are
    clamped to the 64-bit range. If either input is empty, the result is empty.

    Neither table is broadcast: each query block is cogrouped only with bands that may hold a match.
    """

    def search_band(query_block: pa.Table, band: pa.Table) -> pa.Table:
        query_vecs, item_vecs = Vectors.of_tables(query_block, band)
        top_k, _ = search(
            query_vecs,
            query_block["floor"].to_numpy(),
            item_vecs,
            k,
            blocking.bucket_size,
        )
        return pa.table(
            [query_vecs.ids[top_k.rows], *top_k[1:]], ["query_id", "vec_id", "score"]
        )

    spark = items.sparkSession
    ship_package(spark)
    bands = _assign_norm_bands(items, k, blocking.band_size)
    queries_with_bounds = materialize(
        _with_score_lower_bounds(queries, bands, k, blocking)
    )
    n_queries, last_band = queries_with_bounds.agg(
        count("*"), F.max("last_band")
    ).first()
    n_blocks = max(1, -(-n_queries // blocking.query_block_size))
    n_bands = (last_band or 0) + 1
    query_tiles = queries_with_bounds.select(
        "vec_id",
        "vector",
        "floor",
        pmod(F.hash("vec_id", "vector"), lit(n_blocks)).alias("block"),
        explode(sequence(lit(0), "last_band")).alias("band"),
    )
    item_tiles = bands.filter(col("band") < n_bands).withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )
    # Tiles are small but compute-heavy, so fix the partition count to prevent coalescing by size.
    n_partitions = min(
        4 * n_blocks * n_bands, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    query_tiles, item_tiles = (
        df.repartition(n_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (query_tiles, item_tiles)
    )
    matches = query_tiles.cogroup(item_tiles).applyInArrow(search_band, _MATCHES_SCHEMA)
    ranked = top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")
