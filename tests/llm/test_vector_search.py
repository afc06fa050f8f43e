import math

import numpy as np
import pyarrow as pa
import pytest

from ledger_spark.llm import norm_buckets, queries
from ledger_spark.llm.vector_search import BlockingConfig, quantize, top_inner_products
from tests.llm.support import read_column_by_id


def reference_search(query_vectors, items, k):
    rows = []
    for query_id, query in query_vectors:
        scores = [
            (-math.sumprod(query, item), vec_id)
            for vec_id, item in items
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(rows)


def make_clustered_vectors(seed, spread):
    """Generate tight clusters with duplicates and zero vectors; ``spread`` varies the norms."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(12, 10))[rng.integers(12, size=500)]
    points += rng.normal(0, 0.05, points.shape)
    points *= 60 / np.linalg.norm(points, axis=1, keepdims=True)
    points = (points * rng.lognormal(0, spread, (500, 1))).astype(int)
    points[:150], points[150:170] = points[0], 0
    return list(enumerate(rng.permutation(points).tolist()))


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


@pytest.mark.parametrize("spread", [0, 1])
def test_search_is_exact_with_many_small_blocks(spark, spread):
    items = make_clustered_vectors(1, spread)
    blocking = BlockingConfig(
        band_size=70, query_block_size=40, bucket_size=16, seed_size=10
    )
    result = top_inner_products(
        make_vectors_df(spark, items[::5]), make_vectors_df(spark, items), 5, blocking
    )
    assert sorted(result.collect()) == reference_search(items[::5], items, 5)


@pytest.mark.parametrize("seed", range(6))
def test_search_is_exact_with_norm_and_coordinate_pruning(seed, monkeypatch):
    items = make_clustered_vectors(seed, seed / 10)
    coordinate_pruning_rows = []
    prune = norm_buckets._prune_by_coordinates
    monkeypatch.setattr(
        norm_buckets,
        "_prune_by_coordinates",
        lambda query_vectors, rows, *args: coordinate_pruning_rows.extend(rows)
        or prune(query_vectors, rows, *args),
    )
    (block,) = norm_buckets.Vectors.of_tables(
        pa.table([*zip(*items)], ["vec_id", "vector"])
    )
    top_k, _ = norm_buckets.search(
        block, np.full(500, -np.inf), block, 4, bucket_size=32
    )
    assert coordinate_pruning_rows
    assert [*zip(*top_k)] == [
        (row[0], *row[2:]) for row in reference_search(items, items, 4)
    ]


def test_handles_edge_case_vectors(spark):
    rows = [
        *[
            (0, [1.0, -0.5]),
            (0, [1.0, -0.5]),
            (1, [2.0]),
            (2, []),
            (3, [-1.0, 0.0, 9.0]),
        ],
        *[
            (4, None),
            (5, [1.0, None]),
            (6, [math.nan]),
            (7, [-math.inf]),
            (None, [9.0]),
        ],
        (8, [1e30, -1e30]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    items = quantize(df.selectExpr("*", "'x' as vector", "'x' as norm"), scale=1)
    result = top_inner_products(items.filter("vec_id = 0"), items, 20)
    expected = [(0, 1, 8, 2**63 - 1), (0, 2, 1, 2), (0, 3, 2, 0), (0, 4, 3, -1)]
    assert sorted(result.collect()) == expected
    assert top_inner_products(items, items.limit(0), 20).isEmpty()
    assert top_inner_products(items.limit(0), items, 20).isEmpty()


def test_query_matches_brute_force_search(spark, sample_dir):
    embeddings = read_column_by_id(sample_dir, "embeddings", "embedding")
    items = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in embeddings.items()
    ]
    expected = reference_search(
        [item for item in items if item[0] % 20 == 0], items, 20
    )
    assert sorted(queries.nearest_embeddings(spark, sample_dir).collect()) == expected
