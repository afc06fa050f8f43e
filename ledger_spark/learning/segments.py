"""Cluster operators into peer groups by their cost distribution across care categories."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, substring, when

from ledger_spark.functions.amounts import money_ratio, money_sum
from ledger_spark.operators import ledger
from ledger_spark.scratch import checkpoint

# Account prefixes for the eight care categories.
CARE_ACCOUNTS = tuple(str(code) for code in range(411, 419))

_NUM_RESTARTS = 8


def compute_care_mixes(lines: DataFrame) -> DataFrame:
    """Compute each operator's ``care_total`` and ``mix`` (share per category) over all periods."""
    care_lines = lines.filter(substring("cd_conta_contabil", 1, 3).isin(*CARE_ACCOUNTS))
    cost = F.abs("closing")
    shares = [
        money_ratio(
            money_sum(when(col("conta").startswith(code), cost)), money_sum(cost)
        )
        for code in CARE_ACCOUNTS
    ]
    return (
        ledger.balances(care_lines, "closing")
        .groupBy("operator_no")
        .agg(money_sum(cost).alias("care_total"), array(*shares).alias("mix"))
        .filter(col("care_total") > 0)
    )


def _fit_best_kmeans(points: DataFrame, n_segments: int) -> KMeansModel:
    """Return the lowest-cost of several parallel k-means fits, to avoid poor local minima."""

    @inheritable_thread_target(points.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, tol=1e-3, predictionCol="segment").fit(
            points
        )

    with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
        return min(
            pool.map(fit, range(_NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def segment_operators(mixes: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each operator a ``segment`` and compute its ``distance`` from the centroid."""
    points = checkpoint(mixes.withColumn("features", array_to_vector("mix")))
    # Cap the number of segments at the number of distinct mixes.
    n_segments = points.select("mix").distinct().limit(n_segments).count()
    if n_segments > 1:
        assignments = _fit_best_kmeans(points, n_segments).transform(points)
    else:
        assignments = points.withColumn("segment", lit(0))
    dimensions = range(len(CARE_ACCOUNTS))
    mean_mix = array(*[avg(col("mix")[dim]) for dim in dimensions])
    centroids = assignments.groupBy("segment").agg(mean_mix.alias("mean_mix"))
    squared_diffs = [
        (col("mix")[dim] - col("mean_mix")[dim]) ** 2 for dim in dimensions
    ]
    return assignments.join(broadcast(centroids), "segment").select(
        "operator_no",
        "care_total",
        "segment",
        sqrt(sum(squared_diffs)).alias("distance"),
    )
