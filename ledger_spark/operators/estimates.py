"""Approximate claim statistics from mergeable sketches, and audit sampling.

``claims`` is the output of ``ledger.claims``. Sketches have a fixed size, so each task shuffles the
same small amount of data regardless of how many lines it reads.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from ledger_spark.functions.amounts import MONEY_TYPE
from ledger_spark.functions.cells import is_claim
from ledger_spark.functions.periods import quarter_of, year_and_quarter
from ledger_spark.operators.ledger import RECEIPT_ORDER
from ledger_spark.operators.ordering import RangePartitions

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# Keeps the quantile rank error below 0.02% of the line count, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1 << 14
_CENT = Decimal("0.01")
# Keeps the error in frequent description counts below 0.03% of the line count.
_MAX_TRACKED_DESCRIPTIONS = 10_000
_MERGE_GROUPS = 256


def estimate_distinct_counts(claims: DataFrame) -> DataFrame:
    """Estimate distinct operators, accounts and descriptions per period and per year.

    Yearly rows have ``trimestre`` 0 and union the quarterly sketches, so claims are scanned once.
    """
    source_cols = {
        "operators": "operator_no",
        "accounts": "conta",
        "descriptions": "descricao",
    }
    sketches = [
        hll_sketch_agg(source_cols[name], _REGISTER_BITS).alias(name)
        for name in source_cols
    ]
    period = col("period")
    return (
        claims.groupBy("period")
        .agg(count("*").alias("claim_lines"), *sketches)
        .withColumn("period", explode(array(period, period - quarter_of(period))))
        .groupBy("period")
        .agg(
            F.sum("claim_lines").alias("claim_lines"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in source_cols
            ],
        )
        .select(*year_and_quarter(), "claim_lines", *source_cols)
    )


def estimate_amount_quantiles(claims: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of claim amounts per period.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    cents = (col("amount") * 100).cast("bigint")
    quantiles = [
        (kll_sketch_get_quantile_bigint("sketch", lit(probability)) * _CENT)
        .cast(MONEY_TYPE)
        .alias(name)
        for name, probability in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items()
    ]
    return (
        claims.groupBy("period")
        .agg(
            count("*").alias("claim_lines"),
            F.min("amount").alias("smallest"),
            kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
            F.max("amount").alias("largest"),
        )
        .select(*year_and_quarter(), "claim_lines", "smallest", *quantiles, "largest")
    )


def estimate_frequent_descriptions(
    lines: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the descriptions estimated to make up at least ``min_share`` of the claim lines.

    Sketches are merged in two stages, so that no single task has to merge them all.
    """
    max_tracked = lit(_MAX_TRACKED_DESCRIPTIONS)
    sketch = call_function("approx_top_k_accumulate", col("descricao"), max_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    k = lit(min(math.ceil(2 / min_share), _MAX_TRACKED_DESCRIPTIONS))
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        lines.filter(is_claim(col("descricao")))
        .select("descricao", (spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # An always-true key yields one group, or none on empty input; merging zero sketches fails.
        .groupBy(col("lines") > 0)
        .agg(merged.alias("sketch"), F.sum("lines").alias("total_lines"))
        .select(inline(top_k), "total_lines")
        .toDF("descricao", "estimated_lines", "total_lines")
        .filter(col("estimated_lines") >= col("total_lines") * min_share)
    )


def monetary_unit_sample(claims: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a deterministic sample of each period's claims, weighted by absolute amount.

    Sampling points are evenly spaced over the cumulative weight, in order of receipt. ``hits`` is
    the number of points that fall within a claim's interval. All arithmetic is exact.
    """
    deduplicated = claims.select(
        *RECEIPT_ORDER, "period", "operator_no", "amount"
    ).distinct()
    partitions = RangePartitions(deduplicated, ["period"], RECEIPT_ORDER)
    weight = F.abs("amount")
    total_weight = col("whole")
    # Small enough to broadcast: one row for each of at most 40,000 periods.
    period_weights = (
        partitions.rows.groupBy("period")
        .agg(F.sum(weight).alias("whole"))
        .filter(total_weight > 0)
    )

    def count_points_up_to(position: Column) -> Column:
        return call_function(
            "div", position * (2 * num_points) + total_weight, total_weight * 2
        )

    hits = count_points_up_to(col("end")) - count_points_up_to(col("end") - weight)
    return (
        partitions.running_total(weight, "end")
        .join(broadcast(period_weights), "period")
        .withColumn("hits", hits.cast("int"))
        .filter(col("hits") > 0)
        .select("line_id", *year_and_quarter(), "operator_no", "amount", "hits")
    )
