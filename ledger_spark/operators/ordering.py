"""Order-dependent operations on groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from ledger_spark.scratch import checkpoint

_SLICE = "_slice"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order`` columns, using map-side aggregation."""
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("latest"))
    return latest.select(
        *[name if name in keys else f"latest.{name}" for name in rows.columns]
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``top_n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


class RangePartitions:
    """Rows range-partitioned by key and ``order`` into partitions of roughly equal size.

    Windows run within each partition, and a small table carries their results across partition
    boundaries, so keys may be arbitrarily skewed. Keys must not be null.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        # Checkpoint to pin the range boundaries, which are sampled and vary between evaluations.
        partitioned = rows.repartitionByRange(*keys, *order)
        self._sliced = checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))
        self.rows = self._sliced.drop(_SLICE)
        self._order = order
        self._piece = [*keys, _SLICE]
        self._within = Window.partitionBy(*self._piece).orderBy(*order)
        self._across = Window.partitionBy(*keys).orderBy(_SLICE)

    def running_total(self, weight: Column, output_col: str) -> DataFrame:
        """Add the cumulative sum of ``weight`` per key, including the current row."""
        partition_offset = F.sum(F.sum(weight)).over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        local_total = F.sum(weight).over(
            self._within.rowsBetween(Window.unboundedPreceding, 0)
        )
        # Only one key can span a partition boundary, so there is at most one offset per partition.
        with_offsets = self._sliced.join(
            broadcast(self._carried(partition_offset)), self._piece, "left"
        )
        total = local_total + coalesce("_carried", lit(0))
        return with_offsets.select(*self.rows.columns, total.alias(output_col))

    def numbered(self, output_col: str) -> DataFrame:
        """Add a 1-based row number per key."""
        return self.running_total(lit(1), output_col)

    def with_previous(self, output_col: str) -> DataFrame:
        """Add the previous row with the same key as a struct, or null for the key's first row.

        ``order`` must be column names.
        """
        other_cols = [
            column for column in self.rows.columns if column not in self._order
        ]
        row = struct(*self._order, *other_cols)
        return (
            self._sliced.withColumn(output_col, lag(row).over(self._within))
            .join(
                self._carried(lag(F.max(row)).over(self._across)), self._piece, "left"
            )
            .select(
                *self.rows.columns, coalesce(output_col, "_carried").alias(output_col)
            )
        )

    def _carried(self, value: Column) -> DataFrame:
        """Return the value carried into each partition from earlier partitions of its first key."""
        carryover = self._sliced.groupBy(*self._piece).agg(value.alias("_carried"))
        return carryover.filter(col("_carried").isNotNull())
