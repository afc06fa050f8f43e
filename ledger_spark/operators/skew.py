"""Skew-aware joins that handle hot keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from ledger_spark.scratch import checkpoint_and_measure, materialize

BROADCAST_LIMIT_SETTING = "spark.ledger.broadcastLimitBytes"
ROWS_PER_TASK_SETTING = "spark.ledger.rowsPerTask"

_BROADCAST_LIMIT = 32 << 20
_ROWS_PER_TASK = 200_000
_ROWS_PER_SLICE = 100_000
# Any key beyond this limit has under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1_000


def spread(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores, for small inputs with a large per-row fan-out.

    Avoids partitioning by key, as Spark 4.1 can fail when reusing that through nested unions.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count for a task that has to hold its rows in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the partition count for about ``rows_per_task`` rows each, and at least one per core.

    The session's shuffle partition count is fixed, so using it lets partitions grow with the table.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / rows_per_task(spark))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table's total ``estimate_row_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT))
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row in an in-memory hash table, in bytes."""
    size_bytes = lit(32 + 16 * len(df.columns))
    for field in df.schema:
        value = col(field.name)
        if isinstance(field.dataType, (ArrayType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size_bytes += coalesce(octet_length(value).cast("bigint"), lit(0))
    return size_bytes


def _join(
    facts: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(table, list(join_keys), how)
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = facts.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


class SkewAwareLookup:
    """A lookup table for joins with large fact tables whose join keys may be skewed.

    The table is checkpointed and its size estimated once. If it fits the broadcast limit, it is
    broadcast and the facts are not shuffled. Otherwise, the fact rows of each hot key are salted
    into buckets of about ``rows_per_slice`` rows, and only the lookup rows for those keys are
    replicated to each bucket.

    If a lookup column holds the number of fact rows per key, pass its name as ``fact_count`` to
    avoid scanning the facts for hot keys.
    """

    def __init__(
        self,
        table: DataFrame,
        *join_keys: str,
        rows_per_slice: int = _ROWS_PER_SLICE,
        fact_count: str | None = None,
    ):
        self.table, (size_bytes,) = checkpoint_and_measure(
            table, F.sum(estimate_row_bytes(table))
        )
        self.is_empty = size_bytes == 0
        self._small = can_broadcast(table.sparkSession, size_bytes)
        self._keys = join_keys
        self._rows_per_slice = rows_per_slice
        self._fact_count = fact_count

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        condition: Column | None = None,
        costly: bool = False,
    ) -> DataFrame:
        """Join ``facts`` to the lookup using ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Hot key detection takes a second pass over the facts. Set ``costly`` to materialize facts
        that are expensive to recompute.
        """
        if self._small:
            return _join(facts, broadcast(self.table), self._keys, how, condition)
        facts = materialize(facts) if costly else facts
        hot_keys = broadcast(self._hot_keys(facts))
        num_buckets = coalesce("_slices", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_buckets = df.withColumn("_key", xxhash64(*self._keys)).join(
                hot_keys, "_key", "left"
            )
            return with_buckets.select(*df.columns, salt.alias("_salt"))

        # Including the partition ID distributes even exact duplicates and is stable across retries.
        row_hash = F.hash(spark_partition_id(), *facts.columns)
        salted_facts = add_salt(
            facts, when(num_buckets > 1, pmod(row_hash, num_buckets)).otherwise(0)
        )
        salted_lookup = add_salt(
            self.table, explode(sequence(lit(0), num_buckets - 1))
        ).hint("merge")
        return _join(
            salted_facts, salted_lookup, [*self._keys, "_salt"], how, condition
        ).drop("_salt")

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        max_buckets = 4 * int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_buckets = least(ceil(col("count") / self._rows_per_slice), lit(max_buckets))
        key_hash = xxhash64(*self._keys).alias("_key")
        if self._fact_count is None:
            key_counts = facts.groupBy(key_hash).count()
        else:
            hot_key_rows = self.table.filter(
                col(self._fact_count) > self._rows_per_slice
            )
            key_counts = hot_key_rows.groupBy(key_hash).agg(
                F.max(self._fact_count).alias("count")
            )
        return (
            key_counts.filter(col("count") > self._rows_per_slice)
            .orderBy(desc("count"), "_key")
            .limit(_MAX_HOT_KEYS)
            .select("_key", num_buckets.cast("int").alias("_slices"))
        )
