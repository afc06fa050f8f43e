"""Parse statement lines into typed claims and balances.

``lines`` has the schema of the ``statement_lines`` table. A *filing* is what one operator
reported for one period. A *balance* is the latest line received for one account of a filing.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lead,
    left,
    length,
    lit,
    max_by,
    sequence,
    spark_partition_id,
    unix_micros,
    when,
)

from ledger_spark.functions.amounts import money, money_sum
from ledger_spark.functions.cells import is_claim
from ledger_spark.functions.identifiers import (
    account,
    is_valid_account_code,
    is_valid_operator_number,
    operator_number,
)
from ledger_spark.functions.periods import has_period, period_of_name
from ledger_spark.operators.skew import (
    SkewAwareLookup,
    rows_per_task,
    estimate_num_partitions,
)

# The operator comes first because sorting is fastest with a high-cardinality leading column.
FILING_KEY = ["operator_no", "period"]
BALANCE_KEY = [*FILING_KEY, "conta"]
BRANCH_KEY = [*FILING_KEY, "branch"]
RECEIPT_ORDER = ["received_at", "line_id"]

_BRANCH_DIGITS = 6
# Tasks stay roughly balanced if each can hold this many of the largest unsplit filings.
_FILINGS_PER_TASK = 10


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed columns ``period, operator_no, conta, opening, closing, is_claim``.

    Also adds ``claim_amount``: the closing balance for claims, and null for other lines. Spark
    prunes any columns that the downstream query does not use.
    """
    closing = money(col("vl_saldo_final"))
    is_claim_line = is_claim(col("descricao"))
    return lines.withColumns(
        {
            "period": period_of_name(col("archive_name")),
            "operator_no": operator_number(col("reg_ans")),
            "conta": account(col("cd_conta_contabil")),
            "opening": money(col("vl_saldo_inicial")),
            "closing": closing,
            "is_claim": is_claim_line,
            "claim_amount": when(is_claim_line, closing),
        }
    )


def get_filing_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have a valid operator number and period."""
    registration = col("reg_ans")
    valid_lines = lines.filter(
        is_valid_operator_number(registration) & has_period(col("archive_name"))
    )
    # Make the keys non-nullable; otherwise Spark parses them again for every join.
    keys = {"operator_no": registration.try_cast("bigint"), "period": col("period")}
    return parse_lines(valid_lines).withColumns(
        {name: coalesce(key, lit(0)) for name, key in keys.items()}
    )


def account_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed filing lines that have a valid account code."""
    account_code = col("cd_conta_contabil")
    return get_filing_lines(
        lines.filter(is_valid_account_code(account_code))
    ).withColumn("conta", account_code)


def claims(lines: DataFrame) -> DataFrame:
    """Return the filed claim lines with their ``amount``, including duplicates and restatements."""
    claim_lines = lines.filter(is_claim(col("descricao")))
    return get_filing_lines(claim_lines).withColumnRenamed("closing", "amount")


def _receipt_sort_key() -> Column:
    """Pack ``RECEIPT_ORDER`` into one number, ``receipt``, with the timestamp above the 64-bit id.

    Unlike a struct, it is fixed-width, so Spark finds the latest line with a hash aggregate instead
    of a sort aggregate.
    """
    micros = unix_micros("received_at").cast("decimal(18,0)")
    return (micros * lit(Decimal(1 << 64)) + col("line_id")).alias("receipt")


def _latest_value_aggs(values: Sequence[str], sort_key: Column) -> list[Column]:
    return [max_by(name, sort_key).alias(name) for name in values]


def balances(lines: DataFrame, *values: str) -> DataFrame:
    """Return the ``values`` columns of the latest parsed line for each filing and account."""
    versions = account_lines(lines).select(*BALANCE_KEY, _receipt_sort_key(), *values)
    return versions.groupBy(*BALANCE_KEY).agg(
        *_latest_value_aggs(values, col("receipt"))
    )


def period_totals(lines: DataFrame) -> DataFrame:
    """Sum each filing's claim balances into ``total``, omitting filings that have none."""
    return (
        balances(lines, "claim_amount")
        .dropna(subset="claim_amount")
        .groupBy(*FILING_KEY)
        .agg(money_sum(col("claim_amount")).alias("total"))
    )


def _partition_by_branch(
    versions: DataFrame, values: Sequence[str], num_partitions: int
) -> DataFrame:
    """Assign balance versions to six-digit branches, adding a placeholder row at each split point.

    Each input partition is pre-aggregated separately to one row per account code, so that neither
    a heavily duplicated line nor the placeholders of many sub-accounts cause skew.
    """
    account_code = col("conta")
    split_pos = col("cut")
    split_positions = sequence(lit(0), length(account_code) - 1, lit(_BRANCH_DIGITS))
    sort_key = when(split_pos == 0, col("receipt"))
    branch = left(
        account_code,
        length(account_code) - 1 - (length(account_code) - 1) % _BRANCH_DIGITS,
    )
    return (
        versions.withColumn("origin", spark_partition_id())
        .withColumn("cut", explode(split_positions))
        .withColumn(
            "conta",
            when(split_pos == 0, account_code).otherwise(left(account_code, split_pos)),
        )
        .repartition(num_partitions, *BALANCE_KEY, "origin")
        .groupBy(*BALANCE_KEY, "origin")
        .agg(
            *_latest_value_aggs(values, sort_key),
            F.max(sort_key).alias("receipt"),
            bool_or(split_pos == 0).alias("filed"),
            bool_or(split_pos > 0).alias("continues"),
        )
        .withColumns({"branch": branch, "whole": lit(False)})
        .drop("origin")
    )


def balance_tree(lines: DataFrame, *values: str) -> DataFrame:
    """Return the balances with ``is_leaf``, true if the code is a prefix of no other in the filing.

    Sub-accounts sort directly after their parent, so a window can detect them. If a filing is too
    large for one window partition, its codes are split every six digits into branches of at most
    1,111,110 codes. A longer code adds a placeholder row at each split point to represent it in the
    parent branch. ``branch`` is the code's prefix up to its last split point, or empty if there is
    none. ``whole`` marks filings that were not split and so have only the empty branch.

    The output is partitioned by ``BRANCH_KEY``, and the partition count scales with the input size.
    A grouping or window that includes that key needs no further shuffle and keeps the same task size.
    """
    spark = lines.sparkSession
    account_code = col("conta")
    num_partitions = estimate_num_partitions(lines)
    versions = account_lines(lines).select(*BALANCE_KEY, _receipt_sort_key(), *values)
    filing_sizes = get_filing_lines(lines).groupBy(*FILING_KEY).count()
    is_oversized = col("count") * _FILINGS_PER_TASK > rows_per_task(spark)
    large_filings = SkewAwareLookup(
        filing_sizes.filter(is_oversized).select(*FILING_KEY), *FILING_KEY
    )
    unsplit_defaults = {"branch": "", "whole": True, "filed": True, "continues": False}
    nodes = versions.withColumns(
        {name: lit(value) for name, value in unsplit_defaults.items()}
    )
    if not large_filings.is_empty:
        split_nodes = _partition_by_branch(
            large_filings.join(versions, "left_semi"), values, num_partitions
        )
        nodes = large_filings.join(nodes, "left_anti").unionByName(split_nodes)
    branch_window = Window.partitionBy(*BRANCH_KEY).orderBy(account_code)
    has_children = col("continues") | lead(account_code, default="").over(
        branch_window
    ).startswith(account_code)
    return (
        nodes.repartition(num_partitions, *BRANCH_KEY)
        .groupBy(*BRANCH_KEY, "whole", "conta")
        .agg(
            *_latest_value_aggs(values, col("receipt")),
            bool_or("filed").alias("filed"),
            bool_or("continues").alias("continues"),
        )
        .withColumn("is_leaf", ~has_children)
        .filter("filed")
        .select(*BALANCE_KEY, *values, "is_leaf", "branch", "whole")
    )
