"""Claims development: track each quarter's total as late filings and restatements arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    substring,
    trunc,
    when,
)

from ledger_spark.functions.amounts import MONEY_TOTAL_TYPE, money_ratio
from ledger_spark.functions.periods import utc_date, year_and_quarter
from ledger_spark.operators import ledger
from ledger_spark.operators.ledger import BALANCE_KEY, FILING_KEY, RECEIPT_ORDER
from ledger_spark.operators.ordering import latest_per_key
from ledger_spark.scratch import checkpoint

_MONTH_COLUMN = "month_start"
_DELTA_COLUMNS = ["moved", "newly_filed", "claims"]
# Accounts are grouped by code prefix, giving at most 11,110 groups regardless of input size.
_GROUP_DIGITS = 4


def _monthly_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(_MONTH_COLUMN)


def _delta_from_previous(value: Column, window: WindowSpec) -> Column:
    return value - coalesce(lag(value).over(window), lit(0))


def _sum_by_month(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    return df.groupBy(*keys, _MONTH_COLUMN).agg(
        *[F.sum(name).alias(name) for name in columns]
    )


def _compute_account_deltas(versions: DataFrame) -> DataFrame:
    """Compute ``_DELTA_COLUMNS`` per account and month, dropping months with no change."""
    account_window = _monthly_window(*BALANCE_KEY)
    amount = coalesce("claim_amount", lit(0))
    deltas = {
        "moved": _delta_from_previous(amount, account_window),
        "newly_filed": when(
            lag(_MONTH_COLUMN).over(account_window).isNull(), amount
        ).otherwise(0),
        "claims": _delta_from_previous(
            col("claim_amount").isNotNull().cast("int"), account_window
        ),
    }
    return (
        latest_per_key(versions, [*BALANCE_KEY, _MONTH_COLUMN], RECEIPT_ORDER)
        .withColumns(deltas)
        .filter((col("moved") != 0) | (col("newly_filed") != 0) | (col("claims") != 0))
    )


def compute_monthly_development(lines: DataFrame) -> DataFrame:
    """Return claim totals as of month end, per period and UTC month of receipt.

    ``newly_filed`` covers accounts first received in the month, and ``revised`` covers changes to
    earlier ones. Only deltas are summed, so unchanged balances need no forward fill and each
    window partition holds at most one row per month.

    Accounts that are never claims do not affect the totals, so a first pass finds the months and
    the account groups with any claim, and only the lines in those groups are shuffled.
    """
    month = trunc(utc_date(col("received_at")), "month").alias(_MONTH_COLUMN)
    account_lines = ledger.account_lines(lines).withColumn(
        "group", substring("conta", 1, _GROUP_DIGITS)
    )
    claim_group = when(col("is_claim"), col("group")).alias("group")
    month_groups = checkpoint(
        account_lines.select("period", month, claim_group).distinct()
    )
    relevant_lines = account_lines.join(
        broadcast(month_groups.select("group").distinct()), "group", "left_semi"
    )
    versions = relevant_lines.select(
        *BALANCE_KEY, month, *RECEIPT_ORDER, "claim_amount"
    )
    filing_window = _monthly_window(*FILING_KEY)
    period_window = _monthly_window("period")
    by_filing = (
        _sum_by_month(_compute_account_deltas(versions), FILING_KEY, *_DELTA_COLUMNS)
        .withColumn("has_claims", (F.sum("claims").over(filing_window) > 0).cast("int"))
        .withColumn("operators", _delta_from_previous(col("has_claims"), filing_window))
    )
    zero_deltas = dict.fromkeys(["moved", "newly_filed", "operators"], lit(0))
    months = month_groups.select("period", _MONTH_COLUMN).withColumns(zero_deltas)
    deltas = by_filing.select(*months.columns).unionByName(months)
    running_total = F.sum("moved").over(period_window)
    latest_total = F.sum("moved").over(Window.partitionBy("period"))
    return _sum_by_month(
        deltas, ["period"], "moved", "newly_filed", "operators"
    ).select(
        *year_and_quarter(),
        _MONTH_COLUMN,
        F.sum("operators").over(period_window).alias("operators"),
        running_total.cast(MONEY_TOTAL_TYPE).alias("total"),
        col("newly_filed").cast(MONEY_TOTAL_TYPE),
        (col("moved") - col("newly_filed")).cast(MONEY_TOTAL_TYPE).alias("revised"),
        money_ratio(running_total, latest_total).alias("share_of_latest"),
    )
