"""Claim metrics per operator, compared with its own history and with the market.

``totals`` is the output of ``ledger.period_totals``. Years have four digits, so there are at most
40,000 periods: a per-period table can be broadcast, and one operator's totals fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    grouping_id,
    inline,
    lit,
    posexplode,
    shiftright,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
)

from ledger_spark.functions.amounts import MONEY_TOTAL_TYPE, money_ratio, money_sum
from ledger_spark.functions.periods import quarter_index, quarter_of, year_and_quarter
from ledger_spark.operators import ledger, registry
from ledger_spark.operators.ledger import FILING_KEY
from ledger_spark.operators.ordering import top_per_key

# Account code prefixes for premiums, all expenses and care costs.
PREMIUMS, EXPENSES, CARE_COSTS = "31", "4", "41"


def lag_quarters(value_col: str, quarters: int) -> Column:
    """Return the operator's value exactly ``quarters`` quarters earlier, or null if missing."""
    operator_window = Window.partitionBy("operator_no").orderBy(
        quarter_index(col("period"))
    )
    return F.max(value_col).over(operator_window.rangeBetween(-quarters, -quarters))


def claims_per_filing(claims: DataFrame) -> DataFrame:
    """Return claim line counts, total and maximum amount per filing, without deduplicating."""
    amount = col("amount")
    filings = claims.groupBy(*FILING_KEY).agg(
        count("*").alias("claim_lines"),
        count_if(amount == 0).alias("zero_lines"),
        count_if(amount < 0).alias("negative_lines"),
        money_sum(amount).alias("total"),
        F.max(amount).alias("largest"),
    )
    return filings.select(*year_and_quarter(), "*").drop("period")


def net_claims(lines: DataFrame) -> DataFrame:
    """Derive quarterly claim expenses from the year-to-date balances of leaf accounts."""
    expenses = lines.filter(col("cd_conta_contabil").startswith(EXPENSES))
    ytd = col("year_to_date")
    quarter_amount = col("quarter_amount")
    previous_ytd = when(quarter_of(col("period")) == 1, 0).otherwise(
        lag_quarters("year_to_date", 1)
    )
    return (
        ledger.balance_tree(expenses, "claim_amount")
        .filter(col("is_leaf") & col("claim_amount").isNotNull())
        .groupBy(*FILING_KEY)
        .agg(money_sum(col("claim_amount")).alias("year_to_date"))
        .withColumn("quarter_amount", (ytd - previous_ytd).cast(MONEY_TOTAL_TYPE))
        .select(
            *(*year_and_quarter(), "operator_no", "year_to_date", "quarter_amount"),
            (quarter_amount - lag_quarters("quarter_amount", 4))
            .cast(MONEY_TOTAL_TYPE)
            .alias("change_on_year"),
        )
    )


def aggregate_by_state_and_type(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate each period's totals by state and operator type, by each alone, and overall."""
    grouping_sets = [
        ["period", *dimensions]
        for dimensions in (["uf", "modalidade"], ["uf"], ["modalidade"], [])
    ]
    breakdown = lit(["both", "state", "kind", "all"])[grouping_id().cast("int")]
    return (
        registry.with_profile(totals, registry.current_profiles(snapshots))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            breakdown.alias("breakdown"),
            count("*").alias("operators"),
            money_sum(col("total")).alias("total"),
        )
        .fillna("ALL", ["uf", "modalidade"])
        .select(
            *(
                *year_and_quarter(),
                "breakdown",
                "uf",
                "modalidade",
                "operators",
                "total",
            ),
            money_ratio(col("total"), col("operators")).alias("mean_per_operator"),
        )
    )


def largest_operators(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` operators by total in each period, with their market share."""
    market_totals = totals.groupBy("period").agg(F.sum("total").alias("market"))
    cumulative_total = F.sum("total").over(
        Window.partitionBy("period").orderBy("rank_no")
    )
    return (
        top_per_key(
            totals, ["period"], [desc("total"), "operator_no"], top_n, "rank_no"
        )
        .join(broadcast(market_totals), "period")
        .select(
            *(*year_and_quarter(), "rank_no", "operator_no", "total"),
            money_ratio(col("total"), col("market")).alias("share"),
            money_ratio(cumulative_total, col("market")).alias("cumulative_share"),
        )
    )


def rank_operators_by_growth(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each period's ``top_n`` operators by year-over-year growth from a positive base."""
    total = col("total")
    previous_total = col("previous_total")
    with_growth = (
        totals.withColumn("previous_total", lag_quarters("total", 4))
        .filter(previous_total > 0)
        .withColumn("growth", money_ratio(total - previous_total, previous_total))
    )
    top_operators = top_per_key(
        with_growth, ["period"], [desc("growth"), "operator_no"], top_n, "rank_no"
    )
    return top_operators.select(
        *year_and_quarter(),
        "rank_no",
        "operator_no",
        "previous_total",
        "total",
        "growth",
    )


def pivot_latest_quarters(totals: DataFrame) -> DataFrame:
    """Pivot each operator's totals for the market's three latest periods into columns."""
    pivot_cols = ["latest_total", "second_total", "third_total"]
    total = col("total")
    market_totals = totals.groupBy("period").agg(
        F.sum(total).alias("market"), count("*").alias("filers")
    )
    periods_desc = sort_array(
        collect_list(struct("period", "market", "filers")), asc=False
    )
    latest_periods = (
        market_totals.orderBy(desc("period"))
        .limit(len(pivot_cols))
        .select(posexplode(periods_desc).alias("age", "quarter"))
        .select("age", "quarter.*")
    )
    is_above_mean = total * col("filers") > col("market")
    return (
        totals.join(broadcast(latest_periods), "period")
        .groupBy("operator_no")
        .agg(
            *[
                F.max(when(col("age") == n, total)).alias(name)
                for n, name in enumerate(pivot_cols)
            ],
            money_ratio(F.sum(total), count("*")).alias("mean_total"),
            stddev_samp(total).alias("stddev_total"),
            count_if(is_above_mean).cast("int").alias("quarters_above_mean"),
        )
    )


def loss_ratios(lines: DataFrame) -> DataFrame:
    """Compute per-filing and market loss ratios (care costs / premiums) from leaf accounts."""
    raw_code = col("cd_conta_contabil")
    account_code = col("conta")
    costs = col("care_costs")
    premiums = col("premiums")
    cost_and_premium_lines = lines.filter(
        raw_code.startswith(CARE_COSTS) | raw_code.startswith(PREMIUMS)
    )
    filings = (
        ledger.balance_tree(cost_and_premium_lines, "closing")
        .filter("is_leaf")
        .groupBy(*FILING_KEY)
        .agg(
            money_sum(when(account_code.startswith(CARE_COSTS), col("closing"))).alias(
                "care_costs"
            ),
            money_sum(when(account_code.startswith(PREMIUMS), col("closing"))).alias(
                "premiums"
            ),
        )
    )
    has_premiums = premiums > 0
    market_ratio = money_ratio(
        F.sum(when(has_premiums, costs)), F.sum(when(has_premiums, premiums))
    )
    market_ratios = filings.groupBy("period").agg(market_ratio.alias("market_ratio"))
    return filings.join(broadcast(market_ratios), "period").select(
        *(*year_and_quarter(), "operator_no", "care_costs", "premiums"),
        when(has_premiums, money_ratio(costs, premiums)).alias("loss_ratio"),
        "market_ratio",
    )


def _doubled_median(values: Column) -> Column:
    """Return the sum of the two middle values, which unlike the median is exact in cents."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]


def find_outliers(
    totals: DataFrame, min_periods: int = 5, threshold: int = 5
) -> DataFrame:
    """Find totals over ``threshold`` median absolute deviations from their operator's median."""
    median_x2 = col("median_x2")
    mad_x4 = col("spread_x4")
    abs_deviations_x2 = transform(
        "history.total", lambda total: F.abs(total * 2 - median_x2)
    )
    deviation_x4 = col("total") * 4 - median_x2 * 2
    return (
        totals.groupBy("operator_no")
        .agg(collect_list(struct("period", "total")).alias("history"))
        .filter(F.size("history") >= min_periods)
        .withColumn("median_x2", _doubled_median(col("history.total")))
        .withColumn("spread_x4", _doubled_median(abs_deviations_x2))
        .select("operator_no", "median_x2", "spread_x4", inline("history"))
        .filter((mad_x4 > 0) & (F.abs(deviation_x4) > mad_x4 * threshold))
        .select(
            *("operator_no", *year_and_quarter(), "total"),
            money_ratio(median_x2, lit(2)).alias("median_total"),
            money_ratio(mad_x4, lit(4)).alias("spread"),
            money_ratio(deviation_x4, mad_x4).alias("score"),
        )
    )
