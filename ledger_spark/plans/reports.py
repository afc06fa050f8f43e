"""Operator-level and market-level claims reports built from extracted statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_spark.operators import (
    chart,
    development,
    estimates,
    ledger,
    market,
    supervision,
)
from ledger_spark.sources.tables import (
    account_chart,
    operator_registry,
    statement_lines,
)


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.claims(statement_lines(spark, data_dir))


def _read_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.period_totals(statement_lines(spark, data_dir))


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up leaf balances through the chart of accounts into quarterly market totals."""
    return chart.roll_up_balances(
        statement_lines(spark, data_dir), account_chart(spark, data_dir)
    )


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim keyword matches on line descriptions and on each account's official title."""
    return chart.compute_keyword_coverage(
        statement_lines(spark, data_dir), account_chart(spark, data_dir)
    )


def match_descriptions_to_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match descriptions to account titles, tolerating typos, case and missing accents."""
    return chart.fuzzy_match_titles(
        statement_lines(spark, data_dir), account_chart(spark, data_dir)
    )


def claims_by_operator_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim lines by operator and quarter, without deduplication or adjustments."""
    return market.claims_per_filing(_read_claims(spark, data_dir))


def net_quarterly_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly claim expense from year-to-date balances.

    Duplicates, superseded balances and subtotals are excluded.
    """
    return market.net_claims(statement_lines(spark, data_dir))


def claims_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each quarter's claim total by month, separating new filings from restatements."""
    return development.compute_monthly_development(statement_lines(spark, data_dir))


def claims_by_state_and_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly claims by state and operator type, with subtotals and means."""
    return market.aggregate_by_state_and_type(
        _read_period_totals(spark, data_dir), operator_registry(spark, data_dir)
    )


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten operators by claim total, with their market share."""
    return market.largest_operators(_read_period_totals(spark, data_dir))


def claims_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten operators by year-over-year claims growth."""
    return market.rank_operators_by_growth(_read_period_totals(spark, data_dir))


def latest_quarters_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each operator's claims for the latest three quarters and count those above the mean."""
    return market.pivot_latest_quarters(_read_period_totals(spark, data_dir))


def loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly loss ratios (care costs / premiums) for each operator and the market."""
    return market.loss_ratios(statement_lines(spark, data_dir))


def claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each operator's quarterly totals, such as those filed in the wrong unit."""
    return market.find_outliers(_read_period_totals(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's market concentration by claims, treating related operators as one."""
    return supervision.compute_market_concentration(
        _read_period_totals(spark, data_dir), operator_registry(spark, data_dir)
    )


def filing_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from quarter end to receipt of each filing and flag late filings."""
    return supervision.compute_filing_delays(statement_lines(spark, data_dir))


def first_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each operator's balances against Benford's law to identify audit candidates."""
    return supervision.run_benford_test(statement_lines(spark, data_dir))


def approx_claim_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of operators, accounts and wordings in the claims, by quarter and year."""
    return estimates.estimate_distinct_counts(_read_claims(spark, data_dir))


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each quarter's claim amounts."""
    return estimates.estimate_amount_quantiles(_read_claims(spark, data_dir))


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent claim descriptions with approximate counts."""
    return estimates.estimate_frequent_descriptions(statement_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic monetary unit sample of each quarter's claim lines."""
    return estimates.monetary_unit_sample(_read_claims(spark, data_dir))
