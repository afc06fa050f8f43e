"""Regulatory analytics on filings: timeliness, Benford's law tests and market concentration."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    factorial,
    greatest,
    lit,
    log,
    max_by,
    regexp_extract,
    struct,
    unix_date,
    when,
)

from ledger_spark.functions.amounts import money_ratio, money_sum
from ledger_spark.functions.periods import last_day_of, utc_date, year_and_quarter
from ledger_spark.operators import ledger, registry
from ledger_spark.operators.ledger import FILING_KEY

# Expected first-digit distribution of naturally occurring amounts under Benford's law.
FIRST_DIGIT_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
# Upper bound on the false positive rate for operators whose amounts follow Benford's law.
FALSE_ALARM_RATE = 0.001


def compute_filing_delays(lines: DataFrame, due_days: int = 60) -> DataFrame:
    """Compute the days (UTC) from quarter end to each filing's first and last received line."""
    received_day = unix_date(utc_date(col("received_at")))
    quarter_end = unix_date(last_day_of(col("period")))
    return (
        ledger.get_filing_lines(lines)
        .groupBy(*FILING_KEY)
        .agg(
            (F.min(received_day) - quarter_end).alias("days_to_first_line"),
            (F.max(received_day) - quarter_end).alias("days_to_last_line"),
        )
        .select(
            *year_and_quarter(),
            "operator_no",
            "days_to_first_line",
            "days_to_last_line",
            (col("days_to_first_line") > due_days).alias("late"),
        )
    )


def _log_factorial(n: Column) -> Column:
    """Compute ``log(n!)`` directly if ``n!`` fits in 64 bits, otherwise with Stirling's series."""
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2
    corrections = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    return when(n <= 20, log(factorial(n))).otherwise(stirling + corrections)


def _log_bayes_factor(digit_counts: dict[int, Column], sample_size: Column) -> Column:
    """Compute the log Bayes factor of a uniform Dirichlet prior on digits versus Benford's law."""
    degrees_of_freedom = len(FIRST_DIGIT_SHARES) - 1
    digit_terms = sum(
        _log_factorial(count) - count * math.log(FIRST_DIGIT_SHARES[digit])
        for digit, count in digit_counts.items()
    )
    return (
        digit_terms
        + math.log(math.factorial(degrees_of_freedom))
        - _log_factorial(sample_size + degrees_of_freedom)
    )


def run_benford_test(
    lines: DataFrame, false_alarm_rate: float = FALSE_ALARM_RATE
) -> DataFrame:
    """Test the first digits of each operator's balances for deviation from Benford's law.

    Balances are correlated across quarters and repeated in subtotals, so each leaf account is
    counted once, using its latest non-zero balance.

    ``evidence`` is a log likelihood ratio. Under Benford's law the ratio has mean 1, so it reaches
    ``1 / false_alarm_rate`` with probability at most ``false_alarm_rate``, for any sample size.
    ``suspect`` flags an operator for review and is not proof of misreporting. It is null rather
    than false when the sample is too small for any digit distribution to reach the threshold.
    """
    closing = col("closing")
    sample_size = col("amounts")
    first_digit = regexp_extract(closing.cast("string"), "[1-9]", 0).cast("int")
    count_exprs = [count_if(col("digit") == digit) for digit in FIRST_DIGIT_SHARES]
    digit_counts = {digit: col("counts")[digit - 1] for digit in FIRST_DIGIT_SHARES}
    residuals = [
        struct(
            ((digit_counts[digit] - sample_size * share) / math.sqrt(share)).alias(
                "excess"
            ),
            lit(digit).alias("digit"),
        )
        for digit, share in FIRST_DIGIT_SHARES.items()
    ]
    threshold = -math.log(false_alarm_rate)
    is_suspect = when(
        _log_bayes_factor({9: sample_size}, sample_size) >= threshold,
        col("evidence") >= threshold,
    )
    return (
        ledger.balance_tree(lines, "closing")
        .filter(col("is_leaf") & (closing != 0))
        .groupBy("operator_no", "conta")
        .agg(max_by(first_digit, "period").alias("digit"))
        .groupBy("operator_no")
        .agg(F.count("*").alias("amounts"), array(*count_exprs).alias("counts"))
        .withColumn("evidence", _log_bayes_factor(digit_counts, sample_size))
        .select(
            "operator_no",
            "amounts",
            "evidence",
            greatest(*residuals)["digit"].alias("overused_digit"),
            is_suspect.alias("suspect"),
        )
    )


def compute_market_concentration(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute market concentration per period and state from positive ``ledger.period_totals``.

    Operators in the same ``registry.groups`` group count as one entity. ``herfindahl`` is the
    Herfindahl-Hirschman index (HHI), the sum of squared market shares: 1 for a single group, and
    1/n for n groups with equal shares.
    """
    total = col("total")
    enriched_totals = registry.with_profile(
        totals.filter(total > 0), registry.current_profiles(snapshots)
    )
    group_key = coalesce("group_no", "operator_no").alias("group_no")
    return (
        enriched_totals.join(registry.groups(snapshots), "operator_no", "left")
        .groupBy("period", "uf", group_key)
        .agg(money_sum(total).alias("total"))
        .groupBy("period", "uf")
        .agg(
            F.count("*").alias("groups"),
            money_sum(total).alias("total"),
            F.sum(total**2).alias("squares"),
            F.min(struct(-total, "group_no", "total")).alias("leader"),
        )
        .select(
            *year_and_quarter(),
            "uf",
            "groups",
            "total",
            (col("squares") / total**2).alias("herfindahl"),
            col("leader.group_no").alias("leading_group"),
            money_ratio(col("leader.total"), total).alias("leading_share"),
        )
    )
