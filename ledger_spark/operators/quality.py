"""Data quality checks for missing, malformed, duplicate, restated or inconsistent statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    left,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from ledger_spark.functions import periods, text
from ledger_spark.functions.amounts import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    amount_notation,
    is_parsable_amount,
    money,
    money_sum,
)
from ledger_spark.functions.cells import NULL_MARKERS, is_claim, is_missing
from ledger_spark.functions.headers import OFFICIAL_COLUMNS
from ledger_spark.functions.periods import year_and_quarter
from ledger_spark.operators import ledger
from ledger_spark.operators.ledger import (
    BALANCE_KEY,
    BRANCH_KEY,
    FILING_KEY,
    RECEIPT_ORDER,
)
from ledger_spark.operators.skew import SkewAwareLookup, estimate_num_partitions

RAW_CELLS = list(OFFICIAL_COLUMNS.values())

# Income and expense accounts reset to zero at the start of each year.
_ANNUAL_RESET_CLASSES = ("3", "4")


def validated(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``date``, ``valor`` and comma-separated ``problems`` (empty if valid)."""
    date, period = col("date"), col("period")
    checks = {
        "no_period": period.isNull(),
        "bad_operator": col("operator_no").isNull(),
        "bad_account": col("conta").isNull(),
        "no_description": is_missing(col("descricao")),
        "bad_date": date.isNull(),
        "date_outside_period": periods.period_of_date(date) != period,
        "bad_amount": col("valor").isNull(),
    }
    problems = concat_ws(",", *[when(failed, name) for name, failed in checks.items()])
    return (
        ledger.parse_lines(lines)
        .withColumn("date", periods.parse_date(col("data_contabil")))
        .withColumn(
            "valor", when(is_parsable_amount(col("vl_saldo_final")), col("closing"))
        )
        .withColumn("problems", problems)
    )


def count_missing_cells(lines: DataFrame) -> DataFrame:
    """Count null, empty, null-marker and populated cells per archive name and column."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("null_cells"),
            count_if(col(name) == "").alias("empty_cells"),
            count_if(col(name).isin(*NULL_MARKERS)).alias("marker_cells"),
        )
        for name in RAW_CELLS
    ]
    missing_count = col("null_cells") + col("empty_cells") + col("marker_cells")
    return (
        lines.groupBy("archive_name")
        .agg(count("*").alias("cells"), array(*column_profiles).alias("profiles"))
        .select("archive_name", "cells", inline("profiles"))
        .withColumn("filled_cells", col("cells") - missing_count)
        .drop("cells")
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate lines per archive name and the amount by which they inflate totals.

    Row hashes are counted first, so only the few lines with a duplicate hash are grouped by
    their full text.
    """
    content_columns = ["archive_name", *RAW_CELLS]
    copies = col("copies")
    hashed = lines.select(
        "line_id", *content_columns, xxhash64(*content_columns).alias("hash")
    )
    duplicate_hashes = (
        hashed.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    excess_amount = money(col("vl_saldo_final")) * (copies - 1)
    return (
        SkewAwareLookup(duplicate_hashes, "hash")
        .join(hashed, "left_semi")
        .groupBy(*content_columns)
        .agg(
            F.min("line_id").alias("first_line_id"),
            count("*").alias("copies"),
            count_distinct("line_id").alias("distinct_lines"),
        )
        .filter(copies > 1)
        .select(
            *("first_line_id", "archive_name", "copies", "distinct_lines"),
            (copies - col("distinct_lines")).alias("redeliveries"),
            excess_amount.cast(MONEY_TOTAL_TYPE).alias("excess_amount"),
            is_claim(col("descricao")).alias("is_claim"),
        )
    )


def summarize_amount_formats(lines: DataFrame) -> DataFrame:
    """Count claims and operators and sum the parsed amounts per period and amount format."""
    return (
        ledger.claims(lines)
        .groupBy("period", amount_notation(col("vl_saldo_final")).alias("category"))
        .agg(
            count("*").alias("claim_lines"),
            count_distinct("operator_no").alias("operators"),
            money_sum(col("amount")).alias("total"),
        )
        .select(*year_and_quarter(), "category", "claim_lines", "operators", "total")
    )


def repaired_descriptions(lines: DataFrame) -> DataFrame:
    """Repair mojibake and normalize accents and whitespace in each distinct description."""
    description = col("descricao")
    decoded = col("reread")
    repaired = text.collapse_white_space(
        text.compose_accents(coalesce(decoded, description))
    )
    return (
        lines.filter(~is_missing(description))
        .groupBy("descricao")
        .agg(count("*").alias("line_count"))
        .withColumn("reread", text.reread_as_utf8(description))
        .withColumns({"repaired": repaired, "was_garbled": decoded.isNotNull()})
        .select("descricao", "repaired", "was_garbled", "line_count")
    )


def find_restated_balances(lines: DataFrame) -> DataFrame:
    """Find balances whose first and latest versions differ in both archive and closing amount."""
    version = struct(*RECEIPT_ORDER, "archive_name", "closing")
    first, latest = col("first"), col("latest")
    return (
        ledger.account_lines(lines)
        .groupBy(*BALANCE_KEY)
        .agg(
            F.min(version).alias("first"),
            F.max(version).alias("latest"),
            count_distinct("archive_name").alias("versions"),
        )
        .filter(
            (first.archive_name != latest.archive_name)
            & (first.closing != latest.closing)
        )
        .select(
            *(*year_and_quarter(), "operator_no", "conta"),
            first.archive_name.alias("first_archive"),
            latest.archive_name.alias("latest_archive"),
            first.closing.alias("first_closing"),
            latest.closing.alias("latest_closing"),
            (latest.closing - first.closing).cast(MONEY_TOTAL_TYPE).alias("difference"),
            "versions",
        )
    )


def find_continuity_breaks(lines: DataFrame) -> DataFrame:
    """Find opening balances that differ from the previous quarter's closing balance.

    Accounts that reset annually are expected to open the first quarter at zero.
    """
    period = col("period")
    window = Window.partitionBy("operator_no", "conta").orderBy("period")
    is_reset = (periods.quarter_of(period) == 1) & substring("conta", 1, 1).isin(
        *_ANNUAL_RESET_CLASSES
    )
    expected = when(is_reset, lit(0).cast(MONEY_TYPE)).otherwise(
        lag("closing").over(window)
    )
    is_consecutive = lag(period).over(window) == periods.add_quarters(period, -1)
    difference = col("opening") - col("expected")
    return (
        ledger.balances(lines, "opening", "closing")
        .withColumns({"expected": expected, "checked": is_consecutive})
        .filter(col("checked") & (difference != 0))
        .select(
            *(*year_and_quarter(), "operator_no", "conta", "opening", "expected"),
            difference.cast(MONEY_TOTAL_TYPE).alias("difference"),
        )
    )


def reconcile_subtotals(lines: DataFrame) -> DataFrame:
    """Compare each reported subtotal with the sum of its leaf accounts.

    A leaf rolls up to each prefix of its account code that matches a subtotal's code length in
    its branch, and to every prefix above the branch. Each branch is pre-aggregated within one
    task, so only partial sums are shuffled for the final aggregation.
    """
    account = col("conta")
    closing = col("closing")
    is_leaf = col("is_leaf")
    prefix_len = col("length")
    account_len = length(account)
    branch_len = length("branch")
    subtotal_lens = collect_set(when(~is_leaf, account_len)).over(
        Window.partitionBy(*BRANCH_KEY)
    )
    rollup_lens = concat(sequence(lit(1), branch_len), "within")
    prefix_lens = when(~is_leaf, array(account_len)).when(branch_len > 0, rollup_lens)
    difference = (col("reported") - col("leaf_total")).cast(MONEY_TOTAL_TYPE)
    branch_totals = (
        ledger.balance_tree(lines, "closing")
        .withColumn("within", subtotal_lens)
        .withColumn("length", explode(prefix_lens.otherwise(col("within"))))
        .filter(~is_leaf | (prefix_len < account_len))
        .groupBy(*BRANCH_KEY, left(account, prefix_len).alias("conta"))
        .agg(
            F.max(when(~is_leaf, closing)).alias("reported"),
            count_if(is_leaf).alias("leaves"),
            F.sum(when(is_leaf, closing)).alias("leaf_total"),
        )
        .filter(col("reported").isNotNull() | (account_len <= branch_len))
    )
    return (
        branch_totals.repartition(estimate_num_partitions(lines), *BALANCE_KEY)
        .groupBy(*BALANCE_KEY)
        .agg(
            F.max("reported").alias("reported"),
            coalesce(F.sum("leaves"), lit(0)).alias("leaves"),
            money_sum(col("leaf_total")).alias("leaf_total"),
        )
        .filter(col("reported").isNotNull())
        .select(
            *(
                *year_and_quarter(),
                "operator_no",
                "conta",
                "reported",
                "leaves",
                "leaf_total",
            ),
            difference.alias("difference"),
            (difference == 0).alias("balanced"),
        )
    )


def find_filing_gaps(lines: DataFrame) -> DataFrame:
    """Find the ranges of missing quarters between each operator's consecutive filings."""
    period = col("period")
    previous_period = col("before")
    return (
        ledger.get_filing_lines(lines)
        .select(*FILING_KEY)
        .distinct()
        .withColumn(
            "before",
            lag(period).over(Window.partitionBy("operator_no").orderBy(period)),
        )
        .withColumn(
            "quarters",
            periods.quarter_index(period) - periods.quarter_index(previous_period) - 1,
        )
        .filter(col("quarters") > 0)
        .select(
            "operator_no",
            *year_and_quarter(periods.add_quarters(previous_period, 1), "from_"),
            *year_and_quarter(periods.add_quarters(period, -1), "to_"),
            "quarters",
        )
    )
