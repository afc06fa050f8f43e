"""Tests that balance tree reports keep task sizes bounded as the input grows."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from ledger_spark.operators import chart, ledger, quality
from ledger_spark.operators.skew import ROWS_PER_TASK_SETTING
from ledger_spark.plans import lines, lines_sql, reports, reports_sql
from tests.builders import make_df, make_statement_line
from tests.support import assert_matches_sql, assert_same_rows, settings


def with_rows_per_task(spark, rows_per_task: int):
    return settings(spark, {ROWS_PER_TASK_SETTING: str(rows_per_task)})


def make_filings_df(spark, operator_count: int, account_codes):
    """Build a DataFrame with one statement line of 1.00 per operator and account code."""
    keys = [
        (str(operator), code)
        for operator in range(operator_count)
        for code in account_codes
    ]
    rows = [
        make_statement_line(n, operator=operator, account=code)
        for n, (operator, code) in enumerate(keys)
    ]
    return make_df(spark, "statement_lines", rows)


def get_max_shuffle_rows(spark, build_query) -> int:
    """Run the query and return the maximum number of rows written by any single shuffle."""

    def iter_shuffle_row_counts(plan_node):
        if plan_node.metrics().contains("shuffleRecordsWritten"):
            yield plan_node.metrics().apply("shuffleRecordsWritten").value()
        for child_index in range(plan_node.children().size()):
            yield from iter_shuffle_row_counts(plan_node.children().apply(child_index))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = build_query()
        result_df.collect()
        return max(
            iter_shuffle_row_counts(result_df._jdf.queryExecution().executedPlan())
        )


@pytest.mark.parametrize("operators, accounts", [(200, 10), (800, 10), (1, 8000)])
def test_partition_size_stays_bounded_as_input_grows(spark, operators, accounts):
    codes = [f"4{n // 10:05}{n % 10}" for n in range(accounts)]
    with with_rows_per_task(spark, 500):
        leaves_df = ledger.balance_tree(
            make_filings_df(spark, operators, codes)
        ).filter("is_leaf")
        partition_sizes = [
            row["count"]
            for row in leaves_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == operators * accounts
    assert max(partition_sizes) <= 1000


def test_non_subtotal_prefixes_are_not_shuffled(spark):
    filings_df = make_filings_df(spark, 20, ["4", *(f"4{n}0000000" for n in range(9))])
    assert (
        get_max_shuffle_rows(spark, lambda: quality.reconcile_subtotals(filings_df))
        <= filings_df.count()
    )


@pytest.mark.parametrize("rows_per_task", [10, 1000])
def test_reconciles_subtotals_with_leaves_in_split_and_unsplit_filings(
    spark, rows_per_task
):
    leaf_counts = {
        "4": 4,
        "411111": 3,
        "4111112": 2,
        "411111222222": 2,
        "4111112222223": 1,
    }
    leaf_codes = ["42", "4111119", "4111112222224", "41111122222233333344"]
    original_rows = [
        make_statement_line(n, "9,00", account=code)
        for n, code in enumerate([*leaf_counts, *leaf_codes], 100)
    ]
    restated_rows = [
        make_statement_line(n, "2,25", account=code, minute=1)
        for n, code in enumerate(leaf_codes)
    ]
    filings_df = make_df(
        spark, "statement_lines", (original_rows + restated_rows) * 2
    ).repartition(3)
    expected = [
        (2025, 1, 1, code, 9, count, total, 9 - total, total == 9)
        for code, count in leaf_counts.items()
        for total in [count * Decimal("2.25")]
    ]
    with with_rows_per_task(spark, rows_per_task):
        assert_same_rows(quality.reconcile_subtotals(filings_df), expected)


@pytest.mark.parametrize(
    "query, sql",
    [
        (lines.subtotal_reconciliation, lines_sql.RECONCILED_SUBTOTALS),
        (reports.account_rollup, reports_sql.ACCOUNT_ROLLUP),
        (reports.net_quarterly_claims, reports_sql.NET_CLAIMS),
        (reports.loss_ratio, reports_sql.LOSS_RATIOS),
        (reports.first_digit_screen, reports_sql.FIRST_DIGITS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_splitting_large_filings_preserves_results(spark, odd_dir, query, sql):
    with with_rows_per_task(spark, 60):
        assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


def make_nested_account_chart(spark):
    """Build a chart of accounts with codes 4, 41, 411, etc., each a child of the previous one."""
    codes = ["411111"[:length] for length in range(1, 7)]
    return make_df(
        spark, "account_chart", [(code, code[:-1] or None, "Eventos") for code in codes]
    )


def test_rollup_does_not_shuffle_operators_per_hierarchy_level(spark):
    filings_df = make_filings_df(spark, 100, ["4111119"])
    assert (
        get_max_shuffle_rows(
            spark,
            lambda: chart.roll_up_balances(
                filings_df, make_nested_account_chart(spark)
            ),
        )
        <= filings_df.count()
    )


def test_rollup_counts_distinct_operators_across_branches(spark):
    split_filing_rows = [
        make_statement_line(n, operator="9", account=f"41111{n % 2}00{n}")
        for n in range(10, 16)
    ]
    filings_df = make_filings_df(spark, 2, ["4", "411111"]).union(
        make_df(spark, "statement_lines", split_filing_rows)
    )
    ancestor_totals = [
        (2025, 1, "41111"[:length], "Eventos", 8, 3, 8) for length in range(1, 6)
    ]
    with with_rows_per_task(spark, 50):
        totals_df = chart.roll_up_balances(filings_df, make_nested_account_chart(spark))
        assert_same_rows(
            totals_df, [*ancestor_totals, (2025, 1, "411111", "Eventos", 5, 3, 5)]
        )
