"""Test that monthly claims development shuffles only accounts that can affect the totals."""

from datetime import date

from ledger_spark.operators.development import compute_monthly_development
from tests.builders import make_df, make_statement_line
from tests.support import assert_same_rows, collect_stage_metrics

MINUTES_PER_MONTH = 31 * 24 * 60


def run_monthly_development(spark, lines):
    return compute_monthly_development(make_df(spark, "statement_lines", lines))


def test_account_groups_without_claims_are_not_shuffled(spark):
    cash_lines = [
        make_statement_line(n, operator=str(n), account="1111", text="Caixa")
        for n in range(1, 1000)
    ]
    stages = collect_stage_metrics(
        spark,
        lambda: run_monthly_development(
            spark, [make_statement_line(0), *cash_lines]
        ).collect(),
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_restatements_are_aggregated_before_shuffle(spark):
    restated_lines = [make_statement_line(n, f"{n},00") for n in range(1000)]
    stages = collect_stage_metrics(
        spark, lambda: run_monthly_development(spark, restated_lines).collect()
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_handles_unchanged_months_retractions_nulls_and_duplicates(spark):
    lines = [
        make_statement_line(1, account="1", text="Caixa"),
        make_statement_line(2, "10,00", minute=MINUTES_PER_MONTH),
        make_statement_line(
            3, None, operator="2", account="41100000001", minute=MINUTES_PER_MONTH
        ),
        make_statement_line(
            4, "7,00", account="412", text="Outros", minute=MINUTES_PER_MONTH
        ),
        make_statement_line(5, account="1", text=None, minute=2 * MINUTES_PER_MONTH),
        make_statement_line(6, "10,00", text=None, minute=3 * MINUTES_PER_MONTH),
        make_statement_line(7, "5,00", account="412", minute=3 * MINUTES_PER_MONTH),
        make_statement_line(8, account="1", text="Caixa", archive="2T2025.zip"),
        make_statement_line(9, operator=None, minute=4 * MINUTES_PER_MONTH),
        make_statement_line(10, account=None, minute=4 * MINUTES_PER_MONTH),
        make_statement_line(11, account="", minute=4 * MINUTES_PER_MONTH),
        make_statement_line(12, archive="undated.zip", minute=4 * MINUTES_PER_MONTH),
    ]
    expected = [
        (2025, 1, date(2025, 1, 1), 0, 0, 0, 0, 0.0),
        (2025, 1, date(2025, 2, 1), 2, 10, 10, 0, 2.0),
        (2025, 1, date(2025, 3, 1), 2, 10, 0, 0, 2.0),
        (2025, 1, date(2025, 4, 1), 2, 5, 0, -5, 1.0),
        (2025, 2, date(2025, 1, 1), 0, 0, 0, 0, None),
    ]
    assert_same_rows(run_monthly_development(spark, lines * 2), expected)
