"""Test sketch error bounds and model accuracy on held-out data."""

import logging
import os
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledger_spark.learning import account_groups, column_roles, forecast, segments
from ledger_spark.operators import estimates, ledger
from ledger_spark.plans import archives, reports
from ledger_spark.plans.terms_sql import BALANCES_CTE
from ledger_spark.sources import tables
from tests.builders import (
    HEADER,
    START,
    make_df,
    make_statement_line,
    make_statement_archive,
)
from tests.support import collect_sorted_rows, run_sql, to_tuples


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def data_dir(request, odd_dir):
    if request.param == "odd":
        return odd_dir
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def exact(select_sql: str, data_dir: str) -> list[tuple]:
    return to_tuples(run_sql(f"WITH {BALANCES_CTE} {select_sql}", data_dir))


def test_approx_distinct_counts_within_error_bounds(spark, data_dir):
    expected_rows = exact(
        """SELECT ano, coalesce(trimestre, 0), count(*), count(DISTINCT operator_no),
            count(DISTINCT conta), count(DISTINCT descricao)
        FROM claims GROUP BY ano, ROLLUP (trimestre) ORDER BY 1, 2""",
        data_dir,
    )
    actual_rows = collect_sorted_rows(reports.approx_claim_coverage(spark, data_dir))
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03, abs=1)


def test_approx_quantiles_within_error_bounds(spark, data_dir):
    expected_rows = exact(
        """SELECT list(amount ORDER BY amount) FROM claims
        GROUP BY ano, trimestre ORDER BY ano, trimestre""",
        data_dir,
    )
    actual_rows = collect_sorted_rows(reports.approx_claim_quantiles(spark, data_dir))
    for row, (amounts,) in zip(actual_rows, expected_rows, strict=True):
        count, min_amount, *quantiles, max_amount = row[2:]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_with_many_rows_and_large_amounts(spark):
    start = Decimal("999999999000000.01")
    count = 2_000_000
    amount_expr = f"CAST({start} + id * 0.02 AS decimal(18,2)) AS amount"
    claims_df = (
        spark.range(count).selectExpr("20251 AS period", amount_expr).repartition(7)
    )
    row = estimates.estimate_amount_quantiles(claims_df).first()
    for probability, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
        rank, remainder = divmod(estimate - start, Decimal("0.02"))
        assert remainder == 0 and abs(int(rank) - probability * count) < 0.001 * count


def test_frequent_description_counts_within_error_bounds(spark, data_dir):
    exact_counts = Counter(
        dict(
            exact(
                "SELECT descricao, count(*) FROM lines WHERE is_claim GROUP BY 1",
                data_dir,
            )
        )
    )
    actual_rows = collect_sorted_rows(reports.frequent_descriptions(spark, data_dir))
    total = exact_counts.total()
    frequent = {
        description
        for description, count in exact_counts.items()
        if count >= 0.002 * total
    }
    assert frequent <= {row[0] for row in actual_rows}
    for description, estimate, total_lines in actual_rows:
        assert total_lines == total and exact_counts[description] >= 0.001 * total
        assert abs(estimate - exact_counts[description]) <= 0.001 * total


def test_account_group_predictions_use_only_training_rows(spark):
    def classify(lines):
        chart_df = make_df(
            spark, "account_chart", [("31", None, "a"), ("41", None, "b")]
        )
        return collect_sorted_rows(
            account_groups.predict_account_groups(
                make_df(spark, "statement_lines", lines), chart_df
            )
        )

    training = [
        make_statement_line(1, text="Eventos de consultas"),
        make_statement_line(2, account="311", text="Mensalidades"),
    ]
    held_out = [
        make_statement_line(n, account="311", operator="5", text="Eventos de consultas")
        for n in (3, 4)
    ]
    held_out.append(make_statement_line(5, account=None, text="MENSALIDDES"))
    assert classify(training + held_out) == [
        (3, "31", "41"),
        (4, "31", "41"),
        (5, None, "31"),
    ]
    assert classify(held_out) == [(3, "31", None), (4, "31", None), (5, None, None)]


def test_column_role_inference_ignores_names_and_positions(spark):
    rows = [
        ["2024-01-01", "00000777", f"4111{n:02}", f"Eventos {n}", f"{n},50"]
        for n in range(20)
    ]
    training_archive = make_statement_archive(*map(";".join, rows))
    reversed_archive = make_statement_archive(
        *[";".join(row[::-1]) for row in rows], header=HEADER + ";"
    )
    files = [
        (1, "a.zip", START - timedelta(days=1), training_archive),
        (1, "b.zip", START, reversed_archive),
    ]
    roles = collect_sorted_rows(
        column_roles.infer_column_roles(make_df(spark, "landing_files", files), START),
        "col_no",
        "predicted_role",
    )
    assert [role for _, role in roles[:5]] == [
        "amount",
        "description",
        "account",
        "operator",
        "date",
    ]
    assert roles[5][1] in column_roles.ROLES.values()


@pytest.mark.parametrize("period", [2023_3, 2025_1, 2025_3])
def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir, period):
    totals_df = ledger.period_totals(tables.statement_lines(spark, sample_dir))
    predictions_df = forecast.forecast_totals(totals_df, period)
    _, model_error, baseline_error = forecast.evaluate_forecast(predictions_df).first()
    assert model_error < baseline_error / 2
    holdout_predictions_df = forecast.forecast_totals(
        totals_df.filter(col("period") < period).repartition(3), period
    )
    assert collect_sorted_rows(
        holdout_predictions_df.drop("actual_total")
    ) == collect_sorted_rows(predictions_df.drop("actual_total"))


def _min_clustering_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(300):
        centroids = points[rng.choice(len(points), 5, replace=False)]
        for _ in range(15):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_identical_care_mixes_are_assigned_to_same_segment(spark):
    lines = [
        make_statement_line(n, f"{n},00", operator=str(n), account=f"41{1 + n % 2}")
        for n in range(1, 7)
    ]
    segments_df = segments.segment_operators(
        segments.compute_care_mixes(make_df(spark, "statement_lines", lines))
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segments_df.selectExpr("operator_no % 2", "segment", "distance")
                )
            )
        )
        == 2
    )
