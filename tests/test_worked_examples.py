"""Tests for reports using small synthetic inputs and hand-calculated expected results."""

import math
import random
from datetime import date

import pytest

from ledger_spark.plans import registry, reports
from tests.builders import make_statement_line, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def make_registry_record(
    record_id,
    operator,
    snapshot_date=date(2025, 1, 1),
    cnpj=None,
    name="Saúde",
    uf="SP",
    email=None,
):
    return (
        record_id,
        snapshot_date,
        operator,
        cnpj,
        name,
        None,
        "Cooperativa",
        None,
        uf,
        email,
    )


def test_market_concentration_groups_related_operators(spark, tmp_path):
    amounts = {"1": "30,00", "2": "30,00", "3": "40,00", "4": "-5,00", "5": "7,00"}
    data_dir = write_tables(
        tmp_path,
        statement_lines=[
            make_statement_line(int(operator), amount, operator=operator)
            for operator, amount in amounts.items()
        ],
        operator_registry=[
            make_registry_record(1, "1", email="a@grupo.example"),
            make_registry_record(2, "2", email="a@grupo.example"),
            make_registry_record(3, "3", uf=" sp"),
            make_registry_record(4, "4"),
        ],
    )
    assert_same_rows(
        reports.market_concentration(spark, data_dir),
        [
            (2025, 1, "SP", 2, 100, 0.6**2 + 0.4**2, 1, 0.6),
            (2025, 1, "UNKNOWN", 1, 7, 1.0, 5, 1.0),
        ],
    )


def test_filing_is_late_from_day_61_after_quarter_end(spark, tmp_path):
    # The first quarter ends on day 89, counting 1 January as day 0.
    arrivals = [
        ("1", 150 * MINUTES_PER_DAY - 1),
        ("1", 200 * MINUTES_PER_DAY),
        ("2", 150 * MINUTES_PER_DAY),
        ("3", 88 * MINUTES_PER_DAY),
    ]
    lines = [
        make_statement_line(n, operator=operator, minute=minute)
        for n, (operator, minute) in enumerate(arrivals)
    ]
    result_df = reports.filing_timeliness(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    assert collect_sorted_rows(result_df) == [
        (2025, 1, 1, 60, 111, False),
        (2025, 1, 2, 61, 61, True),
        (2025, 1, 3, -1, -1, False),
    ]


def test_claims_join_registry_as_of_quarter_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        statement_lines=[
            make_statement_line(1),
            make_statement_line(1),
            make_statement_line(2, operator="2"),
            make_statement_line(3, operator="3"),
        ],
        operator_registry=[
            make_registry_record(9, "1", name="January"),
            make_registry_record(1, "001", date(2025, 3, 31), name="Earlier record"),
            make_registry_record(2, " 1 ", date(2025, 3, 31), name="March", uf="NA"),
            make_registry_record(3, "1", date(2025, 4, 1), name="April"),
            make_registry_record(4, "2", date(2025, 4, 1)),
        ],
    )
    claims_df = registry.enrich_claims(spark, data_dir)
    assert collect_sorted_rows(
        claims_df, "line_id", "razao_social", "uf", "registry_match"
    ) == [
        *[(1, "March", None, "matched")] * 2,
        (2, None, None, "later_only"),
        (3, None, None, "unregistered"),
    ]


def test_net_claims_are_quarterly_deltas_of_latest_leaf_balances(spark, tmp_path):
    lines = [
        make_statement_line(1, "10,00", archive="1T2024.zip"),
        make_statement_line(2, "25,00", archive="2T2024.zip"),
        make_statement_line(3, "90,00", archive="4T2024.zip"),
        make_statement_line(4, "999,00"),
        make_statement_line(5, "12,00", archive="1T2025_v2.zip"),
        make_statement_line(6, "8,00", account="412"),
        make_statement_line(7, "20,00", account="41"),
        make_statement_line(8, "500,00", account="211"),
        make_statement_line(9, "50,00", archive="2T2025.zip"),
    ]
    result_df = reports.net_quarterly_claims(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    assert collect_sorted_rows(result_df) == [
        (2024, 1, 1, 10, 10, None),
        (2024, 2, 1, 25, 15, None),
        (2024, 4, 1, 90, None, None),
        (2025, 1, 1, 20, 20, 10),
        (2025, 2, 1, 50, 30, 15),
    ]


def test_rollup_includes_only_leaf_balances(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        statement_lines=[
            make_statement_line(1, "1,00", account="41101"),
            make_statement_line(2, "2,00", account="419"),
            make_statement_line(3, "3,00", account="41"),
            make_statement_line(4, "4,00", account="41", operator="2"),
            make_statement_line(5, "5,00", account="9"),
        ],
        account_chart=[
            ("4", None, "A"),
            ("41", "4", "B"),
            ("411", "41", "C"),
            ("3", None, "D"),
        ],
    )
    assert collect_sorted_rows(reports.account_rollup(spark, data_dir)) == [
        (2025, 1, "4", "A", 3, 2, 7),
        (2025, 1, "41", "B", 3, 2, 7),
        (2025, 1, "411", "C", 1, 1, 1),
    ]


def test_audit_sample_counts_sampling_points_per_line(spark, tmp_path):
    # The absolute amounts sum to 200, so the sampling points are 1, 3, 5, ..., 199.
    amounts = ["1,00", "1,99", "0,00", "-4,01", "193,00"]
    lines = [
        make_statement_line(line_id, amount) for line_id, amount in enumerate(amounts)
    ] + [make_statement_line(0, "1,00")]
    sample_df = reports.audit_sample(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    assert collect_sorted_rows(sample_df, "line_id", "hits") == [
        (0, 1),
        (3, 3),
        (4, 96),
    ]


def test_claims_development_tracks_new_and_withdrawn_claims(spark, tmp_path):
    lines = [
        make_statement_line(1, "10,00"),
        make_statement_line(2, "30,00", operator="2"),
        make_statement_line(3, "15,00", minute=31 * MINUTES_PER_DAY),
        make_statement_line(4, "5,00", account="412", minute=59 * MINUTES_PER_DAY - 1),
        make_statement_line(
            5, "30,00", operator="2", text="Mensalidades", minute=100 * MINUTES_PER_DAY
        ),
    ]
    result_df = reports.claims_development(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    assert collect_sorted_rows(result_df.drop("ano", "trimestre")) == [
        (date(2025, 1, 1), 2, 40, 40, 0, 2.0),
        (date(2025, 2, 1), 2, 50, 5, 5, 2.5),
        (date(2025, 4, 1), 1, 20, 0, -30, 1.0),
    ]


def make_quarterly_filings(operator, balances, rng):
    """Yield statement lines for eight quarters of slowly changing balances, each with a subtotal."""
    for archive in (
        f"{quarter}T{year}.zip" for year in (2023, 2024) for quarter in (1, 2, 3, 4)
    ):
        balances = [balance * rng.uniform(0.95, 1.05) for balance in balances]
        for code, balance in [(4, sum(balances)), *enumerate(balances, start=41000)]:
            yield make_statement_line(
                0,
                f"{balance:.2f}",
                account=str(code),
                operator=operator,
                archive=archive,
            )


def test_first_digit_screen_flags_fabricated_amounts_with_few_false_positives(
    spark, tmp_path
):
    rng = random.Random(4)
    sizes = [rng.choice([5, 20, 60, 150]) for _ in range(400)]
    benford_balances = [
        [10 ** rng.uniform(2, 7) for _ in range(size)] for size in sizes
    ]
    fabricated_balances = [
        [rng.uniform(3000, 9000) for _ in range(size)] for size in (25, 60, 150)
    ]
    operators = enumerate([*benford_balances, *fabricated_balances, [900.0] * 3])
    lines = [
        row
        for operator_no, balances in operators
        for row in make_quarterly_filings(str(operator_no), balances, rng)
    ]
    result_df = reports.first_digit_screen(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    _, amount_counts, suspect_flags = zip(
        *collect_sorted_rows(result_df, "operator_no", "amounts", "suspect")
    )
    assert list(amount_counts[:400]) == sizes
    assert suspect_flags[:400].count(False) >= 398
    assert suspect_flags[400:] == (True, True, True, None)


def test_first_digit_evidence_for_two_amounts_with_leading_digit_one(spark, tmp_path):
    lines = [
        make_statement_line(1, "1,50"),
        make_statement_line(2, "-0,01", account="412"),
        make_statement_line(3, "0,00", account="413"),
    ]
    result_df = reports.first_digit_screen(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    # Under a uniform prior, the first leading 1 has probability 1/9 and the second, given the first, 2/10.
    assert result_df.first().evidence == pytest.approx(
        math.log(1 / 9 * 2 / 10 / math.log10(2) ** 2)
    )
