"""Test column expressions on fixed examples and against Python references on generated text."""

import re
import unicodedata
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from ledger_spark.functions import amounts, cells, identifiers, periods, text
from ledger_spark.sinks.csv_files import plain_number
from tests import brute_force
from tests.support import apply_column_function

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def batches(strategy):
    return st.lists(strategy, min_size=60, max_size=100)


def assert_column_results(spark, function, cases: dict, input_type=pa.string()):
    assert (
        dict(
            zip(cases, apply_column_function(spark, function, list(cases), input_type))
        )
        == cases
    )


def test_parse_amount(spark):
    valid_cases = {
        "1234": 1234.0,
        "1234.56": 1234.56,
        ".5": 0.5,
        "5.": 5.0,
        "1.234": 1.234,
        "1.234,56": 1234.56,
        "-1.234,56": -1234.56,
        "+1,5": 1.5,
        ",5": 0.5,
        "5,": 5.0,
        " 12,5 ": 12.5,
        "\t12\n": 12.0,
        "\xa012,5\u2003": 12.5,
        "1,234.56": 1.23456,
        "1,5e3": 1500.0,
        "1_0,5": 10.5,
    }
    invalid_inputs = [
        "-100",
        "-100.50",
        "+5",
        "1.234.567",
        "1e3",
        "inf",
        "abc",
        ".",
        "1,234,567",
        "R$ 1,00",
        "(1,00)",
        "1 234,56",
        "1,5d",
        "1,5f",
        "0x1,8p1",
        ",",
        "1__0,5",
        "1_0",
        "²",
        "٣",
        "NA",
        "",
        None,
    ]
    assert_column_results(
        spark, amounts.parse_amount, valid_cases | dict.fromkeys(invalid_inputs, 0.0)
    )


def test_parse_amount_with_signs_and_null_on_invalid(spark):
    cases = {
        "-100": -100.0,
        "+.5": 0.5,
        "-1,5": -1.5,
        "R$ 1,00": None,
        "NA": None,
        None: None,
    }
    assert_column_results(
        spark,
        lambda col: amounts.parse_amount(col, on_invalid=None, signed=True),
        cases,
    )


def test_money_is_exact_and_bounded(spark):
    cases = {
        "1,005": "1.01",
        "-1,005": "-1.01",
        "2.675": "2.68",
        "0,00" + "4" + "9" * 60: "0",
        "999.999.999.999.999,99": "999999999999999.99",
        "1" + "0" * 15: "0",
        "9" * 60: "0",
        "0" * 60 + "1,5": "1.50",
        "1,0e999999999": "0",
        "1,0e-999999999": "0",
        "1,0e" + "9" * 30: "0",
    }
    assert_column_results(
        spark,
        amounts.money,
        {value: Decimal(expected) for value, expected in cases.items()},
    )


def test_amount_form_and_notation_classification(spark):
    forms = {
        "nan": "missing",
        " nan": "invalid",
        "1.5": "plain",
        "1,5": "comma",
        "-1": "invalid",
    }
    assert_column_results(spark, amounts.amount_form, forms)
    notations = {
        None: "missing",
        " 1.234 ": "dotted",
        "-1.234.567": "dotted",
        "1,234.56": "english",
        "-100.50": "signed",
        "1234.567": "ok",
        "1,5e3": "ok",
        "R$ 1,00": "decorated",
        "²": "junk",
    }
    assert_column_results(spark, amounts.amount_notation, notations)


@few_examples
@given(batches(st.text("0011559..,,,_-+e \xa0", max_size=8)))
def test_amount_parsing_matches_decimal_reference(spark, values):
    results = apply_column_function(
        spark, lambda col: struct(amounts.parse_amount(col), amounts.money(col)), values
    )
    expected = [
        (float(brute_force.parse_decimal(value) or 0), brute_force.parse_money(value))
        for value in values
    ]
    assert [tuple(result.values()) for result in results] == expected


@few_examples
@given(batches(st.decimals(-(10**14), 10**14, places=2)))
def test_formatted_money_round_trips(spark, values):
    formatted = [f"{value:,}".translate(str.maketrans(",.", ".,")) for value in values]
    assert apply_column_function(spark, amounts.money, formatted) == values


def test_plain_number_uses_shortest_positional_notation(spark):
    rng = np.random.default_rng(1)
    numbers = [0.0, -0.0, 1e7, 12345678.9, 1e-5, 2e-3, 2e23, 1e23, 1e300, float("-inf")]
    numbers += list(
        rng.integers(-(10**14), 10**14, 2000) // 10 ** rng.integers(0, 14, 2000) / 100
    )
    numbers += list(rng.normal(size=2000) * 10.0 ** rng.integers(-12, 15, 2000))
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert apply_column_function(spark, plain_number, numbers, pa.float64()) == expected


def test_is_missing_detects_nulls_and_null_markers(spark):
    assert_column_results(
        spark,
        cells.is_missing,
        {None: True, "": True, "#N/A N/A": True, " NA": False, "na": False},
    )


def test_is_claim_matches_keywords(spark):
    claims = [
        "EVENTOS CONHECIDOS",
        "Provisão de sinistros",
        "Preventorio",
        "x" * 9000 + "\nevento",
    ]
    non_claims = ["Sinistralidade", "Receita eventual", "Evénto", "", None]
    assert_column_results(
        spark,
        cells.is_claim,
        dict.fromkeys(claims, True) | dict.fromkeys(non_claims, False),
    )
    assert_column_results(
        spark,
        lambda col: cells.is_claim(col, ["^GLOSAS?$"]),
        {"glosa": True, "as glosas": False},
    )


def test_is_claim_matches_python_uppercasing_for_all_bmp_letters(spark):
    letters = [
        chr(code_point) for code_point in range(0x10000) if chr(code_point).isalpha()
    ]
    templates = ["{}inistro", "s{}nistro", "sini{}ro", "eve{}to", "x{}"]
    values = [template.format(letter) for letter in letters for template in templates]
    terms = (*cells.CLAIM_TERMS, "XA", "XF", "XH", "XJ", "XT", "XW", "XY")
    expected = [any(term in value.upper() for term in terms) for value in values]
    assert (
        apply_column_function(spark, lambda col: cells.is_claim(col, terms), values)
        == expected
    )


def test_extracts_period_from_file_name(spark):
    tags = {
        "1T20251.zip": ["1", "2025"],
        "x_3t2024_v2.ZIP": ["3", "2024"],
        "0T2025.zip": ["0", "2025"],
        "12T2025.zip": ["2", "2025"],
        "20250101T1200.zip": ["1", "1200"],
        "1T25.zip": [None, None],
    }
    assert_column_results(
        spark, lambda name: array(*periods.extract_period_tags(name).values()), tags
    )
    cases = {
        "a\n12t2025.zip": 20252,
        "5T2024_1T2025.zip": None,
        "4T0000": 4,
        "2025_1.zip": None,
    }
    assert_column_results(spark, periods.period_of_name, cases)


@pytest.mark.parametrize(
    "step, cases", [(1, {20244: 20251, 20241: 20242}), (-5, {20251: 20234})]
)
def test_quarter_arithmetic(spark, step, cases):
    assert_column_results(
        spark, lambda period: periods.add_quarters(period, step), cases, pa.int32()
    )


def test_parse_date(spark):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "29/02/2024", "2024-02-29 00:00:00"], date(2024, 2, 29)
    )
    invalid_inputs = [
        "2025-02-29",
        "1899-12-31",
        "2100-01-01",
        "2024-2-9",
        "2024-02-29\n",
        "2024-02-29 00:00:01",
    ]
    assert_column_results(
        spark, periods.parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_identifier_parsing_and_validation(spark):
    operator_cases = {
        " 007 ": 7,
        "9" * 18: int("9" * 18),
        "0" * 19: None,
        "7\n": None,
        "\t7": None,
        "+7": None,
    }
    assert_column_results(spark, identifiers.operator_number, operator_cases)
    assert_column_results(
        spark,
        identifiers.account,
        {"041": "041", "4.1": None, "41 ": None, "41\n": None, "": None},
    )
    # The tax IDs are synthetic.
    tax_id_cases = {
        "11.222.333/0001-81": "ok",
        "99888777000100": "ok",
        "11222333000191": "bad_check",
        "11222333000180": "bad_check",
        "0" * 14: "malformed",
        "1122233300018": "malformed",
        "NA": "missing",
        None: "missing",
    }
    assert_column_results(spark, identifiers.tax_id_state, tax_id_cases)


def test_reread_as_utf8_repairs_mojibake(spark):
    # Deliberately decode UTF-8 bytes as Latin-1 to produce mojibake.
    mojibake = "Provisão".encode().decode("iso-8859-1")
    cases = {
        mojibake: "Provisão",
        "Provisão": None,
        "plain": None,
        mojibake + "€": None,
        "\xed\xa0\x80": None,
    }
    assert_column_results(spark, text.reread_as_utf8, cases)


def test_normalize_matches_nfd_reference(spark):
    def normalize_in_python(value):
        base_chars = [
            c
            for c in unicodedata.normalize("NFD", value)
            if unicodedata.category(c)[0] != "M"
        ]
        return re.sub("[^a-z0-9]+", " ", "".join(base_chars).lower()).strip()

    assigned_chars = (
        chr(code_point)
        for code_point in range(0xD800)
        if unicodedata.ucd_3_2_0.category(chr(code_point)) != "Cn"
    )
    values = [f"A{character}b" for character in assigned_chars]
    assert apply_column_function(spark, text.normalize, values) == list(
        map(normalize_in_python, values)
    )


def test_trigrams(spark):
    assert_column_results(
        spark, text.trigrams, {"ab": [], "aaaa": ["aaa"], "a bc": ["a b", " bc"]}
    )
