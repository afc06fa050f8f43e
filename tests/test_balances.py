"""Test that each account's balance comes from its latest line, selected without a sort."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledger_spark.operators import ledger

NOON = datetime(2025, 5, 1, 12, tzinfo=UTC)
LEAST_ID, GREATEST_ID = -(2**63), 2**63 - 1

# For each account, the (received_at, line_id) of an earlier line and a later line.
RECEIPTS = {
    "411": [(NOON, GREATEST_ID), (NOON + timedelta(microseconds=1), LEAST_ID)],
    "412": [(NOON, -1), (NOON, 1)],
    "413": [(NOON, GREATEST_ID - 2), (NOON, GREATEST_ID - 1)],
    "414": [(NOON.replace(year=1900), 3), (NOON.replace(year=1901), 2)],
    "41500000001": [(NOON, 5), (NOON.replace(year=9999), 4)],
}


@pytest.fixture
def lines(spark):
    rows = [
        (code, *order_key, description, amount)
        for code, order_keys in RECEIPTS.items()
        for order_key, description, amount in zip(
            order_keys, ["Eventos", "Caixa"], ["9,00", "1,00"]
        )
    ]
    schema = (
        "cd_conta_contabil string, received_at timestamp, line_id bigint, descricao string, "
        "vl_saldo_final string"
    )
    filing = {"archive_name": "1T2025.zip", "reg_ans": "7", "vl_saldo_inicial": "0"}
    literal_columns = {name: lit(value) for name, value in filing.items()}
    return spark.createDataFrame(rows * 2, schema).withColumns(literal_columns)


@pytest.mark.parametrize("balances", [ledger.balances, ledger.balance_tree])
def test_uses_latest_line_values_including_nulls(lines, balances):
    rows = balances(lines, "closing", "claim_amount").collect()
    actual = sorted((row.conta, row.closing, row.claim_amount) for row in rows)
    assert actual == [(code, Decimal("1.00"), None) for code in RECEIPTS]


@pytest.mark.parametrize("balances", [ledger.balances, ledger.balance_tree])
def test_deduplication_uses_hash_aggregate(lines, balances, capsys):
    balances(lines, "closing", "claim_amount").explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
