"""Resolve columns by name in statements whose headers vary between files.

Headers and rows are string arrays. A *position* is a 1-based index, or null if no column matches.
Looking up a null position returns null.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    nullif,
    transform,
    try_element_at,
    upper,
)

from ledger_spark.functions.cells import null_if_missing
from ledger_spark.functions.text import strip_accents

# Maps the official statement header to the column names used in raw line tables.
OFFICIAL_COLUMNS = {
    "DATA": "data_contabil",
    "REG_ANS": "reg_ans",
    "CD_CONTA_CONTABIL": "cd_conta_contabil",
    "DESCRICAO": "descricao",
    "VL_SALDO_INICIAL": "vl_saldo_inicial",
    "VL_SALDO_FINAL": "vl_saldo_final",
}
CLOSING_BALANCE = "VL_SALDO_FINAL"
# Substrings that identify the description and amount columns in an uppercased header.
DESCRIPTION_MARK = "DESCRICAO"
AMOUNT_MARKS = ("VALOR", "VL_")
# Every possible source column for a claim has one of these in its name.
CLAIM_HEADER_KEYWORDS = (
    "DATA",
    "REG_ANS",
    "CD_CONTA_CONTABIL",
    DESCRIPTION_MARK,
    *AMOUNT_MARKS,
)


def _find_first_position(
    header: Column, predicate: Callable[[Column], Column]
) -> Column:
    return nullif(array_position(transform(header, predicate), True), lit(0)).cast(
        "int"
    )


def find_column_by_name(header: Column, *names: str) -> Column:
    """Return the position of the first column that exactly matches one of the names."""
    return _find_first_position(header, lambda name: name.isin(*names))


def find_column_containing(header: Column, *substrings: str) -> Column:
    """Return the position of the first column whose uppercased name contains a given substring."""
    return _find_first_position(
        header,
        lambda name: reduce(
            operator.or_, [upper(name).contains(substring) for substring in substrings]
        ),
    )


def cell_at(row: Column, position: Column) -> Column:
    """Return the value at a position, or null if the cell does not exist or is missing a value."""
    return null_if_missing(try_element_at(row, position))


def normalize_header(header: Column) -> Column:
    """Strip accents from the column names and convert them to uppercase."""
    return transform(header, lambda name: upper(strip_accents(name)))


def claim_positions(
    header: Column, amount_column: str | None = None
) -> dict[str, Column]:
    """Map each claim column to its source position in the header.

    The amount comes from ``amount_column`` if present. Otherwise it falls back to the first
    amount-like column, which is the opening balance in a statement that has both balances.
    """
    amount_position = find_column_containing(header, *AMOUNT_MARKS)
    return {
        "data_contabil": coalesce(
            find_column_by_name(header, "DATA"),
            find_column_by_name(header, "data_contabil"),
        ),
        "reg_ans": coalesce(
            find_column_by_name(header, "REG_ANS"),
            find_column_by_name(header, "reg_ans"),
        ),
        "conta": find_column_by_name(header, "CD_CONTA_CONTABIL"),
        "descricao": find_column_containing(header, DESCRIPTION_MARK),
        "valor": (
            coalesce(find_column_by_name(header, amount_column), amount_position)
            if amount_column
            else amount_position
        ),
    }


def loose_claim_positions(
    header: Column, amount_column: str | None = None
) -> dict[str, Column]:
    """Return ``claim_positions`` using case- and accent-insensitive name matching."""
    header = normalize_header(header)
    date_position = find_column_by_name(header, "DATA", "DATA_CONTABIL")
    return claim_positions(header, amount_column) | {"data_contabil": date_position}
