"""Detect missing values and claim descriptions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import upper, when

# Placeholders that spreadsheets and export tools write for missing values.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Keywords that identify insurance claims in an account title.
CLAIM_TERMS = ("EVENTO", "SINISTRO")

# ISO-8859-1 excluding U+00DF. No non-ASCII letter in this range uppercases to ASCII.
_LATIN1_TEXT_PATTERN = r"\A[\x00-\xDE\xE0-\xFF]*\z"


def is_missing(cell: Column) -> Column:
    """Check for null, an empty string or a null marker (case- and whitespace-sensitive)."""
    return cell.isNull() | cell.isin("", *NULL_MARKERS)


def null_if_missing(cell: Column) -> Column:
    """Replace missing values with null, leaving other values unchanged."""
    return when(~cell.isin("", *NULL_MARKERS), cell)


def is_claim(description: Column, terms: Sequence[str] = CLAIM_TERMS) -> Column:
    """Check whether the uppercased description contains any of the terms; false for null.

    A term may be a regular expression.
    """
    pattern = "|".join(terms)
    has_match = upper(description).rlike(pattern)
    if re.fullmatch("[A-Z |]+", pattern):
        # Uppercasing accented text is slow and rarely needed for literal ASCII terms.
        has_match = description.rlike(f"(?i){pattern}") | (
            ~description.rlike(_LATIN1_TEXT_PATTERN) & has_match
        )
    return description.isNotNull() & has_match
