"""Parse amounts in Brazilian (``1.234,56``) or plain (``1234.56``) format.

Leading and trailing whitespace is ignored. Unsigned digits with at most one dot are *plain* and
are parsed as is. In *comma* format, dots are removed and the comma is the decimal separator.
Anything else is *invalid*, including ``-100`` and ``R$ 1,00``.

All conditions are evaluated on the raw text. Spark inlines an expression in every branch that uses
it, so matching on cleaned text would push the generated code past the JVM's compilation limit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    try_divide,
    when,
)

from ledger_spark.functions.cells import is_missing
from ledger_spark.functions.text import WHITE_SPACE

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

_BOUNDED_MONEY_TYPE = "decimal(17,2)"


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{WHITE_SPACE}*+(?:{pattern}){WHITE_SPACE}*+\z"


_DOT_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
# Digits with dots anywhere and single underscores between them.
_GROUPED_DIGITS = r"\.*+[0-9][0-9.]*+(?:_\.*+[0-9][0-9.]*+)*+"
_COMMA_DECIMAL = (
    rf"(?:{_GROUPED_DIGITS},(?:{_GROUPED_DIGITS}|\.*+)|\.*+,{_GROUPED_DIGITS})"
)

_PLAIN_PATTERN = _anchor_pattern(_DOT_DECIMAL)
_SIGNED_PATTERN = _anchor_pattern(f"[+-]{_DOT_DECIMAL}")
_PLAIN_OR_SIGNED_PATTERN = _anchor_pattern(f"[+-]?{_DOT_DECIMAL}")
_COMMA_PATTERN = _anchor_pattern(
    rf"\.*+[+-]?{_COMMA_DECIMAL}(?:[eE]\.*+[+-]?{_GROUPED_DIGITS})?"
)
# A six-digit exponent of either sign is out of range for money and would take minutes to cast.
_COMMA_IN_RANGE_PATTERN = (
    rf"\A(?![^eE]*+[eE][^1-9]*+(?:[0-9][._]*+){{6}}){_COMMA_PATTERN}"
)
_DOTTED_THOUSANDS_PATTERN = _anchor_pattern(r"-?[0-9]{1,3}(?:\.[0-9]{3})++")
_DOT_AFTER_COMMA_PATTERN = r"\A[^,]*+,[^.]*+\."
# Fast path: about 90% of amounts match this pattern and need no further checks.
_COMMON_AMOUNT_PATTERN = r"\A-?[0-9][0-9.]*+,[0-9]*+\z"


def _normalize_amount_text(
    text: Column, plain: str = _PLAIN_PATTERN, comma: str = _COMMA_PATTERN
) -> Column:
    """Return the amount as a castable numeric string, or null if it is missing or invalid."""
    dot_decimal = replace(replace(text, lit(".")), lit(","), lit("."))
    return (
        when(text.rlike(_COMMON_AMOUNT_PATTERN), dot_decimal)
        .when(text.rlike(plain), regexp_replace(text, WHITE_SPACE, ""))
        .when(text.rlike(comma), regexp_replace(dot_decimal, f"[_{WHITE_SPACE}]", ""))
    )


def parse_amount(
    text: Column, on_invalid: float | None = 0.0, signed: bool = False
) -> Column:
    """Parse to a double, falling back to ``on_invalid``; ``signed`` allows signed plain amounts."""
    amount = _normalize_amount_text(
        text, _PLAIN_OR_SIGNED_PATTERN if signed else _PLAIN_PATTERN
    ).try_cast("double")
    return coalesce(amount, lit(on_invalid).cast("double"))


def money(text: Column) -> Column:
    """Parse to a decimal rounded HALF_UP to cents; 0 if unparsable or its magnitude is >= 10^15."""
    amount = _normalize_amount_text(text, comma=_COMMA_IN_RANGE_PATTERN).try_cast(
        _BOUNDED_MONEY_TYPE
    )
    return coalesce(amount, lit(0).cast(_BOUNDED_MONEY_TYPE)).cast(MONEY_TYPE)


def is_parsable_amount(text: Column) -> Column:
    """Check whether the text is an amount in plain or comma format. Never returns null."""
    return text.isNotNull() & (
        text.rlike(_COMMON_AMOUNT_PATTERN)
        | text.rlike(_PLAIN_PATTERN)
        | text.rlike(_COMMA_PATTERN)
    )


def amount_form(text: Column) -> Column:
    """Classify the text by parsing rule: ``missing``, ``plain``, ``comma`` or ``invalid``."""
    return (
        when(
            is_parsable_amount(text),
            when(text.contains(","), "comma").otherwise("plain"),
        )
        .when(is_missing(text), "missing")
        .otherwise("invalid")
    )


def amount_notation(text: Column) -> Column:
    """Classify the amount's notation; anything but ``ok`` is parsed incorrectly or as zero."""
    return (
        when(text.rlike(_COMMON_AMOUNT_PATTERN), "ok")
        .when(is_missing(text), "missing")
        .when(text.rlike(_DOTTED_THOUSANDS_PATTERN), "dotted")
        .when(text.rlike(_DOT_AFTER_COMMA_PATTERN), "english")
        .when(text.rlike(_SIGNED_PATTERN), "signed")
        .when(text.rlike(_PLAIN_PATTERN) | text.rlike(_COMMA_PATTERN), "ok")
        .when(text.rlike("[0-9]"), "decorated")
        .otherwise("junk")
    )


def money_sum(amount: Column) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def money_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is zero.

    Both are converted to whole cents first, so equal ratios give equal doubles and tie when ranked.
    """
    return try_divide(
        (numerator * 100).cast("double"), (denominator * 100).cast("double")
    )
