"""Validate and normalize operator numbers, account codes, tax IDs and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring, translate, trim, when

from ledger_spark.functions.cells import is_missing
from ledger_spark.functions.text import let


def is_valid_operator_number(registration: Column) -> Column:
    """Check whether the registration is 1 to 18 digits, ignoring surrounding spaces."""
    return registration.rlike(r"\A *+[0-9]{1,18}+ *+\z")


def operator_number(registration: Column) -> Column:
    """Cast the registration to bigint to ignore leading zeros and padding; null if invalid."""
    return when(is_valid_operator_number(registration), registration.try_cast("bigint"))


def is_valid_account_code(code: Column) -> Column:
    """Check whether the code consists only of digits."""
    return code.rlike(r"\A[0-9]++\z")


def account(code: Column) -> Column:
    """Return the account code if it is valid, otherwise null."""
    return when(is_valid_account_code(code), code)


def normalize_cnpj(cnpj: Column) -> Column:
    """Return a CNPJ's 14 digits without punctuation; null if malformed or all digits are equal."""
    digits = translate(cnpj, "./- ", "")
    return when(digits.rlike(r"\A([0-9])(?!\1{13})[0-9]{13}\z"), digits)


def _has_valid_check_digit(digits: Column, position: int) -> Column:
    """Validate the modulus-11 check digit at a 1-based position against the preceding digits."""

    def get_digit(index: int) -> Column:
        return substring(digits, index, 1).cast("int")

    weighted_sum = sum(
        get_digit(position - 1 - offset) * (2 + offset % 8)
        for offset in range(position - 1)
    )
    return get_digit(position) == weighted_sum * 10 % 11 % 10


def tax_id_state(cnpj: Column) -> Column:
    """Classify a CNPJ: ``missing``, ``malformed``, ``bad_check`` (wrong check digit) or ``ok``."""

    def classify_digits(digits: Column) -> Column:
        has_valid_checksum = _has_valid_check_digit(
            digits, 13
        ) & _has_valid_check_digit(digits, 14)
        return (
            when(digits.isNull(), "malformed")
            .when(has_valid_checksum, "ok")
            .otherwise("bad_check")
        )

    return when(is_missing(cnpj), "missing").otherwise(
        let(normalize_cnpj(cnpj), classify_digits)
    )


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return when(email.contains("@"), lower(trim(email)))
