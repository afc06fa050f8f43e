"""Parse and convert quarters and accounting dates.

Archive names encode the quarter, as in ``3T2024.zip``. A *period* represents that quarter as the
integer ``20243``, which sorts chronologically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    make_date,
    nullif,
    pmod,
    quarter,
    regexp_extract,
    regexp_replace,
    substring,
    unix_seconds,
    when,
    year,
)

ONE_YEAR = 10

_SECONDS_PER_DAY = 86_400
# Quarter tag in a file name: one digit, the letter T and the year.
_QUARTER_IN_NAME = "([0-9])[Tt]([0-9]{4})"
_FIRST_PERIOD_PATTERN = r"(?s)\A(?>.*?(?=[0-9][Tt][0-9]{4}))([1-4])[Tt]([0-9]{4})"
_ISO_DATE = r"\A(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?\z"
_DAY_FIRST_DATE = r"\A([0-9]{2})/([0-9]{2})/((?:19|20)[0-9]{2})\z"


def has_quarter_tag(name: Column) -> Column:
    """Check a file name for a digit, ``T`` and four digits, without validating the quarter."""
    return name.rlike(_QUARTER_IN_NAME)


def extract_period_tags(name: Column) -> dict[str, Column]:
    """Extract ``trimestre`` and ``ano`` as strings from the first quarter tag; null if absent."""
    return {
        tag: nullif(regexp_extract(name, _QUARTER_IN_NAME, group), lit(""))
        for group, tag in enumerate(("trimestre", "ano"), start=1)
    }


def has_period(name: Column) -> Column:
    """Check whether the name has a quarter tag and the first tag's quarter is 1 to 4."""
    return name.rlike(_FIRST_PERIOD_PATTERN)


def period_of_name(name: Column) -> Column:
    """Parse the first quarter tag as a period; null if absent or the quarter is not 1 to 4."""
    prefix_period = (
        substring(name, 3, 4).try_cast("int") * ONE_YEAR + F.ascii(name) - ord("0")
    )
    regex_period = regexp_replace(
        name, rf"{_FIRST_PERIOD_PATTERN}.*|(?s).+", "$2$1"
    ).try_cast("int")
    return when(name.rlike(r"\A[1-4][Tt][0-9]{4}"), prefix_period).otherwise(
        regex_period
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def period_of_date(date: Column) -> Column:
    """Return the period containing the date."""
    return year(date) * ONE_YEAR + quarter(date)


def year_of(period: Column) -> Column:
    """Return the year of a period."""
    return floor(period / ONE_YEAR).cast("int")


def quarter_of(period: Column) -> Column:
    """Return the quarter of a period (1 to 4)."""
    return period % ONE_YEAR


def last_day_of(period: Column) -> Column:
    """Return the end date of a period."""
    return last_day(make_date(year_of(period), quarter_of(period) * 3, lit(1)))


def year_and_quarter(period: Column | str = "period", prefix: str = "") -> list[Column]:
    """Split a period into the report columns ``ano`` and ``trimestre``."""
    period = col(period) if isinstance(period, str) else period
    return [
        year_of(period).alias(f"{prefix}ano"),
        quarter_of(period).alias(f"{prefix}trimestre"),
    ]


def quarter_index(period: Column) -> Column:
    """Return the number of quarters since the start of year 0; consecutive periods differ by 1."""
    return year_of(period) * 4 + quarter_of(period) - 1


def add_quarters(period: Column, quarters: int) -> Column:
    """Shift a period by the given number of quarters, which may be negative."""
    shifted_index = quarter_index(period) + quarters
    return (floor(shifted_index / 4) * ONE_YEAR + pmod(shifted_index, lit(4)) + 1).cast(
        "int"
    )


def parse_date(text: Column) -> Column:
    """Parse a date, returning null if it is invalid or outside the years 1900 to 2099.

    Accepted formats are ``2025-04-01``, ``2025-04-01 00:00:00`` and ``01/04/2025`` (day first).
    """
    iso_text = when(text.rlike(_ISO_DATE), substring(text, 1, 10)).when(
        text.rlike(_DAY_FIRST_DATE), regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    )
    return iso_text.try_cast("date")
