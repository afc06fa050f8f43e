"""Clean and normalize free text for comparison."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    encode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
    try_validate_utf8,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# From the first accented Latin letter to the end of the Letterlike Symbols block.
_ACCENTED_CODE_POINTS = range(0xC0, 0x2150)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def collapse_white_space(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


@cache
def _build_base_letter_map() -> dict[str, str]:
    letters = map(chr, _ACCENTED_CODE_POINTS)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return {
        letter: base
        for letter, base in base_letters.items()
        if base.isascii() and base.isalpha()
    }


def strip_accents(text: Column) -> Column:
    """Remove combining marks and replace accented Latin letters with their ASCII base letters."""
    base_letters = _build_base_letter_map()
    stripped_text = regexp_replace(text, r"\p{M}+", "")
    return translate(
        stripped_text, "".join(base_letters), "".join(base_letters.values())
    )


def normalize(text: Column) -> Column:
    """Normalize text for comparison to ``a-z`` and ``0-9`` tokens separated by single spaces."""
    return trim(regexp_replace(lower(strip_accents(text)), "[^a-z0-9]+", " "))


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams in the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))


def reread_as_utf8(text: Column) -> Column:
    """Repair mojibake from UTF-8 decoded as ISO-8859-1; return null for any other text."""
    is_non_ascii_latin1 = text.rlike(r"\A[\x00-\x7F]*+[\x80-\xFF][\x00-\xFF]*+\z")
    raw_bytes = encode(when(is_non_ascii_latin1, text), "ISO-8859-1")
    return try_validate_utf8(raw_bytes.cast("string"))


def compose_accents(text: Column) -> Column:
    """Normalize text to Unicode NFC using a UDF, since Spark has no built-in equivalent."""

    @arrow_udf("string")
    def normalize_nfc(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return normalize_nfc(text)
