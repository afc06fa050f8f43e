"""Extract links from directory pages and classify them as archives or folders."""

from __future__ import annotations

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from ledger_spark.functions.text import let

# Years that identify a ZIP link as a statement archive.
YEAR_PATTERN = "202[0-9]"

_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+{_VALUE}"
_HREF = rf"[\s/]*+(href(?![^\s/>=]){_VALUE})"
# Also match comments, scripts, styles and other tags so that their contents are not mistaken
# for links. Only an anchor's href attribute is captured.
_MARKUP = (
    rf"(?is)<(?:a(?![^\s/>])(?={_ATTRIBUTE}(?:{_ATTRIBUTE})*+[\s/]*+>)(?:{_HREF}|{_ATTRIBUTE})*+"
    r"|!(?=--).*?(?:--!?>|\z)"
    r"|script(?![^\s/>]).*?(?:</script[\s/>]|\z)"
    r"|style(?![^\s/>]).*?(?:</style[\s/>]|\z)"
    rf"|[a-z][^\s/>]*+(?:{_ATTRIBUTE})*+)"
)
_HREF_AND_QUOTES = r"""(?is)\Ahref\s*+=?\s*+(?:"(.*)"|'(.*)'|(.*))\z"""
_ENTITY_PATTERN = r"\A&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++(?:;|(?!=)))"


def _build_entity_map() -> Column:
    """Build a lookup of named entities and codes 128 to 159, which HTML decodes as Windows-1252."""
    entities = html5 | {
        f"#{code_point}": html.unescape(f"&#{code_point};")
        for code_point in range(128, 160)
    }
    return from_json(lit(json.dumps(entities)), "map<string,string>")


def _parse_code_point(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1).try_cast("int")
    hexadecimal = regexp_extract(entity, r"\A&#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1)
    return coalesce(decimal, conv(hexadecimal, 16, 10).try_cast("int"))


def _decode_leading_entity(piece: Column) -> Column:
    entity = regexp_extract(piece, _ENTITY_PATTERN, 0)

    def decode_entity(code_point: Column) -> Column:
        entity_key = coalesce(
            concat(lit("#"), code_point.cast("string")), substr(entity, lit(2))
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        utf32 = unhex(lpad(F.hex(when(is_valid, code_point).otherwise(0xFFFD)), 8, "0"))
        decoded_char = when(entity.startswith("&#"), decode(utf32, "UTF-32"))
        return coalesce(try_element_at(_build_entity_map(), entity_key), decoded_char)

    suffix = substr(piece, length(entity) + 1)
    return coalesce(
        concat(let(_parse_code_point(entity), decode_entity), suffix), piece
    )


def _decode_html_entities(value: Column) -> Column:
    """Decode entities such as ``&amp;``, ``&ccedil;`` and ``&#47;`` in an attribute value."""
    decoded_parts = transform(split(value, "(?=&)"), _decode_leading_entity)
    return (
        when(~value.contains("&"), value)
        .when(~value.rlike("&(?!amp;)"), replace(value, lit("&amp;"), lit("&")))
        .otherwise(array_join(decoded_parts, ""))
    )


def hrefs(page: Column) -> Column:
    """Extract each anchor's decoded ``href`` in page order, regardless of case or quoting style."""
    attributes = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    values = transform(
        attributes, lambda attr: regexp_replace(attr, _HREF_AND_QUOTES, "$1$2$3")
    )
    return transform(values, _decode_html_entities)


def is_archive_link(href: Column, year_pattern: str = YEAR_PATTERN) -> Column:
    """Check whether the href contains ``.zip`` (case-insensitive) and a year, in any position."""
    return href.rlike(r"(?i)\.zip") & href.rlike(year_pattern)


def is_folder_link(href: Column, year_pattern: str = YEAR_PATTERN) -> Column:
    """Check for a crawlable folder link, excluding sort, parent, self and root-relative links."""
    is_navigation = href.startswith("?") | href.startswith("/") | href.isin("../", "./")
    return href.endswith("/") & ~is_navigation & ~is_archive_link(href, year_pattern)
