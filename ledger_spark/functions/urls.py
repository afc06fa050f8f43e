"""Resolve links and parse URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    when,
)

from ledger_spark.functions.text import let

_SCHEME = r"(?:[A-Za-z][A-Za-z0-9+.-]*+:)"
_AUTHORITY = r"(?://[^/?#]*+)"
_ORIGIN = f"{_SCHEME}?+{_AUTHORITY}?+"
_URL_COMPONENTS = rf"(?s)\A({_SCHEME}?+)({_AUTHORITY}?+)([^?#]*+)(.*)"
_UNMATCHED_BRACKET = (
    rf"\A{_SCHEME}?+//[^/?#\[\]]*+(?:\[[^/?#\]]*+|\][^/?#\[]*+)(?![^/?#])"
)


def _get_base_directory(url: Column) -> Column:
    """Return the URL through the last slash of its path, the base for resolving relative paths."""
    directory = regexp_extract(url, rf"\A{_ORIGIN}(?:[^/?#]*+/)*+", 0)
    has_empty_path = url.rlike(rf"\A{_SCHEME}?+{_AUTHORITY}(?!/)")
    return concat(directory, when(has_empty_path, "/").otherwise(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(~segment.isin(".", ".."), array_append(acc, segment))
            .when((segment == ".") | (size(acc) == 0), acc)
            .when(size(acc) == 1, array(lit("")))
            .otherwise(F.slice(acc, 1, size(acc) - 1))
        )

    segments = split(regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )


def _normalize_url(url: Column) -> Column:
    scheme, authority, path, suffix = (
        regexp_extract(url, _URL_COMPONENTS, group) for group in (1, 2, 3, 4)
    )
    is_http = url.startswith("https://") | url.startswith("http://")
    is_normalized = (
        is_http & ~url.contains("/.") & ~url.contains("[") & ~url.contains("]")
    )
    return when(is_normalized, url).when(
        ~url.rlike(_UNMATCHED_BRACKET),
        concat(lower(scheme), authority, _remove_dot_segments(path), suffix),
    )


def resolve_url(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` according to RFC 3986, section 5.2.

    Only the scheme is lowercased, and percent-encoding is preserved. Returns null if the host has
    an unmatched square bracket.
    """

    def prepend_base(prefix_pattern: str) -> Column:
        return concat(regexp_extract(base_url, rf"\A{prefix_pattern}", 0), href)

    joined_url = (
        when(href.contains(":") & href.rlike(rf"\A{_SCHEME}"), href)
        .when(href.startswith("//"), prepend_base(f"{_SCHEME}?+"))
        .when(href.startswith("/"), prepend_base(_ORIGIN))
        .when(href.startswith("?"), prepend_base("[^?#]*+"))
        .when(href.startswith("#") | (href == ""), prepend_base("[^#]*+"))
        .otherwise(concat(_get_base_directory(base_url), href))
    )
    return let(joined_url, _normalize_url)


def extract_file_name(url: Column) -> Column:
    """Return the download file name: the undecoded text after the last slash, query included."""
    return substring_index(url, "/", -1)


def build_target_path(folder: str, file_name: Column) -> Column:
    """Build the destination path for a downloaded file."""
    return concat(lit(folder.rstrip("/") + "/"), file_name)


def extract_host(url: Column) -> Column:
    """Return the lowercased text between ``://`` and the next slash; empty if ``://`` is absent."""
    return lower(regexp_extract(url, "://([^/]*+)", 1))
