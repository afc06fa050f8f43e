"""Fetch URLs in parallel, producing rows for ``listing_pages`` and ``file_responses``.

Every evaluation of these DataFrames resends the requests, so write them out immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_spark import __version__
from ledger_spark.session import ship_package
from ledger_spark.sources.members import try_decode

_SOCKET_TIMEOUT_SECONDS = 60
_HEADERS = {"User-Agent": f"ledger-spark/{__version__}"}
# Characters that are not percent-encoded, in addition to letters and digits (RFC 3986).
_URL_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="


class FetchResult(NamedTuple):
    """Result of an HTTP request; ``http_status`` is ``None`` if no response was received."""

    http_status: int | None = None
    content: bytes | None = None
    charset: str | None = None
    broke_off: bool = False


Client = Callable[[str], FetchResult]


def http_get(url: str) -> FetchResult:
    """Fetch one URL. Links come from untrusted pages, so only HTTP(S) URLs are requested."""
    if not url.startswith(("http://", "https://")):
        return FetchResult()
    try:
        request = Request(quote(url, safe=_URL_SAFE_CHARS), headers=_HEADERS)
        response = urlopen(request, timeout=_SOCKET_TIMEOUT_SECONDS)
    except HTTPError as error:
        return FetchResult(error.code)
    except (OSError, HTTPException, ValueError):
        return FetchResult()
    with response:
        try:
            return FetchResult(
                response.status, response.read(), response.headers.get_content_charset()
            )
        except (OSError, HTTPException):
            return FetchResult(response.status, broke_off=True)


def _fetch_urls(
    urls: DataFrame, fetch_row: Callable[[str], dict], schema: str
) -> DataFrame:
    spark = urls.sparkSession
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    ship_package(spark)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [{"url": url} | fetch_row(url)], arrow_schema
            )

    # Range partitioning keeps a host's URLs in few tasks, limiting concurrent connections to it.
    distinct_urls = urls.select("url").dropna().distinct()
    partitioned = distinct_urls.repartitionByRange(
        spark.sparkContext.defaultParallelism, "url"
    )
    return partitioned.mapInArrow(fetch_partition, schema)


def fetch_pages(urls: DataFrame, client: Client = http_get) -> DataFrame:
    """Fetch each distinct ``url`` once and return one row per request, including failures."""

    def fetch_page(url: str) -> dict:
        status, content, charset, _ = client(url)
        html = None
        if content is not None:
            html = try_decode(content.decode, charset or "utf-8") or content.decode(
                "iso-8859-1"
            )
        return {"fetched_at": datetime.now(UTC), "http_status": status, "html": html}

    schema = "url string, fetched_at timestamp_ltz, http_status int, html string"
    fetch_id = xxhash64("url", "fetched_at").alias("fetch_id")
    return _fetch_urls(urls, fetch_page, schema).select(fetch_id, "*")


def fetch_files(urls: DataFrame, client: Client = http_get) -> DataFrame:
    """Download each distinct ``url`` once and return the responses."""

    def fetch_file(url: str) -> dict:
        status, content, _, is_interrupted = client(url)
        return {
            "http_status": status,
            "broke_off": is_interrupted,
            "file_bytes": content,
        }

    schema = "url string, http_status int, broke_off boolean, file_bytes binary"
    return _fetch_urls(urls, fetch_file, schema)
