"""Test page and file fetching with stubbed HTTP responses. No network requests are made."""

import io
from http.client import HTTPResponse
from types import SimpleNamespace
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest

from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.plans import acquisition, fetching
from ledger_spark.sources import landing, web
from ledger_spark.sources.web import FetchResult
from tests.builders import make_arrow_table, make_claims_archive, make_listing_page
from tests.support import collect_sorted_rows

ROOT_URL = "https://h.example/"


def parse_http_response(message: bytes) -> HTTPResponse:
    response = HTTPResponse(SimpleNamespace(makefile=lambda _: io.BytesIO(message)))
    response.begin()
    return response


@pytest.mark.parametrize(
    "reply, answer",
    [
        (
            b"Content-Type: text/html; charset=latin-1\r\n\r\nabc",
            FetchResult(200, b"abc", "latin-1"),
        ),
        (b"Content-Length: 9\r\n\r\nabc", FetchResult(200, broke_off=True)),
        (HTTPError(ROOT_URL, 404, "Not Found", None, None), FetchResult(404)),
        (URLError("no such host"), FetchResult()),
        (TimeoutError(), FetchResult()),
    ],
)
def test_http_get_handles_responses_and_errors(monkeypatch, reply, answer):
    def fake_urlopen(request, timeout):
        assert request.full_url == f"{ROOT_URL}1%C2%BA%20tri%20x.zip?a=1&b" and timeout
        if isinstance(reply, Exception):
            raise reply
        return parse_http_response(b"HTTP/1.1 200 OK\r\n" + reply)

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    assert web.http_get(f"{ROOT_URL}1º tri%20x.zip?a=1&b") == answer


def test_http_get_rejects_file_urls(tmp_path):
    (tmp_path / "1T2025.zip").write_bytes(b"private")
    assert web.http_get((tmp_path / "1T2025.zip").as_uri()) == FetchResult()


def test_pages_are_decoded_with_valid_missing_or_invalid_charset(spark):
    responses = {
        "declared": FetchResult(200, "é".encode("utf-16"), "utf-16"),
        "undeclared": FetchResult(200, "é".encode()),
        "wrong": FetchResult(200, "é".encode("latin-1"), "utf-8"),
        "unknown": FetchResult(200, "é".encode("latin-1"), "no-such-charset"),
    }
    urls_df = spark.createDataFrame(zip([*responses, *responses, None]), "url string")
    assert (
        collect_sorted_rows(web.fetch_pages(urls_df, responses.get), "html")
        == [("é",)] * 4
    )


def test_fetch_and_refresh_deduplicate_requests_and_skip_landed_files(spark, tmp_path):
    responses = {
        "2025/": FetchResult(
            200,
            make_listing_page("1T2025.zip", "new/", "new/", "../2024/", "../").encode(),
        ),
        "2025/new/": FetchResult(
            200, make_listing_page("2T2025.zip", "deeper/").encode()
        ),
        "2024/": FetchResult(503, make_listing_page("hidden/").encode()),
        "2025/1T2025.zip": FetchResult(200, make_claims_archive(1)),
        "2025/new/2T2025.zip": FetchResult(200, broke_off=True),
        "registry.csv": FetchResult(200, b"registry"),
    }
    pages = ["2023/", "2024/", "2025/", "2025/new/"]
    search_config = SearchConfig(year=2025)
    request_log = tmp_path / "requests.txt"
    landing_dir = tmp_path / "in"
    portals = [(portal_id, ROOT_URL, f"{ROOT_URL}registry.csv") for portal_id in (1, 2)]
    pq.write_table(make_arrow_table("portals", portals), tmp_path / "portals.parquet")

    def fake_http_get(url):
        with request_log.open("a") as log:
            log.write(url.removeprefix(ROOT_URL) + "\n")
        return responses.get(url.removeprefix(ROOT_URL), FetchResult())

    def fetch_and_refresh():
        request_log.write_text("")
        landed_df = landing.list_files(landing.portal_folders(spark, landing_dir))
        fetching.fetch(spark, tmp_path, landed_df, search_config, fake_http_get)
        result = acquisition.refresh(
            spark, tmp_path, landing_dir, tmp_path / "out", search_config
        )
        return sorted(request_log.read_text().split()), collect_sorted_rows(
            result.claims, "portal_id", "valor"
        )

    files = ["2025/1T2025.zip", "2025/new/2T2025.zip", "registry.csv"]
    assert fetch_and_refresh() == (sorted(pages + files), [(1, 1), (2, 1)])
    responses["2025/new/2T2025.zip"] = FetchResult(200, make_claims_archive(2))
    assert fetch_and_refresh() == (
        [*pages, "2025/new/2T2025.zip"],
        [(1, 1), (1, 2), (2, 1), (2, 2)],
    )
