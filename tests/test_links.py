"""Test link extraction and URL resolution against the standard library and RFC 3986 examples."""

import random
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pyspark.sql.functions import lit, size

from ledger_spark.functions import links, urls
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.plans import listings
from tests.builders import at, make_listing_page, write_tables
from tests.support import apply_column_function, collect_sorted_rows

# Examples from RFC 3986 section 5.4, resolved against the base URL http://a/b/c/d;p?q.
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "http:g": "http:g",
}


def parsed_hrefs(html):
    hrefs = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            if tag == "a" and "href" in dict(attributes):
                hrefs.append(dict(attributes)["href"] or "")

    AnchorParser().feed(html)
    return hrefs


def resolve_hrefs(spark, base_url, hrefs):
    return dict(
        zip(
            hrefs,
            apply_column_function(
                spark, lambda href: urls.resolve_url(lit(base_url), href), list(hrefs)
            ),
        )
    )


def test_url_resolution_follows_rfc_3986(spark):
    assert resolve_hrefs(spark, "http://a/b/c/d;p?q", RFC_EXAMPLES) == RFC_EXAMPLES


def test_url_resolution_edge_cases(spark):
    cases = {
        "2025/": "https://H/2025/",
        "HTTP://X/A%2fb": "http://X/A%2fb",
        "a//../b": "https://H/a/b",
        "http://[mirror/": None,
        "//mirror]": None,
        "//[::1]/a[": "https://[::1]/a[",
        "?": "https://H?",
    }
    assert resolve_hrefs(spark, "HTTPS://H?x=/y#z", cases) == cases


def test_link_extraction_matches_html_parser(spark):
    fragments = [
        '<a href="a.zip">',
        "<A HREF=b/ >",
        "<a\nclass='x'\thref = 'c \"d\"'>",
        "<a href>",
        '<a href="">',
        '<a title="x > y href=no" href="e">',
        '<a data-href="no">',
        '<a name="no">',
        '<abbr href="no">',
        '<!-- <a href="no"> -->',
        "<SCRIPT>s = '<a href=\"no\"><!--';</script >",
        '<a href="f"/>',
        '<style>/* <a href="no"> */</style>',
        "<img alt='<a href=\"no\">'>",
        '<a href="1" href="2">',
        '<a href="g?x=1&amp;y=2">',
        '<a href=" h ">',
        "1 < 2 ",
        "it's",
        "</a>",
        '<a id="x"href="i">',
        "<a href=j/>",
        "<scripts>",
        "<!DOCTYPE html>",
        '<a href="<!--">',
        "<a hreflang=no>",
    ]
    suffixes = ["", '<!-- <a href="no">', '<script><a href="no">', '<a href="no"']
    rng = random.Random(3)
    pages = [
        "".join(rng.choices(fragments, k=8)) + rng.choice(suffixes) for _ in range(500)
    ]
    assert apply_column_function(spark, links.hrefs, pages) == list(
        map(parsed_hrefs, pages)
    )


def test_html_entities_are_decoded_once(spark):
    cases = {
        "a&amp;amp;b": "a&amp;b",
        "&ccedil;&sol;&#47;&#x2F&#0000000065;": "ç///A",
        "&#128;": "€",
        "&#x1F600;": "\U0001f600",
        "&#0;&#xD800;&#99999999999;": "\ufffd" * 3,
        "&amp;&lt;": "&<",
        "?a&copy=1&reg2&unknown;&": "?a&copy=1&reg2&unknown;&",
        "&copy x": "© x",
        "1T2025.zip?a=1&130": "1T2025.zip?a=1&130",
        "&128;&#x80;": "&128;€",
    }
    assert apply_column_function(spark, links.hrefs, [make_listing_page(*cases)]) == [
        list(cases.values())
    ]


def test_extracts_all_links_from_large_pages(spark):
    long_tag = "<p " + "x=1 " * 50_000 + ">"
    html = (
        f"<!--{'-' * 10**6}-->{long_tag}{make_listing_page(*['a/'] * 20_000)}"
        + "<a " * 50_000
    )
    assert apply_column_function(spark, lambda col: size(links.hrefs(col)), [html]) == [
        20_000
    ]


def test_classifies_archive_and_folder_links(spark):
    archives = [
        "1T2025.ZIP",
        "/x/1T2025.zip",
        "1T2025.zip.md5",
        "1T2025.zip?x=1",
        "2025.zip/",
    ]
    folders = ["extra/", "old.zip/", "../2023/", "https://other/"]
    others = [
        "layout.zip",
        "1T2019.zip",
        "1T2030.zip",
        "../",
        "./",
        "/",
        "/r/",
        "?C=N/",
    ]
    hrefs = archives + folders + others
    assert apply_column_function(spark, links.is_archive_link, hrefs) == [
        href in archives for href in hrefs
    ]
    assert apply_column_function(spark, links.is_folder_link, hrefs) == [
        href in folders for href in hrefs
    ]


def test_sample_page_links_match_standard_library(spark, sample_dir):
    pages = (
        pq.read_table(f"{sample_dir}/listing_pages.parquet")["html"]
        .drop_null()
        .to_pylist()
    )
    assert apply_column_function(spark, links.hrefs, pages) == list(
        map(parsed_hrefs, pages)
    )
    for url, href, target in collect_sorted_rows(
        listings.extract_links(spark, sample_dir), "url", "href", "target"
    ):
        assert target == (None if "[" in href else urljoin(url, href))


def test_crawl_applies_search_config_to_nested_folders(spark, tmp_path):
    root = "https://h.example/"
    nested_pages = [
        (root + "2031/" + "d/" * depth, make_listing_page("1T2031.zip", "d/", root))
        for depth in range(12)
    ]
    fetches = [
        (n, url, at(0), 200, html)
        for n, (url, html) in enumerate(
            [(root, make_listing_page("2031/")), *nested_pages]
        )
    ]
    data_dir = write_tables(tmp_path, portals=[(1, root, root)], listing_pages=fetches)
    search_config = SearchConfig(
        year=2034, years=4, depth=3, keep=2, year_pattern="203[0-9]"
    )
    selected = collect_sorted_rows(
        listings.top_archives(spark, data_dir, search_config), "pick_no", "url"
    )
    assert selected == [
        (1, f"{root}2031/d/d/1T2031.zip"),
        (2, f"{root}2031/d/1T2031.zip"),
    ]
    reachable = collect_sorted_rows(
        listings.crawl_closure(spark, data_dir, search_config), "depth", "found_by_walk"
    )
    assert reachable == [(depth, depth <= 3) for depth in range(1, 13)]


def test_shared_page_links_are_deduplicated_across_portals(spark, tmp_path):
    shared_url = "https://central.example/"
    roots = [f"https://h{n}.example/" for n in range(100)]
    portal_html = make_listing_page(
        shared_url, "1T2025.zip", f"{shared_url}1T2025_0.zip"
    )
    pages = [(f"{root}2025/", portal_html) for root in roots]
    pages.append(
        (shared_url, make_listing_page(*[f"1T2025_{n}.zip" for n in range(200)]))
    )
    data_dir = write_tables(
        tmp_path,
        portals=[(n, root, root) for n, root in enumerate(roots)],
        listing_pages=[
            (n, url, at(0), 200, html) for n, (url, html) in enumerate(pages)
        ],
    )
    offers = listings.replay_crawl(spark, data_dir, SearchConfig(year=2025)).offers()
    assert offers.urls.count() == 200 + 100
    portal_counts_df = offers.for_portals(offers.urls).groupBy("portal_id").count()
    assert collect_sorted_rows(portal_counts_df) == [(n, 201) for n in range(100)]
