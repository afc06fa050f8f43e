"""Populate the ``listing_pages`` and ``file_responses`` tables from the live portals.

This is the only job that accesses the network. All other jobs read its tables, which keeps them
deterministic across task retries and reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_spark import storage
from ledger_spark.operators import discovery, downloads
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.plans.listings import get_logged_top_candidates
from ledger_spark.scratch import materialize
from ledger_spark.sources import tables, web
from ledger_spark.sources.web import Client, http_get


def log_listings(
    spark: SparkSession, data_dir: str, search: SearchConfig, client: Client
) -> None:
    """Crawl the portals breadth-first, fetching each page once, and append to ``listing_pages``."""
    frontier = discovery.build_year_folder_urls(
        tables.portals(spark, data_dir), search
    ).select("url")
    visited_urls = frontier.limit(0)
    for _ in range(search.depth):
        responses = materialize(web.fetch_pages(frontier, client))
        responses.write.parquet(
            tables.get_table_path(data_dir, "listing_pages"), mode="append"
        )
        folder_links = discovery.classify_page_links(
            responses, search.year_pattern
        ).filter("kind = 'folder'")
        visited_urls = visited_urls.union(responses.select("url"))
        frontier = folder_links.select(col("target").alias("url")).subtract(
            visited_urls
        )


def log_downloads(
    spark: SparkSession,
    data_dir: str,
    landed: DataFrame,
    search: SearchConfig,
    client: Client,
) -> None:
    """Download the selected files missing from ``landed``, deduplicating URLs across portals.

    Only complete responses are stored. Failed or partial downloads are retried on the next run.
    """
    portals = tables.portals(spark, data_dir)
    candidates = get_logged_top_candidates(spark, data_dir, search)
    missing = downloads.find_missing_files(
        downloads.select_files_to_download(portals, candidates, search.keep), landed
    )
    urls = missing.select("url").distinct()
    responses_path = tables.get_table_path(data_dir, "file_responses")
    if storage.exists(spark, responses_path):
        urls = urls.join(tables.file_responses(spark, data_dir), "url", "left_anti")
    downloads.filter_complete_responses(web.fetch_files(urls, client)).write.parquet(
        responses_path, mode="append"
    )


def fetch(
    spark: SparkSession,
    data_dir: str,
    landed: DataFrame,
    search: SearchConfig,
    client: Client = http_get,
) -> None:
    """Fetch the listing pages and files that acquisition needs for the ``portals`` in ``data_dir``."""
    log_listings(spark, data_dir, search, client)
    log_downloads(spark, data_dir, landed, search, client)
