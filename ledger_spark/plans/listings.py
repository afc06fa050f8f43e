"""Queries on the fetch log of directory listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_spark.operators import discovery
from ledger_spark.operators.discovery import SearchConfig, Crawl
from ledger_spark.sources import tables

# Queries read a stored log, so pin the current year to the log instead of using the system clock.
LOGGED_SEARCH = SearchConfig(year=2025)


def replay_crawl(spark: SparkSession, data_dir: str, search: SearchConfig) -> Crawl:
    """Replay the crawl of every portal from the fetch log."""
    return Crawl(
        tables.portals(spark, data_dir), tables.listing_pages(spark, data_dir), search
    )


def get_logged_visits(
    spark: SparkSession, data_dir: str, search: SearchConfig
) -> DataFrame:
    """Return the page visits from ``replay_crawl``."""
    return replay_crawl(spark, data_dir, search).visits


def get_logged_top_candidates(
    spark: SparkSession, data_dir: str, search: SearchConfig
) -> DataFrame:
    """Return logged visits with only the ``greatest`` archives, enough for top-N selection."""
    portals = tables.portals(spark, data_dir)
    fetches = tables.listing_pages(spark, data_dir)
    return Crawl(portals, fetches, search, links=["greatest"]).visits


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve links on the current listing pages and classify them as archive, folder or other."""
    return discovery.classify_page_links(tables.listing_pages(spark, data_dir))


def year_folder_coverage(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return each portal's year folders with their fetch status."""
    fetches = tables.listing_pages(spark, data_dir)
    return discovery.get_year_folder_states(
        tables.portals(spark, data_dir), fetches, search
    )


def walk_listings(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Find candidate archives in each portal's year folders and their direct subfolders."""
    return discovery.get_archive_candidates(get_logged_visits(spark, data_dir, search))


def top_archives(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Select each portal's latest archives (three by default) by descending URL order."""
    return discovery.select_top_urls(
        get_logged_top_candidates(spark, data_dir, search), search.keep
    )


def latest_archives_by_period(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Select each portal's latest quarters (three by default) and flag any missed by URL order."""
    return discovery.select_latest_periods(
        replay_crawl(spark, data_dir, search), search.keep
    )


def crawl_closure(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Find all archives reachable from each portal's root, including those the crawl misses."""
    return discovery.closure(
        tables.portals(spark, data_dir), replay_crawl(spark, data_dir, search)
    )


def dead_folder_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken folder links, which cause archives to be silently skipped."""
    return discovery.find_broken_folder_links(tables.listing_pages(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives added to or removed from each page between consecutive fetches."""
    return discovery.diff_consecutive_fetches(tables.listing_pages(spark, data_dir))
