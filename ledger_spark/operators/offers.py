"""Index of the archive URLs available to each portal, without materializing every portal-link pair.

Many portals link to the large listing pages of a central portal. Expanding those links per portal
would grow quadratically with the data, whereas per-portal aggregates do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, explode, lit, xxhash64

from ledger_spark.functions.urls import extract_file_name
from ledger_spark.operators.skew import SkewAwareLookup, spread
from ledger_spark.scratch import checkpoint

# A page is popular if both its archive link count and its visit count exceed this threshold.
POPULAR = 64

# Each portal may match many rows of its source, so widely shared sources are split in small slices.
_PORTALS_PER_SLICE = 200


def _portal_source_id() -> Column:
    return col("portal_id").cast("string").alias("source")


def _assign_shared_sources(visits: DataFrame) -> DataFrame:
    """Return ``portal_id, source``; portals that visit the same pages share a 128-bit source id."""
    hash_parts = [F.hex(bit_xor(xxhash64(lit(seed), "page_url"))) for seed in (1, 2)]
    return visits.groupBy("portal_id").agg(concat_ws(":", *hash_parts).alias("source"))


def _get_archive_urls(
    visits: DataFrame, page_index: SkewAwareLookup, key_col: str
) -> DataFrame:
    pages = page_index.join(visits.select(key_col, "page_url"))
    return pages.select(key_col, explode("archives").alias("url")).distinct()


def _split_sources_by_popularity(
    visits: DataFrame, page_index: SkewAwareLookup, popular_pages: SkewAwareLookup
) -> tuple[DataFrame, DataFrame]:
    """Return the ``source, url`` pairs for all sources and the ``portal_id, source`` mapping."""
    visits = checkpoint(
        popular_pages.join(visits.select("portal_id", "page_url").distinct(), "left")
    )
    is_popular = col("count").isNotNull()
    popular_visits = visits.filter(is_popular)
    other_visits = visits.filter(~is_popular)
    shared_sources = SkewAwareLookup(
        _assign_shared_sources(popular_visits), "portal_id"
    )
    representative_portals = shared_sources.table.groupBy("source").agg(
        F.min("portal_id").alias("portal_id")
    )
    shared_urls = SkewAwareLookup(
        _get_archive_urls(
            popular_visits.join(representative_portals, "portal_id"),
            page_index,
            "source",
        ),
        "source",
        "url",
    )
    other_urls = checkpoint(
        shared_sources.join(
            _get_archive_urls(other_visits, page_index, "portal_id"), "left"
        )
    )
    return (
        shared_urls.join(other_urls, "left_anti")
        .select(_portal_source_id(), "url")
        .unionByName(shared_urls.table),
        other_visits.select("portal_id", _portal_source_id())
        .distinct()
        .unionByName(shared_sources.table),
    )


class ArchiveUrlIndex:
    """The distinct archive URLs of a ``discovery.Crawl``, as ``urls``: ``source, url, file_name``.

    Each portal has up to two sources: a shared one for the popular pages it visits, and its own for
    the remaining URLs. The two are disjoint, so per-source aggregates can be summed.
    """

    def __init__(self, visits: DataFrame, page_index: SkewAwareLookup):
        large_pages = visits.filter(col("links") > POPULAR).groupBy("page_url").count()
        popular_pages = SkewAwareLookup(
            large_pages.filter(col("count") > POPULAR), "page_url"
        )
        if popular_pages.is_empty:
            urls = _get_archive_urls(
                visits.withColumn("source", _portal_source_id()), page_index, "source"
            )
            self._sources = None
        else:
            urls, self._sources = _split_sources_by_popularity(
                visits, page_index, popular_pages
            )
        self.urls = urls.withColumn("file_name", extract_file_name(col("url")))

    def for_portals(self, summaries: DataFrame) -> DataFrame:
        """Fan out the rows of each ``source`` to every ``portal_id`` that uses it."""
        if self._sources is None:
            return summaries.withColumn("portal_id", col("source").cast("bigint"))
        summary_lookup = SkewAwareLookup(
            summaries, "source", rows_per_slice=_PORTALS_PER_SLICE
        )
        return summary_lookup.join(spread(self._sources))

    def for_sources(self, rows: DataFrame) -> DataFrame:
        """Fan out the rows of each ``portal_id`` to every ``source`` it uses."""
        if self._sources is None:
            return rows.withColumn("source", _portal_source_id())
        return SkewAwareLookup(self._sources, "portal_id").join(rows)
