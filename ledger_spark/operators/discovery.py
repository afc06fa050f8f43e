"""Discover archives in a log of fetched directory pages.

``fetches`` has the schema of the ``listing_pages`` table, and ``portals`` that of ``portals``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    bool_or,
    col,
    concat,
    count,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledger_spark.functions.links import (
    YEAR_PATTERN,
    hrefs,
    is_archive_link,
    is_folder_link,
)
from ledger_spark.functions.periods import has_period, period_of_name, year_and_quarter
from ledger_spark.functions.urls import extract_file_name, resolve_url
from ledger_spark.operators.graphs import find_reachable
from ledger_spark.operators.offers import ArchiveUrlIndex
from ledger_spark.operators.ordering import RangePartitions, latest_per_key, top_per_key
from ledger_spark.operators.skew import SkewAwareLookup, spread
from ledger_spark.scratch import checkpoint
from ledger_spark.sources.archives import is_zip_name

HTTP_OK = 200

_FETCH_ORDER = ["fetched_at", "fetch_id"]
_VISIT_COLUMNS = ["portal_id", "ano", "depth", "page_url"]
# Each visit explodes into one row per link, so hot pages are split at a low skew threshold.
_VISITS_PER_SLICE = 200


@dataclass(frozen=True)
class SearchConfig:
    """Crawl scope and archive selection settings for each portal.

    year: the current year.
    years: number of year folders to search, counting back from the current year.
    depth: number of page levels to read; 2 covers a year folder and its direct subfolders.
    keep: number of archives to select.
    year_pattern: pattern that an archive link must contain.
    """

    year: int = field(default_factory=lambda: date.today().year)
    years: int = 3
    depth: int = 2
    keep: int = 3
    year_pattern: str = YEAR_PATTERN


def get_latest_fetches(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return each URL's latest fetch, successful or not, with ``http_status`` and ``columns``."""
    projected = fetches.select("url", *_FETCH_ORDER, "http_status", *columns)
    return latest_per_key(projected, ["url"], _FETCH_ORDER)


def _get_readable_pages(fetches: DataFrame) -> DataFrame:
    masked = fetches.withColumn(
        "html", when(col("http_status") == HTTP_OK, col("html"))
    )
    return get_latest_fetches(masked, "html").filter(col("html").isNotNull())


def _resolve_links(links: Column) -> Column:
    return array_compact(transform(links, lambda href: resolve_url(col("url"), href)))


def resolve_archive_links(links: Column, year_pattern: str = YEAR_PATTERN) -> Column:
    """Resolve the archive hrefs in ``links`` against the page ``url``, keeping duplicates."""
    return _resolve_links(
        F.filter(links, lambda href: is_archive_link(href, year_pattern))
    )


def resolve_folder_links(links: Column, year_pattern: str = YEAR_PATTERN) -> Column:
    """Resolve the folder hrefs in ``links`` against the page ``url``, keeping duplicates."""
    return _resolve_links(
        F.filter(links, lambda href: is_folder_link(href, year_pattern))
    )


def classify_page_links(
    fetches: DataFrame, year_pattern: str = YEAR_PATTERN
) -> DataFrame:
    """Classify each link on the currently readable pages: ``archive``, ``folder`` or ``other``."""
    href = col("link.href")
    target = col("link.target")
    resolved = transform(
        hrefs(col("html")),
        lambda link: struct(
            link.alias("href"), resolve_url(col("url"), link).alias("target")
        ),
    )
    kind = (
        when(target.isNull(), "other")
        .when(is_archive_link(href, year_pattern), "archive")
        .when(is_folder_link(href, year_pattern), "folder")
        .otherwise("other")
    )
    return (
        _get_readable_pages(fetches)
        .select("url", posexplode(resolved).alias("offset", "link"))
        .select(
            "url",
            (col("offset") + 1).alias("link_no"),
            href,
            target,
            kind.alias("kind"),
        )
    )


def build_link_index(
    fetches: DataFrame, config: SearchConfig, columns: Sequence[str]
) -> SkewAwareLookup:
    """Parse each readable page once and index its ``folders`` and ``archives`` by ``page_url``.

    ``greatest`` holds the page's top ``config.keep`` archive URLs, the only ones a portal can
    select. This keeps selection cost independent of page size, however many portals link to it.
    ``columns`` specifies which of ``archives`` and ``greatest`` to include.
    """
    links = col("links")
    top_urls = F.slice(
        sort_array(array_distinct("archives"), asc=False), 1, config.keep
    )
    pages = (
        _get_readable_pages(fetches)
        .withColumn("links", hrefs(col("html")))
        .select(
            col("url").alias("page_url"),
            resolve_folder_links(links, config.year_pattern).alias("folders"),
            resolve_archive_links(links, config.year_pattern).alias("archives"),
        )
        .withColumn("greatest", top_urls)
        .select("page_url", "folders", *columns)
    )
    return SkewAwareLookup(pages, "page_url", rows_per_slice=_VISITS_PER_SLICE)


def build_year_folder_urls(portals: DataFrame, config: SearchConfig) -> DataFrame:
    """Build the folder ``url`` for each portal and searched year (``ano``)."""
    years = sequence(lit(config.year), lit(config.year - config.years + 1))
    url = resolve_url(col("root_url"), concat(col("ano").cast("string"), lit("/")))
    return portals.withColumn("ano", explode(years)).select(
        "portal_id", "ano", url.alias("url")
    )


def _fetch_state() -> Column:
    return (
        when(col("fetched_at").isNull(), "unfetched")
        .when(col("http_status").isNull(), "no_answer")
        .when(col("http_status") == HTTP_OK, "ok")
        .otherwise("error")
    )


def get_year_folder_states(
    portals: DataFrame, fetches: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return each year folder's latest state: ``ok``, ``error``, ``no_answer`` or ``unfetched``."""
    folders = SkewAwareLookup(get_latest_fetches(fetches), "url").join(
        build_year_folder_urls(portals, config), "left"
    )
    state = _fetch_state().alias("page_state")
    return folders.select("portal_id", "ano", "url", "fetched_at", "http_status", state)


class Crawl:
    """Breadth-first traversal of each portal's readable pages, starting from its year folders.

    ``visits`` has one row per page visit, with the ``links`` columns joined from the page
    ``index``. Visits are not deduplicated: a folder that is linked twice is visited twice.
    """

    def __init__(
        self,
        portals: DataFrame,
        fetches: DataFrame,
        config: SearchConfig,
        links: Sequence[str] = ("archives", "greatest"),
    ):
        self.index = build_link_index(fetches, config, links)
        frontier = build_year_folder_urls(spread(portals), config).withColumnRenamed(
            "url", "page_url"
        )
        levels = []
        for depth in range(config.depth):
            visited = self.index.join(frontier).withColumn("depth", lit(depth))
            levels.append(visited.select(*_VISIT_COLUMNS, *links))
            frontier = visited.select(
                "portal_id", "ano", explode("folders").alias("page_url")
            )
        self.visits = reduce(DataFrame.unionByName, levels)

    @cached_property
    def outline(self) -> DataFrame:
        """Checkpointed visits, with the ``archives`` array replaced by its size, ``links``."""
        return checkpoint(
            self.visits.withColumn("links", size("archives")).drop("archives")
        )

    def offers(self) -> ArchiveUrlIndex:
        """Return an index of the distinct candidate archive URLs for per-portal aggregation."""
        return ArchiveUrlIndex(self.outline, self.index)


def get_archive_candidates(visits: DataFrame) -> DataFrame:
    """Explode visits into one row per archive link, with its target as ``url``."""
    return visits.withColumn("url", explode("archives")).drop("archives", "greatest")


def get_distinct_candidates(visits: DataFrame) -> DataFrame:
    """Deduplicate each portal's archive URLs by exact match and add their ``file_name``."""
    urls = get_archive_candidates(visits).select("portal_id", "url").distinct()
    return urls.withColumn("file_name", extract_file_name(col("url")))


def select_top_urls(visits: DataFrame, limit: int) -> DataFrame:
    """Select each portal's lexicographically greatest archive URLs, usually its most recent."""
    urls = get_distinct_candidates(visits.withColumn("archives", col("greatest")))
    top_urls = top_per_key(urls, ["portal_id"], [desc("url")], limit, "pick_no")
    return top_urls.select("portal_id", "pick_no", "url", "file_name")


def select_latest_periods(crawl: Crawl, limit: int) -> DataFrame:
    """Select each portal's latest quarters and flag those that selection by URL order misses."""
    file_name = col("file_name")
    url_index = crawl.offers()
    per_source = (
        url_index.urls.filter(is_zip_name(file_name) & has_period(file_name))
        .groupBy("source", period_of_name(file_name).alias("period"))
        .agg(F.max("url").alias("url"), count("*").alias("versions"))
    )
    periods = (
        url_index.for_portals(
            top_per_key(per_source, ["source"], [desc("period")], limit, "recency")
        )
        .groupBy("portal_id", "period")
        .agg(F.max("url").alias("url"), F.sum("versions").alias("versions"))
    )
    # Joining on the max URL is enough: if any of a period's URLs is selected, so is its max.
    return (
        top_per_key(periods, ["portal_id"], [desc("period")], limit, "recency")
        .join(select_top_urls(crawl.outline, limit), ["portal_id", "url"], "left")
        .select(
            *("portal_id", "recency", *year_and_quarter(), "url", "versions"),
            col("pick_no").isNull().alias("missed_by_url_order"),
        )
    )


def closure(portals: DataFrame, crawl: Crawl) -> DataFrame:
    """Return every archive reachable from each portal's root, with its shallowest linking page."""

    def get_subfolders(pages: DataFrame) -> DataFrame:
        return crawl.index.join(pages).select(
            "portal_id", explode("folders").alias("page_url")
        )

    roots = portals.select("portal_id", col("root_url").alias("page_url"))
    pages = crawl.index.join(spread(find_reachable(roots, get_subfolders)))
    referrer = struct("depth", "page_url").alias("via")
    reachable_urls = get_archive_candidates(pages).select("portal_id", "url", referrer)
    crawled_urls = get_archive_candidates(crawl.visits).select("portal_id", "url")
    return (
        reachable_urls.unionByName(crawled_urls, allowMissingColumns=True)
        .groupBy("portal_id", "url")
        .agg(
            F.min("via").alias("via"),
            bool_or(col("via").isNull()).alias("found_by_walk"),
        )
        .filter(col("via").isNotNull())
        .select("portal_id", "url", "via.depth", "via.page_url", "found_by_walk")
    )


def find_broken_folder_links(fetches: DataFrame) -> DataFrame:
    """Return linked folders that were never fetched or whose latest fetch failed."""
    folders = array_distinct(resolve_folder_links(hrefs(col("html"))))
    linked_folders = (
        _get_readable_pages(fetches)
        .select(explode(folders).alias("target"))
        .groupBy("target")
        .agg(count("*").alias("linking_pages"))
    )
    history = fetches.groupBy(col("url").alias("target")).agg(
        F.max(struct(*_FETCH_ORDER, "http_status")).alias("current"),
        F.max(when(col("http_status") == HTTP_OK, col("fetched_at"))).alias(
            "last_ok_at"
        ),
    )
    return (
        linked_folders.join(
            history.select("target", "current.*", "last_ok_at"), "target", "left"
        )
        .withColumn("reason", _fetch_state())
        .filter(col("reason") != "ok")
        .select("target", "reason", "http_status", "linking_pages", "last_ok_at")
    )


def get_archives_per_fetch(fetches: DataFrame) -> DataFrame:
    """Return the distinct ``archives`` listed by every successful fetch, not just the latest."""
    archives = array_distinct(resolve_archive_links(hrefs(col("html"))))
    successful = fetches.filter(
        (col("http_status") == HTTP_OK) & col("html").isNotNull()
    )
    return successful.select("url", *_FETCH_ORDER, archives.alias("archives"))


def diff_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Return archives ``added`` or ``removed`` between consecutive successful fetches of a page."""
    snapshots = checkpoint(get_archives_per_fetch(fetches).dropDuplicates(["fetch_id"]))
    current = col("archives")
    previous = col("previous.archives")
    differences = create_map(
        lit("added"),
        array_except(current, previous),
        lit("removed"),
        array_except(previous, current),
    )
    return (
        RangePartitions(snapshots, ["url"], _FETCH_ORDER)
        .with_previous("previous")
        .select("*", explode(differences).alias("change_kind", "targets"))
        .select(
            "fetch_id",
            explode("targets").alias("target"),
            "url",
            "fetched_at",
            col("previous.fetch_id").alias("previous_fetch_id"),
            "change_kind",
        )
    )
