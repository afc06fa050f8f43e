"""Download planning and outcome reporting.

``landed`` lists the files in the landing folders by ``portal_id`` and ``file_name``. Files are
identified by name only. ``responses`` has the schema of the ``file_responses`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    length,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from ledger_spark.functions.urls import extract_file_name, build_target_path
from ledger_spark.operators import discovery
from ledger_spark.operators.discovery import HTTP_OK, Crawl
from ledger_spark.operators.offers import ArchiveUrlIndex
from ledger_spark.operators.skew import SkewAwareLookup, spread
from ledger_spark.operators.statements import ARCHIVE_KEY
from ledger_spark.scratch import checkpoint

# Landing folder used in download plans, relative to each portal's working directory.
DEFAULT_DOWNLOAD_FOLDER = "data/raw"

_WRITING_OUTCOMES = ("downloaded", "partial")
# Each request for a URL gets a full copy of the file, so hot URLs are split into small batches.
_COPIES_PER_BUNDLE = 64


def select_files_to_download(
    portals: DataFrame, visits: DataFrame, max_archives: int
) -> DataFrame:
    """Select each portal's highest-sorting archive URLs, then its ``required`` registry file.

    A portal with no archives is considered failed and produces no rows.
    """
    pick_no = col("pick_no")
    pick_numbers = when(pick_no == 1, array(pick_no, lit(max_archives + 1))).otherwise(
        array(pick_no)
    )
    return (
        discovery.select_top_urls(visits, max_archives)
        .join(portals.select("portal_id", "registry_url"), "portal_id")
        .withColumn("pick_no", explode(pick_numbers))
        .withColumn("required", pick_no > max_archives)
        .withColumn(
            "url", when(col("required"), col("registry_url")).otherwise(col("url"))
        )
        .withColumn("file_name", extract_file_name(col("url")))
        .select("portal_id", "pick_no", "url", "file_name", "required")
    )


def _get_landed_names(landed: DataFrame) -> DataFrame:
    """Return landed file keys, never broadcast: Spark estimates their size from the folder list."""
    return landed.select(*ARCHIVE_KEY).hint("merge")


def find_missing_files(
    files: DataFrame, landed: DataFrame, folder: str = DEFAULT_DOWNLOAD_FOLDER
) -> DataFrame:
    """Return the named files missing from their portal's folder, adding ``target_path``."""
    return (
        files.filter(col("file_name") != "")
        .join(_get_landed_names(landed), ARCHIVE_KEY, "left_anti")
        .select(
            *files.columns,
            build_target_path(folder, col("file_name")).alias("target_path"),
        )
    )


def build_download_plan(
    selected_files: DataFrame, landed: DataFrame, folder: str = DEFAULT_DOWNLOAD_FOLDER
) -> DataFrame:
    """Return the selected files not yet downloaded, keeping the first per portal and file name."""
    first_pick_no = F.min("pick_no").over(Window.partitionBy(*ARCHIVE_KEY))
    return (
        find_missing_files(selected_files, landed, folder)
        .withColumn("first_of_name", first_pick_no)
        .filter(col("pick_no") == col("first_of_name"))
        .select("portal_id", "pick_no", "url", "file_name", "target_path", "required")
    )


def _group_by_file_name(url_index: ArchiveUrlIndex) -> DataFrame:
    return url_index.urls.groupBy("source", "file_name").agg(
        F.max("url").alias("url"), count("*").alias("urls")
    )


def list_remote_files(url_index: ArchiveUrlIndex) -> DataFrame:
    """Return the maximum ``url`` and the URL count (``sources``) per portal and file name."""
    return (
        url_index.for_portals(_group_by_file_name(url_index))
        .groupBy(*ARCHIVE_KEY)
        .agg(F.max("url").alias("url"), F.sum("urls").alias("sources"))
    )


def compute_download_outcomes(
    selected_files: DataFrame, landed: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute the outcome of processing each portal's selected files in order.

    ``outcome`` is ``present``, ``failed``, ``partial`` or ``downloaded``. A file name written by an
    earlier download also counts as present. ``run_ok`` depends only on the required file.
    """
    size = coalesce(length("file_bytes"), lit(0)).cast("bigint").alias("size")
    ok_responses = responses.filter(col("http_status") == HTTP_OK).select(
        "url", "broke_off", size
    )
    landed_names = _get_landed_names(landed).withColumn("landed", lit(True))
    name = col("file_name")
    outcome = col("outcome")
    is_available = col("size").isNotNull()
    # Each portal has only a few selected files, so these windows are small.
    portal_window = Window.partitionBy("portal_id")
    preceding_window = portal_window.orderBy("pick_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    already_written = array_contains(
        collect_list(when(is_available, name)).over(preceding_window), name
    )
    outcome_expr = (
        when((name == "") | col("landed") | already_written, "present")
        .when(~is_available, "failed")
        .when(col("broke_off"), "partial")
        .otherwise("downloaded")
    )
    bytes_written = when(outcome.isin(*_WRITING_OUTCOMES), col("size")).otherwise(0)
    has_registry = col("required") & outcome.isin("present", "downloaded")
    return (
        SkewAwareLookup(ok_responses, "url")
        .join(selected_files, "left")
        .join(landed_names, ARCHIVE_KEY, "left")
        .withColumn("outcome", outcome_expr)
        .select(
            *("portal_id", "pick_no", "url", "file_name", "outcome"),
            bytes_written.alias("bytes_written"),
            bool_or(has_registry).over(portal_window).alias("run_ok"),
        )
    )


def filter_complete_responses(responses: DataFrame) -> DataFrame:
    """Return the successful responses whose transfer was not interrupted."""
    return responses.filter((col("http_status") == HTTP_OK) & ~col("broke_off"))


def _join_response_bytes(
    requests: DataFrame, responses: DataFrame, batch_by: str
) -> DataFrame:
    """Add the ``file_bytes`` for each request's ``url``, dropping requests with no response.

    Requests for the same URL differ in the numeric column ``batch_by`` and are joined in batches.
    The file is shuffled once per batch and replicated only within the task that consumes it.
    """
    batch_id = floor(col(batch_by) / _COPIES_PER_BUNDLE).alias("bundle")
    request_list = collect_list(struct(*requests.drop("url").columns)).alias("asking")
    batches = requests.groupBy("url", batch_id).agg(request_list)
    joined = SkewAwareLookup(batches, "url").join(responses.select("url", "file_bytes"))
    return spread(joined).select(inline("asking"), "url", "file_bytes")


def with_file_bytes(files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each file's key with the ``file_bytes`` of the response for its ``url``."""
    return _join_response_bytes(
        files.select(*ARCHIVE_KEY, "url"), responses, "portal_id"
    ).drop("url")


def filter_written_downloads(outcomes: DataFrame) -> DataFrame:
    """Return the downloads that write a complete or partial file."""
    return outcomes.filter(col("outcome").isin(*_WRITING_OUTCOMES))


def compute_run_statuses(portals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each portal's acquisition status: ``no_archives``, ``registry_failed`` or ``ok``."""
    outcome = col("outcome")
    file_count = count("outcome")
    run_status = (
        when(file_count == 0, "no_archives")
        .when(bool_and("run_ok"), "ok")
        .otherwise("registry_failed")
    )
    return (
        outcomes.unionByName(portals.select("portal_id"), allowMissingColumns=True)
        .groupBy("portal_id")
        .agg(
            run_status.alias("run_status"),
            greatest(file_count - 1, lit(0)).alias("selected"),
            count_if(outcome == "downloaded").alias("downloaded"),
            count_if(outcome == "present").alias("already_present"),
            count_if(outcome.isin("failed", "partial")).alias("lost"),
        )
    )


def build_run_report(
    portals: DataFrame, crawl: Crawl, outcomes: DataFrame
) -> DataFrame:
    """Combine ``compute_run_statuses`` with the candidate counts from each portal's crawl."""
    url_index = crawl.offers()
    statuses = compute_run_statuses(portals, outcomes)
    distinct_counts = url_index.for_portals(url_index.urls.groupBy("source").count())
    candidate_counts = (
        crawl.outline.select("portal_id", "links")
        .unionByName(distinct_counts, allowMissingColumns=True)
        .groupBy("portal_id")
        .agg(
            F.sum("links").alias("candidates"),
            F.sum("count").alias("distinct_candidates"),
        )
    )
    count_cols = (
        candidate_counts.drop("portal_id").columns
        + statuses.drop("portal_id", "run_status").columns
    )
    report = statuses.join(candidate_counts, "portal_id", "left")
    return report.select("portal_id", "run_status", *count_cols).fillna(0, count_cols)


def _with_remote_url(files: DataFrame, url_index: ArchiveUrlIndex) -> DataFrame:
    """Add the maximum ``url`` matching each file's portal and name, dropping unmatched files."""
    matched = SkewAwareLookup(
        _group_by_file_name(url_index), "source", "file_name"
    ).join(url_index.for_sources(files))
    return matched.groupBy(*files.columns).agg(F.max("url").alias("url"))


def compare_with_remote(
    crawl: Crawl, responses: DataFrame, files: DataFrame
) -> DataFrame:
    """Compare each landed file with the remote file of the same name on its portal.

    ``verdict`` is ``same``, ``truncated``, ``changed``, or ``unknown`` if there is no complete
    response. Only a landed file's length and SHA-256 are shuffled. Its digest is compared with that
    of the same-length remote prefix, which is computed once however many portals hold the file.
    """
    content = col("file_bytes")
    landed_bytes = col("landed_bytes")
    size = length(content).cast("bigint")
    join_keys = ["url", "landed_bytes"]
    digest = sha2(content, 256).alias("digest")
    landed = checkpoint(files.select(*ARCHIVE_KEY, size.alias("landed_bytes"), digest))
    matched = checkpoint(_with_remote_url(landed, crawl.offers()))
    prefix_requests = matched.select(*join_keys).distinct()
    remote_digests = _join_response_bytes(
        prefix_requests, filter_complete_responses(responses), "landed_bytes"
    ).select(
        *join_keys,
        size.alias("remote_bytes"),
        sha2(substring(content, 1, landed_bytes), 256).alias("remote_start"),
    )
    verdict = (
        when(col("remote_bytes").isNull(), "unknown")
        .when(col("remote_start") != col("digest"), "changed")
        .when(col("remote_bytes") == landed_bytes, "same")
        .otherwise("truncated")
    )
    return (
        SkewAwareLookup(remote_digests, *join_keys)
        .join(matched, "left")
        .select(
            *ARCHIVE_KEY,
            "url",
            verdict.alias("verdict"),
            "landed_bytes",
            "remote_bytes",
        )
    )
