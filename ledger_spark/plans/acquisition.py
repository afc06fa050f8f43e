"""Land each portal's latest archives and registry file, and refresh its claims from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledger_spark.operators import downloads
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.operators.statements import (
    ARCHIVE_KEY,
    CLAIM_COLUMNS,
    STANDARD_RULES,
    ClaimRules,
)
from ledger_spark.plans.consolidation import consolidate, restore_landing
from ledger_spark.plans.listings import (
    LOGGED_SEARCH,
    get_logged_top_candidates,
    replay_crawl,
)
from ledger_spark.scratch import checkpoint, new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sources import landing, tables
from ledger_spark.sources.archives import map_archives

_FAILURE_REASONS = {
    "no_archives": "no archive was found",
    "registry_failed": "the registry download failed",
}


def _get_failed_runs(runs: DataFrame) -> DataFrame:
    failed_runs = runs.filter(col("run_status") != "ok")
    return failed_runs.select(
        "portal_id",
        lit("acquisition").alias("stage"),
        col("run_status").alias("reason"),
    ).replace(_FAILURE_REASONS, subset="reason")


@dataclass(frozen=True)
class AcquisitionResult:
    """Planned or attempted downloads, and ``portal_id, stage, reason`` for each failed run."""

    downloads: DataFrame
    failures: DataFrame


@dataclass(frozen=True)
class RefreshResult:
    """Rebuilt claims, and ``portal_id, stage, reason`` for each failed portal."""

    claims: DataFrame
    failures: DataFrame


def plan(
    spark: SparkSession,
    data_dir: str,
    landed: DataFrame,
    output_dir: str,
    search: SearchConfig,
) -> AcquisitionResult:
    """Overwrite the ``plan`` table (selected files not yet in ``landed``) and the ``failures`` table."""
    portals = tables.portals(spark, data_dir)
    candidates = get_logged_top_candidates(spark, data_dir, search)
    selected_files = checkpoint(
        downloads.select_files_to_download(portals, candidates, search.keep)
    )
    without_archives = portals.join(selected_files, "portal_id", "left_anti")
    store = Store(spark, output_dir)
    download_plan = store.replace(
        "plan", downloads.build_download_plan(selected_files, landed)
    )
    failures = _get_failed_runs(
        without_archives.withColumn("run_status", lit("no_archives"))
    )
    failures = store.replace("failures", failures)
    store.commit()
    return AcquisitionResult(download_plan, failures)


def acquire(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    search: SearchConfig,
) -> AcquisitionResult:
    """Land each portal's selected files in ``<landing_dir>/<portal_id>``, one run per portal.

    Downloads are replayed from the ``file_responses`` table. File names that already exist are never
    fetched or overwritten, so an interrupted job is safe to rerun. A failed archive download is
    skipped; a run fails if it finds no archives or the registry download fails. Results are written
    to the ``downloads`` and ``runs`` tables in ``output_dir``.
    """
    portals = tables.portals(spark, data_dir)
    candidates = get_logged_top_candidates(spark, data_dir, search)
    responses = tables.file_responses(spark, data_dir)
    landed = landing.list_files(landing.with_folder(portals, landing_dir))
    selected_files = downloads.select_files_to_download(
        portals, candidates, search.keep
    )
    store = Store(spark, output_dir)
    # Write the outcomes before landing any files: re-listing the folders afterwards would change them.
    outcomes = store.replace(
        "downloads",
        downloads.compute_download_outcomes(selected_files, landed, responses),
    )
    downloaded_files = downloads.with_file_bytes(
        downloads.filter_written_downloads(outcomes), responses
    )
    portal_ids = portals.select("portal_id")
    landing.land_files(
        downloaded_files.unionByName(portal_ids, allowMissingColumns=True), landing_dir
    )
    runs = store.replace("runs", downloads.compute_run_statuses(portals, outcomes))
    store.commit()
    return AcquisitionResult(outcomes, _get_failed_runs(runs))


def refresh(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    search: SearchConfig,
    rules: ClaimRules = STANDARD_RULES,
) -> RefreshResult:
    """Run ``acquire``, then ``consolidate`` the full landing folder of each successful portal.

    The stages write to the ``acquisition`` and ``consolidation`` subdirectories of ``output_dir``.
    The ``failures`` table in ``output_dir`` lists the portals that failed in either stage.
    """
    acquisition_result = acquire(
        spark, data_dir, landing_dir, f"{output_dir}/acquisition", search
    )
    ok_run_downloads = acquisition_result.downloads.filter("run_ok")
    folders = landing.with_folder(
        ok_run_downloads.filter("pick_no = 1").select("portal_id"), landing_dir
    )
    consolidation_result = consolidate(folders, f"{output_dir}/consolidation", rules)
    store = Store(spark, output_dir)
    failures = store.replace(
        "failures",
        acquisition_result.failures.unionByName(consolidation_result.failures),
    )
    store.commit()
    written_lookup = SkewAwareLookup(
        downloads.filter_written_downloads(ok_run_downloads).select(
            *ARCHIVE_KEY, "outcome"
        ),
        *ARCHIVE_KEY,
    )
    claims = written_lookup.join(consolidation_result.claims, "left")
    newly_landed = col("outcome").isNotNull().alias("newly_landed")
    return RefreshResult(
        claims.select(*ARCHIVE_KEY, newly_landed, *CLAIM_COLUMNS), failures
    )


def compare_with_remote(
    spark: SparkSession, data_dir: str, landed: DataFrame, search: SearchConfig
) -> DataFrame:
    """Compare each landed file still listed on its portal with the remote copy, giving a ``verdict``.

    ``landed`` is either a landing folder listing or a DataFrame with a ``file_bytes`` column.
    """
    if "path" in landed.columns:
        landed = map_archives(
            landing.repartition_by_size(landed),
            lambda file: [(file.read(),)],
            "file_bytes binary",
        )
    crawl = replay_crawl(spark, data_dir, search)
    responses = tables.file_responses(spark, data_dir)
    return downloads.compare_with_remote(crawl, responses, landed)


def plan_acquisition(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return the pending downloads among each portal's three latest archives and registry file."""
    landed = tables.landing_files(spark, data_dir)
    return plan(
        spark, data_dir, landed, new_scratch_path(spark, "plan"), search
    ).downloads


def acquire_files(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Land each portal's three latest archives and registry file, and return the download outcomes."""
    landing_dir = restore_landing(spark, data_dir)
    output_dir = new_scratch_path(spark, "acquired")
    return acquire(spark, data_dir, landing_dir, output_dir, search).downloads


def acquire_and_consolidate(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Land each portal's latest archives, then rebuild its claims from the full landing folder."""
    landing_dir = restore_landing(spark, data_dir)
    output_dir = new_scratch_path(spark, "refreshed")
    return refresh(spark, data_dir, landing_dir, output_dir, search).claims


def acquisition_run_report(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return each portal's run status and counts of candidate, downloaded, existing and failed files."""
    portals = tables.portals(spark, data_dir)
    crawl = replay_crawl(spark, data_dir, search)
    outcomes = downloads.compute_download_outcomes(
        downloads.select_files_to_download(portals, crawl.outline, search.keep),
        tables.landing_files(spark, data_dir),
        tables.file_responses(spark, data_dir),
    )
    return downloads.build_run_report(portals, crawl, outcomes)


def backfill_plan(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return every discovered archive missing from its portal's folder, not just the latest three."""
    remote_files = downloads.list_remote_files(
        replay_crawl(spark, data_dir, search).offers()
    )
    return downloads.find_missing_files(
        remote_files, tables.landing_files(spark, data_dir)
    )


def stale_landed_files(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Flag landed files that are truncated or stale; acquisition never downloads them again."""
    return compare_with_remote(
        spark, data_dir, tables.landing_files(spark, data_dir), search
    )
