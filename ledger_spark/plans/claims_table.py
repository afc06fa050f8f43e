"""Maintain a persistent claims table by loading archives incrementally.

The store contains the tables ``claims``, ``archives`` (every processed archive and its outcome),
``quarantine`` (archives with fatal errors) and ``reloads`` (reissued copies already processed).
Each load commits to all tables atomically, so an interrupted load leaves them unchanged.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2

from ledger_spark.operators import downloads, statements
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.operators.ordering import latest_per_key
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.operators.statements import (
    ARCHIVE_KEY,
    CLAIM_COLUMNS,
    STANDARD_RULES,
    ClaimRules,
)
from ledger_spark.plans.acquisition import compare_with_remote
from ledger_spark.plans.consolidation import append_claims
from ledger_spark.plans.listings import LOGGED_SEARCH
from ledger_spark.scratch import checkpoint, materialize, new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sources import landing, tables
from ledger_spark.sources.archives import filter_archives

FIRST_LOAD_UNTIL = datetime(2025, 7, 1, tzinfo=timezone.utc)


def _append_archives(
    store: Store, archives: DataFrame, rules: ClaimRules, reloaded: bool
) -> DataFrame:
    """Append the archives to the store's tables and return their outcomes."""
    load_metadata = {"load_no": lit(store.version + 1), "reloaded": lit(reloaded)}
    findings = (
        statements.inspect(archives, rules).drop("conta").withColumns(load_metadata)
    )
    outcomes = append_claims(
        store, findings, [*ARCHIVE_KEY, "row_no", *load_metadata, *CLAIM_COLUMNS]
    )
    outcomes = store.append("archives", outcomes.withColumns(load_metadata))
    reason = col("outcome").alias("reason")
    store.append(
        "quarantine",
        outcomes.filter("fatal").select(*ARCHIVE_KEY, *load_metadata, reason),
    )
    return outcomes


def load_new(
    files: DataFrame, store_dir: str, rules: ClaimRules = STANDARD_RULES
) -> None:
    """Load the new archives in ``files``, skipping already processed ones without opening them.

    ``files`` is either a landing folder listing or a DataFrame with a ``file_bytes`` column. Archives
    are validated independently: a fatal error quarantines the archive instead of failing its portal.
    """
    load_into(Store(files.sparkSession, store_dir), files, rules)


def load_into(
    store: Store, files: DataFrame, rules: ClaimRules = STANDARD_RULES
) -> None:
    """Load new archives into an already open store; see ``load_new``."""
    is_listing = "path" in files.columns
    archives = filter_archives(checkpoint(files) if is_listing else files).drop(
        "modified_at"
    )
    if "archives" in store:
        # The load history outgrows any one batch, so use the batch as the lookup side to avoid shuffling it.
        batch_lookup = SkewAwareLookup(archives.select(*ARCHIVE_KEY), *ARCHIVE_KEY)
        processed_keys = batch_lookup.join(
            store.read("archives").select(*ARCHIVE_KEY), "left_semi"
        )
        unprocessed_lookup = SkewAwareLookup(
            batch_lookup.table.join(processed_keys, ARCHIVE_KEY, "left_anti"),
            *ARCHIVE_KEY,
        )
        if unprocessed_lookup.is_empty:
            return
        archives = unprocessed_lookup.join(archives, "left_semi")
    if is_listing:
        archives = landing.repartition_by_size(archives)
    _append_archives(store, archives, rules, reloaded=False)
    store.commit()


def reload(
    archives: DataFrame, store_dir: str, rules: ClaimRules = STANDARD_RULES
) -> None:
    """Replace the claims of reissued ``archives``, which must include ``file_bytes``.

    Stored rows are never rewritten: the ``reloads`` table logically deletes an archive's earlier
    rows. A copy with a fatal error deletes nothing, and one unchanged since its last reload is skipped.
    """
    store = Store(archives.sparkSession, store_dir)
    archives = filter_archives(archives).withColumn("digest", sha2("file_bytes", 256))
    if "reloads" in store:
        latest_reloads = latest_per_key(store.read("reloads"), ARCHIVE_KEY, ["load_no"])
        archives = archives.join(latest_reloads, [*ARCHIVE_KEY, "digest"], "left_anti")
    archives = materialize(archives)
    if "archives" in store and archives.isEmpty():
        return
    outcomes = _append_archives(
        store, tables.repartition_files(archives.drop("digest")), rules, reloaded=True
    )
    reloads = outcomes.join(archives.select(*ARCHIVE_KEY, "digest"), ARCHIVE_KEY)
    store.append("reloads", reloads.select(*ARCHIVE_KEY, "load_no", "digest", "fatal"))
    store.commit()


def get_reissued_archives(
    spark: SparkSession, data_dir: str, landed: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return the remote copies of the ``landed`` files that are truncated or have changed."""
    is_stale = col("verdict").isin("truncated", "changed")
    stale_files = compare_with_remote(spark, data_dir, landed, search).filter(is_stale)
    return downloads.with_file_bytes(
        stale_files, tables.file_responses(spark, data_dir)
    )


def read_claims(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the current claims from the store in ``store_dir``; see ``get_current_claims``."""
    return get_current_claims(Store(spark, store_dir))


def get_current_claims(store: Store) -> DataFrame:
    """Return each archive's claims from its latest accepted load."""
    claims = store.read("claims")
    if "reloads" not in store:
        return claims
    accepted_reloads = (
        store.read("reloads")
        .filter(~col("fatal"))
        .withColumnRenamed("load_no", "by_load")
    )
    reload_lookup = SkewAwareLookup(
        accepted_reloads.select(*ARCHIVE_KEY, "by_load"), *ARCHIVE_KEY
    )
    return reload_lookup.join(claims, "left_anti", col("load_no") < col("by_load"))


def load_new_archives(
    spark: SparkSession, data_dir: str, first_load_until: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Load the files landed before ``first_load_until``, then the rest, and return the claims table."""
    store_dir = new_scratch_path(spark, "claims")
    files = tables.repartition_files(tables.landing_files(spark, data_dir))
    load_new(files.filter(col("modified_at") < first_load_until), store_dir)
    load_new(files, store_dir)
    return read_claims(spark, store_dir).drop("reloaded")


def reload_reissued_archives(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return the claims table after reloading truncated and reissued archives from remote copies."""
    store_dir = new_scratch_path(spark, "claims")
    load_new(tables.archives(spark, data_dir), store_dir)
    landed = tables.landing_files(spark, data_dir)
    reload(get_reissued_archives(spark, data_dir, landed, search), store_dir)
    return read_claims(spark, store_dir).drop("load_no")
