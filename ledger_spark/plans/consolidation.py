"""Build consolidated claims from the archives in the landing folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, explode, lit, when

from ledger_spark import storage
from ledger_spark.operators import statements
from ledger_spark.operators.ordering import RangePartitions
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.operators.statements import (
    ARCHIVE_KEY,
    CLAIM_COLUMNS,
    CORRECTED_RULES,
    STANDARD_RULES,
    ClaimRules,
)
from ledger_spark.scratch import checkpoint, materialize, new_scratch_path
from ledger_spark.sinks import csv_files
from ledger_spark.sinks.store import Store
from ledger_spark.sources import landing, tables
from ledger_spark.sources.archives import filter_archives

CSV_HEADER = ",".join(CLAIM_COLUMNS)
CSV_FOLDER = "claims"
EXPORT_FILE = "claims.csv"

_SOURCE_ORDER = ["file_name", "row_no"]


@dataclass(frozen=True)
class ConsolidationResult:
    """Consolidation output: the written claims, per-archive outcomes and per-portal run reports."""

    claims: DataFrame
    archives: DataFrame
    runs: DataFrame
    csv_dir: str

    @property
    def failures(self) -> DataFrame:
        """The failed runs; see ``get_failed_runs``."""
        return get_failed_runs(self.runs)


@dataclass(frozen=True)
class ExportResult:
    """Export output: the CSV records (the header is record 0) and per-archive outcomes."""

    records: DataFrame
    archives: DataFrame


def get_failed_runs(runs: DataFrame) -> DataFrame:
    """Return ``portal_id, stage, reason`` per failed run, naming the first fatal archive, if any."""
    fatal_reason = concat(lit("fatal archive "), "first_fatal")
    return runs.filter(col("run_status").isin("no_archives", "failed")).select(
        "portal_id",
        lit("consolidation").alias("stage"),
        coalesce(fatal_reason, lit("no archive in the landing folder")).alias("reason"),
    )


def materialize_findings(
    archives: DataFrame, rules: ClaimRules = STANDARD_RULES
) -> DataFrame:
    """Run ``statements.inspect`` on the archives and materialize the result for reuse."""
    return materialize(statements.inspect(archives, rules).drop("conta"))


def list_landed_archives(folders: DataFrame) -> DataFrame:
    """List the archives for the ``portal_id, folder`` rows, repartitioned by size for extraction."""
    return landing.repartition_by_size(filter_archives(landing.list_files(folders)))


def _replace_reports(
    store: Store, table_name: str, rows: DataFrame, portals: DataFrame
) -> DataFrame:
    """Overwrite only the given portals' rows in the table, and return the newly stored rows."""
    run_no = store.version + 1
    report = rows.withColumn("run_no", lit(run_no))
    if table_name in store:
        portal_lookup = SkewAwareLookup(portals.select("portal_id"), "portal_id")
        report = report.unionByName(
            portal_lookup.join(store.read(table_name), "left_anti")
        )
    return (
        store.replace(table_name, report).filter(col("run_no") == run_no).drop("run_no")
    )


def consolidate(
    folders: DataFrame, output_dir: str, rules: ClaimRules = STANDARD_RULES
) -> ConsolidationResult:
    """Consolidate the landing folders given as ``portal_id, folder``, one run per portal.

    Each archive is opened once. A run fails and writes no claims if its folder has no archives or
    an archive has a fatal error; other portals are unaffected.

    Claims are written to ``<output_dir>/claims/portal_id=<id>/part-*.csv``, and reports to the
    ``archives`` and ``runs`` tables. All three outputs overwrite earlier results for the given
    portals and preserve those of other portals.
    """
    store = Store(folders.sparkSession, output_dir)
    folders = checkpoint(folders)
    csv_dir = f"{store.folder}/{CSV_FOLDER}"
    findings = materialize_findings(list_landed_archives(folders), rules)
    archives = _replace_reports(
        store, "archives", statements.summarize_archive_outcomes(findings), folders
    )
    runs = _replace_reports(
        store, "runs", statements.build_run_report(folders, archives), folders
    )
    status = col("run_status")
    failed_lookup = SkewAwareLookup(
        runs.filter(status == "failed").select("portal_id"), "portal_id"
    )
    claims = failed_lookup.join(statements.claim_rows(findings), "left_anti")
    portals = runs.select("portal_id", (status == "no_rows").alias("due"))
    csv_record = csv_files.to_csv_record(claims, CLAIM_COLUMNS)
    csv_files.replace_parts(
        portals, claims, csv_record, _SOURCE_ORDER, csv_dir, CSV_HEADER
    )
    store.commit()
    return ConsolidationResult(claims, archives, runs, csv_dir)


def consolidate_landing(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    rules: ClaimRules = STANDARD_RULES,
) -> ConsolidationResult:
    """Run ``consolidate`` for every portal that has a folder in ``landing_dir``."""
    return consolidate(landing.portal_folders(spark, landing_dir), output_dir, rules)


def read_consolidated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the claims from all portals' consolidated CSV files, including ``portal_id``."""
    column_types = dict.fromkeys(CLAIM_COLUMNS, "string") | {
        "valor": "double",
        "portal_id": "bigint",
    }
    reader = spark.read.schema(", ".join(map(" ".join, column_types.items())))
    csv_dir = f"{output_dir}/{CSV_FOLDER}"
    paths = [csv_dir] if storage.exists(spark, csv_dir) else []
    claims = reader.csv(paths, header=True, multiLine=True, escape='"', lineSep="\n")
    return claims.select("portal_id", *CLAIM_COLUMNS)


def partition_in_source_order(findings: DataFrame) -> RangePartitions:
    """Range-partition the claims of successful runs by portal, archive name and row number."""
    return RangePartitions(
        statements.get_successful_run_claims(findings), ["portal_id"], _SOURCE_ORDER
    )


def export(
    archives: DataFrame, output_dir: str, rules: ClaimRules = STANDARD_RULES
) -> ExportResult:
    """Write ``<output_dir>/<portal_id>/claims.csv`` in source order.

    Range partitions of a portal's claims are sorted and formatted in parallel. If a portal's archives
    no longer yield any claims, its previous export is replaced with a header-only file to avoid
    delivering stale data. Exports of portals absent from ``archives`` are left unchanged.
    """
    spark = archives.sparkSession
    findings = materialize_findings(archives, rules)
    claims = partition_in_source_order(findings)
    parts_dir = new_scratch_path(spark, "parts")
    csv_record = csv_files.to_csv_record(claims.rows, CLAIM_COLUMNS)
    csv_files.write_parts(claims.rows, csv_record, _SOURCE_ORDER, parts_dir)
    portals = claims.rows.select("portal_id")
    if storage.exists(spark, output_dir):
        existing_files = landing.list_files(landing.portal_folders(spark, output_dir))
        exported_portals = existing_files.filter(
            col("file_name") == EXPORT_FILE
        ).select("portal_id")
        input_portals = (
            findings.filter(statements.is_summary_row()).select("portal_id").distinct()
        )
        portals = portals.union(
            SkewAwareLookup(exported_portals, "portal_id").join(input_portals)
        )
    csv_files.concatenate_parts(portals, parts_dir, output_dir, EXPORT_FILE, CSV_HEADER)

    record_no = col("record_no")
    numbers_with_header = when(record_no == 1, array(lit(0), record_no)).otherwise(
        array(record_no)
    )
    record_text = when(record_no == 0, CSV_HEADER).otherwise(csv_record)
    numbered_rows = claims.numbered("record_no").withColumn(
        "record_no", explode(numbers_with_header)
    )
    records = numbered_rows.select(
        "portal_id", "record_no", record_text.alias("record_text")
    )
    return ExportResult(records, statements.summarize_archive_outcomes(findings))


def append_claims(store: Store, findings: DataFrame, columns: list[str]) -> DataFrame:
    """Append the loadable findings directly to the ``claims`` table and return all archive outcomes."""
    target_table = when(statements.is_loadable(), "claims").otherwise("others")
    return statements.summarize_archive_outcomes(
        store.distribute(findings, target_table, {"claims": columns})
    )


def consolidate_to_table(
    archives: DataFrame, output_dir: str, rules: ClaimRules = CORRECTED_RULES
) -> Store:
    """Overwrite the ``claims`` and ``skipped`` tables; a bad archive is skipped without failing others."""
    store = Store(archives.sparkSession, output_dir)
    findings = statements.inspect(archives, rules)
    store.clear("claims")
    outcomes = append_claims(store, findings, statements.claim_rows(findings).columns)
    skipped = outcomes.filter(col("outcome") != "ok")
    store.replace(
        "skipped", skipped.select(*ARCHIVE_KEY, col("outcome").alias("reason"))
    )
    store.commit()
    return store


def unpack(archives: DataFrame, output_dir: str) -> Store:
    """Overwrite the ``lines`` table with all statement rows and ``skipped`` with skipped archives."""
    rows = statements.read_official_lines(archives).withColumnRenamed(
        "status", "reason"
    )
    columns_by_table = {
        "lines": rows.drop("reason").columns,
        "skipped": [*ARCHIVE_KEY, "reason"],
    }
    store = Store(archives.sparkSession, output_dir)
    store.clear(*columns_by_table)
    store.distribute(
        rows,
        when(statements.is_summary_row(), "skipped").otherwise("lines"),
        columns_by_table,
    )
    store.commit()
    return store


def restore_landing(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> str:
    """Restore the landing folders from the ``landing_files`` table and return their root directory.

    ``landing_dir`` defaults to a scratch directory, where jobs can be tested safely.
    """
    landing_dir = landing_dir or new_scratch_path(spark, "landing")
    landing.land_files(
        tables.repartition_files(tables.landing_files(spark, data_dir)), landing_dir
    )
    return landing_dir


def consolidate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims from each portal's landing folder, as written to its consolidated CSV."""
    output_dir = new_scratch_path(spark, "consolidated")
    result = consolidate_landing(spark, restore_landing(spark, data_dir), output_dir)
    return result.claims.select("portal_id", *CLAIM_COLUMNS)


def export_claims_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a single ordered CSV file per portal and return the exported records."""
    return export(
        tables.archives(spark, data_dir), new_scratch_path(spark, "export")
    ).records


def consolidation_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each portal's run status, rows written and counts of loaded, skipped and fatal archives."""
    outcomes = statements.summarize_archive_outcomes(
        statements.inspect(tables.archives(spark, data_dir))
    )
    known_portals = tables.portals(spark, data_dir).select("portal_id")
    portals_with_files = tables.landing_files(spark, data_dir).select("portal_id")
    return statements.build_run_report(
        known_portals.union(portals_with_files), outcomes
    )


def consolidate_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with the closing balance, account code, correct encoding and null for invalid amounts."""
    output_dir = new_scratch_path(spark, "corrected")
    return consolidate_to_table(tables.archives(spark, data_dir), output_dir).read(
        "claims"
    )


def unpack_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all archives as one raw table, regardless of source format or schema."""
    return unpack(
        tables.archives(spark, data_dir), new_scratch_path(spark, "unpacked")
    ).read("lines")
