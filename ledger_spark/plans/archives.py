"""Queries that inspect the landed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_spark.operators import consistency, inventory, statements
from ledger_spark.operators.statements import ClaimRules
from ledger_spark.sources import tables
from ledger_spark.sources.archives import Formats, list_members, filter_archives
from ledger_spark.sources.salvage import LENIENT_FORMATS, REPAIR, rebuild_damaged

_SALVAGE_RULES = ClaimRules(
    formats=LENIENT_FORMATS,
    on_invalid=None,
    signed=True,
    loose_names=True,
    amount_required=False,
    period_required=False,
    extra_columns=(REPAIR,),
)


def salvage_claims(archives: DataFrame) -> DataFrame:
    """Recover claims from corrupt and unreadable archives, labeled with the type of ``damage``.

    Missing or unparseable amounts are null, as is the quarter of an undated archive.
    ``repair`` flags records that had a ``stray_quote``, ``surplus_fields`` or ``missing_fields``.
    Checksums are ignored, so the rows are only meant to help with requesting a replacement file and
    are never loaded automatically.
    """
    return statements.claim_rows(
        statements.inspect(rebuild_damaged(archives), _SALVAGE_RULES)
    )


def scan_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landed archives with their size, quarter and load order, without opening them."""
    return inventory.list_archives(
        filter_archives(tables.landing_files(spark, data_dir))
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archive's members, showing which one is read and which tables are skipped."""
    return list_members(tables.archives(spark, data_dir))


def archive_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive loads, is skipped or would fail its portal's run, and why."""
    return statements.summarize_archive_outcomes(
        statements.inspect(tables.archives(spark, data_dir))
    )


def read_delimited_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of the CSV and TXT statements, with the ``dialect`` used to parse them."""
    cells = statements.read_table_cells(
        tables.archives(spark, data_dir), Formats(workbook=())
    )
    return cells.withColumnRenamed("reader", "dialect")


def read_workbook_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of each XLSX statement's first sheet as strings."""
    return statements.read_table_cells(
        tables.archives(spark, data_dir), Formats(text=())
    ).drop("reader")


def header_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's source-to-claim column mappings, flagging unused closing balances."""
    return statements.resolve_column_mappings(tables.archives(spark, data_dir))


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate archives, across file names and portals, that would be double counted."""
    return inventory.find_duplicate_archives(
        filter_archives(tables.landing_files(spark, data_dir))
    )


def date_archives_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each archive's quarter from its content, to detect misnamed files and date undated ones."""
    return consistency.check_content_periods(tables.archives(spark, data_dir))


def double_counted_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quarters in which a portal's archives overlap, and how much that inflates its claims."""
    findings = statements.inspect(tables.archives(spark, data_dir))
    return consistency.find_double_counted_claims(statements.claim_rows(findings))


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect format changes and schema drift between a portal's consecutive archives."""
    return consistency.detect_schema_drift(tables.archives(spark, data_dir))


def salvage_damaged_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover claims from truncated downloads and from members that no reader can parse."""
    return salvage_claims(tables.archives(spark, data_dir))
