"""Extract statement cells and claim rows from archives, and report each archive's outcome.

``archives`` has the columns ``portal_id``, ``file_name`` and either ``file_bytes`` or ``path``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from ledger_spark.functions import headers
from ledger_spark.functions.amounts import parse_amount
from ledger_spark.functions.cells import CLAIM_TERMS, is_claim
from ledger_spark.functions.periods import has_quarter_tag, extract_period_tags
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.sources.archives import (
    Formats,
    explode_blocks,
    get_passthrough_columns,
    read_blocks,
)
from ledger_spark.sources.delimited import DetectedDialect

ARCHIVE_KEY = ["portal_id", "file_name"]
# Columns of the consolidated table, in output order.
CLAIM_COLUMNS = ["trimestre", "ano", "data_contabil", "reg_ans", "descricao", "valor"]
# Outcomes that fail a portal's run; any other outcome except "ok" only skips the archive.
FATAL_OUTCOMES = ("bad_archive", "no_amount")


@dataclass(frozen=True)
class ClaimRules:
    """Configuration for extracting claims from a statement.

    terms: substrings that identify a claim in the uppercased description.
    formats: the readers to try on an archive member.
    amount_column: the preferred amount column; falls back to the first amount-like column.
    on_invalid: the default for missing or unparsable amounts.
    signed: whether an amount without a comma may have a sign.
    loose_names: whether column name matching ignores case and accents.
    amount_required: whether claims without an amount column are a fatal error.
    period_required: whether to skip, without reading, archives with no quarter in the file name.
    extra_columns: additional source columns to pass through, matched by exact name.
    """

    terms: tuple[str, ...] = CLAIM_TERMS
    formats: Formats = Formats()
    amount_column: str | None = None
    on_invalid: float | None = 0.0
    signed: bool = False
    loose_names: bool = False
    amount_required: bool = True
    period_required: bool = True
    extra_columns: tuple[str, ...] = ()

    @property
    def name_marks(self) -> list[str]:
        """Header keywords for column pruning; any column ``positions`` can select contains one."""
        return [
            *headers.CLAIM_HEADER_KEYWORDS,
            *filter(None, [self.amount_column]),
            *self.extra_columns,
        ]

    def amount(self, text: Column) -> Column:
        """Parse an amount string according to these rules."""
        return parse_amount(text, self.on_invalid, self.signed)

    def positions(self, header: Column) -> dict[str, Column]:
        """Map each claim column to the position of its source column in the header."""
        find_positions = (
            headers.loose_claim_positions
            if self.loose_names
            else headers.claim_positions
        )
        extra_positions = {
            name: headers.find_column_by_name(header, name)
            for name in self.extra_columns
        }
        return find_positions(header, self.amount_column) | extra_positions


STANDARD_RULES = ClaimRules()
CORRECTED_RULES = ClaimRules(
    formats=Formats(text=(DetectedDialect(),)),
    amount_column=headers.CLOSING_BALANCE,
    on_invalid=None,
    signed=True,
    loose_names=True,
    amount_required=False,
)


def is_summary_row() -> Column:
    """Return whether a row is an archive-level summary rather than a data row."""
    return col("row_no") == 0


def map_claim_columns(
    archives: DataFrame, rules: ClaimRules = STANDARD_RULES
) -> DataFrame:
    """Map each data row to raw claim columns, recording the source header names in ``sources``.

    Each archive also emits a summary row. ``verdict`` is its outcome assuming it contains claims.
    """
    file_name = col("file_name")
    status = col("status")
    header = col("header")
    positions = rules.positions(header)
    period_tags = extract_period_tags(file_name)
    provisional_outcome = (
        when(status == "unopened", "no_period")
        .when(status != "read", status)
        .when(col("descricao").isNull(), "no_description")
        .when(col("valor").isNull() & rules.amount_required, "no_amount")
        .otherwise("ok")
    )
    source_columns = struct(
        *[try_element_at(header, col(name)).alias(name) for name in positions]
    )
    should_open = has_quarter_tag(file_name) if rules.period_required else None
    blocks = (
        read_blocks(archives, rules.formats, should_open, keep_columns=rules.name_marks)
        .withColumns(positions | period_tags)
        .withColumns({"verdict": provisional_outcome, "sources": source_columns})
    )
    cells = [headers.cell_at(col("cells"), col(name)).alias(name) for name in positions]
    return explode_blocks(blocks, with_heads=True).select(
        *get_passthrough_columns(archives),
        "verdict",
        "sources",
        "rows_read",
        "row_no",
        *period_tags,
        *cells,
    )


def extract_claim_cells(
    archives: DataFrame, rules: ClaimRules = STANDARD_RULES
) -> DataFrame:
    """Filter the output of ``map_claim_columns`` to summary rows and claims."""
    # Exploding evaluates the cell once. Spark would otherwise inline it throughout the predicate.
    description = explode(array("descricao"))
    return (
        map_claim_columns(archives, rules)
        .withColumn("descricao", description)
        .filter(is_summary_row() | is_claim(col("descricao"), rules.terms))
        .drop("sources")
    )


def inspect(archives: DataFrame, rules: ClaimRules = STANDARD_RULES) -> DataFrame:
    """Scan the archives in a single pass, without a shuffle.

    The scan results contain all claim rows plus one summary row per archive, so they can be passed
    to both ``claim_rows`` and ``summarize_archive_outcomes``.
    """
    return extract_claim_cells(archives, rules).withColumn(
        "valor", rules.amount(col("valor"))
    )


def is_loadable() -> Column:
    """Return whether a row is a claim from an archive whose outcome is ``ok``."""
    return ~is_summary_row() & (col("verdict") == "ok")


def claim_rows(scan_results: DataFrame) -> DataFrame:
    """Return the loadable claims, each with its ``row_no``."""
    return scan_results.filter(is_loadable()).drop("verdict", "rows_read")


def get_successful_run_claims(scan_results: DataFrame) -> DataFrame:
    """Return the loadable claims from portals that have no archive with a fatal outcome."""
    provisional_outcome = col("verdict")
    fatal_rows = scan_results.filter(
        (provisional_outcome == "bad_archive")
        | ((provisional_outcome == "no_amount") & ~is_summary_row())
    )
    failed_portals = SkewAwareLookup(
        fatal_rows.select("portal_id").distinct(), "portal_id"
    )
    return failed_portals.join(claim_rows(scan_results), "left_anti")


def summarize_archive_outcomes(scan_results: DataFrame) -> DataFrame:
    """Return one row per archive with ``outcome, fatal, rows_read, claim_rows``."""
    provisional_outcome = col("verdict")
    claim_count = col("claims")
    outcome = when(
        provisional_outcome.isin("ok", "no_amount") & (claim_count == 0), "no_match"
    ).otherwise(provisional_outcome)
    return (
        scan_results.groupBy(*ARCHIVE_KEY, "verdict", "rows_read")
        .agg(count_if(~is_summary_row()).alias("claims"))
        .select(
            *ARCHIVE_KEY,
            outcome.alias("outcome"),
            outcome.isin(*FATAL_OUTCOMES).alias("fatal"),
            "rows_read",
            when(provisional_outcome == "ok", claim_count)
            .otherwise(0)
            .alias("claim_rows"),
        )
    )


def build_run_report(portals: DataFrame, archive_outcomes: DataFrame) -> DataFrame:
    """Summarize the consolidation run for each portal that is in ``portals`` or has archives.

    ``run_status`` is ``no_archives``, ``failed`` (any fatal outcome), ``no_rows`` or ``ok``.
    """
    fatal = col("fatal")
    loadable = col("outcome") == "ok"
    portal_counts = (
        archive_outcomes.unionByName(
            portals.select("portal_id"), allowMissingColumns=True
        )
        .groupBy("portal_id")
        .agg(
            count("file_name").alias("archives"),
            count_if(loadable).alias("loadable"),
            count_if(~loadable & ~fatal).alias("skipped"),
            count_if(fatal).alias("fatal"),
            F.min(when(fatal, col("file_name"))).alias("first_fatal"),
            F.sum("claim_rows").alias("claim_rows"),
        )
    )
    run_status = (
        when(col("archives") == 0, "no_archives")
        .when(fatal > 0, "failed")
        .when(col("loadable") == 0, "no_rows")
        .otherwise("ok")
    )
    return portal_counts.select(
        "portal_id",
        run_status.alias("run_status"),
        *("archives", "loadable", "skipped", "fatal", "first_fatal"),
        when(run_status == "ok", col("claim_rows")).otherwise(0).alias("rows_written"),
    )


def read_table_cells(archives: DataFrame, formats: Formats = Formats()) -> DataFrame:
    """Return one row per data cell, named by its archive's header; short rows are null-padded."""
    rows = explode_blocks(read_blocks(archives, formats))
    col_no = col("offset") + 1
    return rows.select("*", posexplode("header").alias("offset", "column_name")).select(
        *get_passthrough_columns(archives),
        "row_no",
        col_no.alias("col_no"),
        "reader",
        "column_name",
        headers.cell_at(col("cells"), col_no).alias("cell"),
    )


def read_official_lines(archives: DataFrame) -> DataFrame:
    """Read all data rows into the official schema, matching columns by exact name.

    An archive without data rows emits its summary row, with the reason in ``status``.
    """
    positions = {
        column: headers.find_column_by_name(col("header"), source_name)
        for source_name, column in headers.OFFICIAL_COLUMNS.items()
    }
    cells = [
        headers.cell_at(col("cells"), col(column)).alias(column) for column in positions
    ]
    return (
        explode_blocks(read_blocks(archives).withColumns(positions), with_heads=True)
        .filter(~is_summary_row() | (col("status") != "read"))
        .select(*ARCHIVE_KEY, "status", "row_no", *cells)
    )


def read_table_summaries(
    archives: DataFrame, formats: Formats = Formats()
) -> DataFrame:
    """Return one row per archive with ``status, member_name, reader, header, rows_read``."""
    return read_blocks(archives, formats, with_rows=False).drop("first_row_no", "rows")


def resolve_column_mappings(archives: DataFrame) -> DataFrame:
    """Return the source column names mapped to claim columns, for each archive with data rows."""
    header = col("header")
    source_columns = {
        column: try_element_at(header, position)
        for column, position in headers.claim_positions(header).items()
    }
    has_closing = headers.find_column_by_name(
        header, headers.CLOSING_BALANCE
    ).isNotNull()
    non_empty_archives = read_table_summaries(archives).filter(col("status") == "read")
    return non_empty_archives.select(
        *ARCHIVE_KEY,
        "reader",
        size(header).alias("column_count"),
        source_columns["descricao"].alias("description_column"),
        source_columns["valor"].alias("amount_column"),
        source_columns["data_contabil"].alias("date_column"),
        source_columns["reg_ans"].alias("operator_column"),
        (has_closing & (source_columns["valor"] != headers.CLOSING_BALANCE)).alias(
            "closing_ignored"
        ),
    )
