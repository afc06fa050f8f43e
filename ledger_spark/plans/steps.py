"""Individual consolidation and acquisition steps, each exposed as a standalone query.

Use these to inspect each pipeline stage's output when debugging an unexpected result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, size, when

from ledger_spark.functions import amounts
from ledger_spark.functions.cells import is_claim, null_if_missing
from ledger_spark.functions.periods import has_quarter_tag, extract_period_tags
from ledger_spark.functions.urls import build_target_path
from ledger_spark.operators import discovery, downloads, statements
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.operators.quality import RAW_CELLS
from ledger_spark.operators.statements import ARCHIVE_KEY, CLAIM_COLUMNS
from ledger_spark.plans import consolidation, lines
from ledger_spark.plans.listings import LOGGED_SEARCH, extract_links, get_logged_visits
from ledger_spark.scratch import new_scratch_path
from ledger_spark.sources import tables
from ledger_spark.sources.archives import (
    Formats,
    explode_blocks,
    list_members,
    filter_archives,
    read_blocks,
)
from ledger_spark.sources.delimited import COMMA, SEMICOLON

_ROW_KEY = [*ARCHIVE_KEY, "row_no"]


def _read_raw_rows(spark: SparkSession, data_dir: str, formats: Formats) -> DataFrame:
    raw_df = explode_blocks(read_blocks(tables.archives(spark, data_dir), formats))
    return raw_df.select(*_ROW_KEY, "member_name", "reader", "header", "cells")


def _read_mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    mapped_df = statements.map_claim_columns(tables.archives(spark, data_dir))
    return mapped_df.filter(~statements.is_summary_row())


def _source_column(column: str) -> Column:
    return col(f"sources.{column}").alias("source_column")


def filter_dated_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archives with a quarter tag in their file name; only these are opened."""
    archives_df = filter_archives(tables.landing_files(spark, data_dir))
    return archives_df.filter(has_quarter_tag(col("file_name"))).select(
        *ARCHIVE_KEY, "modified_at"
    )


def period_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quarter and year from each landing file's name, or nulls if absent."""
    files_df = tables.landing_files(spark, data_dir).select(*ARCHIVE_KEY)
    return files_df.withColumns(extract_period_tags(col("file_name")))


def pick_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the member to read from each archive: its first CSV, TXT or XLSX file."""
    return (
        list_members(tables.archives(spark, data_dir))
        .filter("picked")
        .drop("tabular", "picked")
    )


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from text members that parse as semicolon-separated ISO-8859-1."""
    return _read_raw_rows(spark, data_dir, Formats(text=(SEMICOLON,), workbook=()))


def read_delimited_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from text members that only parse as comma-separated UTF-8."""
    return _read_raw_rows(spark, data_dir, Formats(workbook=())).filter(
        col("reader") == COMMA.name
    )


def read_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from the first sheet of each workbook."""
    return _read_raw_rows(spark, data_dir, Formats(text=()))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw rows from all archives in any supported format, each with its source header."""
    return _read_raw_rows(spark, data_dir, Formats())


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty cells and null markers in the statement lines with null."""
    normalized_columns = {name: null_if_missing(col(name)) for name in RAW_CELLS}
    return tables.statement_lines(spark, data_dir).withColumns(normalized_columns)


def resolve_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's description and its source column, skipping archives without one."""
    mapped_df = _read_mapped_rows(spark, data_dir).filter(
        col("verdict") != "no_description"
    )
    return mapped_df.select(*_ROW_KEY, _source_column("descricao"), "descricao")


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement lines whose description matches a claim keyword, unchanged."""
    return tables.statement_lines(spark, data_dir).filter(is_claim(col("descricao")))


def resolve_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's raw amount and its source column, flagging a missing column as fatal."""
    claims_df = _read_mapped_rows(spark, data_dir).filter(is_claim(col("descricao")))
    is_fatal = (col("verdict") == "no_amount").alias("fatal")
    return claims_df.select(
        *_ROW_KEY, _source_column("valor"), col("valor").alias("amount_text"), is_fatal
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed opening and closing balances of each statement line."""
    return tables.statement_lines(spark, data_dir).select(
        *("line_id", "vl_saldo_inicial", "vl_saldo_final"),
        amounts.parse_amount(col("vl_saldo_inicial")).alias("opening"),
        amounts.parse_amount(col("vl_saldo_final")).alias("closing"),
    )


def tag_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's quarter, derived from the archive name, alongside its accounting date."""
    return _read_mapped_rows(spark, data_dir).select(
        *_ROW_KEY, "trimestre", "ano", "data_contabil"
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's date, operator and description under their consolidated column names."""
    return _read_mapped_rows(spark, data_dir).select(
        *_ROW_KEY, "data_contabil", "reg_ans", "descricao"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform claims from loadable archives to the six consolidated columns, null where absent."""
    claims_df = statements.claim_rows(
        statements.inspect(tables.archives(spark, data_dir))
    )
    return claims_df.select(*CLAIM_COLUMNS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the claims from all archives and extracted statement lines, keeping duplicates."""
    archive_claims_df = statements.claim_rows(
        statements.inspect(tables.archives(spark, data_dir))
    )
    return archive_claims_df.unionByName(
        lines.claims_from_lines(spark, data_dir), allowMissingColumns=True
    )


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the consolidated claims per portal, ordered by archive name and row position."""
    findings = consolidation.materialize_findings(tables.archives(spark, data_dir))
    return consolidation.partition_in_source_order(findings).numbered("record_no")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated claims to CSV and read them back."""
    landing_dir = consolidation.restore_landing(spark, data_dir)
    output_dir = new_scratch_path(spark, "consolidated")
    consolidation.consolidate_landing(spark, landing_dir, output_dir)
    return consolidation.read_consolidated(spark, output_dir)


def year_seeds(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return the year directory URLs that seed each portal's crawl."""
    return discovery.build_year_folder_urls(tables.portals(spark, data_dir), search)


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each distinct href in the latest fetch of each page to its target URL."""
    return extract_links(spark, data_dir).select("url", "href", "target").distinct()


def filter_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links classified as statement archives."""
    return extract_links(spark, data_dir).filter(col("kind") == "archive").drop("kind")


def filter_directory_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory links that the crawler follows."""
    return extract_links(spark, data_dir).filter(col("kind") == "folder").drop("kind")


def walk_links(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return every page visit in each portal's crawl, with the page's archive link count."""
    visits_df = get_logged_visits(spark, data_dir, search)
    return visits_df.withColumn("archive_links", size("archives")).drop(
        "archives", "greatest"
    )


def distinct_links(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return each portal's deduplicated candidate archive URLs."""
    return discovery.get_distinct_candidates(
        get_logged_visits(spark, data_dir, search)
    ).drop("file_name")


def target_paths(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return the target file name and download path of each candidate archive."""
    candidates_df = discovery.get_distinct_candidates(
        get_logged_visits(spark, data_dir, search)
    )
    return candidates_df.withColumn(
        "target_path",
        build_target_path(downloads.DEFAULT_DOWNLOAD_FOLDER, col("file_name")),
    )


def pending_files(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Return candidate URLs whose file name is not yet in their portal's landing directory."""
    candidates_df = discovery.get_distinct_candidates(
        get_logged_visits(spark, data_dir, search)
    )
    return downloads.find_missing_files(
        candidates_df, tables.landing_files(spark, data_dir)
    )


def run_counts(
    spark: SparkSession, data_dir: str, search: SearchConfig = LOGGED_SEARCH
) -> DataFrame:
    """Count crawl candidates, landed archives, rows read, claims and rows written per portal.

    A fatal error in any archive prevents all of that portal's claims from being written.
    """
    visits_df = get_logged_visits(spark, data_dir, search)
    candidate_counts_df = visits_df.select(
        "portal_id", size("archives").alias("candidates")
    )
    outcomes_df = statements.summarize_archive_outcomes(
        statements.inspect(tables.archives(spark, data_dir))
    )
    count_columns = ["candidates", "archives", "rows_read", "claim_rows"]
    rows_written = when(~bool_or("fatal"), F.sum("claim_rows")).alias("rows_written")
    return (
        tables.portals(spark, data_dir)
        .select("portal_id")
        .unionByName(candidate_counts_df, allowMissingColumns=True)
        .unionByName(
            outcomes_df.withColumn("archives", lit(1)), allowMissingColumns=True
        )
        .groupBy("portal_id")
        .agg(*[F.sum(name).alias(name) for name in count_columns], rows_written)
        .fillna(0, [*count_columns, "rows_written"])
    )
