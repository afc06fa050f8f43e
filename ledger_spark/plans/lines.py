"""Jobs and data quality checks for already extracted statement lines."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ledger_spark.functions.amounts import amount_form, money, parse_amount
from ledger_spark.functions.cells import is_claim, null_if_missing
from ledger_spark.functions.periods import (
    has_quarter_tag,
    extract_period_tags,
    year_and_quarter,
)
from ledger_spark.operators import ledger, quality
from ledger_spark.operators.ledger import BALANCE_KEY, RECEIPT_ORDER
from ledger_spark.operators.ordering import latest_per_key
from ledger_spark.scratch import new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sinks.upsert import KeyedTable
from ledger_spark.sources import tables

FIRST_LOAD_UNTIL = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Keep the most recently received line for each balance key.
BALANCE_TABLE = KeyedTable(
    "balances",
    ["period", "operator_no", "conta"],
    merge=lambda versions: latest_per_key(versions, BALANCE_KEY, RECEIPT_ORDER),
)


def validate(lines: DataFrame, output_dir: str) -> Store:
    """Deduplicate lines and write each to the typed ``accepted`` table or to ``quarantine``.

    Quarantined lines keep their original values in the ``raw`` struct and list all validation
    errors in ``problems``.
    """
    is_rejected = col("problems") != ""
    raw = when(is_rejected, struct("received_at", "archive_name", *quality.RAW_CELLS))
    # Deduplicate after parsing: typed rows are much narrower than raw ones, so cheaper to shuffle.
    validated_lines = quality.validated(lines).select(
        *("line_id", *year_and_quarter(), "operator_no", "conta"),
        *(col("date").alias("data_contabil"), "valor", "problems", raw.alias("raw")),
    )
    columns_by_table = {
        "accepted": validated_lines.drop("problems", "raw").columns,
        "quarantine": validated_lines.columns,
    }
    target_table = when(is_rejected, "quarantine").otherwise("accepted")
    store = Store(lines.sparkSession, output_dir)
    store.clear(*columns_by_table)
    store.distribute(validated_lines.distinct(), target_table, columns_by_table)
    store.commit()
    return store


def load_balances(lines: DataFrame, store_dir: str) -> DataFrame:
    """Upsert statement lines into the persistent balance table and return the updated table.

    Loads are idempotent and can run in any order. Rows are never deleted: an account omitted
    from a restatement keeps its previous balance.
    """
    value_cols = ["line_id", "received_at", "descricao", "opening", "closing"]
    description = null_if_missing(col("descricao"))
    updates = ledger.account_lines(lines).withColumn("descricao", description)
    store = Store(lines.sparkSession, store_dir)
    BALANCE_TABLE.upsert(store, updates.select(*BALANCE_KEY, *value_cols))
    store.commit()
    return BALANCE_TABLE.read(store).select(
        *year_and_quarter(), "operator_no", "conta", *value_cols
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each closing balance as a double and an exact decimal, and report its format."""
    raw_amount = col("vl_saldo_final")
    return tables.statement_lines(spark, data_dir).select(
        "line_id",
        amount_form(raw_amount).alias("form"),
        parse_amount(raw_amount).alias("valor"),
        money(raw_amount).alias("money"),
    )


def claims_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consolidated claims from statement lines, with account code and closing balance."""
    archive_name = col("archive_name")
    nullable_cols = ["data_contabil", "reg_ans", "conta"]
    return (
        tables.statement_lines(spark, data_dir)
        .filter(is_claim(col("descricao")) & has_quarter_tag(archive_name))
        .withColumns(
            extract_period_tags(archive_name) | {"conta": col("cd_conta_contabil")}
        )
        .select(
            *("line_id", "trimestre", "ano"),
            *[null_if_missing(col(name)).alias(name) for name in nullable_cols],
            "descricao",
            parse_amount(col("vl_saldo_final")).alias("valor"),
        )
    )


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, typed lines with their validation errors and an ``accepted`` flag."""
    store = validate(
        tables.statement_lines(spark, data_dir), new_scratch_path(spark, "validated")
    )
    accepted_lines = store.read("accepted").withColumn("problems", lit(""))
    all_lines = accepted_lines.unionByName(store.read("quarantine").drop("raw"))
    return all_lines.withColumn("accepted", col("problems") == "")


def merge_restatements(
    spark: SparkSession, data_dir: str, first_load_until: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert lines in two batches, split at ``first_load_until``, and return the balance table."""
    lines = tables.statement_lines(spark, data_dir)
    store_dir = new_scratch_path(spark, "balances")
    in_first_batch = col("received_at") < first_load_until
    load_balances(lines.filter(in_first_batch), store_dir)
    return load_balances(lines.filter(~in_first_batch), store_dir)


def missing_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values read as null per archive name and column, broken down by cause."""
    return quality.count_missing_cells(tables.statement_lines(spark, data_dir))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines per archive name and the amount by which they inflate totals."""
    return quality.find_duplicate_lines(tables.statement_lines(spark, data_dir))


def amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claim amounts per quarter that are parsed incorrectly or coerced to zero."""
    return quality.summarize_amount_formats(tables.statement_lines(spark, data_dir))


def repair_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each description and repair accents corrupted by incorrect decoding (mojibake)."""
    return quality.repaired_descriptions(tables.statement_lines(spark, data_dir))


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balances restated by a later archive, with their original and latest values."""
    return quality.find_restated_balances(tables.statement_lines(spark, data_dir))


def balance_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose opening balance is inconsistent with the previous quarter's close."""
    return quality.find_continuity_breaks(tables.statement_lines(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported subtotal against the sum of its leaf accounts."""
    return quality.reconcile_subtotals(tables.statement_lines(spark, data_dir))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing quarters between each operator's consecutive filings."""
    return quality.find_filing_gaps(tables.statement_lines(spark, data_dir))
