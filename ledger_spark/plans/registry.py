"""Jobs and data quality checks for the operator registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledger_spark.operators import ledger, registry
from ledger_spark.scratch import new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sinks.upsert import KeyedTable
from ledger_spark.sources import tables

FIRST_LOAD_UNTIL = date(2025, 1, 1)

OPERATOR_TABLE = KeyedTable("operators", ["operator_no"], registry.merge_sightings)


def load_operators(snapshots: DataFrame, store_dir: str) -> DataFrame:
    """Upsert snapshots, in any order, into the persistent operator table and return the table."""
    store = Store(snapshots.sparkSession, store_dir)
    OPERATOR_TABLE.upsert(store, registry.to_operator_rows(snapshots))
    store.commit()
    return registry.with_active_flag(OPERATOR_TABLE.read(store))


def enrich(lines: DataFrame, snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Enrich claims with registry data, overwrite ``enriched_claims`` and return the table."""
    store = Store(lines.sparkSession, output_dir)
    enriched_claims = store.replace(
        "enriched_claims", registry.enriched(ledger.claims(lines), snapshots)
    )
    store.commit()
    return enriched_claims


def upsert_registry(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert snapshots in two batches, split at ``first_load_until``, and return the operators."""
    snapshots = tables.operator_registry(spark, data_dir)
    store_dir = new_scratch_path(spark, "operators")
    in_first_batch = col("snapshot_date") < first_load_until
    load_operators(snapshots.filter(in_first_batch), store_dir)
    return load_operators(snapshots.filter(~in_first_batch), store_dir)


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each operator's name, type and state."""
    return registry.build_operator_history(tables.operator_registry(spark, data_dir))


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registry rows with an invalid registration number or CNPJ, no name, or a conflict."""
    return registry.validate_snapshots(tables.operator_registry(spark, data_dir))


def enrich_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with its operator's registry attributes as of the end of its quarter."""
    lines = tables.statement_lines(spark, data_dir)
    snapshots = tables.operator_registry(spark, data_dir)
    return enrich(lines, snapshots, new_scratch_path(spark, "enriched"))


def unregistered_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operators that report claims but are missing from the latest registry snapshot."""
    claims = ledger.claims(tables.statement_lines(spark, data_dir))
    return registry.find_unregistered_operators(
        claims, tables.operator_registry(spark, data_dir)
    )


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operators into connected components by shared CNPJ or email address."""
    return registry.groups(tables.operator_registry(spark, data_dir))
