"""Streaming consolidation of archives from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledger_spark.operators.statements import STANDARD_RULES, ClaimRules
from ledger_spark.plans.claims_table import load_into, read_claims
from ledger_spark.scratch import new_scratch_path
from ledger_spark.session import ship_package
from ledger_spark.sinks.store import Store
from ledger_spark.sources.tables import repartition_files, stream_table
from ledger_spark.streaming.running import catch_up, create_batch_writer


def consolidate_arrivals(
    files: DataFrame, store_dir: str, rules: ClaimRules = STANDARD_RULES
) -> DataStreamWriter:
    """Load each micro-batch into the claims table, quarantining archives with fatal errors.

    The table tracks processed archives, so replayed batches and redelivered files do not add
    duplicate rows.
    """

    def load_batch(store: Store, batch_df: DataFrame, _batch_id: int) -> None:
        load_into(store, repartition_files(batch_df), rules)

    ship_package(files.sparkSession)
    return create_batch_writer(files, store_dir, load_batch)


def stream_consolidate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available landing files and return the resulting claims table."""
    store_dir = new_scratch_path(spark, "arrivals")
    catch_up(
        consolidate_arrivals(stream_table(spark, data_dir, "landing_files"), store_dir)
    )
    return read_claims(spark, store_dir).drop("load_no", "reloaded")
