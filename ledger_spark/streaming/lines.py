"""Streaming jobs over incoming statement lines."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from ledger_spark.functions.amounts import money_sum
from ledger_spark.functions.periods import year_and_quarter
from ledger_spark.operators import ledger, registry
from ledger_spark.operators.ledger import BALANCE_KEY, FILING_KEY, RECEIPT_ORDER
from ledger_spark.operators.ordering import latest_per_key
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.plans.lines import BALANCE_TABLE
from ledger_spark.scratch import new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sinks.upsert import KeyedTable
from ledger_spark.sources.tables import operator_registry, stream_table
from ledger_spark.streaming.running import (
    catch_up,
    first_deliveries,
    create_idempotent_writer,
)

DELIVERY_GAP = timedelta(minutes=30)

_STATE_KEY = ["ano", "trimestre", "uf"]


def distinct_claims(lines: DataFrame, store_dir: str) -> DataStreamWriter:
    """Append deduplicated claim lines to ``claims``; only line IDs are kept in the state store."""
    claims = (
        ledger.parse_lines(lines)
        .filter(col("is_claim") & col("period").isNotNull())
        .select(
            *(
                "line_id",
                "received_at",
                *year_and_quarter(),
                "operator_no",
                "descricao",
            ),
            col("closing").alias("amount"),
        )
        .transform(first_deliveries, "line_id")
    )
    return create_idempotent_writer(
        claims, store_dir, lambda store, batch_df: store.append("claims", batch_df)
    )


def _merge_state_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_STATE_KEY).agg(
        F.sum("claim_lines").alias("claim_lines"),
        money_sum(col("total")).alias("total"),
        F.max("last_received_at").alias("last_received_at"),
    )


STATE_TOTALS = KeyedTable("state_totals", _STATE_KEY, _merge_state_totals)


def claim_totals(
    lines: DataFrame, store_dir: str, snapshots: DataFrame
) -> DataStreamWriter:
    """Maintain running claim totals per quarter and state (``uf``) in ``state_totals``.

    Each micro-batch is pre-aggregated per filing so large operators do not skew the registry join.
    """
    profiles = registry.current_profiles(snapshots)

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        filing_totals = batch_df.groupBy(*FILING_KEY).agg(
            count("*").alias("claim_lines"),
            F.sum("amount").alias("total"),
            F.max("received_at").alias("last_received_at"),
        )
        enriched = registry.with_profile(filing_totals, profiles).select(
            "*", *year_and_quarter()
        )
        STATE_TOTALS.upsert(store, enriched)

    claims = ledger.claims(lines).select(*FILING_KEY, "amount", "received_at")
    return create_idempotent_writer(claims, store_dir, apply_batch)


FILING_TOTALS = KeyedTable(
    "filing_totals",
    FILING_KEY,
    lambda totals: latest_per_key(totals, FILING_KEY, ["load_no"]),
)


def restated_totals(lines: DataFrame, store_dir: str) -> DataStreamWriter:
    """Update ``balances`` and ``filing_totals`` as restatements arrive.

    Totals are recomputed for the filings affected by each micro-batch, so superseded lines need no
    retraction. Only those filings' quarters are read, and only their totals are written.
    """

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        changes = BALANCE_TABLE.upsert(store, batch_df)
        affected_filings = SkewAwareLookup(
            changes.select(*FILING_KEY).distinct(), *FILING_KEY
        )
        periods = affected_filings.table.agg(collect_set("period")).first()[0]
        versions = store.read_pieces(BALANCE_TABLE.name).filter(
            col("period").isin(periods)
        )
        balances = BALANCE_TABLE.merge(affected_filings.join(versions, "left_semi"))
        totals = balances.groupBy(*FILING_KEY).agg(
            count("*").alias("accounts"),
            count("claim_amount").alias("claim_accounts"),
            money_sum(col("claim_amount")).alias("total"),
        )
        FILING_TOTALS.upsert(
            store, totals.withColumn("load_no", lit(store.version + 1))
        )

    columns = [*BALANCE_KEY, *RECEIPT_ORDER, "claim_amount"]
    return create_idempotent_writer(
        ledger.account_lines(lines).select(*columns), store_dir, apply_batch
    )


def _merge_overlapping_intervals(stretches: DataFrame) -> DataFrame:
    """Merge each operator's overlapping time intervals into sessions."""
    window = Window.partitionBy("operator_no").orderBy("started_at", "ended_at")
    open_until = F.max("open_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stretches.withColumn("after_pause", col("started_at") > open_until)
        .withColumn("delivery", count_if("after_pause").over(window))
        .groupBy("operator_no", "delivery")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("open_until").alias("open_until"),
            F.sum("line_count").alias("line_count"),
            F.sum("claim_lines").alias("claim_lines"),
        )
        .drop("delivery")
    )


DELIVERIES = KeyedTable("deliveries", ["operator_no"], _merge_overlapping_intervals)


def delivery_sessions(
    lines: DataFrame, store_dir: str, gap: timedelta = DELIVERY_GAP
) -> DataStreamWriter:
    """Maintain ``deliveries``: per-operator sessions of lines received at most ``gap`` apart.

    Lines in a time bucket of width ``gap`` always share a session and are pre-aggregated, so the
    window runs over buckets rather than lines. A late line may merge two stored sessions.
    """

    def apply_batch(store: Store, batch_df: DataFrame) -> None:
        time_bucket = floor(unix_seconds("received_at") / gap.total_seconds())
        intervals = batch_df.groupBy("operator_no", time_bucket.alias("slot")).agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("line_count"),
            count_if("is_claim").alias("claim_lines"),
        )
        open_until = timestamp_micros(
            unix_micros("ended_at") + gap // timedelta.resolution
        )
        DELIVERIES.upsert(store, intervals.withColumn("open_until", open_until))

    operator_lines = ledger.parse_lines(lines).filter(col("operator_no").isNotNull())
    return create_idempotent_writer(
        operator_lines.select("operator_no", "received_at", "is_claim"),
        store_dir,
        apply_batch,
    )


def stream_distinct_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated claim lines from an at-least-once feed."""
    store_dir = new_scratch_path(spark, "distinct-claims")
    catch_up(
        distinct_claims(stream_table(spark, data_dir, "statement_lines"), store_dir)
    )
    return Store(spark, store_dir).read("claims")


def stream_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available lines and return the claim totals per quarter and state."""
    store_dir = new_scratch_path(spark, "totals")
    lines = stream_table(spark, data_dir, "statement_lines")
    catch_up(claim_totals(lines, store_dir, operator_registry(spark, data_dir)))
    return STATE_TOTALS.read(Store(spark, store_dir))


def stream_restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim totals per operator and quarter; restated lines supersede earlier ones."""
    store_dir = new_scratch_path(spark, "restated")
    catch_up(
        restated_totals(stream_table(spark, data_dir, "statement_lines"), store_dir)
    )
    totals = FILING_TOTALS.read(Store(spark, store_dir))
    return totals.select(*year_and_quarter(), "*").drop("period", "load_no")


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operator's delivery sessions with their time ranges and line counts."""
    store_dir = new_scratch_path(spark, "deliveries")
    catch_up(
        delivery_sessions(stream_table(spark, data_dir, "statement_lines"), store_dir)
    )
    return DELIVERIES.read(Store(spark, store_dir)).drop("open_until")
