"""Streaming jobs over the fetch log of directory listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ledger_spark.functions.urls import extract_host
from ledger_spark.operators.discovery import HTTP_OK, get_archives_per_fetch
from ledger_spark.scratch import new_scratch_path
from ledger_spark.sinks.store import Store
from ledger_spark.sinks.upsert import KeyedTable
from ledger_spark.sources.tables import stream_table
from ledger_spark.streaming.running import (
    catch_up,
    first_deliveries,
    create_idempotent_writer,
)

_SECONDS_PER_HOUR = 3_600


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    earliest = F.min(struct("first_seen", "first_page"))
    return sightings.groupBy("target").agg(
        earliest["first_seen"].alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        earliest["first_page"].alias("first_page"),
    )


SIGHTINGS = KeyedTable("sightings", ["target"], _merge_sightings)


def archive_sightings(fetches: DataFrame, store_dir: str) -> DataStreamWriter:
    """Upsert each archive link's first and last seen times and first page into ``sightings``."""
    sightings = get_archives_per_fetch(fetches).select(
        explode_outer("archives").alias("target"),
        col("fetched_at").alias("first_seen"),
        col("fetched_at").alias("last_seen"),
        col("url").alias("first_page"),
    )
    return create_idempotent_writer(
        sightings.filter(col("target").isNotNull()), store_dir, SIGHTINGS.upsert
    )


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    failed_count = F.sum("unanswered") + F.sum("error_fetches")
    return counts.groupBy("host", "hour_start").agg(
        *[
            F.sum(name).alias(name)
            for name in ("ok_fetches", "unanswered", "error_fetches")
        ],
        (failed_count / (failed_count + F.sum("ok_fetches"))).alias("failure_rate"),
    )


HOURLY_COUNTS = KeyedTable("hours", ["hour_start", "host"], _merge_hourly_counts)


def fetch_health(fetches: DataFrame, store_dir: str) -> DataStreamWriter:
    """Maintain ``hours``: success, no-response and error fetch counts per host and UTC hour."""
    status = col("http_status")
    epoch_secs = unix_seconds("fetched_at")
    counts = fetches.select(
        "fetch_id",
        extract_host(col("url")).alias("host"),
        timestamp_seconds(epoch_secs - pmod(epoch_secs, lit(_SECONDS_PER_HOUR))).alias(
            "hour_start"
        ),
        when(status == HTTP_OK, 1).otherwise(0).alias("ok_fetches"),
        when(status.isNull(), 1).otherwise(0).alias("unanswered"),
        when(status != HTTP_OK, 1).otherwise(0).alias("error_fetches"),
    )
    return create_idempotent_writer(
        first_deliveries(counts, "fetch_id"), store_dir, HOURLY_COUNTS.upsert
    )


def stream_archive_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each archive link was first and last seen in the fetch log."""
    store_dir = new_scratch_path(spark, "sightings")
    catch_up(
        archive_sightings(stream_table(spark, data_dir, "listing_pages"), store_dir)
    )
    return SIGHTINGS.read(Store(spark, store_dir))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing fetch failure metrics per host and hour; discovery silently skips failures."""
    store_dir = new_scratch_path(spark, "fetch-health")
    catch_up(fetch_health(stream_table(spark, data_dir, "listing_pages"), store_dir))
    return HOURLY_COUNTS.read(Store(spark, store_dir))
