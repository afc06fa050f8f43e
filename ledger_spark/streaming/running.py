"""Helpers for writing a stream to a table store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledger_spark.sinks.store import RetentionPolicy, Store

RETENTION_SETTING = "spark.ledger.store.retentionSeconds"

_RETENTION_SECONDS = 6 * 3_600
_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_STATE_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"


def first_deliveries(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stream on ``id_column``, without a watermark.

    The unbounded state would outgrow the heap, where Spark keeps it by default, so a session using
    the default state store provider is switched to RocksDB.
    """
    conf = stream.sparkSession.conf
    if (
        conf.get(f"{_STATE_STORE_CONF_PREFIX}.providerClass")
        == f"{_STATE_PROVIDER_PACKAGE}.HDFSBackedStateStoreProvider"
    ):
        conf.set(
            f"{_STATE_STORE_CONF_PREFIX}.providerClass",
            f"{_STATE_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
        )
        conf.set(
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )
    return stream.dropDuplicates([id_column])


def create_batch_writer(
    stream: DataFrame,
    store_dir: str,
    handle_batch: Callable[[Store, DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that calls ``handle_batch`` per micro-batch and checkpoints in the store.

    While the query runs, it cleans up the data files that it wrote and has since compacted.
    """
    retention_seconds = stream.sparkSession.conf.get(
        RETENTION_SETTING, str(_RETENTION_SECONDS)
    )
    retention = RetentionPolicy(float(retention_seconds))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handle_batch(
            Store(batch_df.sparkSession, store_dir, retention), batch_df, batch_id
        )

    writer = stream.writeStream.option("checkpointLocation", f"{store_dir}/_progress")
    return writer.foreachBatch(process_batch)


def create_idempotent_writer(
    stream: DataFrame, store_dir: str, apply_batch: Callable[[Store, DataFrame], object]
) -> DataStreamWriter:
    """Create a writer that applies each micro-batch to the store and commits it with its batch ID.

    Spark may replay the last batch after a restart; already committed batch IDs are not reapplied.
    """

    def handle_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        if store.has_batch(batch_id):
            # Upstream stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            apply_batch(store, batch_df)
            store.commit(batch_id)

    return create_batch_writer(stream, store_dir, handle_batch)


def catch_up(writer: DataStreamWriter) -> None:
    """Process all currently available input, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def follow(writer: DataStreamWriter) -> None:
    """Process input as it arrives, until the application is stopped."""
    writer.start().awaitTermination()
