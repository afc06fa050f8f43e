"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
import warnings

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledger_spark import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    on_cluster = not re.fullmatch(r"local(\[.*\])?", sc.master)
    if shared_dir is None:
        if on_cluster:
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ledger-spark-")
    if on_cluster and shared_dir.startswith("file:"):
        warnings.warn(
            f"{shared_dir} must be the same folder on every machine", stacklevel=1
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return storage.qualify_path(
        spark, f"{_get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet, giving readers column pruning and size statistics."""
    scratch_dir = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and truncating its lineage."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[int]]:
    """Checkpoint the DataFrame and collect integer aggregate metrics in the same pass."""
    observation = Observation()
    metrics_by_name = {
        f"measure_{index}": metric for index, metric in enumerate(metrics)
    }
    aliased_metrics = [metric.alias(name) for name, metric in metrics_by_name.items()]
    checkpointed_df = checkpoint(df.observe(observation, *aliased_metrics))
    return checkpointed_df, [observation.get.get(name) or 0 for name in metrics_by_name]
