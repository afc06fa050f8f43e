"""Read corpus tables from ``<data_dir>/<name>.parquet`` and split documents into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledger_spark.sources.tables import get_table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 0/1 ``quality`` and ``toxic`` labels by ``doc_id``; not all documents have labels."""
    return spark.read.parquet(get_table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding``."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % folds`` equals ``fold``; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
