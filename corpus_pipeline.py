"""Pipeline that turns raw documents into a layout of packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory.
All stages except the last preserve their input columns, regardless of name. All stages process
the full text, accept nulls in any column, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_spark.llm import corpus, language, queries, secret_scan, simhash, toxicity
from ledger_spark.llm.columns import ensure_min_partitions
from ledger_spark.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier; a no-op without confirmed toxic examples."""
    model = toxicity.fit_toxicity_model(docs, corpus.labels(spark, sf_dir))
    return toxicity.drop_toxic(ensure_min_partitions(docs), model)


def remove_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no corpus language."""
    return language.keep_languages(
        ensure_min_partitions(docs), language.fit_language_model(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return simhash.drop_near_duplicates(ensure_min_partitions(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in each document. No rows are dropped, and clean rows are unchanged."""
    return secret_scan.mask_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence, treating null text as empty."""
    return queries.sequence_layout(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unknown_languages),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
