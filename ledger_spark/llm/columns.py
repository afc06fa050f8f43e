"""Helpers for adding columns computed from each document's full text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledger_spark.llm.texts import BATCH_BYTES, batch_slices
from ledger_spark.operators.skew import spread
from ledger_spark.session import ship_package


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition ``docs`` only if it has fewer partitions than the default parallelism."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return spread(docs) if docs.rdd.getNumPartitions() < parallelism else docs


def annotate(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` returns in order for a batch of texts.

    Only ``sanitized_text`` is sent to Python, in batches of about ``batch_bytes``, with no shuffle.
    All rows are preserved. New columns overwrite those of the same name; all others are kept.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in batch_slices(texts, batch_bytes):
                columns = zip(
                    compute(texts[row_slice].cast(pa.string())), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    ship_package(docs.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it into a later filter and run it twice.
    compute_udf = arrow_udf(compute_batches, output_schema).asNondeterministic()
    result_col = temp_column_name()
    columns = {name: col(result_col)[name] for name in output_schema.names}
    return (
        docs.withColumn(result_col, compute_udf(sanitized_text()))
        .withColumns(columns)
        .drop(result_col)
    )


def add_scores(
    docs: DataFrame, predict_proba: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Add a classifier's ``score`` via ``annotate``, plus ``predicted`` (1 if >= 0.5, else 0)."""
    scored = annotate(docs, lambda texts: [predict_proba(texts)], "score double")
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter rows by their text using ``filter_fn``, preserving the original columns.

    Each row is packed into a struct so that columns added by ``filter_fn`` cannot overwrite its own.
    """
    row_col = temp_column_name()
    return filter_fn(docs.select("text", struct("*").alias(row_col))).select(
        f"{row_col}.*"
    )
