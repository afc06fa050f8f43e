"""Infer statement column roles from cell values, for archives with unknown headers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    create_map,
    greatest,
    least,
    length,
    lit,
    try_element_at,
    when,
)

from ledger_spark.learning.classifier import predict_with_naive_bayes
from ledger_spark.operators import statements
from ledger_spark.operators.statements import ARCHIVE_KEY
from ledger_spark.scratch import checkpoint

# Role of each column in the official header.
ROLES = {
    "DATA": "date",
    "REG_ANS": "operator",
    "CD_CONTA_CONTABIL": "account",
    "DESCRICAO": "description",
    "VL_SALDO_INICIAL": "amount",
    "VL_SALDO_FINAL": "amount",
}

# Anchored at the cell's start; the first match wins. Plain positive integers are bucketed by length.
_CELL_PATTERNS = {
    "zero": r"0\z",
    "padded": r" *0[0-9]++ *\z",
    "words": r"[^\p{L}]*+\p{L}{3}",
    "date": r"[0-9]{1,4}[-/][0-9]{1,2}[-/][0-9]",
    "comma": r"[^,]*+,[0-9]",
    "point": r"-?[0-9]*+\.[0-9]++\z",
    "other": "",
}
_DIGIT_COUNTS = range(3, 10)
_DISTINCT_COUNT_ERROR = 0.1


def _match_cell_pattern(cell: Column) -> Column:
    """Return the zero-based index of the cell's pattern or digit-count bucket."""
    min_digits = _DIGIT_COUNTS[0]
    max_digits = _DIGIT_COUNTS[-1]
    digit_bucket = (
        least(greatest(length(cell), lit(min_digits)), lit(max_digits)) - min_digits
    )
    matches = [
        when(cell.rlike(rf"\A{pattern}"), i)
        for i, pattern in enumerate(_CELL_PATTERNS.values())
    ]
    return coalesce(
        when(cell.rlike(r"\A[1-9][0-9]*+\z"), len(_CELL_PATTERNS) + digit_bucket),
        *matches,
    )


def _profile_columns(cells: DataFrame, column_key: list[str]) -> DataFrame:
    """Compute each column's fraction of cells per pattern, split into distinct and duplicate values.

    Duplicates distinguish operator numbers, which are constant over many rows, from account codes.
    Distinct counts use a sketch to avoid shuffling cells. The sketch is order-independent, so
    identical columns get identical features.
    """
    cell = coalesce("cell", lit(""))
    distinct_count = least(
        approx_count_distinct(cell, _DISTINCT_COUNT_ERROR), count("*")
    )
    pattern_counts = cells.groupBy(
        *column_key, _match_cell_pattern(cell).alias("shape")
    ).agg(
        distinct_count.alias("values"), (count("*") - distinct_count).alias("repeats")
    )
    total_cells = F.sum("values") + F.sum("repeats")
    fractions = [
        F.sum(when(col("shape") == pattern_id, col(count_col)).otherwise(0))
        / total_cells
        for pattern_id in range(len(_CELL_PATTERNS) + len(_DIGIT_COUNTS))
        for count_col in ("values", "repeats")
    ]
    return pattern_counts.groupBy(*column_key).agg(array(*fractions).alias("features"))


def infer_column_roles(archives: DataFrame, train_until: datetime) -> DataFrame:
    """Return ``actual_role`` and ``predicted_role`` for each column not used in training.

    Trains on the officially named columns of archives with ``modified_at`` before ``train_until``.
    Column names are used only as labels; neither names nor positions are features.
    """
    column_key = [*ARCHIVE_KEY, "col_no", "column_name"]
    role_map = create_map(*[lit(text) for pair in ROLES.items() for text in pair])
    profiles = (
        checkpoint(
            _profile_columns(
                statements.read_table_cells(archives), [*column_key, "modified_at"]
            )
        )
        .withColumn("features", array_to_vector(col("features")))
        .withColumn("label", try_element_at(role_map, col("column_name")))
    )
    is_training = col("label").isNotNull() & (col("modified_at") < train_until)
    training = profiles.filter(is_training).withColumn("weight", lit(1))
    predictions = predict_with_naive_bayes(
        training, profiles.filter(~is_training), "predicted_role"
    )
    return predictions.select(
        *column_key, col("label").alias("actual_role"), "predicted_role"
    )
