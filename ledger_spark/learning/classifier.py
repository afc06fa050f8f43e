"""Shared classifier helpers: naive Bayes prediction with string labels, and accuracy scoring."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, count, lit


def predict_with_naive_bayes(
    training_df: DataFrame, scoring_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit naive Bayes and add predicted labels to ``scoring_df``; null without training data.

    Both DataFrames need a ``features`` vector. ``training_df`` also needs a ``weight`` and a
    low-cardinality string ``label``.
    """
    labels = sorted(
        label for (label,) in training_df.select("label").distinct().collect()
    )
    if len(labels) < 2:
        constant_label = lit(labels[0] if labels else None).cast("string")
        return scoring_df.withColumn(output_col, constant_label).drop("features")
    indexed_df = training_df.withColumn(
        "label", array_position(lit(labels), col("label")) - 1
    )
    model = NaiveBayes(weightCol="weight", smoothing=0.01, probabilityCol="").fit(
        indexed_df
    )
    predicted_label = lit(labels)[col("prediction").cast("int")]
    return (
        model.transform(scoring_df)
        .select(*scoring_df.columns, predicted_label.alias(output_col))
        .drop("features")
    )


def compute_accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return one row with the count of ``labelled`` predictions and their ``accuracy``."""
    is_correct = col(label_col).eqNullSafe(col(prediction_col)).cast("int")
    labelled_df = predictions_df.filter(col(label_col).isNotNull())
    return labelled_df.agg(
        count("*").alias("labelled"), avg(is_correct).alias("accuracy")
    )
