"""Predict a line's account group (the first two digits of its code) from its description."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, substring, when

from ledger_spark.functions.cells import is_missing
from ledger_spark.functions.text import normalize, trigrams
from ledger_spark.learning.classifier import predict_with_naive_bayes
from ledger_spark.operators import ledger
from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.scratch import checkpoint

# Hold out all lines of every fifth operator so the model is evaluated on unseen operators.
_HOLDOUT_MODULUS = 5
_NUM_FEATURES = 1 << 13


def _with_features(descriptions_df: DataFrame) -> DataFrame:
    trigrams_df = descriptions_df.withColumn(
        "grams", trigrams(normalize(col("descricao")))
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(trigrams_df).drop("grams")


def _derive_account_group(chart_df: DataFrame) -> Column:
    # Safe to collect: there are at most 100 distinct two-digit codes.
    codes_df = chart_df.select("account_code").filter(
        col("account_code").rlike(r"\A[0-9]{2}\z")
    )
    group = substring("conta", 1, 2)
    return when(group.isin([code for (code,) in codes_df.distinct().collect()]), group)


def predict_account_groups(lines_df: DataFrame, chart_df: DataFrame) -> DataFrame:
    """Return ``line_id, actual_group, predicted_group`` for non-training lines with a description.

    Descriptions seen in training get their most frequent training label. Unseen descriptions are
    classified by naive Bayes on character trigrams, which tolerates typos and abbreviations. Both
    methods use distinct descriptions, weighted by line count.
    """
    parsed_df = ledger.parse_lines(
        lines_df.filter(~is_missing(col("descricao")))
    ).withColumn("label", _derive_account_group(chart_df))
    is_training_operator = coalesce(
        col("operator_no") % _HOLDOUT_MODULUS != 0, lit(False)
    )
    is_training_row = is_training_operator & col("label").isNotNull()
    columns = ["line_id", "descricao", "label"]
    training_df = parsed_df.filter(is_training_row).select(*columns).distinct()
    label_counts_df = checkpoint(
        training_df.groupBy("descricao", "label").agg(count("*").alias("weight"))
    )
    scoring_df = checkpoint(
        parsed_df.filter(~is_training_row).select(*columns).distinct()
    )

    most_frequent_label = F.min(struct(-col("weight"), "label"))["label"].alias(
        "predicted_group"
    )
    lookup_predictions_df = label_counts_df.groupBy("descricao").agg(
        most_frequent_label
    )
    unseen_df = (
        scoring_df.select("descricao")
        .distinct()
        .join(label_counts_df, "descricao", "left_anti")
    )
    model_predictions_df = predict_with_naive_bayes(
        _with_features(label_counts_df), _with_features(unseen_df), "predicted_group"
    )
    predictions_df = SkewAwareLookup(
        lookup_predictions_df.unionByName(model_predictions_df), "descricao"
    ).join(scoring_df)
    return predictions_df.select(
        "line_id", col("label").alias("actual_group"), "predicted_group"
    )
