"""Forecast each operator's quarterly claim total from previous quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    exp,
    get,
    lit,
    log,
    percentile_approx,
    size,
    sort_array,
    try_divide,
    when,
)

from ledger_spark.functions.periods import (
    ONE_YEAR,
    add_quarters,
    quarter_index,
    quarter_of,
)
from ledger_spark.operators.market import lag_quarters
from ledger_spark.scratch import checkpoint

_LAGS = (1, 2, 3)
# The latest projection is an outlier if it differs from the median by more than this factor.
_TOLERANCE = 3.0


def _estimate_growth_factors(history: DataFrame, quarter: int) -> dict[int, float]:
    """Return the median growth factor from each lag to this quarter in previous years.

    Without history, totals are assumed to accumulate linearly from January. Log ratios are rounded
    to three decimals to bound the memory used by the exact, and therefore deterministic, median.
    """
    total = col("total").cast("double")
    lag_columns = {
        f"lag_{lag}": lag_quarters("total", lag).cast("double") for lag in _LAGS
    }
    log_ratios = [F.round(log(try_divide(total, col(name))), 3) for name in lag_columns]
    same_quarter = history.withColumns(lag_columns).filter(
        quarter_of(col("period")) == quarter
    )
    median_factors = same_quarter.agg(
        *[exp(F.median(log_ratio)) for log_ratio in log_ratios]
    ).first()
    default_factors = {lag: quarter / ((quarter - lag - 1) % 4 + 1) for lag in _LAGS}
    return {
        lag: factor or default_factors[lag]
        for lag, factor in zip(_LAGS, median_factors)
    }


def forecast_totals(totals: DataFrame, period: int) -> DataFrame:
    """Forecast the total for each operator that filed in the previous quarter.

    Returns ``previous_total, actual_total, predicted_total`` per operator. Each of the last three
    totals is projected by its estimated growth factor. The latest projection is used unless it is
    an outlier (e.g. a filing in the wrong unit), in which case their median is used. Totals from
    the forecast period onward do not affect the prediction.
    """
    totals = checkpoint(totals.filter(col("period") <= period))
    factors = _estimate_growth_factors(
        totals.filter(col("period") < period), period % ONE_YEAR
    )
    quarters_ago = quarter_index(lit(period)) - quarter_index(col("period"))
    lag_totals = [
        F.max(when(quarters_ago == lag, col("total"))).alias(f"lag_{lag}")
        for lag in (0, *_LAGS)
    ]
    recent_totals = (
        totals.filter(col("period") >= add_quarters(lit(period), -max(_LAGS)))
        .groupBy("operator_no")
        .agg(*lag_totals)
        .filter(col("lag_1").isNotNull())
    )
    projections = [
        col(f"lag_{lag}").cast("double") * factor for lag, factor in factors.items()
    ]
    sorted_values = sort_array(array_compact(array(*projections)))
    latest = projections[0]
    median = when(size(sorted_values) == len(_LAGS), get(sorted_values, 1))
    is_outlier = (median > 0) & ~latest.between(
        median / _TOLERANCE, median * _TOLERANCE
    )
    return recent_totals.select(
        "operator_no",
        col("lag_1").alias("previous_total"),
        col("lag_0").alias("actual_total"),
        when(is_outlier, median).otherwise(latest).alias("predicted_total"),
    )


def evaluate_forecast(predictions: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the model and a last-value baseline."""
    actual = col("actual_total").cast("double")
    metric_columns = {
        "model_error": "predicted_total",
        "repeat_error": "previous_total",
    }
    median_errors = [
        percentile_approx(
            F.abs(col(prediction_col).cast("double") - actual) / actual, 0.5
        ).alias(metric)
        for metric, prediction_col in metric_columns.items()
    ]
    return predictions.filter(actual > 0).agg(
        count("*").alias("operators"), *median_errors
    )
