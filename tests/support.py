"""Test helpers for comparing results and temporarily overriding Spark configuration."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
from pyspark.sql.functions import col

from ledger_spark.operators.skew import BROADCAST_LIMIT_SETTING
from ledger_spark.sources.tables import SCHEMAS


def _normalize_timezone(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*[map(_normalize_timezone, column.to_pylist()) for column in table.columns])
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(to_tuples((df.select(*columns) if columns else df).toArrow()))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(df, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), list(
        {*map(repr, actual)} ^ {*map(repr, expected)}
    )[:5]
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(actual_value, float) and isinstance(
                expected_value, float
            )
            is_close = both_floats and math.isclose(
                actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-12
            )
            assert actual_value == expected_value or is_close, (
                actual_row,
                expected_row,
            )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def _get_column_types(schema: pa.Schema) -> list[tuple]:
    return [(field.name, str(field.type).partition("[")[0]) for field in schema]


def assert_matches_sql(df, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, and return the row count."""
    expected = run_sql(sql, data_dir)
    assert _get_column_types(df.limit(0).toArrow().schema) == _get_column_types(
        expected.schema
    )
    assert_same_rows(df, to_tuples(expected))
    return expected.num_rows


def apply_column_function(spark, function, values, data_type=pa.string()) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(pa.table({"value": pa.array(values, data_type)}))
    return (
        df.select(function(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_stage_metrics(spark, action) -> list:
    """Run the action and return the metrics for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return list(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def without_broadcasts(spark):
    """Disable broadcast joins and partition coalescing to simulate large tables."""
    return settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
