"""Test that mid-task failures, such as executor loss, publish no partial or duplicate files."""

import time

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from ledger_spark.sinks import csv_files
from ledger_spark.sources import landing

NUM_ROWS = 100_000


def inject_task_failure(col, fail_at: int, attempts: int):
    """Cast ``col`` to string, failing the first ``attempts`` task attempts at value ``fail_at``."""

    @arrow_udf("string")
    def cast_or_fail(values):
        if (
            TaskContext.get().attemptNumber() < attempts
            and fail_at in values.to_pylist()
        ):
            raise InterruptedError
        return values.cast("string")

    return cast_or_fail(col)


def read_visible_files(output_dir) -> dict[str, str]:
    return {path.name: path.read_text() for path in output_dir.glob("*/[!.]*")}


def write_numbers(spark, output_dir, failing_attempts: int) -> None:
    df = spark.range(NUM_ROWS, numPartitions=1).withColumn("portal_id", lit(1))
    csv_files.write_parts(
        df,
        inject_task_failure("id", NUM_ROWS - 1, failing_attempts),
        ["id"],
        output_dir,
    )


def test_failed_task_commits_no_output(spark, tmp_path):
    with pytest.raises(Exception, match="InterruptedError"):
        write_numbers(spark, tmp_path, failing_attempts=2)
    # The Python worker keeps running briefly after its task fails.
    time.sleep(1)
    assert list(tmp_path.glob("*/.*")) and read_visible_files(tmp_path) == {}


def test_retried_task_writes_each_record_exactly_once(spark, tmp_path):
    write_numbers(spark, tmp_path, failing_attempts=1)
    (text,) = read_visible_files(tmp_path).values()
    assert text.split() == list(map(str, range(NUM_ROWS)))


def test_retried_task_writes_complete_landing_files(spark, tmp_path):
    num_files = 12_000
    files_df = spark.range(num_files, numPartitions=1).select(
        lit(1).alias("portal_id"),
        F.col("id").cast("string").alias("file_name"),
        inject_task_failure("id", num_files - 1, attempts=1)
        .cast("binary")
        .alias("file_bytes"),
    )
    landing.land_files(files_df, tmp_path)
    assert read_visible_files(tmp_path) == {
        str(number): str(number) for number in range(num_files)
    }
