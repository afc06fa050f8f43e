"""Create a Spark session and distribute this package to its executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledger_spark import storage
from ledger_spark.scratch import new_scratch_path

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so that they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package = weakref.WeakSet()


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the Spark UI disabled; ``master=None`` defers to spark-submit."""
    builder = SparkSession.builder.appName("ledger-spark").config(
        map=_SETTINGS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext so Python workers can import it.

    Skipped if the package was imported from a ZIP, as ``--py-files`` has already distributed it.
    The reference SQL modules are excluded because no task uses them.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as zip_file:
        for module_path in sorted(
            {*package_dir.rglob("*.py")} - {*package_dir.rglob("*_sql.py")}
        ):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    storage.create_file(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)


def for_each_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Apply ``action`` like ``foreachPartition``, but to Arrow batches; it must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        yield from ()

    ship_package(df.sparkSession)
    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()
