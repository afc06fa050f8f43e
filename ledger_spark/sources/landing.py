"""List and write landing files, ``<landing_dir>/<portal_id>/<file_name>``, on the executors.

Spark's built-in file source is not used: it skips empty files and names that start with ``_`` or
``.``, which count as regular archives here, and it holds the entire listing on the driver.

A file whose name is not valid on the filesystem, such as the end of a long signed URL, is stored
under a hash of that name. A sidecar file holds the original name, which listings return.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, pmod, xxhash64

from ledger_spark import storage
from ledger_spark.scratch import checkpoint_and_measure
from ledger_spark.session import for_each_partition, ship_package
from ledger_spark.sources.archives import mark_oversized

# Folders smaller than this are never split.
_MIN_SPLIT_BYTES = 32 << 10
# Small tasks balance the load, but too many of them overload the scheduler.
_SMALL_TASK_BYTES = 4 << 20
_LARGE_TASK_BYTES = 256 << 20
_TASKS_PER_CORE = 16
# Estimated cost of opening a file, as the bytes that could be unpacked in the same time.
_FILE_OPEN_COST_BYTES = 2 << 10
_SPLITS_PER_TASK = 16
_MAX_NAME_LENGTH = 255
_STAND_IN = re.compile("named-[0-9a-f]{64}")
_NOTE = ".name"
_ENTRIES_PER_BATCH = 10_000
_ENTRY_COLUMNS = {
    "portal_id": "bigint",
    "folder_bytes": "bigint",
    "file_name": "string",
    "path": "string",
    "is_file": "boolean",
    "size_bytes": "bigint",
}


def _sanitize_file_name(name: str) -> str:
    """Return the name, or a hashed replacement if it is too long, path-unsafe or reserved."""
    is_safe = len(name.encode()) <= _MAX_NAME_LENGTH and not re.search(
        r"\A\.{0,2}\Z|[/\x00]", name
    )
    if (
        is_safe
        and not storage.is_temp_file(name)
        and not _STAND_IN.fullmatch(name.removesuffix(_NOTE))
    ):
        return name
    return f"named-{hashlib.sha256(name.encode()).hexdigest()}"


def _list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_entries() -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            entries = storage.list_entries(row["folder"])
            folder_info = row["portal_id"], sum(entry.size or 0 for entry in entries)
            for entry in entries:
                name = entry.base_name
                path = f"{row['folder']}/{entry.base_name}"
                if name.endswith(_NOTE) and _STAND_IN.fullmatch(
                    name.removesuffix(_NOTE)
                ):
                    continue
                if _STAND_IN.fullmatch(name) and storage.exists_on_executor(
                    path + _NOTE
                ):
                    name = storage.read_bytes(path + _NOTE).decode()
                yield *folder_info, name, path, entry.is_file, entry.size or 0

    for chunk in batched(iter_entries(), _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            [pa.array(values) for values in zip(*chunk)], list(_ENTRY_COLUMNS)
        )


def _scan_folders(folders: DataFrame) -> DataFrame:
    ship_package(folders.sparkSession)
    schema = ", ".join(map(" ".join, _ENTRY_COLUMNS.items()))
    return folders.select("portal_id", "folder").mapInArrow(_list_entries, schema)


def single_folder(spark: SparkSession, folder: str, portal_id: int = 0) -> DataFrame:
    """Return one ``portal_id, folder`` row that uses a flat folder as a portal's landing folder."""
    qualified_path = lit(storage.qualify_path(spark, folder))
    portal = spark.range(portal_id, portal_id + 1, numPartitions=1)
    return portal.select(col("id").alias("portal_id"), qualified_path.alias("folder"))


def portal_folders(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return ``portal_id, folder`` for each folder in ``landing_dir`` named after a portal ID."""
    portal_id = col("file_name").try_cast("bigint")
    return (
        _scan_folders(single_folder(spark, landing_dir))
        .filter(~col("is_file") & (portal_id.cast("string") == col("file_name")))
        .select(portal_id.alias("portal_id"), col("path").alias("folder"))
    )


def with_folder(df: DataFrame, landing_dir: str) -> DataFrame:
    """Add the ``folder`` of each row's portal, whether or not it exists yet."""
    root = lit(storage.qualify_path(df.sparkSession, landing_dir))
    return df.withColumn(
        "folder", concat_ws("/", root, col("portal_id").cast("string"))
    )


def list_files(folders: DataFrame) -> DataFrame:
    """List the folders' files non-recursively, with their ``path``, size and total folder size."""
    cores = folders.sparkSession.sparkContext.defaultParallelism
    files = _scan_folders(folders.repartition(cores, "portal_id")).filter("is_file")
    return files.select("portal_id", "file_name", "path", "size_bytes", "folder_bytes")


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing according to total file size; only metadata is shuffled.

    A small folder stays in one partition, so that its claims are written to one file. A large
    folder is salted across partitions, so that a portal with most of the data does not cause skew.
    """
    size = col("size_bytes")
    cores = files.sparkSession.sparkContext.defaultParallelism
    listing, (total_cost, max_bytes) = checkpoint_and_measure(
        files, F.sum(size + _FILE_OPEN_COST_BYTES), F.max(size)
    )
    num_small_tasks = min(total_cost // _SMALL_TASK_BYTES, cores * _TASKS_PER_CORE)
    num_partitions = max(cores, num_small_tasks, total_cost // _LARGE_TASK_BYTES)
    split_bytes = max(
        total_cost // (num_partitions * _SPLITS_PER_TASK), _MIN_SPLIT_BYTES
    )
    salt = pmod(xxhash64("file_name"), floor(col("folder_bytes") / split_bytes) + 1)
    flagged = mark_oversized(listing, size, total_cost, max_bytes)
    return flagged.repartition(num_partitions, "portal_id", salt).drop(
        "size_bytes", "folder_bytes"
    )


def _write_if_absent(path: str, content: bytes) -> None:
    if not storage.exists_on_executor(path):
        with storage.whole_file(path) as stream:
            stream.write(content)


def _write_landing_batches(batches: Iterator[pa.RecordBatch]) -> None:
    for row in (row for batch in batches for row in batch.to_pylist()):
        if (name := row["file_name"]) is None:
            filesystem, folder = storage.resolve_filesystem(row["folder"])
            filesystem.create_dir(folder)
            continue
        stored_name = _sanitize_file_name(name)
        if stored_name != name:
            _write_if_absent(f"{row['folder']}/{stored_name}{_NOTE}", name.encode())
        _write_if_absent(f"{row['folder']}/{stored_name}", row["file_bytes"] or b"")


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write ``file_bytes`` to ``file_name`` in the landing folder for ``portal_id``.

    Existing files are never overwritten, so task retries and reruns are idempotent. A row with a
    null ``file_name`` only ensures that the folder exists.
    """
    df = with_folder(files, landing_dir)
    for_each_partition(
        df.select("folder", "file_name", "file_bytes"), _write_landing_batches
    )
