"""Parquet table store for a job's output, with atomic multi-table commits.

Each write goes to a new subdirectory, a *piece*, and ``commit`` adds a small manifest listing each
table's current pieces. A job that fails before committing leaves the previous version intact and
can safely be rerun. Nothing is overwritten. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledger_spark import storage

# Number of similarly sized pieces that triggers compaction. A row is rewritten only when its piece
# doubles in size, and a table has at most this many pieces plus one per doubling.
PIECES_PER_MERGE = 8

_PART = "part"

MergeFunction = Callable[[DataFrame], DataFrame]


class RetentionPolicy:
    """Lets a long-running job delete the subdirectories it wrote once they are superseded.

    In-flight readers get a grace period of ``seconds`` to finish.
    """

    def __init__(self, seconds: float):
        self._seconds = seconds
        self._superseded_at: dict[str, float | None] = {}

    def adopt(self, path: str) -> None:
        """Track a new subdirectory for later cleanup."""
        self._superseded_at[path] = None

    def sweep(self, spark: SparkSession, active_paths: set[str]) -> None:
        """Delete superseded subdirectories whose grace period has expired."""
        now = time.monotonic()
        for path in self._superseded_at.keys() - active_paths:
            superseded_at = self._superseded_at[path] = self._superseded_at[path] or now
            if now - superseded_at >= self._seconds:
                storage.remove_folder(spark, path)
                del self._superseded_at[path]


class Store:
    """The latest committed tables in ``folder``, plus this instance's uncommitted changes."""

    def __init__(
        self, spark: SparkSession, folder: str, retention: RetentionPolicy | None = None
    ):
        self._spark, self._retention = spark, retention
        self.folder = storage.qualify_path(spark, folder)
        if version := self._newest_version():
            self._state = json.loads(
                storage.read_file(spark, self._version_file(version))
            )
        else:
            self._state = {"version": 0, "batch_id": -1, "tables": {}}
        self._tables = self._state["tables"]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state["version"]

    @property
    def tables(self) -> list[str]:
        """The names of the tables."""
        return list(self._tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def is_keyed(self, table: str) -> bool:
        """Return whether the table stores change records that its ``KeyedTable`` must merge."""
        return self._tables[table]["keyed"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the given micro-batch of the input stream is already committed."""
        return batch_id <= self._state["batch_id"]

    def folders(self, table: str) -> list[str]:
        """Return the directories of the table's pieces, oldest first."""
        return [f"{self.folder}/{path}" for path, _ in self._tables[table]["pieces"]]

    def read(self, table: str) -> DataFrame:
        """Read a non-keyed table."""
        if self.is_keyed(table):
            raise ValueError(
                f"The table {table} holds changes; read it with catalog.read_table"
            )
        return self.read_pieces(table)

    def read_pieces(self, table: str, piece_slice: slice = slice(None)) -> DataFrame:
        """Read a slice of the table's pieces as stored, without merging."""
        schema = StructType.fromJson(self._tables[table]["schema"])
        return self._scan(schema, self.folders(table)[piece_slice])

    def clear(self, *tables: str) -> None:
        """Drop the tables from the pending manifest so that later writes recreate them."""
        for table in tables:
            self._tables.pop(table, None)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        self.clear(table)
        return self.append(table, df)

    def append(
        self, table: str, df: DataFrame, merge: MergeFunction | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows.

        If ``merge`` is given, the table is keyed and ``merge`` is applied during compaction.
        """
        path = self._write(table, df)
        self._add(table, df.schema, [path], merge)
        return self._scan(df.schema, [f"{self.folder}/{path}"])

    def distribute(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Append each row to its ``target_table`` in a single write and return the written rows.

        ``columns_by_table`` lists the columns of each table. Rows whose target is not listed are
        returned but not added to any table.
        """
        path = self._write(
            "-".join(columns_by_table), df.withColumn(_PART, target_table), _PART
        )
        written_names = storage.list_names(self._spark, f"{self.folder}/{path}")
        for table, columns in columns_by_table.items():
            paths = [
                f"{path}/{name}" for name in written_names if name == f"{_PART}={table}"
            ]
            self._add(
                table, StructType([df.schema[column] for column in columns]), paths
            )
        return self._scan(df.schema, [f"{self.folder}/{path}"])

    def commit(self, batch_id: int | None = None) -> None:
        """Atomically publish all pending changes."""
        self._state["version"] += 1
        if batch_id is not None:
            self._state["batch_id"] = batch_id
        manifest = json.dumps(self._state).encode()
        storage.create_file(self._spark, self._version_file(self.version), manifest)
        if self._retention:
            paths = [
                path for entry in self._tables.values() for path, _ in entry["pieces"]
            ]
            active_dirs = {path.partition(f"/{_PART}=")[0] for path in paths}
            self._retention.sweep(
                self._spark, {f"{self.folder}/{path}" for path in active_dirs}
            )

    def _version_file(self, version: int) -> str:
        return f"{self.folder}/_versions/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, which relies on versions having no gaps."""
        version, step = 0, 1
        while step:
            if storage.exists(self._spark, self._version_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(self, name: str, df: DataFrame, *partition_by: str) -> str:
        path = f"{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(f"{self.folder}/{path}")
        if self._retention:
            self._retention.adopt(f"{self.folder}/{path}")
        return path

    def _piece(self, path: str) -> tuple[str, int]:
        return path, storage.folder_bytes(self._spark, f"{self.folder}/{path}")

    def _add(
        self,
        table: str,
        schema: StructType,
        paths: list[str],
        merge: MergeFunction | None = None,
    ) -> None:
        new_entry = {
            "schema": schema.jsonValue(),
            "keyed": merge is not None,
            "pieces": [],
        }
        pieces = self._tables.setdefault(table, new_entry)["pieces"]
        pieces += map(self._piece, paths)
        sizes = [size for _, size in pieces]
        candidate_starts = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        compaction_slice = slice(next(candidate_starts, len(pieces)), None)
        if len(pieces[compaction_slice]) >= PIECES_PER_MERGE:
            df = self.read_pieces(table, compaction_slice)
            # Without the rebalance, each task would write its share back out as another small file.
            df = merge(df) if merge else df.hint("rebalance")
            pieces[compaction_slice] = [self._piece(self._write(table, df))]
