"""Read financial statements from ZIP archives in parallel.

The input has one row per archive, with either its content (``file_bytes``) or its fully qualified
location (``path``). Tasks only decompress and parse text into cells; interpreting the cells is
left to Spark expressions. Other input columns are passed through.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from itertools import accumulate, compress, islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, posexplode_outer, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_spark import storage
from ledger_spark.session import ship_package
from ledger_spark.sources.delimited import COMMA, SEMICOLON
from ledger_spark.sources.members import (
    Opener,
    Row,
    TableReader,
    try_decode,
    block_of,
    select_columns,
    plain_name,
    max_row_width,
)
from ledger_spark.sources.workbook import FirstSheetReader

# File extensions of archive members that contain tabular data.
TABLE_SUFFIXES = (".csv", ".txt", ".xlsx")

# The flag column that ``mark_oversized`` may add, and its minimum threshold in compressed bytes.
OVERSIZED = "oversized"
SMALLEST_OVERSIZED = 2 << 20

# Buffer limit. Larger tables are validated in full and then read again to keep memory bounded.
BYTES_HELD = 128 << 20

_BYTES_PER_BATCH = 1 << 20
_BLOCK_SCHEMA = (
    "status string, member_name string, reader string, header array<string>, rows_read bigint, "
    "first_row_no bigint, rows array<array<string>>"
)


@dataclass(frozen=True)
class Formats:
    """Readers to try for each member type; the first to parse the entire member is used."""

    text: tuple[TableReader, ...] = (SEMICOLON, COMMA)
    workbook: tuple[TableReader, ...] = (FirstSheetReader(),)


class Block(NamedTuple):
    """Consecutive rows of an archive's table. The *head* block has no rows and row number 0."""

    status: str
    member_name: str | None = None
    reader: str | None = None
    header: Row | None = None
    rows_read: int = 0
    first_row_no: int = 0
    rows: pa.ListArray = block_of([])


def is_zip_name(file_name: Column) -> Column:
    """Return whether the file name ends in ``.zip``, ignoring case."""
    return file_name.rlike(r"(?i)\.zip\z")


def filter_archives(files: DataFrame) -> DataFrame:
    """Keep the files whose ``file_name`` has a ZIP extension."""
    return files.where(is_zip_name(col("file_name")))


def mark_oversized(
    files: DataFrame, size: Column, total_bytes: int, max_bytes: int
) -> DataFrame:
    """Flag files larger than one core's share of ``total_bytes``, if there are any."""
    limit = max(
        total_bytes // files.sparkSession.sparkContext.defaultParallelism,
        SMALLEST_OVERSIZED,
    )
    return files.withColumn(OVERSIZED, size > limit) if max_bytes > limit else files


def get_passthrough_columns(archives: DataFrame) -> list[str]:
    """Return the input columns that are passed through when the archives are read."""
    return [
        name
        for name in archives.columns
        if name not in ("file_bytes", "path", OVERSIZED)
    ]


def _to_arrow_array(values: Sequence, kind: pa.DataType) -> pa.Array:
    if isinstance(values[0], pa.Array):
        offsets = list(accumulate(map(len, values), initial=0))
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(values))
    return pa.array(values, kind)


def _open_content(
    source: bytes | str | None,
) -> AbstractContextManager[BinaryIO | None]:
    if isinstance(source, str):
        return storage.seekable_file(source)
    return nullcontext(None if source is None else io.BytesIO(source))


def map_archives(
    files: DataFrame,
    unpack: Callable[[BinaryIO | None], Iterable[tuple]],
    schema: str,
    should_open: Column | None = None,
) -> DataFrame:
    """Apply ``unpack`` to each file's content and return its records with the passthrough columns.

    Files for which ``should_open`` is false are not read, and ``unpack`` receives ``None``.
    """
    ship_package(files.sparkSession)
    files = files.drop(OVERSIZED)
    source = "file_bytes" if "file_bytes" in files.columns else "path"
    if should_open is not None:
        files = files.withColumn(source, when(should_open, col(source)))
    record_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record_schema)

    def build_batch(
        passthrough: pa.RecordBatch, indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        batch = passthrough.take(indices)
        for field, values in zip(arrow_schema, zip(*records)):
            batch = batch.append_column(field.name, _to_arrow_array(values, field.type))
        return batch

    def iter_records(source_value: pa.Scalar) -> Iterator[tuple]:
        with _open_content(source_value.as_py()) as content:
            yield from unpack(content)

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([source])
            indices = []
            records = []
            size = 0
            for index, source_value in enumerate(batch[source]):
                for record in iter_records(source_value):
                    indices.append(index)
                    records.append(record)
                    size += sum(map(sys.getsizeof, record))
                    if size >= _BYTES_PER_BATCH:
                        yield build_batch(passthrough, indices, records)
                        indices, records, size = [], [], 0
            if records:
                yield build_batch(passthrough, indices, records)

    return files.mapInArrow(
        unpack_partition, StructType([*files.drop(source).schema, *record_schema])
    )


def _read_full_member(
    reader: TableReader, open_member: Opener
) -> tuple[Row, int, Iterable]:
    """Validate that the entire member parses, then return its header, row count and blocks."""
    header, blocks = reader.read(open_member)
    buffered = []
    size = 0
    count = 0
    width = len(header)
    for rows in blocks:
        size = size + rows.nbytes
        count = count + len(rows)
        width = max(width, max_row_width(rows))
        if size <= BYTES_HELD:
            buffered.append(rows)
    blocks = buffered if size <= BYTES_HELD else reader.read(open_member)[1]
    return header + [None] * (width - len(header)), count, blocks


def iter_archive_blocks(
    content: BinaryIO | None, formats: Formats = Formats()
) -> Iterator[Block]:
    """Yield an archive's head block, followed by the data blocks of its first table."""
    archive = None if content is None else try_decode(zipfile.ZipFile, content)
    if archive is None:
        yield Block("unopened" if content is None else "bad_archive")
        return
    tables = (
        info
        for info in archive.infolist()
        if info.filename.lower().endswith(TABLE_SUFFIXES)
    )
    member = next(tables, None)
    if member is None or try_decode(archive.open, member) is None:
        yield Block("bad_archive", member.filename) if member else Block("no_member")
        return
    for reader in (
        formats.workbook if member.filename.lower().endswith(".xlsx") else formats.text
    ):
        if table := try_decode(_read_full_member, reader, lambda: archive.open(member)):
            header, count, blocks = table
            head = Block(
                "read" if count else "empty",
                member.filename,
                reader.name,
                header,
                count,
            )
            yield head
            row_no = 1
            for rows in blocks:
                yield head._replace(first_row_no=row_no, rows=rows)
                row_no += len(rows)
            return
    yield Block("unreadable", member.filename)


def _prune_columns(blocks: Iterable[Block], keywords: Sequence[str]) -> Iterator[Block]:
    """Yield one table's blocks, keeping only the columns whose names contain a keyword."""
    mask = None
    for block in blocks:
        names = map(plain_name, block.header or [])
        mask = mask or [any(keyword in name for keyword in keywords) for name in names]
        if all(mask):
            yield block
        else:
            header = list(compress(block.header, mask))
            yield block._replace(header=header, rows=select_columns(block.rows, mask))


def read_blocks(
    archives: DataFrame,
    formats: Formats = Formats(),
    should_open: Column | None = None,
    with_rows: bool = True,
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the first table of each archive as blocks of rows that each include the header.

    This lets columns be resolved once per block instead of once per row. Every archive produces a
    head block, whose ``status`` is ``read`` or the reason no rows follow: ``unopened``,
    ``bad_archive``, ``no_member``, ``unreadable`` or ``empty``. If ``with_rows`` is false, only
    head blocks are returned.

    ``keep_columns`` prunes columns in the Python worker: a column is kept only if its name
    contains one of the given strings, ignoring case and accents.

    Each archive must be unpacked by a single task, but the blocks of an ``oversized`` archive are
    then repartitioned across all cores.
    """

    def unpack(content: BinaryIO | None) -> Iterable[Block]:
        blocks = islice(iter_archive_blocks(content, formats), None if with_rows else 1)
        return (
            _prune_columns(blocks, list(map(plain_name, keep_columns)))
            if keep_columns
            else blocks
        )

    def read(files: DataFrame) -> DataFrame:
        return map_archives(files, unpack, _BLOCK_SCHEMA, should_open)

    if OVERSIZED not in archives.columns or not with_rows:
        return read(archives)
    cores = archives.sparkSession.sparkContext.defaultParallelism
    key_cols = get_passthrough_columns(archives)
    oversized_archives = archives.where(OVERSIZED).repartitionByRange(cores, *key_cols)
    oversized_blocks = read(oversized_archives).repartition(
        cores, *key_cols, "first_row_no"
    )
    return oversized_blocks.union(read(archives.where(~col(OVERSIZED))))


def explode_blocks(blocks: DataFrame, with_heads: bool = False) -> DataFrame:
    """Explode blocks into one row per data row, with a 1-based ``row_no`` and ``cells``.

    ``with_heads`` adds one row per archive with ``row_no`` 0 and null ``cells``.
    """
    explode = posexplode_outer if with_heads else posexplode
    return (
        blocks.select("*", explode("rows").alias("offset", "cells"))
        .withColumn("row_no", col("first_row_no") + coalesce("offset", lit(0)))
        .drop("rows", "first_row_no", "offset")
    )


def _iter_members(content: BinaryIO) -> Iterator[tuple]:
    archive = try_decode(zipfile.ZipFile, content)
    table_count = 0
    for member_no, member in enumerate(archive.infolist() if archive else (), start=1):
        is_table = member.filename.lower().endswith(TABLE_SUFFIXES)
        table_count += is_table
        yield member_no, member.filename, member.file_size, is_table, is_table and table_count == 1


def list_members(archives: DataFrame) -> DataFrame:
    """List each archive's members in stored order; ``picked`` flags the table that is read."""
    schema = "member_no int, member_name string, size_bytes bigint, tabular boolean, picked boolean"
    return map_archives(archives, _iter_members, schema)
