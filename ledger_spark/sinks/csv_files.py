"""Write per-portal UTF-8 CSV files with exact control over formatting.

Spark formats the records and tasks only append bytes. Spark's CSV writer is avoided because it
would write large amounts in scientific notation and commit the portal directories sequentially.
"""

from __future__ import annotations

import posixpath
import re
import shutil
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    row_number,
    substring_index,
    when,
)
from pyspark.sql.types import DoubleType

from ledger_spark import storage
from ledger_spark.functions.text import let
from ledger_spark.scratch import checkpoint
from ledger_spark.session import for_each_partition, ship_package

_PART_FILE = "%s/portal_id=%d/part-%08d.csv"
_PART_NAME = re.compile(r"part-[0-9]{8}\.csv")
_STAGED_FILE_COLUMNS = {"portal_id": "bigint", "partition": "bigint", "draft": "string"}


def _expand_scientific_notation(scientific: Column) -> Column:
    """Convert scientific notation to plain decimal text, e.g. ``-1.2340e+07`` to ``-12340000.0``."""
    sign = when(scientific.startswith("-"), "-").otherwise("")
    digits = regexp_replace(scientific, r"\A-|\.|0*e.*", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    zero_padding = repeat(
        lit("0"), greatest(-decimal_pos, decimal_pos - length(digits))
    )
    unsigned = (
        when(decimal_pos <= 0, concat(lit("0."), zero_padding, digits))
        .when(decimal_pos >= length(digits), concat(digits, zero_padding, lit(".0")))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    return concat(sign, unsigned)


def plain_number(number: Column) -> Column:
    """Format a double as its shortest round-trip string, with a decimal point and no exponent."""
    default_text = number.cast("string")
    candidates = [
        format_string(f"%.{precision - 1}e", number) for precision in (15, 16, 17)
    ]
    shortest = coalesce(
        *[when(text.cast("double") == number, text) for text in candidates]
    )
    return when(
        default_text.contains("E"), let(shortest, _expand_scientific_notation)
    ).otherwise(replace(default_text, lit("Infinity"), lit("inf")))


def _quote_field(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def to_csv_record(df: DataFrame, columns: Sequence[str]) -> Column:
    """Serialize the columns as a CSV record with minimal quoting and nulls as empty fields."""
    fields = [
        (
            plain_number(col(name))
            if df.schema[name].dataType == DoubleType()
            else _quote_field(col(name).cast("string"))
        )
        for name in columns
    ]
    return concat_ws(",", *[coalesce(field, lit("")) for field in fields])


def _group_lines_by_portal(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bytes]]:
    """Yield the portal ID and concatenated lines for each portal in each sorted batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["portal_id"])
        start = 0
        for portal_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield portal_id, b"".join(
                batch["line"][start:end].to_numpy(zero_copy_only=False)
            )
            start = end


def _encode_header(header: str | None) -> bytes:
    return b"" if header is None else f"{header}\n".encode()


def _publish(batches: Iterator[pa.RecordBatch]) -> None:
    for row in (row for batch in batches for row in batch.to_pylist()):
        storage.commit_file(row["draft"], row["location"])


def _write_staged_files(
    df: DataFrame,
    record: Column,
    sort_columns: Sequence[str],
    output_dir: str,
    header: str | None,
) -> DataFrame:
    """Stage one hidden file per partition and portal, returning ``portal_id, partition, draft``.

    A Python worker cannot distinguish a killed task from the end of its input. Workers therefore
    only write staged files, and a later stage commits those from successful task attempts.
    """
    header_bytes = _encode_header(header)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for portal_id, chunks in groupby(
            _group_lines_by_portal(batches), itemgetter(0)
        ):
            with storage.new_draft(
                _PART_FILE % (output_dir, portal_id, partition_id)
            ) as (stream, staged_path):
                stream.write(header_bytes)
                stream.writelines(lines for _, lines in chunks)
            yield pa.record_batch(
                [[portal_id], [partition_id], [staged_path]], list(_STAGED_FILE_COLUMNS)
            )

    ship_package(df.sparkSession)
    line = concat(record, lit("\n")).cast("binary").alias("line")
    lines_df = df.sortWithinPartitions("portal_id", *sort_columns).select(
        "portal_id", line
    )
    return lines_df.mapInArrow(
        write_partition, ", ".join(map(" ".join, _STAGED_FILE_COLUMNS.items()))
    )


def _publish_parts(staged_df: DataFrame, output_dir: str, number: str) -> None:
    target_path = format_string(_PART_FILE, lit(output_dir), "portal_id", number).alias(
        "location"
    )
    parallelism = staged_df.sparkSession.sparkContext.defaultParallelism
    for_each_partition(
        staged_df.select("draft", target_path).repartition(parallelism, "location"),
        _publish,
    )


def write_parts(
    df: DataFrame, record: Column, sort_columns: Sequence[str], output_dir: str
) -> None:
    """Write records to ``<output_dir>/portal_id=<id>/part-<n>.csv`` without shuffling the rows.

    Partition n writes one part file per portal it contains, sorted by ``sort_columns``.
    """
    output_dir = storage.qualify_path(df.sparkSession, output_dir)
    _publish_parts(
        _write_staged_files(df, record, sort_columns, output_dir, None),
        output_dir,
        "partition",
    )


def replace_parts(
    portals_df: DataFrame,
    df: DataFrame,
    record: Column,
    sort_columns: Sequence[str],
    output_dir: str,
    header: str,
) -> None:
    """Overwrite the given portals' part files with ``df``, writing the header to each part.

    Each portal's parts are numbered from 0 so that they replace the previous run's, and leftover
    parts are truncated to the header. A portal with no rows gets a header-only file if ``due``.

    Nothing is visible until all files are staged. A single part is then replaced atomically. With
    multiple parts, old ones are truncated before new ones are published to avoid duplicate records.
    """
    output_dir, header_bytes = storage.qualify_path(
        df.sparkSession, output_dir
    ), _encode_header(header)

    def truncate_existing_parts(batches: Iterator[pa.RecordBatch]) -> None:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first_part_path = _PART_FILE % (output_dir, row["portal_id"], 0)
            portal_dir = posixpath.dirname(first_part_path)
            file_names = (entry.base_name for entry in storage.list_entries(portal_dir))
            paths_to_truncate = {
                f"{portal_dir}/{name}"
                for name in file_names
                if _PART_NAME.fullmatch(name)
            }
            if row["parts"] == 1:
                paths_to_truncate.discard(first_part_path)
            elif row["parts"] == 0 and row["due"]:
                paths_to_truncate.add(first_part_path)
            for path in paths_to_truncate:
                with storage.whole_file(path) as stream:
                    stream.write(header_bytes)

    part_number = (
        row_number().over(Window.partitionBy("portal_id").orderBy("partition")) - 1
    )
    staged_df = _write_staged_files(df, record, sort_columns, output_dir, header)
    staged_df = checkpoint(staged_df.withColumn("number", part_number))
    part_counts_df = (
        portals_df.unionByName(staged_df, allowMissingColumns=True)
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "portal_id")
        .groupBy("portal_id")
        .agg(count("draft").alias("parts"), bool_or("due").alias("due"))
    )
    for_each_partition(part_counts_df, truncate_existing_parts)
    _publish_parts(staged_df, output_dir, "number")


def concatenate_parts(
    portals_df: DataFrame, parts_dir: str, output_dir: str, file_name: str, header: str
) -> None:
    """Concatenate each portal's parts into ``<output_dir>/<id>/<file_name>``.

    Parts are copied in order under a single header. This copy is the only step in producing the
    file that must run in one task. The finished file atomically replaces any existing one.
    """
    spark = portals_df.sparkSession
    header_bytes = _encode_header(header)
    parts_dir, output_dir = storage.qualify_path(
        spark, parts_dir
    ), storage.qualify_path(spark, output_dir)

    def concatenate_portal_parts(batches: Iterator[pa.RecordBatch]) -> None:
        for portal_id in (
            value for batch in batches for value in batch["portal_id"].to_pylist()
        ):
            portal_dir = f"{parts_dir}/portal_id={portal_id}"
            with storage.whole_file(f"{output_dir}/{portal_id}/{file_name}") as stream:
                stream.write(header_bytes)
                for part_name in sorted(
                    entry.base_name for entry in storage.list_entries(portal_dir)
                ):
                    with storage.open_file(f"{portal_dir}/{part_name}") as source:
                        shutil.copyfileobj(source, stream)

    portal_ids_df = portals_df.select("portal_id").distinct()
    for_each_partition(
        portal_ids_df.repartition(spark.sparkContext.defaultParallelism, "portal_id"),
        concatenate_portal_parts,
    )
