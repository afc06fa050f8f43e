"""Read the operator registry file that each portal publishes alongside its archives."""

from __future__ import annotations

import io
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame

from ledger_spark.sources.archives import explode_blocks, map_archives
from ledger_spark.sources.delimited import read_raw_table
from ledger_spark.sources.members import Table, try_decode, block_of

# Expected registry file header: registration number, legal name and state.
HEADER = ["REG_ANS", "RAZAO_SOCIAL", "UF"]


def _parse_table(content: bytes) -> Table:
    return read_raw_table(lambda: io.BytesIO(content), ";", "utf-8-sig")


def _is_valid_file(content: bytes) -> bool:
    header, blocks = _parse_table(content)
    deque(blocks, maxlen=0)
    return header == HEADER


def _iter_blocks(file: BinaryIO) -> Iterator[tuple]:
    content = file.read()
    is_readable = bool(try_decode(_is_valid_file, content))
    row_no = 1
    yield is_readable, 0, block_of([])
    for rows in _parse_table(content)[1] if is_readable else ():
        yield is_readable, row_no, rows
        row_no += len(rows)


def read_registry_files(files: DataFrame) -> DataFrame:
    """Return ``row_no`` and ``cells`` per record, plus a row 0 with each file's ``readable`` flag.

    A file with an unexpected header, an unclosed quote or invalid UTF-8 produces no records.
    """
    schema = "readable boolean, first_row_no bigint, rows array<array<string>>"
    return explode_blocks(map_archives(files, _iter_blocks, schema), with_heads=True)
