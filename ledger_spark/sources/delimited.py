"""Parse CSV and TXT archive members, since Spark's CSV source cannot read inside a ZIP.

Text is read in chunks. Arrow parses chunks whose rows all have the same number of fields, and the
``csv`` module handles the rest, so a few irregular rows do not slow down a large statement.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import TextIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, read_csv

from ledger_spark.sources.members import Opener, Table, block_of, max_row_width

# Chunk sizes in characters. Most statements fit in the first chunk.
FIRST_STRETCH, STRETCH = 1 << 15, 1 << 19

_MAX_FIELD_SIZE = 2**31 - 1
_BLANK_CHARS = " \t\r\n"


def _open_text(open_member: Opener, encoding: str) -> TextIO:
    return io.TextIOWrapper(open_member(), encoding=encoding, newline="")


def _parse_uniform_records(
    chunk: str, separator: str, width: int
) -> pa.ListArray | None:
    """Parse a chunk with Arrow; return ``None`` unless every record has ``width`` complete fields."""
    if width < 2:
        return None
    # The leading sentinel row stops Arrow from stripping a byte-order mark. The trailing one
    # detects an unclosed quote, which would consume it.
    sentinel = separator.join("-" * width)
    content = f"{sentinel}\n{chunk}\n{sentinel}\n".encode()
    columns = {str(index): pa.string() for index in range(width)}
    try:
        table = read_csv(
            pa.BufferReader(content),
            ReadOptions(
                column_names=list(columns), block_size=len(content), use_threads=False
            ),
            ParseOptions(delimiter=separator, newlines_in_values=True),
            ConvertOptions(column_types=columns, check_utf8=False),
        )
    except pa.ArrowInvalid:
        return None
    if table.columns[-1][-1].as_py() != "-":
        return None
    cells = pa.concat_arrays([column.combine_chunks() for column in table.columns])
    indices = np.arange(len(cells)).reshape(width, -1).T[1:-1].ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(indices) + 1, width), cells.take(indices)
    )


def record_reader(lines: Iterable[str], separator: str, strict: bool = False):
    """Return a ``csv.reader`` that accepts fields of any length."""
    csv.field_size_limit(_MAX_FIELD_SIZE)
    return csv.reader(lines, delimiter=separator, strict=strict)


def _iter_continuation_lines(stream: TextIO) -> Iterator[str]:
    yield from iter(stream.readline, "")
    raise ValueError("a quoted field is not closed")


def _parse_irregular_records(
    chunk: str, separator: str, stream: TextIO
) -> pa.ListArray:
    """Parse the records that start in ``chunk``; a quoted field may continue into ``stream``."""
    lines = io.StringIO(chunk, newline="").readlines()
    records = []
    reader = record_reader(chain(lines, _iter_continuation_lines(stream)), separator)
    while (start := reader.line_num) < len(lines):
        record = next(reader)
        if len(record) > 1 or lines[start].strip(_BLANK_CHARS):
            records.append(record)
    return block_of(records)


def _iter_record_blocks(text: TextIO, separator: str) -> Iterator[pa.ListArray]:
    """Yield all non-blank records in blocks."""
    chunk_size, width = FIRST_STRETCH, 0
    while chunk := text.read(chunk_size) + text.readline():
        uniform_block = _parse_uniform_records(chunk, separator, width)
        if block := uniform_block or _parse_irregular_records(chunk, separator, text):
            chunk_size, width = STRETCH, len(block[-1])
            yield block


def read_raw_table(open_member: Opener, separator: str, encoding: str) -> Table:
    """Read the header and records without padding or truncating any row."""
    blocks = _iter_record_blocks(_open_text(open_member, encoding), separator)
    first_block = next(blocks, None)
    if first_block is None:
        raise ValueError("there is no header")
    return first_block[0].as_py(), filter(len, chain([first_block[1:]], blocks))


@dataclass(frozen=True)
class Dialect:
    """Reader with a fixed separator and encoding that raises on rows with too many fields.

    If the first data row has more fields than the header, that many leading fields are treated as
    index columns and dropped from every row.
    """

    name: str
    separator: str
    encoding: str

    def read(self, open_member: Opener) -> Table:
        header, blocks = read_raw_table(open_member, self.separator, self.encoding)
        return header, self._without_labels(blocks, len(header))

    @staticmethod
    def _without_labels(
        blocks: Iterator[pa.ListArray], width: int
    ) -> Iterator[pa.ListArray]:
        num_index_cols = None
        for block in blocks:
            if num_index_cols is None:
                num_index_cols = max(len(block[0]) - width, 0)
            if max_row_width(block) > width + num_index_cols:
                raise ValueError("a row has more fields than the header")
            yield pc.list_slice(block, num_index_cols) if num_index_cols else block


class DetectedDialect:
    """Reader that prefers UTF-8, infers the separator from the header and drops extra fields."""

    name = "detected"

    def read(self, open_member: Opener) -> Table:
        encoding = self._encoding(open_member)
        non_blank = (
            line
            for line in _open_text(open_member, encoding)
            if line.strip(_BLANK_CHARS)
        )
        separator = ";" if ";" in next(non_blank, "") else ","
        header, blocks = read_raw_table(open_member, separator, encoding)
        return header, (
            (
                pc.list_slice(block, 0, len(header))
                if max_row_width(block) > len(header)
                else block
            )
            for block in blocks
        )

    @staticmethod
    def _encoding(open_member: Opener) -> str:
        text = _open_text(open_member, "utf-8")
        try:
            while text.read(STRETCH):
                pass
        except UnicodeDecodeError:
            return "iso-8859-1"
        return "utf-8-sig"


# The two common statement dialects, in the order they are tried.
SEMICOLON = Dialect("semicolon", ";", "iso-8859-1")
COMMA = Dialect("comma", ",", "utf-8-sig")
