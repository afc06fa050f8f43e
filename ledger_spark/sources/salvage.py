"""Recover data from truncated archives and from members that the default readers cannot parse."""

from __future__ import annotations

import io
import re
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain, islice, tee
from typing import BinaryIO
from xml.etree.ElementTree import ParseError

from pyspark.sql import DataFrame

from ledger_spark.functions.headers import AMOUNT_MARKS, DESCRIPTION_MARK
from ledger_spark.sources.archives import Formats, iter_archive_blocks, map_archives
from ledger_spark.sources.delimited import record_reader
from ledger_spark.sources.members import (
    Opener,
    Row,
    Table,
    try_decode,
    plain_name,
    table_from_rows,
)
from ledger_spark.sources.workbook import FirstSheetReader

# Column added by the lenient text reader to report the repair applied to each record.
REPAIR = "repair"

# ZIP local file header: flags, compression method, compressed size, name and extra field lengths.
_MEMBER_SIGNATURE = b"PK\x03\x04"
_MEMBER_HEADER = struct.Struct("<6xHH8xI4xHH")
_ENCRYPTED_FLAG = 0x1
_COMPRESSION_METHODS = (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED)
_CHUNK_SIZE = 1024
_DAMAGED_STATUSES = ("bad_archive", "unreadable")
_NUMBER_PATTERN = re.compile(r"\s*[+-]?[0-9][0-9.,]*\s*")


def _decompress_chunks(
    compressed: memoryview, method: int, size: int
) -> Iterator[bytes]:
    """Yield a member's decompressed chunks, then raise if the rest is truncated or corrupt."""
    if method == zipfile.ZIP_STORED:
        yield bytes(compressed[:size])
        if len(compressed) >= size:
            return
    else:
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        for offset in range(0, len(compressed), _CHUNK_SIZE):
            yield decompressor.decompress(compressed[offset : offset + _CHUNK_SIZE])
            if decompressor.eof:
                return
    raise zlib.error("the member is cut off")


def _recover_chunks(name: str, chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield chunks up to the first decompression error.

    On error, a text member's incomplete last line is dropped, as its amount may be truncated.
    """
    is_text = name.lower().endswith((".csv", ".txt"))
    buffer = b""
    try:
        for chunk in chunks:
            buffer += chunk
            end = buffer.rfind(b"\n") + 1 if is_text else len(buffer)
            yield buffer[:end]
            buffer = buffer[end:]
    except zlib.error:
        return
    yield buffer


def _rebuild_zip(content: bytes, nested: bool = False) -> bytes:
    """Rebuild a valid ZIP by scanning for local file headers, ignoring checksums."""
    output = io.BytesIO()
    with zipfile.ZipFile(output, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        offset = content.find(_MEMBER_SIGNATURE)
        while 0 <= offset <= len(content) - _MEMBER_HEADER.size:
            flags, method, size, name_size, extra_size = _MEMBER_HEADER.unpack_from(
                content, offset
            )
            offset += _MEMBER_HEADER.size
            name = content[offset : offset + name_size].decode("cp437")
            offset += name_size + extra_size
            is_supported = (
                method in _COMPRESSION_METHODS and not flags & _ENCRYPTED_FLAG
            )
            if is_supported and name and name not in archive.NameToInfo:
                chunks = _recover_chunks(
                    name, _decompress_chunks(memoryview(content)[offset:], method, size)
                )
                if name.lower().endswith(".xlsx") and not nested:
                    chunks = [_rebuild_zip(b"".join(chunks), nested=True)]
                with archive.open(name, "w", force_zip64=True) as member:
                    member.writelines(chunks)
            offset = content.find(_MEMBER_SIGNATURE, offset + size)
    return output.getvalue()


def _rebuild_if_damaged(content: BinaryIO) -> Iterator[tuple[str, bytes]]:
    status = next(iter_archive_blocks(content)).status
    if status in _DAMAGED_STATUSES:
        content.seek(0)
        yield status, _rebuild_zip(content.read())


def rebuild_damaged(archives: DataFrame) -> DataFrame:
    """Return each corrupt archive's ``damage`` status and a valid ZIP of its recoverable data."""
    return map_archives(
        archives, _rebuild_if_damaged, "damage string, file_bytes binary"
    )


def _decode_line(line: bytes) -> str:
    return try_decode(line.decode, "utf-8-sig") or line.decode("iso-8859-1")


def _place(header: Row, *keywords: str) -> int | None:
    matches = (
        any(keyword in plain_name(name) for keyword in keywords) for name in header
    )
    return next((index for index, is_match in enumerate(matches) if is_match), None)


def _realign_record(record: Row, header: Row, separator: str) -> Row:
    """Realign a record that has extra fields and truncate it to the header's width.

    If the amount field is not numeric, the description is assumed to contain unescaped separators.
    The fewest fields needed to shift a number into the amount column are merged back into the
    description. Any remaining extra fields are dropped from the end.
    """
    desc_idx = _place(header, DESCRIPTION_MARK)
    amount_idx = _place(header, *AMOUNT_MARKS)
    if desc_idx is None or amount_idx is None or amount_idx < desc_idx:
        return record[: len(header)]
    shifts = range(len(record) - len(header) + 1)
    end = (
        desc_idx
        + 1
        + next(
            (n for n in shifts if _NUMBER_PATTERN.fullmatch(record[amount_idx + n])), 0
        )
    )
    record = [*record[:desc_idx], separator.join(record[desc_idx:end]), *record[end:]]
    if (
        separator == ","
        and len(record) > len(header)
        and record[amount_idx + 1].isdigit()
    ):
        # The comma may be a decimal separator, so the amount is ambiguous.
        record[amount_idx] = None
    return record[: len(header)]


class _LenientTextReader:
    """Reader that parses each record separately, so a bad byte or stray quote affects no others.

    A quoted field may have any length and span any number of lines. A quote is considered stray
    only if it is not properly closed, or if the resulting multiline record does not match the
    header's width.
    """

    name = "record_by_record"

    def read(self, open_member: Opener) -> Table:
        return table_from_rows(self.rows(open_member))

    def rows(self, open_member: Opener) -> Iterator[Row]:
        lines, header, separator = map(_decode_line, open_member()), None, None
        while (line := next(lines, None)) is not None:
            if not line.strip():
                continue
            separator = separator or (";" if ";" in line else ",")
            lines, lookahead = tee(lines)
            reader = record_reader(chain([line], lookahead), separator, strict=True)
            record, repair = try_decode(next, reader), None
            if record and (
                reader.line_num == 1 or not header or len(record) == len(header)
            ):
                deque(islice(lines, reader.line_num - 1), maxlen=0)
            else:
                record = [
                    field.strip('"') for field in line.rstrip("\r\n").split(separator)
                ]
                repair = "stray_quote"
            if not header:
                header, repair = record, REPAIR
            elif len(record) > len(header):
                record = _realign_record(record, header, separator)
                repair = repair or "surplus_fields"
            elif num_missing := len(header) - len(record):
                record = record + [None] * num_missing
                repair = repair or "missing_fields"
            yield [repair, *record]


class _LenientSheetReader(FirstSheetReader):
    """Reader that keeps the rows parsed before a sheet's XML becomes truncated or malformed."""

    def rows(self, open_member: Opener) -> Iterator[Row]:
        try:
            yield from super().rows(open_member)
        except ParseError:
            return


LENIENT_FORMATS = Formats(
    text=(_LenientTextReader(),), workbook=(_LenientSheetReader(),)
)
