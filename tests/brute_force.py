"""Plain Python reference implementation of the documented rules, used to verify Spark results.

CSV is tokenized with a regular expression and workbooks are read with a DOM parser, so that
nothing here shares a parser with the library.
"""

import io
import re
import unicodedata
import zipfile
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from xml.dom import minidom

import pandas as pd

from ledger_spark.functions.cells import NULL_MARKERS


def parse_decimal(text, signed=False):
    """Parse an amount as a Decimal, or return None if it is invalid."""
    text = (text or "").strip()
    is_valid = re.fullmatch(r"[+-]?[0-9.]+" if signed else r"[0-9.]+", text)
    if "," in text:
        text = text.translate({ord("."): None, ord(","): "."})
        invalid_underscore = re.search(r"(?<![0-9])_|_(?![0-9])", text)
        is_valid = re.fullmatch(r"[0-9.eE_+-]+", text) and not invalid_underscore
    try:
        return Decimal(text) if is_valid else None
    except InvalidOperation:
        return None


def parse_money(text):
    number = parse_decimal(text)
    if number is None or not Decimal("0.001") < number.copy_abs() < Decimal(
        "999999999999999.995"
    ):
        return Decimal(0)
    return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_quarter_from_name(file_name):
    """Return ``(year, quarter)`` parsed from a file name, or None."""
    match = re.search("([0-9])T([0-9]{4})", file_name.upper())
    return (int(match[2]), int(match[1])) if match and match[1] in "1234" else None


def parse_quarter_from_date(text):
    """Return ``(year, quarter)`` parsed from a date cell, or None."""
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%Y-%m-%d 00:00:00"):
        with suppress(ValueError):
            parsed = datetime.strptime(text or "", date_format)
            if parsed.strftime(date_format) == text and 1900 <= parsed.year <= 2099:
                return parsed.year, (parsed.month + 2) // 3
    return None


def parse_csv_records(data, separator, encoding):
    """Return all non-blank records as lists of fields; raise on an unterminated quote."""
    field_pattern = re.compile(
        rf'(?:"((?:[^"]|"")*+)"|(?!"))([^{separator}\r\n]*)(.)', re.DOTALL
    )
    text = data.decode(encoding) + "\n"
    offset = 0
    records = [[]]
    while offset < len(text):
        match = field_pattern.match(text, offset)
        if not match:
            raise ValueError("open quote")
        quoted, unquoted, terminator = match.groups()
        if (
            terminator == separator
            or records[-1]
            or quoted is not None
            or unquoted.strip(" \t")
        ):
            records[-1].append((quoted or "").replace('""', '"') + unquoted)
            records += [] if terminator == separator else [[]]
        offset = match.end()
    return records[:-1]


def _read_standard_csv(data):
    for reader, separator, encoding in [
        ("semicolon", ";", "latin-1"),
        ("comma", ",", "utf-8-sig"),
    ]:
        try:
            header, *rows = parse_csv_records(data, separator, encoding)
        except ValueError:
            continue
        extra_fields = max(len(rows[0]) - len(header), 0) if rows else 0
        if all(len(row) - extra_fields <= len(header) for row in rows):
            return reader, header, [row[extra_fields:] for row in rows]
    raise ValueError("unreadable")


def _read_corrected_csv(data):
    is_utf8 = data.decode("utf-8", "ignore").encode() == data
    separator = ";" if b";" in data.strip().partition(b"\n")[0] else ","
    header, *rows = parse_csv_records(
        data, separator, "utf-8-sig" if is_utf8 else "latin-1"
    )
    return "detected", header, rows


def _read_xlsx(data):
    package = zipfile.ZipFile(io.BytesIO(data))

    def find_elements(part, tag):
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_text(node, tag):
        return "".join(
            child.data
            for item in node.getElementsByTagName(tag)
            for child in item.childNodes
        )

    sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    relations = find_elements("_rels/workbook.xml.rels", "Relationship")
    (target,) = [
        item.getAttribute("Target")
        for item in relations
        if item.getAttribute("Id") == sheet_id
    ]
    shared_strings = [
        extract_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    values = {}
    for row in find_elements(target.removeprefix("/xl/"), "row"):
        for index, cell in enumerate(row.childNodes):
            cell_type = cell.getAttribute("t")
            value = extract_text(cell, "v")
            if cell_type in ("s", "inlineStr", "e"):
                value = (
                    shared_strings[int(value)]
                    if cell_type == "s"
                    else extract_text(cell, "t")
                )
            elif cell.getAttribute("s") == "1":
                value = str(
                    pd.Timestamp("1899-12-30") + pd.Timedelta(days=float(value))
                )
            else:
                value = format(Decimal(value).normalize(), "f")
            column = (
                ord(cell.getAttribute("r")[0]) - ord("A")
                if cell.hasAttribute("r")
                else index
            )
            values[int(row.getAttribute("r")) - 1, column] = value
    height, width = (max(axis) + 1 for axis in zip(*values))
    header, *rows = [[values.get((y, x)) for x in range(width)] for y in range(height)]
    return "xlsx", header, rows


@dataclass
class ParsedTable:
    problem: str | None = None
    reader: str | None = None
    header: list = field(default_factory=list)
    rows: list = field(default_factory=list)


def table(content, corrected=False) -> ParsedTable:
    """Parse an archive's first table, padding short rows and converting missing cells to None."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return ParsedTable("bad_archive")
    archive = zipfile.ZipFile(io.BytesIO(content))
    member = next(
        filter(re.compile(r"(?i)\.(csv|txt|xlsx)$").search, archive.namelist()), None
    )
    if member is None:
        return ParsedTable("no_member")
    read_csv = _read_corrected_csv if corrected else _read_standard_csv
    read_member = _read_xlsx if member[-4:].lower() == "xlsx" else read_csv
    try:
        reader, header, rows = read_member(archive.read(member))
    except (ValueError, zipfile.BadZipFile):
        return ParsedTable("unreadable")
    padded = [(row + [None] * len(header))[: len(header)] for row in rows]
    rows = [
        [None if cell in ("", *NULL_MARKERS) else cell for cell in row]
        for row in padded
    ]
    return ParsedTable(None if rows else "empty", reader, header, rows)


def sources(header, corrected=False) -> dict:
    """Map each claim column to its source column index, or None if there is no match."""
    names = [name or "" for name in header]
    candidates = {
        "data_contabil": ["DATA", "data_contabil"],
        "reg_ans": ["REG_ANS", "reg_ans"],
        "conta": ["CD_CONTA_CONTABIL"],
        "descricao": ["(?i).*descricao.*"],
        "valor": ["(?i).*(valor|vl_).*"],
    }
    if corrected:
        names = [
            re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", name)).upper()
            for name in names
        ]
        candidates |= {
            "data_contabil": ["DATA(_CONTABIL)?"],
            "valor": ["VL_SALDO_FINAL", *candidates["valor"]],
        }
    return {
        column: next(
            (
                i
                for regex in patterns
                for i, name in enumerate(names)
                if re.fullmatch(regex, name)
            ),
            None,
        )
        for column, patterns in candidates.items()
    }


@dataclass
class ArchiveResult:
    outcome: str
    rows: list = field(default_factory=list)

    @property
    def fatal(self):
        return self.outcome in ("bad_archive", "no_amount")

    @property
    def claims(self):
        return [row for row in self.rows if row["is_claim"] and self.outcome == "ok"]


def evaluate_archive(portal_id, file_name, content, corrected=False) -> ArchiveResult:
    """Return an archive's outcome and all its rows as dictionaries."""
    period_match = re.search("([0-9])[tT]([0-9]{4})", file_name)
    if not period_match:
        return ArchiveResult("no_period")
    parsed = table(content, corrected)
    column_indexes = sources(parsed.header, corrected)
    rows = []
    for row_no, cells in enumerate(parsed.rows, start=1):
        row = {
            column: None if i is None else cells[i]
            for column, i in column_indexes.items()
        }
        amount = parse_decimal(row["valor"], signed=corrected)
        rows.append(
            row
            | {"portal_id": portal_id, "file_name": file_name, "row_no": row_no}
            | {
                "trimestre": period_match[1],
                "ano": period_match[2],
                "amount_text": row["valor"],
            }
            | {
                "valor": (
                    float(amount) if amount is not None else None if corrected else 0.0
                )
            }
            | {
                "is_claim": bool(
                    re.search("(?i)evento|sinistro", row["descricao"] or "")
                )
            }
            | {
                f"{column}_from": None if i is None else parsed.header[i]
                for column, i in column_indexes.items()
            }
        )
    problems = {
        "no_description": column_indexes["descricao"] is None,
        "no_match": not any(row["is_claim"] for row in rows),
        "no_amount": column_indexes["valor"] is None and not corrected,
    }
    return ArchiveResult(
        parsed.problem or next(filter(problems.get, problems), "ok"), rows
    )
