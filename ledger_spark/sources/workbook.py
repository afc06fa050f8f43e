"""Read the first sheet of an XLSX archive member as a table of strings (format: ECMA-376)."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from xml.etree.ElementTree import Element, fromstring, iterparse

from ledger_spark.sources.members import Opener, Row, Table, table_from_rows

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384


def _name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(package: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    """Stream elements with the given name from a large XML part, clearing each after use."""
    for _, element in iterparse(package.open(part)):
        if element.tag.endswith(name) and _name(element) == name:
            yield element
            element.clear()


def _read_relationships(package: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relation in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relation.get("Target"))
        ).lstrip("/")
        parts[relation.get("Id")] = parts[posixpath.basename(relation.get("Type"))] = (
            target
        )
    return parts


def _extract_text(item: Element) -> str:
    """Return plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = (
        node for child in item for node in (child if _name(child) == "r" else [child])
    )
    return "".join(node.text or "" for node in nodes if _name(node) == "t")


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode")).partition(";")[
            0
        ]
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("(?i)[dmyhs]", code)
        )
    formats = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in formats
        if is_date_format.get(style.get("numFmtId"))
    }


@cache
def _parse_column_number(letters: str) -> int:
    number = sum(
        (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
    )
    if not 1 <= number <= _LAST_COLUMN:
        raise ValueError(f"there is no column {letters}")
    return number


class _WorkbookContext:
    """Workbook metadata needed to decode cells: shared strings, date styles and date epoch."""

    def __init__(self, package: zipfile.ZipFile):
        main_part = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, main_part)
        workbook = fromstring(package.read(main_part))
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.sheet = next(
            parts[value] for key, value in sheet.items() if key.endswith("}id")
        )
        self.strings, self.date_styles = [], set()
        if parts.get("sharedStrings") in package.NameToInfo:
            self.strings = list(
                map(
                    _extract_text, _iter_elements(package, parts["sharedStrings"], "si")
                )
            )
        if parts.get("styles") in package.NameToInfo:
            self.date_styles = _find_date_styles(
                fromstring(package.read(parts["styles"]))
            )
        settings = workbook.find("{*}workbookPr")
        self.from_1904 = settings is not None and settings.get("date1904") in (
            "1",
            "true",
        )

    def text(self, cell: Element) -> str | None:
        """Return the cell as text, None if it has no value, or an empty string for an error."""
        cell_type = cell.get("t", "n")
        children = {_name(child): child for child in cell}
        if cell_type == "inlineStr":
            return _extract_text(children.get("is", ())) or None
        value = children["v"].text if "v" in children else None
        if value is None or cell_type == "str":
            return value
        if cell_type == "s":
            return self.strings[int(value)] or None
        if cell_type == "b":
            return str(value.strip() in ("1", "true"))
        if cell_type == "d":
            return f"{datetime.fromisoformat(value):%Y-%m-%d %H:%M:%S}"
        if cell_type == "e":
            return ""
        if cell.get("s", "0") in self.date_styles:
            return self._date(float(value))
        number = int(value) if value.lstrip("-").isdigit() else float(value)
        return str(int(number)) if number % 1 == 0 else f"{Decimal(repr(number)):f}"

    def _date(self, days: float) -> str:
        # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 30 + (0 < days < 60))
        )
        try:
            timestamp = epoch + timedelta(milliseconds=round(days * 86_400_000))
        except OverflowError:
            return ""
        return timestamp.isoformat(" ", "seconds")


class FirstSheetReader:
    """Reads from A1 to the last populated row and column, preserving empty rows in between."""

    name = "xlsx"

    def read(self, open_member: Opener) -> Table:
        return table_from_rows(self.rows(open_member))

    def rows(self, open_member: Opener) -> Iterator[Row]:
        package = zipfile.ZipFile(io.BytesIO(open_member().read()))
        workbook = _WorkbookContext(package)
        row_no = rows_yielded = 0
        for row in _iter_elements(package, workbook.sheet, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not rows_yielded < row_no <= _LAST_ROW:
                raise ValueError(f"row {row_no} is out of place")
            cells, column_no = {}, 0
            for cell in row:
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = (
                    _parse_column_number(letters.upper()) if letters else column_no + 1
                )
                if (text := workbook.text(cell)) is not None:
                    cells[column_no] = text
            if cells:
                yield from ([] for _ in range(row_no - rows_yielded - 1))
                yield [cells.get(number) or None for number in range(1, max(cells) + 1)]
                rows_yielded = row_no
