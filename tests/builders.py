"""Builders for small input tables, archives and workbooks. All test data is synthetic."""

import io
import zipfile
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from ledger_spark.sources.tables import SCHEMAS

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows) -> pa.Table:
    fields = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables) -> str:
    """Write all input tables as Parquet; tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_statement_line(
    line_id,
    closing="1,00",
    *,
    account="411",
    operator="1",
    archive="1T2025.zip",
    text="Eventos",
    opening="0,00",
    date="2025-01-01",
    minute=0,
):
    return line_id, at(minute), archive, date, operator, account, text, opening, closing


def make_listing_page(*hrefs: str) -> str:
    return "".join(f'<a href="{href}">link</a>' for href in hrefs)


def make_zip(*members, method=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP from ``(name, content)`` members, encoding text as ISO-8859-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            data = content.encode("iso-8859-1") if isinstance(content, str) else content
            archive.writestr(zipfile.ZipInfo(name), data, method)
    return buffer.getvalue()


def make_statement_archive(*rows: str, header: str = HEADER) -> bytes:
    return make_zip(("balancete.csv", "\n".join([header, *rows, ""])))


def make_claims_archive(*amounts) -> bytes:
    return make_statement_archive(
        *[f"2025-01-01;000123;411;Eventos;{amount}" for amount in amounts]
    )


def make_archives_df(spark, files: dict[str, bytes], portal_id: int = 1):
    rows = [(portal_id, name, START, content) for name, content in files.items()]
    return make_df(spark, "landing_files", rows).drop("modified_at")


def make_text_row_xml(row_no: int, *cells: str) -> str:
    cells_xml = "".join(
        f'<c t="inlineStr"><is><t>{escape(cell)}</t></is></c>' for cell in cells
    )
    return f'<row r="{row_no}">{cells_xml}</row>'


def workbook(rows: str, shared_strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX whose first sheet is stored last. Styles 1 and 2 are date formats; 3 is not."""

    def make_relationships_xml(*targets):
        items = [
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        ]
        return f"<Relationships>{''.join(items)}</Relationships>"

    def make_sheet_xml(content):
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": make_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>'
            '<sheet name="b" sheetId="2" r:id="r1"/><sheet name="a" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": make_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>'
            '<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; dias&quot;"/></numFmts><cellXfs>'
            '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>'
            "</cellXfs></styleSheet>"
        ),
        "xl/worksheets/sheet1.xml": make_sheet_xml(
            make_text_row_xml(1, "DESCRICAO") + make_text_row_xml(2, "other sheet")
        ),
        "xl/worksheets/sheet2.xml": make_sheet_xml(rows),
    }
    return make_zip(*[(name, content.encode()) for name, content in parts.items()])
