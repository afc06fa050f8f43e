"""Tests for archive member readers: CSV dialects, workbooks, large tables and corrupt archives."""

import io
import random
import zipfile
from contextlib import nullcontext
from types import SimpleNamespace

import pandas as pd
import pytest

from ledger_spark import storage
from ledger_spark.operators import statements
from ledger_spark.operators.statements import ClaimRules
from ledger_spark.plans.archives import (
    archive_outcomes,
    salvage_claims,
    salvage_damaged_archives,
)
from ledger_spark.sources import archives, delimited
from ledger_spark.sources.archives import Formats
from ledger_spark.sources.delimited import COMMA, SEMICOLON, DetectedDialect
from ledger_spark.sources.members import try_decode
from ledger_spark.sources.workbook import FirstSheetReader
from tests.builders import (
    HEADER,
    make_archives_df,
    make_claims_archive,
    make_statement_archive,
    make_text_row_xml,
    workbook,
    make_zip,
)
from tests.odd_tables import make_edge_case_archives
from tests.support import collect_sorted_rows


def read(reader, content: bytes) -> list:
    header, blocks = reader.read(lambda: io.BytesIO(content))
    return [header, *(row for block in blocks for row in block.to_pylist())]


def get_archive_outcomes(spark, files):
    outcomes_df = statements.summarize_archive_outcomes(
        statements.inspect(make_archives_df(spark, files))
    )
    return dict(collect_sorted_rows(outcomes_df, "file_name", "outcome"))


def test_dialect_matches_pandas_on_random_input():
    rng, parsed_count = random.Random(5), 0
    for _ in range(1500):
        tokens = rng.choices(
            ["x", "é", "y z", ";", ";", '"', '""', "\n", "\r\n", "\n \n"], k=9
        )
        content = ("a;b\n" + "".join(tokens)).encode("iso-8859-1")
        try:
            expected = pd.read_csv(
                io.BytesIO(content), delimiter=";", encoding="latin-1", na_filter=False
            )
        except ValueError:
            with pytest.raises(ValueError):
                read(SEMICOLON, content)
        else:
            parsed_count += 1
            padded_rows = [(row + ["", ""])[:2] for row in read(SEMICOLON, content)[1:]]
            assert padded_rows == expected.values.tolist()
    assert 500 < parsed_count < 1400


@pytest.mark.parametrize(
    "reader", [SEMICOLON, COMMA, DetectedDialect()], ids=lambda r: r.name
)
def test_parsed_rows_are_independent_of_chunk_size(monkeypatch, reader):
    rng = random.Random(11)
    separator = "," if reader is COMMA else ";"
    fields = [
        "x",
        "é",
        "",
        "-",
        " ",
        '"a;b,c"',
        '"\n"',
        '"\r\n"""',
        'a"b',
        '"a"b"',
        "\0",
        "\ufeff",
    ]
    edge_cases = ["", " \t", '" "', "x", '"', f'x{separator}"', separator * 3]

    def make_record():
        field_count = rng.choice([2] * 30 + [3])
        regular_record = separator.join(rng.choices(fields, k=field_count))
        return rng.choice([regular_record] * 60 + edge_cases) + rng.choice(
            ["\n", "\r\n", "\r"]
        )

    texts = [
        f"a{separator}b\n" + "".join(make_record() for _ in range(9))
        for _ in range(1500)
    ]
    members = [text[: rng.choice([None, -1])].encode() for text in texts]
    expected = [try_decode(read, reader, member) for member in members]
    assert sum(map(bool, expected)) > 700
    monkeypatch.setattr(delimited, "FIRST_STRETCH", 1)
    for chunk_size in (1, 20, 1000):
        monkeypatch.setattr(delimited, "STRETCH", chunk_size)
        assert [try_decode(read, reader, member) for member in members] == expected


def test_table_exceeding_buffer_limit_is_reread(monkeypatch):
    content = make_claims_archive(*range(50_000))
    buffered_blocks = list(archives.iter_archive_blocks(io.BytesIO(content)))
    monkeypatch.setattr(archives, "BYTES_HELD", 100_000)
    assert (
        len(buffered_blocks) > 3
        and list(archives.iter_archive_blocks(io.BytesIO(content))) == buffered_blocks
    )


def test_long_field_is_not_truncated():
    assert read(COMMA, b"a\n" + b"x" * 500_000) == [["a"], ["x" * 500_000]]


def test_range_reads_match_in_memory_read(tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "READ_AT_ONCE", 10)
    for content in [*make_edge_case_archives().values(), make_claims_archive(1)[:-30]]:
        (tmp_path / "a.zip").write_bytes(content)
        with storage.seekable_file(f"file:{tmp_path}/a.zip") as file:
            blocks = list(archives.iter_archive_blocks(file))
        assert blocks == list(archives.iter_archive_blocks(io.BytesIO(content)))


def test_storage_error_is_not_reported_as_bad_archive(monkeypatch):
    def read_at(*_):
        raise ConnectionResetError

    remote_file = SimpleNamespace(size=lambda: 1 << 30, read_at=read_at)
    monkeypatch.setattr(storage, "open_file", lambda _: nullcontext(remote_file))
    with pytest.raises(storage.StorageReadError), storage.seekable_file(
        "remote"
    ) as file:
        next(archives.iter_archive_blocks(file))


def test_workbook_reader_converts_cell_types():
    text_runs = '<r><t xml:space="preserve"> Even</t></r><r><t>tos</t></r>'
    shared_strings = f"<si>{text_runs}<rPh><t>aid</t></rPh></si>"
    cells = {
        '<c t="s"><v>0</v></c>': " Eventos",
        "<c><v>777.0</v></c>": "777",
        "<c><v>-10.50</v></c>": "-10.5",
        "<c><v>0.00005</v></c>": "0.00005",
        "<c><v>1.25E-7</v></c>": "0.000000125",
        "<c><v>12345678901234567891</v></c>": "12345678901234567891",
        '<c s="1"><v>45658</v></c>': "2025-01-01 00:00:00",
        '<c s="2"><v>45658.75</v></c>': "2025-01-01 18:00:00",
        '<c s="3"><v>45658</v></c>': "45658",
        '<c t="d"><v>2025-01-01T10:00:00</v></c>': "2025-01-01 10:00:00",
        '<c s="1"/>': None,
        '<c t="b"><v>0</v></c>': "False",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
        '<c t="e"><v>#DIV/0!</v></c>': None,
    }
    workbook_bytes = workbook(f"<row>{''.join(cells)}</row>", shared_strings)
    assert read(FirstSheetReader(), workbook_bytes) == [list(cells.values())]


def test_workbook_reader_handles_sparse_cells_and_1904_date_system():
    rows_xml = '<row r="2"><c r="AA2" s="1"><v>1</v></c><c r="AB2"/></row><row r="9"><c r="A9"/></row>'
    workbook_bytes = workbook(rows_xml, properties='<workbookPr date1904="1"/>')
    assert read(FirstSheetReader(), workbook_bytes) == [
        [],
        [None] * 26 + ["1904-01-02 00:00:00"],
    ]


def test_classifies_all_archive_outcomes(spark):
    # The last three archives are intentionally corrupt.
    files = make_edge_case_archives() | {
        "2T2025.zip": make_statement_archive("Eventos", header="DESCRICAO"),
        "3T2025.zip": b"",
        "4T2025.zip": make_claims_archive(1)[:-30],
        "4T2025_member.zip": b"XX" + make_claims_archive(1)[2:],
    }
    expected = {
        "broken.zip": "no_period",
        "3T2025.zip": "bad_archive",
        "4T2025.zip": "bad_archive",
        "4T2025_member.zip": "bad_archive",
        "1T2024_manual.zip": "no_member",
        "1T2024_checksum.zip": "unreadable",
        "1T2024_nothing.zip": "unreadable",
        "1T2024_nobook.zip": "unreadable",
        "1T2024_quote.zip": "unreadable",
        "1T2024_header.zip": "empty",
        "1T2024_accent.zip": "no_description",
        "1T2024_income.zip": "no_match",
        "2T2025.zip": "no_amount",
        "0T2025.zip": "ok",
    }
    assert expected.items() <= get_archive_outcomes(spark, files).items()


def test_dialect_selection_considers_last_line_of_large_table(spark):
    row_count = 210_001
    files = {
        "1T2025.zip": make_statement_archive(
            *[f"Eventos;{n}" for n in range(1, row_count + 1)], header="DESCRICAO;VALOR"
        ),
        "2T2025.zip": make_statement_archive(
            *[f"Eventos,{n}" for n in range(1, row_count)],
            f"Eventos; fim,{row_count}",
            header="DESCRICAO,VALOR",
        ),
    }
    claims_df = statements.claim_rows(
        statements.inspect(make_archives_df(spark, files))
    )
    assert claims_df.where("row_no = valor").count() == 2 * row_count


def test_applies_custom_claim_rules(spark):
    content = make_statement_archive(
        "1,Glosas,2", "3,Eventos,4", "5,Glosas,?", header="VL_A,DESCRICAO,VL_B"
    )
    rules = ClaimRules(
        ("GLOSA",), Formats(text=(COMMA, SEMICOLON)), "VL_B", on_invalid=None
    )
    claims_df = statements.claim_rows(
        statements.inspect(make_archives_df(spark, {"1T2025.zip": content}), rules)
    )
    assert dict(collect_sorted_rows(claims_df, "row_no", "valor")) == {1: 2.0, 3: None}


def get_salvaged_amounts(spark, files) -> dict:
    amounts_by_file = {}
    claims_df = salvage_claims(make_archives_df(spark, files))
    for file_name, _, amount in collect_sorted_rows(
        claims_df, "file_name", "row_no", "valor"
    ):
        amounts_by_file.setdefault(file_name, []).append(amount)
    return amounts_by_file


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
@pytest.mark.parametrize("kind", ["csv", "xlsx"])
def test_salvage_recovers_complete_rows_from_truncated_archive(spark, method, kind):
    amounts = random.Random(2).sample(range(10**6, 10**7), 3000)
    text = "DESCRICAO;VALOR\n" + "".join(f"Eventos;{amount}\n" for amount in amounts)
    rows = [
        make_text_row_xml(row_no, *row.split(";"))
        for row_no, row in enumerate(text.split(), start=1)
    ]
    intact_zip = make_zip(
        (f"a.{kind}", text if kind == "csv" else workbook("".join(rows))), method=method
    )
    # Intentionally truncate in the member header, the member data and the archive directory.
    end_offsets = {
        "1T2025.zip": 20,
        "2T2025.zip": len(intact_zip) * 2 // 3,
        "3T2025.zip": -10,
        "4T2025.zip": None,
    }
    salvaged = get_salvaged_amounts(
        spark, {name: intact_zip[:end] for name, end in end_offsets.items()}
    )
    assert salvaged.keys() == {"2T2025.zip", "3T2025.zip"}
    assert salvaged["3T2025.zip"] == amounts
    assert len(salvaged["2T2025.zip"]) > 1700
    assert salvaged["2T2025.zip"] == amounts[: len(salvaged["2T2025.zip"])]


def test_malformed_line_does_not_affect_other_rows(spark):
    # The stray quote, extra field and checksum mismatch are all intentional.
    uncompressed_zip = make_zip(
        ("a.csv", f"{HEADER}\n;1;4;Eventos;1\n"), method=zipfile.ZIP_STORED
    )
    files = {
        "1T2025.zip": make_statement_archive(
            ';1;4;"Eventos é;1', ';1;4;"Eventos\ndois";2', ";1;4;Eventos;3;x", '"end'
        ),
        "2T2025.zip": uncompressed_zip.replace(b"Eventos;1", b"Eventos;7"),
        "3T2025.zip": b"<html>not found</html>",
    }
    assert get_salvaged_amounts(spark, files) == {
        "1T2025.zip": [1, 2, 3],
        "2T2025.zip": [7],
    }


@pytest.mark.parametrize(
    "note", ["\nmais; texto" * 500, "x;" * 100_000], ids=["lines", "long"]
)
def test_salvage_preserves_long_quoted_fields(spark, note):
    # The archive directory is intentionally truncated.
    truncated_zip = make_statement_archive(
        f';1;4;"Eventos{note}";123,45', ";1;4;Sinistro;2,00"
    )[:-10]
    salvaged_df = salvage_claims(make_archives_df(spark, {"1T2025.zip": truncated_zip}))
    assert collect_sorted_rows(
        salvaged_df, "row_no", "descricao", "valor", "repair"
    ) == [(1, f"Eventos{note}", 123.45, None), (2, "Sinistro", 2.0, None)]


def test_salvage_flags_repairs_and_leaves_missing_amounts_null(spark):
    rows = [
        ";1;4;Eventos; rede;55,00",
        ";1;4;Eventos;1,00;x",
        ";1;4;Eventos",
        ";1;4;Eventos;-100",
        ';1;4;"Eventos;3,00',
        ';1;4;"Eventos\nsegunda linha\nfim";999,00',
    ]
    intact_zip = make_zip(
        ("a.csv", "\n".join([HEADER, *rows, ""])), method=zipfile.ZIP_STORED
    )
    # Intentionally truncate inside the last description.
    salvaged_df = salvage_claims(
        make_archives_df(spark, {"undated.zip": intact_zip[: intact_zip.index(b"fim")]})
    )
    assert collect_sorted_rows(
        salvaged_df, "row_no", "trimestre", "descricao", "valor", "repair"
    ) == [
        (1, None, "Eventos; rede", 55.0, "surplus_fields"),
        (2, None, "Eventos", 1.0, "surplus_fields"),
        (3, None, "Eventos", None, "missing_fields"),
        (4, None, "Eventos", -100.0, None),
        (5, None, "Eventos", 3.0, "stray_quote"),
        (6, None, "Eventos", None, "stray_quote"),
    ]


def test_reader_prunes_columns_not_needed_for_claims(spark):
    wide_archive = make_statement_archive(
        "a;Eventos;b;1,5;c", "a;Sinistro", "a", header="UF;Descrição;OBS;vl_x;"
    )
    files_df = make_archives_df(spark, {"1T2025.zip": wide_archive})
    column_markers = ClaimRules().name_marks
    rows_df = archives.explode_blocks(
        archives.read_blocks(files_df, keep_columns=column_markers)
    )
    assert collect_sorted_rows(rows_df, "row_no", "header", "cells") == [
        (row_no, ["Descrição", "vl_x"], cells)
        for row_no, cells in enumerate([["Eventos", "1,5"], ["Sinistro"], []], start=1)
    ]


def test_salvage_uses_only_damaged_sample_archives(spark, sample_dir):
    salvaged = collect_sorted_rows(
        salvage_damaged_archives(spark, sample_dir), "portal_id", "file_name", "damage"
    )
    outcomes = collect_sorted_rows(
        archive_outcomes(spark, sample_dir), "portal_id", "file_name", "outcome"
    )
    no_period_keys = {row[:2] for row in outcomes if row[2] == "no_period"}
    assert {row for row in salvaged if row[:2] not in no_period_keys} <= set(outcomes)
    assert {damage for *_, damage in salvaged} == {"bad_archive", "unreadable"}
