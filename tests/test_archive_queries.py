"""Test the archive queries against a plain Python reference implementation."""

import csv
import io
import zipfile
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledger_spark.functions.cells import NULL_MARKERS
from ledger_spark.functions.headers import OFFICIAL_COLUMNS
from ledger_spark.operators.statements import CLAIM_COLUMNS
from ledger_spark.plans import acquisition, archives, claims_table, consolidation, steps
from ledger_spark.plans.acquisition_sql import DOWNLOAD_OUTCOMES, REMOTE_COMPARISON
from ledger_spark.plans.lines_sql import CLAIM_LINES
from ledger_spark.plans.steps_sql import PAGE_VISITS
from ledger_spark.sources import tables
from ledger_spark.sources.archives import OVERSIZED, read_blocks
from ledger_spark.streaming.archives import stream_consolidate_archives
from tests import brute_force, odd_tables
from tests.builders import START, make_claims_archive, write_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
    without_broadcasts,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def given(request, spark):
    """Yield a dataset and its reference results, disabling broadcasts for the edge-case dataset."""
    data_dir = request.getfixturevalue(request.param)

    def read_rows(name):
        return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

    files = {
        (row["portal_id"], row["file_name"]): row for row in read_rows("landing_files")
    }
    zips = {
        key: row["file_bytes"]
        for key, row in files.items()
        if key[1].lower().endswith(".zip")
    }
    dataset = SimpleNamespace(
        dir=data_dir,
        files=files,
        zips=zips,
        portals={row["portal_id"] for row in read_rows("portals")},
        remote={row["url"]: row["file_bytes"] for row in read_rows("file_responses")},
        tables={key: brute_force.table(content) for key, content in zips.items()},
        verdicts=evaluate_archives(zips),
    )
    if request.param == "sample_dir":
        yield dataset
    else:
        with without_broadcasts(spark):
            yield dataset


def evaluate_archives(zips, corrected=False):
    return {
        key: brute_force.evaluate_archive(*key, content, corrected)
        for key, content in zips.items()
    }


def get_all_claims(results):
    return [claim for key in sorted(results) for claim in results[key].claims]


def get_successful_run_claims(results):
    failed_portals = {
        portal_id for (portal_id, _), result in results.items() if result.fatal
    }
    return [
        claim
        for claim in get_all_claims(results)
        if claim["portal_id"] not in failed_portals
    ]


def assert_matches_records(df, expected: list[dict]):
    assert expected
    assert_same_rows(df, [[row[name] for name in df.columns] for row in expected])


@pytest.mark.parametrize("query", [consolidation.consolidate_claims, steps.write_csv])
def test_consolidated_claims_and_csv_output(spark, given, query):
    result_df = query(spark, given.dir)
    assert result_df.columns == ["portal_id", *CLAIM_COLUMNS]
    assert_matches_records(result_df, get_successful_run_claims(given.verdicts))


def test_source_order_and_exported_records(spark, given):
    counts, numbered_claims = Counter(), []
    for claim in get_successful_run_claims(given.verdicts):
        counts[claim["portal_id"]] += 1
        fields = claim | {"valor": np.format_float_positional(claim["valor"], trim="0")}
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields[name] for name in CLAIM_COLUMNS)
        numbered_claims.append(
            claim
            | {
                "record_no": counts[claim["portal_id"]],
                "record_text": buffer.getvalue()[:-2],
            }
        )
    header = {
        "record_no": 0,
        "record_text": "trimestre,ano,data_contabil,reg_ans,descricao,valor",
    }
    headers = [header | {"portal_id": portal_id} for portal_id in counts]
    assert_matches_records(steps.source_order(spark, given.dir), numbered_claims)
    assert_matches_records(
        consolidation.export_claims_csv(spark, given.dir), headers + numbered_claims
    )


def test_archive_outcomes(spark, given):
    expected = [
        (*key, result.outcome, result.fatal, len(result.rows), len(result.claims))
        for key, result in given.verdicts.items()
    ]
    assert_same_rows(archives.archive_outcomes(spark, given.dir), expected)


def test_run_report(spark, given):
    expected = []
    for portal_id in given.portals | {portal_id for portal_id, _ in given.files}:
        results = {
            name: result
            for (file_portal_id, name), result in given.verdicts.items()
            if file_portal_id == portal_id
        }
        fatal_files = [name for name, result in results.items() if result.fatal]
        claim_counts = [
            len(result.claims) for result in results.values() if result.claims
        ]
        status = (
            "no_archives"
            if not results
            else "failed" if fatal_files else "ok" if claim_counts else "no_rows"
        )
        counts = (
            len(results),
            len(claim_counts),
            len(results) - len(claim_counts) - len(fatal_files),
            len(fatal_files),
        )
        expected.append(
            (
                portal_id,
                status,
                *counts,
                min(fatal_files, default=None),
                0 if fatal_files else sum(claim_counts),
            )
        )
    assert_same_rows(consolidation.consolidation_run_report(spark, given.dir), expected)


def test_run_counts(spark, given):
    counts = {portal_id: Counter() for portal_id in given.portals}
    for visit in run_sql(PAGE_VISITS, given.dir).to_pylist():
        counts.setdefault(visit["portal_id"], Counter()).update(
            candidates=visit["archive_links"]
        )
    for (portal_id, _), result in given.verdicts.items():
        portal_counts = counts.setdefault(portal_id, Counter())
        portal_counts.update(
            archives=1, rows_read=len(result.rows), claim_rows=len(result.claims)
        )
    for claim in get_successful_run_claims(given.verdicts):
        counts[claim["portal_id"]]["rows_written"] += 1
    assert_matches_records(
        steps.run_counts(spark, given.dir),
        [
            Counter(portal_counts, portal_id=key)
            for key, portal_counts in counts.items()
        ],
    )


def test_corrected_claims(spark, given):
    expected = get_all_claims(evaluate_archives(given.zips, corrected=True))
    assert_matches_records(
        consolidation.consolidate_corrected(spark, given.dir), expected
    )


@pytest.mark.parametrize("query", [stream_consolidate_archives, steps.conform_schema])
def test_claims_from_independently_validated_archives(spark, given, query):
    assert_matches_records(query(spark, given.dir), get_all_claims(given.verdicts))


def test_union_of_archive_and_statement_line_claims(spark, given):
    result_df = steps.union_all(spark, given.dir)
    rows = get_all_claims(given.verdicts) + run_sql(CLAIM_LINES, given.dir).to_pylist()
    assert_matches_records(
        result_df, [dict.fromkeys(result_df.columns) | row for row in rows]
    )


def test_incremental_load(spark, given):
    def get_load_no(claim):
        modified_at = given.files[claim["portal_id"], claim["file_name"]]["modified_at"]
        return 1 if modified_at.isoformat() < "2025-07-01" else 2

    expected = [
        claim | {"load_no": get_load_no(claim)}
        for claim in get_all_claims(given.verdicts)
    ]
    assert_matches_records(claims_table.load_new_archives(spark, given.dir), expected)


def test_reload_reissued_archives(spark, given):
    remote_zips = {
        (row["portal_id"], row["file_name"]): given.remote[row["url"]]
        for row in run_sql(REMOTE_COMPARISON, given.dir).to_pylist()
        if row["verdict"] in ("truncated", "changed")
        and row["file_name"].lower().endswith(".zip")
    }
    accepted = {
        key: result
        for key, result in evaluate_archives(remote_zips).items()
        if not result.fatal
    }
    expected = [
        claim | {"reloaded": (claim["portal_id"], claim["file_name"]) in accepted}
        for claim in get_all_claims(given.verdicts | accepted)
    ]
    assert accepted
    assert_matches_records(
        claims_table.reload_reissued_archives(spark, given.dir), expected
    )


def test_acquire_and_consolidate(spark, given):
    downloads = [
        row
        for row in run_sql(DOWNLOAD_OUTCOMES, given.dir).to_pylist()
        if row["run_ok"]
    ]
    new_zips = {
        (row["portal_id"], row["file_name"]): given.remote[row["url"]] or b""
        for row in downloads
        if row["outcome"] in ("downloaded", "partial")
        and row["file_name"].lower().endswith(".zip")
    }
    successful_portals = {row["portal_id"] for row in downloads}
    expected = [
        claim | {"newly_landed": (claim["portal_id"], claim["file_name"]) in new_zips}
        for claim in get_successful_run_claims(
            given.verdicts | evaluate_archives(new_zips)
        )
        if claim["portal_id"] in successful_portals
    ]
    assert_matches_records(
        acquisition.acquire_and_consolidate(spark, given.dir), expected
    )


def test_member_listing_and_selection(spark, given):
    expected = []
    for key, content in given.zips.items():
        if zipfile.is_zipfile(io.BytesIO(content)):
            members = zipfile.ZipFile(io.BytesIO(content)).infolist()
            tabular = [
                member
                for member in members
                if member.filename.lower().endswith((".csv", ".txt", ".xlsx"))
            ]
            expected += [
                (
                    *key,
                    member_no,
                    member.filename,
                    member.file_size,
                    member in tabular,
                    member in tabular[:1],
                )
                for member_no, member in enumerate(members, start=1)
            ]
    assert_same_rows(archives.archive_members(spark, given.dir), expected)
    assert_same_rows(
        steps.pick_member(spark, given.dir), [row[:5] for row in expected if row[-1]]
    )


def test_reads_delimited_and_workbook_cells(spark, given):
    cells = [
        {"portal_id": portal_id, "file_name": name, "row_no": row_no, "col_no": col_no}
        | {"dialect": table.reader, "column_name": column, "cell": cell}
        for (portal_id, name), table in given.tables.items()
        for row_no, row in enumerate(table.rows, start=1)
        for col_no, (column, cell) in enumerate(zip(table.header, row), start=1)
    ]
    assert_matches_records(
        archives.read_delimited_members(spark, given.dir),
        [c for c in cells if c["dialect"] != "xlsx"],
    )
    assert_matches_records(
        archives.read_workbook_members(spark, given.dir),
        [c for c in cells if c["dialect"] == "xlsx"],
    )


@pytest.mark.parametrize(
    "query, readers",
    [
        (steps.read_delimited, {"semicolon"}),
        (steps.read_delimited_fallback, {"comma"}),
        (steps.read_xlsx, {"xlsx"}),
        (steps.read_archives, {"semicolon", "comma", "xlsx"}),
    ],
)
def test_each_reader_returns_cells_for_its_formats(spark, given, query, readers):
    def normalize_row(header, cells):
        values = [None if cell in ("", *NULL_MARKERS) else cell for cell in cells]
        return header, values + [None] * (len(header) - len(cells))

    expected = {
        (*key, row_no, table.reader): (table.header, row)
        for key, table in given.tables.items()
        for row_no, row in enumerate(table.rows, start=1)
        if table.reader in readers
    }
    rows = collect_sorted_rows(query(spark, given.dir).drop("member_name"))
    assert len(rows) == len(expected)
    assert {row[:4]: normalize_row(*row[4:]) for row in rows} == expected


def test_unpack_statements(spark, given):
    expected = [
        (
            *key,
            row_no,
            *[
                row[table.header.index(name)] if name in table.header else None
                for name in OFFICIAL_COLUMNS
            ],
        )
        for key, table in given.tables.items()
        for row_no, row in enumerate(table.rows, start=1)
    ]
    assert_same_rows(consolidation.unpack_statements(spark, given.dir), expected)


def test_column_mappings(spark, given):
    expected = []
    for key, table in given.tables.items():
        if table.rows:
            mapping = brute_force.sources(table.header)
            indices = [
                mapping[column]
                for column in ("descricao", "valor", "data_contabil", "reg_ans")
            ]
            names = [
                None if index is None else table.header[index] for index in indices
            ]
            closing_ignored = (
                "VL_SALDO_FINAL" in table.header and names[1] != "VL_SALDO_FINAL"
            )
            expected.append(
                (*key, table.reader, len(table.header), *names, closing_ignored)
            )
    assert_same_rows(archives.header_bindings(spark, given.dir), expected)


def test_column_mapping_steps(spark, given):
    rows = [
        row | {"fatal": result.fatal}
        for result in given.verdicts.values()
        for row in result.rows
    ]
    assert_matches_records(steps.tag_period(spark, given.dir), rows)
    assert_matches_records(steps.rename_columns(spark, given.dir), rows)
    rows_with_description = [
        row | {"source_column": row["descricao_from"]}
        for row in rows
        if row["descricao_from"]
    ]
    assert_matches_records(
        steps.resolve_description(spark, given.dir), rows_with_description
    )
    claims = [
        row | {"source_column": row["valor_from"]} for row in rows if row["is_claim"]
    ]
    assert_matches_records(steps.resolve_amount(spark, given.dir), claims)


def test_infers_quarters_from_content(spark, given):
    expected = []
    for key, table in given.tables.items():
        date_index = brute_force.sources(table.header)["data_contabil"]
        quarters = [
            brute_force.parse_quarter_from_date(row[date_index])
            for row in table.rows
            if date_index is not None
        ]
        counts = Counter(filter(None, quarters))
        row_count, content_quarter = max(
            zip(counts.values(), counts), default=(0, None)
        )
        name_quarter = brute_force.parse_quarter_from_name(key[1])
        conditions = {
            "no_dates": not content_quarter,
            "inferred": not name_quarter,
            "agrees": name_quarter == content_quarter,
        }
        status = next(filter(conditions.get, conditions), "conflicts")
        if table.rows:
            quarter_fields = (name_quarter or (None, None)) + (
                content_quarter or (None, None)
            )
            expected.append((*key, *quarter_fields, len(table.rows), row_count, status))
    assert_same_rows(archives.date_archives_by_content(spark, given.dir), expected)


def test_double_counted_claims(spark, given):
    counts_by_claim = defaultdict(Counter)
    quarter_totals = defaultdict(Counter)
    for claim in get_all_claims(given.verdicts):
        row = tuple(claim[name] for name in ("portal_id", *CLAIM_COLUMNS, "conta"))
        counts_by_claim[row][claim["file_name"]] += 1
    for row, counts_by_file in counts_by_claim.items():
        duplicate_count = counts_by_file.total() - max(counts_by_file.values())
        amount = Decimal(repr(row[-2])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        quarter_totals[row[:3]].update(
            rows=counts_by_file.total(),
            surplus=duplicate_count,
            amount=duplicate_count * amount,
        )
    expected = [
        (*key, *totals.values())
        for key, totals in quarter_totals.items()
        if totals["surplus"]
    ]
    assert expected
    assert_same_rows(archives.double_counted_claims(spark, given.dir), expected)


def test_detects_schema_drift(spark, given):
    def get_amount_column(table):
        index = brute_force.sources(table.header)["valor"]
        return None if index is None else table.header[index]

    def diff_columns(left, right):
        return ";".join(
            name for name in left.header if name and name not in right.header
        )

    dated_tables = sorted(
        (portal_id, brute_force.parse_quarter_from_name(name), name, table)
        for (portal_id, name), table in given.tables.items()
        if table.rows and brute_force.parse_quarter_from_name(name)
    )
    expected = [
        (
            portal_id,
            name,
            old_name,
            new.reader,
            old.reader,
            diff_columns(new, old),
            diff_columns(old, new),
        )
        + (get_amount_column(new) != get_amount_column(old),)
        for (old_portal, _, old_name, old), (portal_id, _, name, new) in pairwise(
            dated_tables
        )
        if old_portal == portal_id
        and (old.reader, old.header) != (new.reader, new.header)
    ]
    assert expected
    assert_same_rows(archives.layout_changes(spark, given.dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        archives.archive_members,
        archives.archive_outcomes,
        archives.header_bindings,
        archives.read_delimited_members,
        archives.salvage_damaged_archives,
        claims_table.load_new_archives,
        consolidation.export_claims_csv,
        consolidation.unpack_statements,
    ],
)
def test_repartitioning_oversized_archive_preserves_results(
    spark, tmp_path, monkeypatch, query
):
    files = odd_tables.make_edge_case_archives() | {
        "4T2025.zip": make_claims_archive(*range(30_000))
    }
    landing_files = [(1, name, START, content) for name, content in files.items()]
    data_dir = write_tables(tmp_path, landing_files=landing_files)
    expected = collect_sorted_rows(query(spark, data_dir))
    monkeypatch.setattr("ledger_spark.sources.archives.SMALLEST_OVERSIZED", 0)
    assert OVERSIZED in tables.archives(spark, data_dir).columns
    assert collect_sorted_rows(query(spark, data_dir)) == expected


def test_oversized_archive_is_repartitioned_with_many_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledger_spark.sources.archives.SMALLEST_OVERSIZED", 0)
    landing_files = [(1, "4T2025.zip", START, make_claims_archive(*range(200_000)))]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        archives_df = tables.archives(
            spark, write_tables(tmp_path, landing_files=landing_files)
        )
        assert archives_df.rdd.getNumPartitions() >= 16
        assert (
            read_blocks(archives_df)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            == 4
        )
