"""Test restated archives and registry loading against a brute-force Python reference."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ledger_spark.functions.cells import NULL_MARKERS
from ledger_spark.operators import versions
from ledger_spark.plans import latest
from ledger_spark.sources import tables
from tests import brute_force
from tests.builders import at, make_claims_archive, make_df, make_statement_archive
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    collect_stage_metrics,
    without_broadcasts,
)


def parse_operator_number(registration):
    return (
        int(registration)
        if re.fullmatch(" *[0-9]{1,18} *", registration or "")
        else None
    )


def find_superseding_archives(files, archive_results):
    """Map each loadable archive to the names of all archives that supersede it."""
    archives_by_quarter = defaultdict(list)
    for key in sorted(
        archive_results, key=lambda key: (files[key]["modified_at"], key[1])
    ):
        if claims := archive_results[key].claims:
            entries = {
                (parse_operator_number(claim["reg_ans"]), claim["descricao"])
                for claim in claims
            }
            archives_by_quarter[
                key[0], claims[0]["trimestre"], claims[0]["ano"]
            ].append((key, entries))
    return {
        key: [
            name
            for (_, name), later_entries in archives[index + 1 :]
            if 2 * len(entries & later_entries) > len(entries)
        ]
        for archives in archives_by_quarter.values()
        for index, (key, entries) in enumerate(archives)
    }


def parse_registry_records(file):
    """Parse a registry file into ``(error, records)``, where ``error`` is None on success."""
    if file is None:
        return "absent", []
    try:
        header, *records = brute_force.parse_csv_records(
            file["file_bytes"], ";", "utf-8-sig"
        )
    except ValueError:
        return "unreadable", []
    return (
        (None, records)
        if header == ["REG_ANS", "RAZAO_SOCIAL", "UF"]
        else ("unreadable", [])
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def given(request, spark):
    data_dir = request.getfixturevalue(request.param)
    landing_files, followup_files, portals = (
        pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("landing_files", "followup_files", "portals")
    )
    files = {
        (row["portal_id"], row["file_name"]): row
        for row in landing_files + followup_files
    }
    archive_keys = [key for key in files if key[1].lower().endswith(".zip")]
    archive_results = {
        key: brute_force.evaluate_archive(*key, files[key]["file_bytes"])
        for key in archive_keys
    }
    superseded_by = find_superseding_archives(files, archive_results)
    claims = [
        claim
        for key in superseded_by
        if not superseded_by[key]
        for claim in archive_results[key].claims
    ]
    with without_broadcasts(spark) if request.param == "odd_dir" else nullcontext():
        yield SimpleNamespace(
            dir=data_dir,
            portals=portals,
            files=files,
            verdicts=archive_results,
            later=superseded_by,
            claims=claims,
        )


def test_consolidates_latest_claims_and_reports_superseded_and_skipped_archives(
    spark, tmp_path, given
):
    store = latest.consolidate_latest(
        tables.read_updated_landing_files(spark, given.dir), tmp_path
    )
    claims_df = store.read("claims")
    superseded = collect_sorted_rows(store.read("superseded"))
    assert_same_rows(
        claims_df,
        [[claim[name] for name in claims_df.columns] for claim in given.claims],
    )
    assert [row[:2] for row in superseded] == sorted(
        filter(given.later.get, given.later)
    )
    assert superseded and all(row[2] in given.later[row[:2]] for row in superseded)
    assert_same_rows(
        store.read("skipped"),
        [
            (*key, result.outcome, result.fatal)
            for key, result in given.verdicts.items()
            if not result.claims
        ],
    )


def test_load_with_registry_matches_python_reference(spark, tmp_path, given):
    operator_details = {}
    amounts_by_operator = defaultdict(list)
    errors = []
    malformed_count = 0
    for portal in given.portals:
        key = portal["portal_id"], portal["registry_url"].rpartition("/")[2]
        error, records = parse_registry_records(given.files.get(key))
        errors += [(*key, error)] if error else []
        for registration, *cells in records:
            if len(cells) == 2 and parse_operator_number(registration) is not None:
                normalized_cells = [
                    None if cell in ("", *NULL_MARKERS) else cell for cell in cells
                ]
                operator_details[key[0], parse_operator_number(registration)] = (
                    True,
                    *normalized_cells,
                )
            else:
                malformed_count += 1
    portal_ids = {portal["portal_id"] for portal in given.portals}
    claims = [claim for claim in given.claims if claim["portal_id"] in portal_ids]
    for claim in claims:
        if (operator_no := parse_operator_number(claim["reg_ans"])) is not None:
            amounts_by_operator[claim["portal_id"], operator_no].append(
                brute_force.parse_money(claim["amount_text"])
            )
    claim_operator_keys = [
        key for key, claim_amounts in amounts_by_operator.items() for _ in claim_amounts
    ]
    expected_operators = [
        (
            *key,
            *operator_details.get(key, (False, None, None)),
            len(amounts_by_operator[key]),
            sum(amounts_by_operator[key]),
        )
        for key in operator_details | amounts_by_operator
    ]

    files_df = tables.read_updated_landing_files(spark, given.dir)
    store = latest.load_with_registry(
        tables.portals(spark, given.dir), files_df, tmp_path
    )
    assert_same_rows(store.read("operators"), expected_operators)
    assert_same_rows(
        store.read("claims").select("portal_id", "operator_no"), claim_operator_keys
    )
    assert_same_rows(store.read("registry_problems"), errors)
    assert store.read("quarantined_claims").count() == len(claims) - len(
        claim_operator_keys
    )
    assert store.read("quarantined_records").count() == malformed_count


def test_superseding_requires_majority_overlap_with_single_later_archive(
    spark, tmp_path
):
    contents = {
        "first": "abcdef",
        "restated": "abcdxy",
        "half": "abx",
        "other_half": "cdy",
    }
    files = [
        (
            1,
            f"1T2025_{name}.zip",
            at(minute),
            make_statement_archive(*(f";1;4;Evento {x};1" for x in entries)),
        )
        for minute, (name, entries) in enumerate(contents.items())
    ]
    store = latest.consolidate_latest(make_df(spark, "landing_files", files), tmp_path)
    assert collect_sorted_rows(store.read("superseded")) == [
        (1, "1T2025_first.zip", "1T2025_restated.zip")
    ]


def make_claims_df(spark, archives):
    """Build one quarter's claims from ``(portal_id, file_name, modified_at, entries)`` tuples."""
    schema = (
        "portal_id bigint, file_name string, modified_at timestamp, trimestre string, ano string, "
        "reg_ans string, descricao string"
    )
    rows = [
        (*archive, "1", "2025", *entry)
        for *archive, entries in archives
        for entry in entries
    ]
    return spark.createDataFrame(rows, schema)


def test_reports_latest_superseding_archive_with_nulls_and_duplicates(spark):
    rng = random.Random(1)
    entry_pool = [
        (registration, text) for registration in (None, "1", "2") for text in "abcd"
    ]
    timestamps = [None, None, at(0), at(0), at(1), at(2), at(3)]
    archives = [
        (
            portal_id,
            f"{index}.zip",
            modified_at,
            rng.choices(entry_pool, k=rng.randint(1, 14)),
        )
        for portal_id in range(60)
        for index, modified_at in enumerate(timestamps)
    ]
    expected = {
        (portal_id, name): other_name
        for portal_id, name, _, entries in archives
        for other_portal_id, other_name, _, other_entries in archives
        if other_portal_id == portal_id
        and other_name > name
        and 2 * len({*entries} & {*other_entries}) > len({*entries})
    }
    superseded_df = versions.find_superseded_archives(
        make_claims_df(spark, archives * 2)
    )
    assert_same_rows(
        superseded_df,
        [(*key, superseded_by) for key, superseded_by in expected.items()],
    )


def test_archive_comparison_does_not_rescan_entries(spark):
    batches = [[(str(batch), f"Evento {n}") for n in range(500)] for batch in (1, 1, 2)]
    claims_df = make_claims_df(
        spark, [(1, f"{n}.zip", at(n), batch) for n, batch in enumerate(batches)]
    )
    with without_broadcasts(spark):
        stages = collect_stage_metrics(
            spark, lambda: versions.find_superseded_archives(claims_df).collect()
        )
    assert 0 < sum(stage.inputRecords() for stage in stages) < 3 * claims_df.count()


def test_load_with_registry_scans_portals_once_and_handles_nulls_and_duplicates(
    spark, tmp_path
):
    # The portals and the registry record are synthetic.
    url = "https://portal.example/registry.csv"
    rows_read = spark.sparkContext.accumulator(0)
    portals_df = make_df(
        spark, "portals", [(1, "", url), (1, "", url), (2, "", None), (None, "", url)]
    )
    files = [
        (portal_id, "1T2025.zip", at(0), make_claims_archive("2,50"))
        for portal_id in (1, 2, 3)
    ]
    files.append((1, "registry.csv", at(0), b"REG_ANS;RAZAO_SOCIAL;UF\n123;Vida;SP\n"))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    instrumented_df = portals_df.mapInArrow(count_rows, portals_df.schema)
    store = latest.load_with_registry(
        instrumented_df, make_df(spark, "landing_files", files), tmp_path
    )
    expected_operators = [
        (1, 123, True, "Vida", "SP", 1, 2.5),
        (2, 123, False, None, None, 1, 2.5),
    ]
    expected_errors = [(2, None, "absent"), (None, "registry.csv", "absent")]
    assert_same_rows(store.read("operators"), expected_operators)
    assert_same_rows(store.read("registry_problems"), expected_errors)
    assert rows_read.value == portals_df.count()
