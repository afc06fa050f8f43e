"""Test physical plan properties that affect scalability, and query behaviour on empty tables."""

import re

import pytest

from ledger_spark.catalog import discover_queries
from ledger_spark.operators import downloads, ledger, quality, statements
from ledger_spark.plans import lines, listings, reports, steps
from ledger_spark.sources import landing, tables
from tests.builders import write_tables
from tests.support import get_executed_plan, settings


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_claim_extraction_uses_one_python_stage_and_no_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        statements.claim_rows(
            statements.inspect(tables.landing_files(spark, sample_dir))
        )
    )
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize(
    "query", [lines.parse_amounts, lines.claims_from_lines, listings.extract_links]
)
def test_parsing_uses_no_python_udfs(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert "Python" not in plan and "MapInArrow" not in plan


def test_file_listing_of_unknown_size_is_not_broadcast(spark, sample_dir, tmp_path):
    (tmp_path / "1T2025.zip").touch()
    landed_df = landing.list_files(landing.single_folder(spark, tmp_path))
    files_df = tables.landing_files(spark, sample_dir).select("portal_id", "file_name")
    assert "Broadcast" not in get_executed_plan(
        downloads.find_missing_files(files_df, landed_df)
    )


def test_file_name_filter_prunes_file_bytes_column(spark, sample_dir):
    assert "file_bytes" not in get_executed_plan(
        steps.filter_dated_archives(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [reports.top_operators, reports.claims_growth_leaders, listings.top_archives],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert any(
        "WindowGroupLimit" in node and "Partial" in node for node in plan.splitlines()
    )


@pytest.mark.parametrize(
    "query",
    [reports.top_operators, reports.loss_ratio, reports.latest_quarters_comparison],
)
def test_market_comparisons_scan_statement_lines_once(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "vl_saldo_inicial" not in plan


@pytest.mark.parametrize(
    "step, table",
    [
        (ledger.account_lines, "statement_lines"),
        (ledger.claims, "statement_lines"),
        (quality.validated, "statement_lines"),
        (statements.inspect, "landing_files"),
    ],
)
def test_codegen_method_size_within_jit_limit(spark, sample_dir, capsys, step, table):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        step(tables.read_table(spark, sample_dir, table)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


@pytest.mark.parametrize("name", discover_queries())
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []
