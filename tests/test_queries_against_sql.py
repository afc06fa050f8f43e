"""Compare every query that has a SQL equivalent with DuckDB's result on the same tables."""

import pytest

from ledger_spark.operators import offers
from ledger_spark.plans import (
    acquisition,
    acquisition_sql,
    archives,
    archives_sql,
    lines,
    lines_sql,
    listings,
    listings_sql,
    registry,
    registry_sql,
    reports,
    reports_sql,
    steps,
    steps_sql,
)
from ledger_spark.streaming import fetches as fetch_streams
from ledger_spark.streaming import final_sql
from ledger_spark.streaming import lines as line_streams
from tests.support import assert_matches_sql, without_broadcasts

QUERY_SQL_PAIRS = [
    (archives.scan_archives, archives_sql.ARCHIVE_LISTING),
    (archives.duplicate_archives, archives_sql.DUPLICATE_ARCHIVES),
    (listings.extract_links, listings_sql.PAGE_LINKS),
    (listings.year_folder_coverage, listings_sql.YEAR_FOLDER_STATES),
    (listings.walk_listings, listings_sql.CANDIDATE_ARCHIVES),
    (listings.top_archives, listings_sql.GREATEST_URLS),
    (listings.latest_archives_by_period, listings_sql.LATEST_PERIODS),
    (listings.crawl_closure, listings_sql.REACHABLE_ARCHIVES),
    (listings.dead_folder_links, listings_sql.DEAD_FOLDERS),
    (listings.listing_changes, listings_sql.LISTING_CHANGES),
    (acquisition.plan_acquisition, acquisition_sql.DOWNLOAD_PLAN),
    (acquisition.acquire_files, acquisition_sql.DOWNLOAD_OUTCOMES),
    (acquisition.acquisition_run_report, acquisition_sql.ACQUISITION_RUNS),
    (acquisition.backfill_plan, acquisition_sql.MISSING_ARCHIVES),
    (acquisition.stale_landed_files, acquisition_sql.REMOTE_COMPARISON),
    (lines.parse_amounts, lines_sql.PARSED_AMOUNTS),
    (lines.claims_from_lines, lines_sql.CLAIM_LINES),
    (lines.validate_lines, lines_sql.VALIDATED_LINES),
    (lines.merge_restatements, lines_sql.CURRENT_BALANCES),
    (lines.missing_cell_profile, lines_sql.MISSING_CELLS),
    (lines.duplicate_lines, lines_sql.DUPLICATE_LINES),
    (lines.amount_format_audit, lines_sql.AMOUNT_FORMATS),
    (lines.repair_descriptions, lines_sql.REPAIRED_DESCRIPTIONS),
    (lines.restatement_changes, lines_sql.RESTATED_BALANCES),
    (lines.balance_continuity, lines_sql.CONTINUITY_BREAKS),
    (lines.subtotal_reconciliation, lines_sql.RECONCILED_SUBTOTALS),
    (lines.filing_gaps, lines_sql.FILING_GAPS),
    (registry.upsert_registry, registry_sql.CURRENT_OPERATORS),
    (registry.registry_history, registry_sql.OPERATOR_VERSIONS),
    (registry.validate_registry, registry_sql.VALIDATED_RECORDS),
    (registry.enrich_claims, registry_sql.ENRICHED_CLAIMS),
    (registry.unregistered_operators, registry_sql.UNREGISTERED_OPERATORS),
    (registry.operator_groups, registry_sql.OPERATOR_GROUPS),
    (reports.account_rollup, reports_sql.ACCOUNT_ROLLUP),
    (reports.keyword_coverage, reports_sql.KEYWORD_COVERAGE),
    (reports.match_descriptions_to_chart, reports_sql.NEAREST_TITLES),
    (reports.claims_by_operator_quarter, reports_sql.CLAIMS_PER_FILING),
    (reports.net_quarterly_claims, reports_sql.NET_CLAIMS),
    (reports.claims_development, reports_sql.MONTHLY_DEVELOPMENT),
    (reports.claims_by_state_and_kind, reports_sql.CLAIMS_BY_STATE_AND_TYPE),
    (reports.top_operators, reports_sql.LARGEST_OPERATORS),
    (reports.claims_growth_leaders, reports_sql.GROWTH_LEADERS),
    (reports.latest_quarters_comparison, reports_sql.LATEST_QUARTERS),
    (reports.loss_ratio, reports_sql.LOSS_RATIOS),
    (reports.claim_outliers, reports_sql.CLAIM_OUTLIERS),
    (reports.market_concentration, reports_sql.CONCENTRATION),
    (reports.filing_timeliness, reports_sql.FILING_DELAYS),
    (reports.first_digit_screen, reports_sql.FIRST_DIGITS),
    (reports.audit_sample, reports_sql.MONETARY_UNIT_SAMPLE),
    (line_streams.stream_distinct_claims, final_sql.DISTINCT_CLAIMS),
    (line_streams.stream_claim_totals, final_sql.TOTALS_BY_STATE),
    (line_streams.stream_restated_totals, final_sql.RESTATED_TOTALS),
    (line_streams.stream_delivery_sessions, final_sql.DELIVERIES),
    (fetch_streams.stream_archive_sightings, final_sql.ARCHIVE_SIGHTINGS),
    (fetch_streams.stream_fetch_health, final_sql.FETCH_HEALTH),
    (steps.filter_dated_archives, steps_sql.DATED_ARCHIVES),
    (steps.period_from_name, steps_sql.NAME_PERIODS),
    (steps.normalize_nulls, steps_sql.LINES_WITH_NULLS),
    (steps.filter_keywords, steps_sql.KEYWORD_LINES),
    (steps.parse_amount, steps_sql.BALANCE_NUMBERS),
    (steps.year_seeds, steps_sql.YEAR_FOLDERS),
    (steps.resolve_urls, steps_sql.RESOLVED_HREFS),
    (steps.filter_archive_links, steps_sql.ARCHIVE_LINKS),
    (steps.filter_directory_links, steps_sql.FOLDER_LINKS),
    (steps.walk_links, steps_sql.PAGE_VISITS),
    (steps.distinct_links, steps_sql.DISTINCT_CANDIDATES),
    (steps.target_paths, steps_sql.TARGET_PATHS),
    (steps.pending_files, steps_sql.PENDING_FILES),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert assert_matches_sql(query(spark, sample_dir), sql, sample_dir) > 0


@parametrize_queries
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, odd_dir, query, sql):
    with without_broadcasts(spark):
        assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("popular", [0, 1, 4])
@pytest.mark.parametrize(
    "query",
    [
        listings.latest_archives_by_period,
        acquisition.acquisition_run_report,
        acquisition.backfill_plan,
        acquisition.stale_landed_files,
    ],
)
def test_shared_page_threshold_does_not_affect_results(
    spark, odd_dir, monkeypatch, query, popular
):
    monkeypatch.setattr(offers, "POPULAR", popular)
    assert_matches_sql(query(spark, odd_dir), dict(QUERY_SQL_PAIRS)[query], odd_dir)
