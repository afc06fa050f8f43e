"""Run a job, a stream or a query. The exit status is 1 if the run of any portal failed."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_spark.catalog import compact_tables, discover_queries, read_table
from ledger_spark.operators import statements
from ledger_spark.operators.discovery import SearchConfig
from ledger_spark.operators.statements import (
    CORRECTED_RULES,
    STANDARD_RULES,
    ClaimRules,
)
from ledger_spark.plans import (
    acquisition,
    claims_table,
    consolidation,
    fetching,
    latest,
    lines,
    registry,
)
from ledger_spark.session import build_session
from ledger_spark.sinks.store import Store
from ledger_spark.sources import landing, tables
from ledger_spark.streaming import archives as archive_streams
from ledger_spark.streaming import fetches as fetch_streams
from ledger_spark.streaming import lines as line_streams
from ledger_spark.streaming.running import catch_up, follow

# Maps each stream name to its job, its streaming source table, and any static tables it needs.
_STREAMS = {
    "archives": (archive_streams.consolidate_arrivals, "landing_files"),
    "distinct-claims": (line_streams.distinct_claims, "statement_lines"),
    "claim-totals": (line_streams.claim_totals, "statement_lines", "operator_registry"),
    "restated-totals": (line_streams.restated_totals, "statement_lines"),
    "deliveries": (line_streams.delivery_sessions, "statement_lines"),
    "sightings": (fetch_streams.archive_sightings, "listing_pages"),
    "fetch-health": (fetch_streams.fetch_health, "listing_pages"),
}
_MAX_FAILURES_SHOWN = 20
_TRUNCATE_WIDTH = 60

_log = logging.getLogger(__name__)


def _build_search_config(options: Namespace) -> SearchConfig:
    return SearchConfig(
        options.year, options.years, options.depth, options.keep, options.year_pattern
    )


def _rules(options: Namespace) -> ClaimRules:
    rules = CORRECTED_RULES if options.corrected else STANDARD_RULES
    return replace(rules, terms=tuple(options.terms))


def _list_portal_folders(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.flat:
        return landing.single_folder(spark, options.landing)
    folders_df = landing.portal_folders(spark, options.landing)
    if folders_df.isEmpty():
        raise SystemExit(
            f"{options.landing} holds no portal's folder; is --flat missing?"
        )
    return folders_df


def _list_landed_files(spark: SparkSession, options: Namespace) -> DataFrame:
    return landing.list_files(landing.portal_folders(spark, options.landing))


def _read_landed_archives(spark: SparkSession, options: Namespace) -> DataFrame:
    return consolidation.list_landed_archives(_list_portal_folders(spark, options))


def _log_outcomes(archives_df: DataFrame) -> None:
    outcome_counts_df = archives_df.groupBy("outcome").agg(
        F.count("*"), F.min("file_name")
    )
    for outcome, count, example_file in sorted(outcome_counts_df.collect()):
        _log.info("%s: %d archive(s), such as %s", outcome, count, example_file)


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch the portals' directory pages and missing files, and append them to the tables."""
    fetching.fetch(
        spark,
        options.data,
        _list_landed_files(spark, options),
        _build_search_config(options),
    )


def _plan(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the pending downloads for each portal."""
    landed_df = _list_landed_files(spark, options)
    return acquisition.plan(
        spark, options.data, landed_df, options.output, _build_search_config(options)
    ).failures


def _acquire(spark: SparkSession, options: Namespace) -> DataFrame:
    """Save each portal's latest archives and registry file to its landing folder."""
    folders = options.data, options.landing, options.output
    return acquisition.acquire(spark, *folders, _build_search_config(options)).failures


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore files from the landing_files table to the landing folders."""
    consolidation.restore_landing(spark, options.data, options.landing)


def _consolidate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Consolidate claims from the landed archives into CSV files."""
    result = consolidation.consolidate(
        _list_portal_folders(spark, options), options.output, _rules(options)
    )
    _log_outcomes(result.archives)
    _log.info("The claims are in %s", result.csv_dir)
    return result.failures


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the acquire job, then the consolidate job."""
    folders = options.data, options.landing, options.output
    return acquisition.refresh(
        spark, *folders, _build_search_config(options), _rules(options)
    ).failures


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write each portal's claims as one CSV file in source order."""
    result = consolidation.export(
        _read_landed_archives(spark, options), options.output, _rules(options)
    )
    _log_outcomes(result.archives)
    return consolidation.get_failed_runs(
        statements.build_run_report(
            _list_portal_folders(spark, options), result.archives
        )
    )


def _tabulate(spark: SparkSession, options: Namespace) -> None:
    """Write the claims of all loadable archives as a table."""
    consolidation.consolidate_to_table(
        _read_landed_archives(spark, options), options.output, _rules(options)
    )


def _unpack(spark: SparkSession, options: Namespace) -> None:
    """Write every row of the landed archives as a raw table."""
    consolidation.unpack(_read_landed_archives(spark, options), options.output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Incrementally load newly landed archives into a persistent claims table."""
    files_df = landing.list_files(_list_portal_folders(spark, options))
    claims_table.load_new(files_df, options.output, _rules(options))


def _reload(spark: SparkSession, options: Namespace) -> None:
    """Replace the stored claims of truncated and reissued archives."""
    if options.landing:
        landed_df = _list_landed_files(spark, options)
    else:
        landed_df = tables.landing_files(spark, options.data)
    reissued_df = claims_table.get_reissued_archives(
        spark, options.data, landed_df, _build_search_config(options)
    )
    claims_table.reload(reissued_df, options.output, _rules(options))


def _latest(spark: SparkSession, options: Namespace) -> None:
    """Write the claims from archives not superseded by a restatement or duplicate."""
    latest.consolidate_latest(
        tables.read_updated_landing_files(spark, options.data), options.output
    )


def _relate(spark: SparkSession, options: Namespace) -> None:
    """Write each portal's latest claims and its registry file as two related tables."""
    files_df = tables.read_updated_landing_files(spark, options.data)
    latest.load_with_registry(
        tables.portals(spark, options.data), files_df, options.output
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Validate statement lines and split them into accepted and quarantined rows."""
    lines.validate(tables.statement_lines(spark, options.data), options.output)


def _balances(spark: SparkSession, options: Namespace) -> None:
    """Upsert statement lines into a persistent balance table."""
    lines.load_balances(tables.statement_lines(spark, options.data), options.output)


def _operators(spark: SparkSession, options: Namespace) -> None:
    """Upsert registry snapshots into a persistent operator table."""
    registry.load_operators(
        tables.operator_registry(spark, options.data), options.output
    )


def _enrich(spark: SparkSession, options: Namespace) -> None:
    """Write the claims enriched with operator registry details."""
    snapshots_df = tables.operator_registry(spark, options.data)
    registry.enrich(
        tables.statement_lines(spark, options.data), snapshots_df, options.output
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a persistent table from a stream of incoming files."""
    job, source_table, *static_tables = _STREAMS[options.name]
    stream_df = tables.stream_table(
        spark, options.data, source_table, options.files_per_batch
    )
    static_dfs = [
        tables.read_table(spark, options.data, name) for name in static_tables
    ]
    run_stream = follow if options.follow else catch_up
    run_stream(job(stream_df, options.output, *static_dfs))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Show the result of a query, or store it as a table."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.output is None:
        result_df.show(truncate=_TRUNCATE_WIDTH)
        return
    store = Store(spark, options.output)
    store.replace(options.name, result_df)
    store.commit()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact each table into one folder of current rows. Do not run while a job is writing."""
    compact_tables(Store(spark, options.output))


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show the paths and first rows of each table in a job's output folder."""
    store = Store(spark, options.output)
    for table in store.tables:
        print(table, *store.folders(table), sep="\n  ")
        read_table(store, table).show(truncate=_TRUNCATE_WIDTH)
    if not store.tables:
        _log.warning("No job has finished in %s", options.output)


def _build_folder_parser(
    flag: str, help_text: str, required: bool = True
) -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(flag, required=required, metavar="FOLDER", help=help_text)
    return parser


def _build_flat_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--flat", action="store_true", help="--landing itself holds the archives"
    )
    return parser


def _build_search_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    defaults = SearchConfig()
    parser.add_argument(
        "--year", type=int, default=defaults.year, help="the current year"
    )
    parser.add_argument(
        "--years", type=int, default=defaults.years, help="year folders to search"
    )
    parser.add_argument(
        "--depth", type=int, default=defaults.depth, help="levels of pages to read"
    )
    parser.add_argument(
        "--keep", type=int, default=defaults.keep, help="archives to select"
    )
    parser.add_argument(
        "--year-pattern", default=defaults.year_pattern, help="years to accept"
    )
    return parser


def _build_rule_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    defaults = STANDARD_RULES
    parser.add_argument(
        "--terms", nargs="+", default=defaults.terms, help="upper-case claim words"
    )
    parser.add_argument(
        "--corrected", action="store_true", help="use the corrected rules"
    )
    return parser


def _build_stream_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("name", choices=_STREAMS)
    parser.add_argument(
        "--follow", action="store_true", help="keep running once caught up"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    return parser


def _build_query_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    query_names = sorted(discover_queries())
    parser.add_argument("name", choices=query_names, metavar="name", help="%(choices)s")
    parser.add_argument("--output", metavar="FOLDER", help="where to store the result")
    return parser


def _build_parser() -> ArgumentParser:
    data = _build_folder_parser("--data", "holds the input tables")
    required_landing = _build_folder_parser(
        "--landing", "holds the portals' landing folders"
    )
    optional_landing = _build_folder_parser(
        "--landing", "read in place of landing_files", required=False
    )
    output = _build_folder_parser("--output", "where the job keeps its output")
    flat = _build_flat_parser()
    search = _build_search_parser()
    rules = _build_rule_parser()
    commands = {
        "fetch": (_fetch, data, required_landing, search),
        "plan": (_plan, data, required_landing, output, search),
        "acquire": (_acquire, data, required_landing, output, search),
        "restore": (_restore, data, required_landing),
        "consolidate": (_consolidate, required_landing, flat, output, rules),
        "refresh": (_refresh, data, required_landing, output, search, rules),
        "export": (_export, required_landing, flat, output, rules),
        "tabulate": (_tabulate, required_landing, flat, output, rules),
        "unpack": (_unpack, required_landing, flat, output),
        "load": (_load, required_landing, flat, output, rules),
        "reload": (_reload, data, optional_landing, output, search, rules),
        "latest": (_latest, data, output),
        "relate": (_relate, data, output),
        "validate": (_validate, data, output),
        "balances": (_balances, data, output),
        "operators": (_operators, data, output),
        "enrich": (_enrich, data, output),
        "stream": (_stream, _build_stream_parser(), data, output),
        "query": (_query, _build_query_parser(), data),
        "compact": (_compact, output),
        "show": (_show, output),
    }
    parser = ArgumentParser(prog="ledger-spark", description=__doc__)
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *parents) in commands.items():
        subparsers.add_parser(name, help=handler.__doc__, parents=parents).set_defaults(
            run=handler
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledger_spark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    failures_df = options.run(spark, options)
    if failures_df is None or failures_df.isEmpty():
        return 0
    for portal_id, stage, reason in failures_df.orderBy("portal_id").take(
        _MAX_FAILURES_SHOWN
    ):
        _log.error("Portal %d failed in %s: %s", portal_id, stage, reason)
    _log.error("%d portal(s) failed in all", failures_df.count())
    return 1
