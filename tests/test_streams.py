"""Streams end with the same tables however their input is cut, ordered and interrupted."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledger_spark import catalog
from ledger_spark.sinks.store import Store
from ledger_spark.sources.tables import read_table, stream_table
from ledger_spark.streaming import archives, fetches, lines
from ledger_spark.streaming.running import RETENTION_SETTING, catch_up
from tests import odd_tables
from tests.builders import make_arrow_table, at, make_statement_line
from tests.support import assert_same_rows, collect_sorted_rows, settings

STREAMS = [
    (archives.consolidate_arrivals, "landing_files", "claims", []),
    (lines.distinct_claims, "statement_lines", "claims", []),
    (lines.claim_totals, "statement_lines", "state_totals", ["operator_registry"]),
    (lines.restated_totals, "statement_lines", "filing_totals", []),
    (lines.delivery_sessions, "statement_lines", "deliveries", []),
    (fetches.archive_sightings, "listing_pages", "sightings", []),
    (fetches.fetch_health, "listing_pages", "hours", []),
]


def append_to_feed(feed_dir, name, rows):
    folder = feed_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.mark.parametrize(
    "job, source, table, static", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_batches_and_stops_change_nothing(
    spark, tmp_path, odd_dir, job, source, table, static
):
    def run(data_dir, store_dir):
        others = [read_table(spark, odd_dir, name) for name in static]
        catch_up(
            job(
                stream_table(spark, data_dir, source, files_per_batch=1),
                store_dir,
                *others,
            )
        )
        return catalog.read_table(Store(spark, store_dir), table).drop("load_no")

    def stop_before(*_):
        raise InterruptedError

    def stop_after(*arguments):
        commit(*arguments)
        raise InterruptedError

    commit = Store.commit
    rows = odd_tables.build_tables()[source]
    feed = tmp_path / "feed"
    random.Random(9).shuffle(rows)
    for part, stop in enumerate([stop_after, stop_before]):
        append_to_feed(feed, source, rows[part::3])
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Store, "commit", stop)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                run(feed, tmp_path / "in_parts")
    append_to_feed(feed, source, rows[2::3])
    assert_same_rows(
        run(feed, tmp_path / "in_parts"),
        collect_sorted_rows(run(odd_dir, tmp_path / "at_once")),
    )
    assert Store(spark, tmp_path / "in_parts").version == 3


def test_a_late_line_unites_two_deliveries(spark, tmp_path):
    def deliveries(*minutes):
        append_to_feed(
            tmp_path,
            "statement_lines",
            [make_statement_line(0, minute=minute) for minute in minutes],
        )
        catch_up(
            lines.delivery_sessions(
                stream_table(spark, tmp_path, "statement_lines"), tmp_path / "out"
            )
        )
        stored = lines.DELIVERIES.read(Store(spark, tmp_path / "out"))
        return collect_sorted_rows(stored, "started_at", "line_count")

    assert deliveries(0, 60, 90.001) == [(at(0), 1), (at(60), 1), (at(90.001), 1)]
    assert deliveries(30) == [(at(0), 3), (at(90.001), 1)]


@pytest.mark.parametrize(
    "job, source, table, static", STREAMS, ids=[job.__name__ for job, *_ in STREAMS]
)
def test_a_long_stream_keeps_few_folders(
    spark, tmp_path, odd_dir, monkeypatch, job, source, table, static
):
    def run(data_dir, store_dir):
        others = [read_table(spark, odd_dir, name) for name in static]
        catch_up(
            job(
                stream_table(spark, data_dir, source, files_per_batch=1),
                store_dir,
                *others,
            )
        )
        return catalog.read_table(Store(spark, store_dir), table).drop("load_no")

    monkeypatch.setattr("ledger_spark.sinks.store.PIECES_PER_MERGE", 2)
    rows = odd_tables.build_tables()[source]
    for part in range(5):
        append_to_feed(tmp_path, source, rows[part::5])
    with settings(spark, {RETENTION_SETTING: "0"}):
        result = run(tmp_path, tmp_path / "out")
    assert_same_rows(result, collect_sorted_rows(run(odd_dir, tmp_path / "at_once")))
    in_force = Store(spark, tmp_path / "out").folders(table)
    assert len(list((tmp_path / "out" / table).iterdir())) == len(in_force) <= 3


@pytest.mark.parametrize(
    "job, source",
    [
        (lines.distinct_claims, "statement_lines"),
        (fetches.fetch_health, "listing_pages"),
    ],
)
def test_seen_ids_are_kept_on_disk_in_a_plain_session(
    spark, tmp_path, odd_dir, job, source
):
    writer = job(stream_table(spark.newSession(), odd_dir, source), tmp_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
