"""Tests for persistent tables, file I/O and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit

from ledger_spark import storage
from ledger_spark.operators.skew import BROADCAST_LIMIT_SETTING
from ledger_spark.scratch import SHARED_FOLDER_SETTING, materialize, new_scratch_path
from ledger_spark.sinks.store import PIECES_PER_MERGE, RetentionPolicy, Store
from ledger_spark.sinks.upsert import KeyedTable
from tests.support import collect_sorted_rows, settings


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("value").alias("value"))


SUMS = KeyedTable("sums", ["id"], add_up)


def make_ones_df(spark, *bounds):
    return spark.range(*bounds).withColumn("value", lit(1))


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("a", spark.range(1))
    store.append("b", spark.range(1))
    assert "a" not in Store(spark, tmp_path)
    store.commit()
    for should_commit in (False, True):
        store = Store(spark, tmp_path)
        assert (
            collect_sorted_rows(store.read("a"))
            == collect_sorted_rows(store.read("b"))
            == [(0,)]
        )
        store.replace("a", spark.range(5, 6))
        store.append("b", spark.range(5, 6))
        if should_commit:
            store.commit()
    store = Store(spark, tmp_path)
    assert (
        collect_sorted_rows(store.read("a")),
        collect_sorted_rows(store.read("b")),
    ) == ([(5,)], [(0,), (5,)])


def test_commit_deletes_no_files_by_default(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "notes.txt").write_text("kept")
    for _ in range(2):
        existing_paths = set(tmp_path.rglob("*"))
        store = Store(spark, tmp_path)
        store.replace("a", spark.range(3))
        store.commit()
        assert existing_paths < set(tmp_path.rglob("*"))


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000000"])
def test_upsert_reads_input_once_and_writes_only_changed_rows(
    spark, tmp_path, broadcast_limit
):
    rows_read = spark.sparkContext.accumulator(0)

    @arrow_udf("bigint")
    def count_rows_read(ids):
        rows_read.add(len(ids))
        return ids

    store = Store(spark, tmp_path)
    SUMS.upsert(store, make_ones_df(spark, 1000))
    existing_files = set(tmp_path.rglob("*.parquet"))
    SUMS.upsert(
        store, make_ones_df(spark, 999, 1001).withColumn("id", count_rows_read("id"))
    )
    new_files = set(tmp_path.rglob("*.parquet")) - existing_files
    assert (
        sum(pq.read_metadata(file).num_rows for file in new_files)
        == rows_read.value
        == 2
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        assert collect_sorted_rows(SUMS.read(store)) == [
            (n, 1 + (n == 999)) for n in range(1001)
        ]
    with pytest.raises(ValueError, match="holds changes"):
        store.read(SUMS.name)


def test_merge_on_read_applies_only_to_changed_keys(spark, tmp_path):
    def count_merges(rows):
        return rows.groupBy("id").agg((F.max("value") + 1).alias("value"))

    store = Store(spark, tmp_path)
    table = KeyedTable("t", ["id"], count_merges)
    table.upsert(store, spark.range(100).withColumn("value", lit(0)))
    table.upsert(store, spark.range(3).withColumn("value", lit(0)))
    assert collect_sorted_rows(table.read(store).groupBy("value").count()) == [
        (1, 97),
        (2, 3),
    ]


def test_compaction_merges_small_segments_without_rewriting_large_segment(
    spark, tmp_path
):
    def load_batch(rows, retention=None):
        store = Store(spark, tmp_path, retention)
        store.append("log", rows)
        SUMS.upsert(store, rows)
        store.commit()
        return store

    load_batch(make_ones_df(spark, 200_000))
    initial_store = load_batch(make_ones_df(spark, 3))
    retention = RetentionPolicy(seconds=0)
    existing_folders = set(tmp_path.glob("*/v*"))
    for _ in range(2 * PIECES_PER_MERGE):
        store = load_batch(make_ones_df(spark, 3), retention)
        assert (
            max(len(store.folders(table)) for table in store.tables) <= PIECES_PER_MERGE
        )
    assert [store.folders(name)[0] for name in store.tables] == [
        initial_store.folders(name)[0] for name in initial_store.tables
    ]
    assert (
        store.read("log").count()
        == SUMS.read(store).agg(F.sum("value")).first()[0]
        == 200_051
    )
    folders = [folder for table in store.tables for folder in store.folders(table)]
    active_folders = {Path(storage.resolve_filesystem(folder)[1]) for folder in folders}
    assert set(tmp_path.glob("*/v*")) == active_folders | existing_folders


def test_superseded_segment_stays_readable_during_retention_period(spark, tmp_path):
    store = Store(spark, tmp_path, RetentionPolicy(seconds=3600))
    superseded_df = store.replace("t", spark.range(3))
    store.replace("t", spark.range(5))
    store.commit()
    assert superseded_df.count() == 3


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(40):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit()


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


def test_file_write_is_atomic(spark, tmp_path):
    name = "1T2025%20 (cópia).zip?v=1#a.gz"
    location = f"{storage.qualify_path(spark, tmp_path)}/new/{name}"
    with storage.whole_file(location) as stream:
        stream.write(b"content")
        assert not (tmp_path / "new" / name).exists()
    assert (
        (tmp_path / "new" / name).read_bytes()
        == storage.read_bytes(location)
        == b"content"
    )


def test_commit_file_is_idempotent_but_fails_on_missing_staging_file(spark, tmp_path):
    location = f"{storage.qualify_path(spark, tmp_path)}/claims.csv"
    with storage.new_draft(location) as (stream, staging_path):
        stream.write(b"content")
    for _ in range(2):
        storage.commit_file(staging_path, location)
    assert storage.read_bytes(location) == b"content"
    with pytest.raises(OSError):
        storage.commit_file(staging_path, f"{location}.other")


def test_materialize_writes_to_shared_folder(spark):
    shared_uri = Path(spark.conf.get(SHARED_FOLDER_SETTING)).as_uri()
    assert all(
        file.startswith(shared_uri) for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
