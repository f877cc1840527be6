"""Tests that compaction reduces file counts and preserves rows for all readers, even if interrupted."""

import shutil
from pathlib import Path

import duckdb
import pytest

from coinassay import Store, Tables
from coinassay.jobs.backfill import backfill
from coinassay.jobs.compact import compact, count_files_per_day
from coinassay.jobs.publish import publish_database
from coinassay.jobs.refresh import update_coin_stats
from coinassay.plans.store import store_compaction
from coinassay.schemas import FEED_RECORDS, SNAPSHOTS
from coinassay.sources import catalog
from coinassay.sources.parted import PartitionedTable
from coinassay.streaming.sinks import StreamRunner
from tests.compare import assert_same_table, run_reference_sql
from tests.rows import (
    coin,
    make_df,
    make_record,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)

DAYS = ["2026-04-01", "2026-04-02", "2026-04-03"]


def load(store: Store, coin_id: str, *hours: int) -> None:
    store.snapshot_table.append(
        make_df(SNAPSHOTS, [make_snapshot(coin_id, hour) for hour in hours])
    )


def get_daily_file_counts(store: Store) -> list[int]:
    return [
        file_count
        for _, file_count in collect_sorted_tuples(
            count_files_per_day(store.snapshots())
        )
    ]


@pytest.fixture
def loaded(spark, tmp_path) -> Store:
    tables = {
        "coins": [coin("a")],
        "price_snapshots": [make_snapshot("a", 0), make_snapshot("a", 24)],
    }
    export = Tables(spark, write_tables(tmp_path / "export", **tables))
    store = Store.from_export(export, str(tmp_path / "store"))
    for coin_id in "bcd":
        load(store, coin_id, 25, 50)
    return store


def test_compaction_rewrites_only_partitions_with_new_rows(loaded):
    original_rows = collect_sorted_tuples(loaded.snapshots())
    assert get_daily_file_counts(loaded) == [1, 4, 3]
    assert compact(loaded) == DAYS
    assert (
        collect_sorted_tuples(loaded.snapshots()),
        get_daily_file_counts(loaded),
    ) == (original_rows, [1, 1, 1])
    assert compact(loaded) == []

    previous_files = set(loaded.snapshots().inputFiles())
    overlapping_records = make_df(
        FEED_RECORDS,
        [make_record(1, 0, "a"), make_record(2, 50, "b"), make_record(3, 51, "b")],
    )
    assert backfill(loaded, overlapping_records).rows_inserted == 1
    assert compact(loaded) == DAYS[2:]
    assert len(previous_files & set(loaded.snapshots().inputFiles())) == 2
    assert loaded.snapshots().count() == len(original_rows) + 1


def test_compaction_splits_large_partition_into_multiple_files(store):
    snapshots = [make_snapshot(f"coin-{n}", n // 90 * 24) for n in range(99)]
    store.snapshot_table.append(make_df(SNAPSHOTS, snapshots))
    compact(store, rows_per_file=40, steps=1)
    assert (get_daily_file_counts(store), store.snapshots().count()) == ([3, 1], 99)


def test_interrupted_compaction_preserves_rows_and_skips_completed_days_on_restart(
    loaded, monkeypatch
):
    original_rows = collect_sorted_tuples(loaded.snapshots())
    original_write = PartitionedTable.write
    completed_writes = []

    def fail_after_second_write(table, df, name):
        original_write(table, df, name)
        completed_writes.append(name)
        if len(completed_writes) == 2:
            raise OSError("power cut")

    monkeypatch.setattr(PartitionedTable, "write", fail_after_second_write)
    with pytest.raises(OSError, match="power cut"):
        compact(loaded)
    reopened = Store(loaded.spark, loaded.root.path)
    assert collect_sorted_tuples(reopened.snapshots()) == original_rows
    compact(reopened)
    assert (
        collect_sorted_tuples(reopened.snapshots()),
        get_daily_file_counts(reopened),
        len(completed_writes),
    ) == (original_rows, [1, 1, 1], 3)


def test_streams_and_sql_read_each_row_once_after_compaction_and_cleanup(
    spark, loaded, tmp_path
):
    def run_stream_and_collect(name: str) -> list[tuple]:
        checkpoint_dir = str(tmp_path / f"{name}-progress")
        output_dir = str(tmp_path / name)
        stream_df = loaded.snapshot_table.stream(checkpoint_dir)
        StreamRunner(checkpoint_dir).append_to(stream_df, output_dir).awaitTermination()
        return collect_sorted_tuples(spark.read.parquet(output_dir))

    publish_database(loaded, "compacting")
    assert len(run_stream_and_collect("early")) == 8
    compact(loaded)
    superseded = loaded.superseded_versions(keep=1)
    assert [Path(path).parent.name for path in superseded] == ["price_snapshots"] * 3
    for path in superseded[:2]:
        shutil.rmtree(path)

    for hour in (26, 27):
        load(loaded, "e", hour)
        assert (
            run_stream_and_collect("early")
            == run_stream_and_collect("late")
            == collect_sorted_tuples(loaded.snapshot_table.read())
        )
        compact(loaded)
    table = catalog.list_tables(spark, "compacting")["price_snapshots"]
    assert collect_sorted_tuples(table) == run_stream_and_collect("late")
    assert table.count() == 10


def test_superseded_versions_include_old_coin_stats(store):
    update_coin_stats(store, make_df(FEED_RECORDS, [make_record(1, 0, "a")]))
    assert store.superseded_versions(keep=1) == [
        f"{store.root.path}/coin_stats/v0000000001"
    ]


def test_compaction_report_matches_backfill_totals(spark, odd_dir):
    report = store_compaction(spark, odd_dir)
    with duckdb.connect() as conn:
        conn.register("snapshots", run_reference_sql("ingest_backfill", odd_dir))
        expected = conn.sql("""
            SELECT snapshot_timestamp::DATE AS "day", count(*) AS n_snapshots,
                count(DISTINCT coin_id) AS n_coins, count(DISTINCT snapshot_timestamp) AS n_hours,
                sum(price_usd) AS price_sum, sum(market_cap) AS cap_sum,
                coalesce(sum(volume_24h), 0) AS volume_sum
            FROM snapshots GROUP BY 1
            """).to_arrow_table()
    assert_same_table(report.drop("files_before", "files_after").toArrow(), expected)
    files_before, files_after = zip(
        *collect_sorted_tuples(report, "files_before", "files_after")
    )
    assert max(files_before) > 1 and set(files_after) == {1}
