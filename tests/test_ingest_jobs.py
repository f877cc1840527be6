"""Tests for ingestion job output, idempotency, failure recovery and arbitrary batch splits."""

import pytest
from pyspark.sql import functions as F

from coinassay import Store, Tables
from coinassay.jobs import backfill, ingest, recovery, refresh
from coinassay.operators.classify import build_regulated_df
from coinassay.plans.context import create_scratch_store
from coinassay.schemas import FEED_PAYLOADS, FEED_RECORDS
from tests.compare import assert_same_table, run_reference_sql
from tests.rows import (
    AS_OF_TIME,
    at_hour,
    make_df,
    make_listing_item,
    make_payload,
    make_record,
    collect_sorted_tuples,
)


@pytest.fixture
def responses(spark):
    valid_payload = make_payload(
        2,
        [
            make_listing_item("a", 1.0),
            make_listing_item("a", 2.0),
            make_listing_item("b", None),
        ],
        run_id=1,
    )
    later_payload = make_payload(
        3,
        [make_listing_item("a", 3.0, name="Later"), make_listing_item("c")],
        hours=0.5,
    )
    payloads = [
        make_payload(1, "", http_status=500),
        valid_payload,
        valid_payload,
        later_payload,
        make_payload(4, "[]"),
    ]
    return make_df(FEED_PAYLOADS, payloads)


def fail(*_):
    raise OSError("disk full")


def assert_feed_fully_ingested(store: Store, folder: str) -> None:
    assert_same_table(
        store.coins().toArrow(), run_reference_sql("coins_upsert", folder)
    )
    assert_same_table(
        store.snapshot_table.read().toArrow(),
        run_reference_sql("ingest_backfill", folder),
    )
    dropped_df = store.dropped_records.read().select(
        "ingest_seq", "fetched_at", "id", "reason"
    )
    assert_same_table(
        dropped_df.toArrow(), run_reference_sql("dropped_records", folder)
    )


def test_ingest_writes_tables_quarantine_and_run_log_and_is_idempotent(
    store, responses
):
    report = ingest.ingest(store, responses)
    expected_runs = [(1, "success", 1), (3, "success", 1), (4, "failed", 0)]
    assert not report.succeeded
    assert (
        collect_sorted_tuples(store.runs(), "run_id", "status", "rows_inserted")
        == expected_runs
    )
    assert all(
        duration == round(duration, 2) > 0
        for (duration,) in collect_sorted_tuples(store.runs(), "duration_seconds")
    )

    rerun_report = ingest.ingest(store, responses.filter("run_id < 4"))
    assert rerun_report.succeeded
    assert collect_sorted_tuples(rerun_report.runs, "rows_inserted") == [(0,), (0,)]
    assert (
        collect_sorted_tuples(report.runs, "run_id", "status", "rows_inserted")
        == expected_runs
    )
    assert collect_sorted_tuples(store.snapshots(), "coin_id", "price_usd") == [
        ("a", 1.0),
        ("c", 10.0),
    ]
    assert collect_sorted_tuples(store.coins(), "coin_id", "name") == [
        ("a", "Later"),
        ("c", "Name"),
    ]
    assert collect_sorted_tuples(
        store.rejected_payloads.read(), "payload_id", "verdict", "body"
    ) == [
        (1, "http_error", ""),
        (4, "empty", "[]"),
    ]
    assert collect_sorted_tuples(
        store.dropped_records.read(), "payload_id", "position", "id", "reason"
    ) == [(2, 3, "b", "missing_price")]


def test_run_log_write_error_does_not_fail_ingest(
    store, responses, monkeypatch, caplog
):
    monkeypatch.setattr(store.log_table, "append", fail)
    assert ingest.ingest(store, responses.filter("run_id = 3")).succeeded
    assert store.snapshots().count() == 2
    assert "Could not write the run log" in caplog.text


def test_failed_load_logs_runs_as_failed_and_can_be_replayed(store, responses):
    failing_store = Store(store.spark, store.root.path)
    failing_store.snapshot_table.append = fail
    with pytest.raises(OSError, match="disk full"):
        ingest.ingest(failing_store, responses)
    expected_failures = [
        (run_id, "failed", 0, "OSError: disk full") for run_id in (1, 3, 4)
    ]
    columns = ("run_id", "status", "rows_inserted", "error_message")
    assert collect_sorted_tuples(store.runs(), *columns) == expected_failures

    assert collect_sorted_tuples(
        ingest.replay_failed_runs(store, responses.filter("run_id <> 1"))
    ) == [
        (1, "no_payload", None, 0),
        (3, "replayed", 3, 2),
        (4, "rejected", None, 0),
    ]
    assert collect_sorted_tuples(store.runs(), *columns) == sorted(
        [*expected_failures, (3, "success", 2, None)]
    )


def test_repeated_replay_and_ingest_do_not_revert_coin_rename(store):
    archived_df = make_df(
        FEED_PAYLOADS, [make_payload(2, [make_listing_item("a", name="Old")], run_id=1)]
    )
    ingest.ingest(store, make_df(FEED_PAYLOADS, [make_payload(1, "[]")]))
    assert collect_sorted_tuples(ingest.replay_failed_runs(store, archived_df)) == [
        (1, "replayed", 2, 1)
    ]
    ingest.ingest(
        store,
        make_df(
            FEED_PAYLOADS,
            [make_payload(3, [make_listing_item("a", name="New")], hours=1)],
        ),
    )

    assert collect_sorted_tuples(ingest.replay_failed_runs(store, archived_df)) == [
        (1, "replayed", 2, 0)
    ]
    assert collect_sorted_tuples(
        ingest.ingest(store, archived_df).runs, "coins_affected", "rows_inserted"
    ) == [(1, 0)]
    assert collect_sorted_tuples(store.coins()) == [
        ("a", "SYM", "New", None, at_hour(0), at_hour(1))
    ]


def test_backfill_scans_input_three_times(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = make_df(
        FEED_RECORDS, [make_record(1, 0, "a"), make_record(2, 0, None)]
    )
    for n_loads in (1, 2):
        backfill.backfill(store, records_df.mapInArrow(count_rows, FEED_RECORDS))
        assert rows_read.value == n_loads * 3 * 2


def test_backfill_without_valid_records_returns_zero_counts(store):
    assert backfill.backfill(
        store, make_df(FEED_RECORDS, [make_record(1, 0, None)])
    ) == (0, 0)


def test_upsert_overwrites_existing_coin_with_nulls_from_older_record(store):
    backfill.backfill(
        store, make_df(FEED_RECORDS, [make_record(1, 10, "a", image="a.png")])
    )
    backfill.backfill(
        store, make_df(FEED_RECORDS, [make_record(2, 3, "a", name=None, symbol=None)])
    )
    assert collect_sorted_tuples(store.coins()) == [
        ("a", "", None, None, at_hour(10), at_hour(10))
    ]


def test_backfill_is_idempotent(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    store = create_scratch_store(tables)
    first_load, second_load = (
        backfill.backfill(store, tables.records()) for _ in range(2)
    )
    n_valid = run_reference_sql("clean_records", odd_dir).num_rows
    assert first_load == (
        n_valid,
        run_reference_sql("snapshots_insert_new", odd_dir).num_rows,
    )
    assert second_load == (n_valid, 0)
    assert collect_sorted_tuples(store.log_table.appended(), "rows_inserted") == [
        (0,),
        (first_load.rows_inserted,),
    ]
    assert_feed_fully_ingested(store, odd_dir)


@pytest.mark.parametrize(("n_batches", "stop_in_batch"), [(2, 1), (4, 3)])
def test_restarted_backfill_matches_uninterrupted_backfill(
    spark, odd_dir, n_batches, stop_in_batch
):
    tables = Tables(spark, odd_dir)
    store = create_scratch_store(tables)
    recovery.simulate_backfill_restart(
        store, tables.records(), n_batches, stop_in_batch
    )

    assert_feed_fully_ingested(store, odd_dir)
    run_log = store.log_table.appended().orderBy("run_id").collect()
    failed_run = run_log.pop(stop_in_batch - 1)
    assert (failed_run.status, failed_run.rows_inserted) == ("failed", 0)
    assert failed_run.error_message.startswith("DrillStop: ")
    assert [entry.status for entry in run_log] == ["success"] * n_batches


def test_backfill_progress_is_tracked_per_input(store):
    for seq in (1, 2):
        records_df = make_df(FEED_RECORDS, [make_record(seq, 0, f"coin-{seq}")])
        assert backfill.backfill_in_batches(store, records_df, 1) == [(1, 1)]
    assert backfill.backfill_in_batches(store, records_df, 1) == []


def test_bootstrap_is_idempotent(spark, store, responses):
    def bootstrap_and_collect() -> list:
        refresh.bootstrap(
            store, responses, build_regulated_df(spark, ["a", "absent"]), AS_OF_TIME
        )
        return [
            collect_sorted_tuples(df)
            for df in (store.coins(), store.snapshots(), store.labels())
        ]

    assert bootstrap_and_collect() == bootstrap_and_collect()
    assert collect_sorted_tuples(store.labels(), "coin_id") == [("a",), ("absent",)]
    assert collect_sorted_tuples(
        spark.sql("SELECT coin_id, tier FROM v_coin_analytics")
    ) == [
        ("a", "TIER_1_CFTC"),
        ("c", "UNCLASSIFIED"),
    ]


def test_coin_stats_update_incrementally_without_rescanning_history(
    spark, odd_dir, monkeypatch
):
    tables = Tables(spark, odd_dir)
    store = create_scratch_store(tables)
    refresh.update_coin_stats(
        store, tables.records().filter(F.dayofmonth("fetched_at") % 2 == 0)
    )
    monkeypatch.setattr(store, "snapshots", fail)
    for _ in range(2):
        stats_df = refresh.update_coin_stats(store, tables.records())
        assert_same_table(
            stats_df.toArrow(), run_reference_sql("coin_stats_incremental", odd_dir)
        )
