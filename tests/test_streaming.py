"""Streaming tests for late, duplicate and out-of-order batches, with a restart after each batch."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coinassay import Tables
from coinassay.jobs.backfill import backfill
from coinassay.jobs.publish import build_analytics_view
from coinassay.plans import streams
from coinassay.plans.context import create_scratch_store
from coinassay.schemas import (
    COINS,
    FEED_PAYLOADS,
    FEED_RECORDS,
    LABELS,
    SNAPSHOT_KEY,
    SNAPSHOTS,
)
from coinassay.session import session_settings
from coinassay.sources.landing import read_landing_stream
from coinassay.sources.parted import PartitionedTable
from coinassay.streaming import analytics, dedup, feed, ingest, stablecoins
from coinassay.streaming.replay import split_into_batches, replay
from coinassay.streaming.sinks import (
    STATE_STORE_PROVIDER_KEY,
    StreamRunner,
    read_table,
    list_superseded_output,
)
from tests.compare import assert_same_table, run_reference_sql
from tests.rows import (
    AS_OF_TIME,
    at_hour,
    coin,
    make_df,
    label,
    make_listing_item,
    make_payload,
    make_record,
    make_snapshot,
    collect_sorted_tuples,
)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def make_record_batches(*batches: list[dict]) -> list:
    return [make_df(FEED_RECORDS, rows) for rows in batches]


def test_split_into_batches_preserves_rows_and_order(spark, odd_dir):
    records = Tables(spark, odd_dir).records()
    batches = [
        collect_sorted_tuples(df)
        for df in split_into_batches(records, F.col("ingest_seq"))
    ]
    assert all(batches)
    assert [row for rows in batches for row in rows] == collect_sorted_tuples(records)


def test_ingest_keeps_first_arrival_and_ignores_redeliveries(store):
    first_payload = make_payload(1, [make_listing_item("a", 1.0)], hours=5.5)
    invalid_payload = make_payload(2, "[]")
    earlier_fetch = make_payload(3, [make_listing_item("a", 2.0)], hours=5.1)
    late_payload = make_payload(
        4, [make_listing_item("a", 3.0, name="Renamed")], hours=-900
    )
    batches = [
        [first_payload, invalid_payload],
        [first_payload, invalid_payload, earlier_fetch, late_payload],
    ]
    replay(
        [make_df(FEED_PAYLOADS, rows) for rows in batches],
        partial(ingest.start_ingest, store_root=store.root.path),
    )
    assert collect_sorted_tuples(
        store.snapshots(), "snapshot_timestamp", "price_usd"
    ) == [
        (at_hour(-900), 3.0),
        (at_hour(5), 1.0),
    ]
    assert collect_sorted_tuples(store.coins(), "name") == [("Renamed",)]
    assert collect_sorted_tuples(store.rejected_payloads.read(), "payload_id") == [(2,)]
    assert (
        collect_sorted_tuples(store.runs(), "status", "rows_inserted")
        == [("success", 1)] * 2
    )


@pytest.mark.parametrize("cuts", [[[0, 1]], [[0], [1], [0]]])
def test_coin_table_is_unaffected_by_batch_boundaries_or_redelivery(store, cuts):
    payloads = [
        make_payload(1, [make_listing_item("a", name="Old")]),
        make_payload(2, [make_listing_item("a", name="New")], -300),
    ]
    batches = [
        make_df(FEED_PAYLOADS, [payloads[i] for i in indices]) for indices in cuts
    ]
    replay(batches, partial(ingest.start_ingest, store_root=store.root.path))
    assert collect_sorted_tuples(store.coins()) == [
        ("a", "SYM", "New", None, at_hour(0), at_hour(0))
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_dedup_emits_one_valid_record_per_coin_and_hour(spark, request, tables):
    folder = request.getfixturevalue(tables)
    deduplicated_df = streams.stream_hourly_dedup(spark, folder)
    valid_records = (
        run_reference_sql("valid_records", folder)
        .select(deduplicated_df.columns)
        .to_pylist()
    )
    valid_rows = {tuple(row.values()) for row in valid_records}
    actual_rows = collect_sorted_tuples(deduplicated_df)
    assert set(actual_rows) <= valid_rows
    assert [row[:2] for row in actual_rows] == sorted({row[:2] for row in valid_rows})


@pytest.mark.parametrize(
    ("lateness", "kept"), [(None, [1, 2, 4, 5]), ("1 day", [1, 2, 5])]
)
def test_dedup_drops_late_records_only_when_lateness_is_set(spark, out, lateness, kept):
    batches = make_record_batches(
        [make_record(1, 0.5, "a"), make_record(2, 100.5, "a")],
        [
            make_record(3, 100.1, "a"),
            make_record(4, 3, "a"),
            make_record(5, 99, "a"),
            make_record(1, 0.5, "a"),
        ],
    )
    replay(batches, partial(dedup.start_hourly_dedup, folder=out, lateness=lateness))
    assert collect_sorted_tuples(spark.read.parquet(out), "ingest_seq") == [
        (seq,) for seq in kept
    ]


def test_deduplicates_within_partition_before_shuffle(spark):
    duplicates_df = spark.range(5000, numPartitions=1).withColumn(
        "key", F.col("id") % 2
    )
    assert collect_sorted_tuples(
        dedup.deduplicate_before_shuffle(duplicates_df, ["key"])
    ) == [(0, 0), (1, 1)]


def test_analytics_are_independent_of_arrival_order(spark, odd_dir, out):
    tables = Tables(spark, odd_dir)
    unordered_batches = split_into_batches(
        tables.snapshots(), F.hash(*SNAPSHOT_KEY), count=2
    )
    replay(
        unordered_batches,
        partial(analytics.start_analytics, data=tables, folder=out, as_of=AS_OF_TIME),
    )
    assert_same_table(
        read_table(spark, out).toArrow(), run_reference_sql("coin_analytics", odd_dir)
    )


def test_streaming_analytics_match_batch_before_and_after_backfill(
    spark, odd_dir, tmp_path, out
):
    tables = Tables(spark, odd_dir)
    store = create_scratch_store(tables)
    runner = StreamRunner(str(tmp_path / "checkpoint"))

    def assert_stream_matches_batch() -> None:
        snapshots = store.snapshot_table.stream()
        analytics.start_analytics(
            snapshots, store, out, runner, AS_OF_TIME
        ).awaitTermination()
        assert_same_table(
            read_table(spark, out).toArrow(),
            build_analytics_view(store, AS_OF_TIME).toArrow(),
        )

    assert_stream_matches_batch()
    backfill(store, tables.records())
    assert_stream_matches_batch()


def test_analytics_count_snapshots_that_arrive_before_coin_metadata(
    spark, store, tmp_path, out
):
    def append_and_process_snapshot(hour: int) -> list:
        store.snapshot_table.append(make_df(SNAPSHOTS, [make_snapshot("a", hour)]))
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        analytics.start_analytics(
            store.snapshot_table.stream(), store, out, runner
        ).awaitTermination()
        return collect_sorted_tuples(read_table(spark, out), "coin_id", "n_snapshots")

    assert append_and_process_snapshot(0) == []
    store.coin_table.replace(make_df(COINS, [coin("a")]))
    assert append_and_process_snapshot(1) == [("a", 2)]


def test_stablecoin_watch_handles_late_and_duplicate_snapshots(spark, odd_dir, out):
    first_df, second_df = split_into_batches(
        Tables(spark, odd_dir).snapshots(), F.hash(*SNAPSHOT_KEY), count=2
    )
    batches = [first_df, second_df.union(second_df).union(first_df)]
    replay(batches, partial(stablecoins.start_stablecoin_watch, folder=out))
    actual = read_table(spark, out).drop("prices").toArrow()
    assert_same_table(actual, run_reference_sql("stream_stablecoin_watch", odd_dir))


def test_alerts_match_reference_when_labels_exceed_broadcast_threshold(
    spark, odd_dir, out
):
    tables = Tables(spark, odd_dir)

    def start_query(records, run):
        alerts = stablecoins.depeg_alerts(records, tables.labels(), broadcast_bytes=0)
        return run.upsert_into(alerts, out, ["coin_id", "alert_hour"])

    replay([tables.records()], start_query)
    assert_same_table(
        read_table(spark, out).toArrow(),
        run_reference_sql("stream_depeg_alerts", odd_dir),
    )


@pytest.mark.parametrize("name", ["stream_depeg_alerts", "stream_listing_sessions"])
def test_crash_after_write_does_not_duplicate_rows_on_restart(
    spark, odd_dir, tmp_path, out, monkeypatch, name
):
    tables = Tables(spark, odd_dir)
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    records = read_landing_stream(
        spark, str(Path(odd_dir) / "feed_records*"), FEED_RECORDS
    )
    start_query = {
        "stream_depeg_alerts": partial(
            stablecoins.start_depeg_alerts, labels=tables.labels()
        ),
        "stream_listing_sessions": feed.start_listing_sessions,
    }[name]
    start_query = partial(start_query, records, folder=out, run=runner)
    original_replace = PartitionedTable.replace

    def write_and_crash(table, df, notes):
        original_replace(table, df, notes)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "replace", write_and_crash)
        start_query().awaitTermination()
    start_query().awaitTermination()
    assert_same_table(
        read_table(spark, out).toArrow(), run_reference_sql(name, odd_dir)
    )


@pytest.mark.parametrize("chosen", [None, "HDFSBackedStateStoreProvider"])
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, odd_dir, tmp_path, out, chosen
):
    records = read_landing_stream(
        spark, str(Path(odd_dir) / "feed_records*"), FEED_RECORDS
    )
    provider_conf = {
        STATE_STORE_PROVIDER_KEY: f"org.apache.spark.sql.execution.streaming.state.{chosen}"
    }
    with session_settings(spark, provider_conf if chosen else {}):
        runner = StreamRunner(str(tmp_path / "checkpoint"), state_partitions=1)
        query = dedup.start_hourly_dedup(records, out, runner)
    query.awaitTermination()
    metrics = query.lastProgress.stateOperators[0].customMetrics
    assert any("rocksdb" in name for name in metrics) == (chosen is None)
    assert any(tmp_path.rglob("*.changelog")) == (chosen is None)


@pytest.mark.parametrize("table", ["summaries", "spells", "alerts"])
def test_single_coin_batch_rewrites_only_affected_partition(spark, store, out, table):
    coin_ids = [f"coin-{n}" for n in range(12)]
    records = [
        make_record(n, 24 * n, coin_id, 0.5) for n, coin_id in enumerate(coin_ids)
    ]
    batches, folder = (
        make_record_batches(records, [make_record(99, 1, coin_ids[0], 0.5)]),
        out,
    )
    if table == "summaries":
        snapshot_batches = [make_snapshot(coin_id, 0) for coin_id in coin_ids], [
            make_snapshot(coin_ids[0], 1)
        ]
        batches = [make_df(SNAPSHOTS, rows) for rows in snapshot_batches]
        folder = analytics.summary_folder(out)
    start_query = {
        "summaries": partial(analytics.start_analytics, data=store),
        "spells": feed.start_listing_sessions,
        "alerts": partial(
            stablecoins.start_depeg_alerts, labels=make_df(LABELS, map(label, coin_ids))
        ),
    }[table]
    replay(batches, partial(start_query, folder=out))

    rewritten_partitions, initial_partitions = sorted(
        len(list(write_dir.glob("part=*")))
        for write_dir in Path(folder).glob("write=*")
    )
    assert rewritten_partitions == 1 < initial_partitions
    assert read_table(spark, folder).select("coin_id").distinct().count() == len(
        coin_ids
    )
    assert (
        sum("/part=" in path for path in list_superseded_output(spark, folder, keep=1))
        == 1
    )
    assert list_superseded_output(spark, folder, keep=2) == []


def test_running_stream_processes_new_batches_with_configured_state_partitions(
    spark, tmp_path, out
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    runner = StreamRunner(
        str(tmp_path / "checkpoint"), every="100 milliseconds", state_partitions=2
    )
    records = read_landing_stream(spark, str(landing_dir), FEED_RECORDS)
    query = feed.start_feed_quality(records, out, runner)
    try:
        for batch_df in make_record_batches(
            [make_record(1, 0, "a")], [make_record(2, 0, None)]
        ):
            batch_df.write.mode("append").parquet(str(landing_dir))
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_sorted_tuples(read_table(spark, out), "fetched", "dropped_share")
        == [(2, 0.5)] * 4
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2


def test_late_record_merges_two_listing_sessions(spark, out):
    hour_past_gap = 25 + 1 / 3600
    batches = make_record_batches(
        [
            make_record(1, 0, "a"),
            make_record(2, 50, "a"),
            make_record(3, 0, "b"),
            make_record(4, hour_past_gap, "b"),
        ],
        [make_record(5, 25, "a")],
    )
    original_conf = spark.conf.getAll
    replay(batches, partial(feed.start_listing_sessions, folder=out))
    assert spark.conf.getAll == original_conf
    assert collect_sorted_tuples(read_table(spark, out)) == [
        ("a", at_hour(0), at_hour(50), 3),
        ("b", at_hour(0), at_hour(0), 1),
        ("b", at_hour(hour_past_gap), at_hour(hour_past_gap), 1),
    ]
