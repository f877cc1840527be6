"""Queries that validate the feed and load it into the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.tiers import tier_or_default
from coinassay.jobs import backfill, ingest, recovery, refresh
from coinassay.jobs.load import RecordLoadBatch
from coinassay.operators import analytics, drift, payloads, records
from coinassay.plans.context import (
    FEED_AS_OF,
    STORE_AS_OF,
    open_tables,
    create_scratch_store,
)
from coinassay.schemas import COINS, IDENTITY_COLS, SNAPSHOT_VALUE_COLS
from coinassay.sources.scratch import scratch_path
from coinassay.sources.store import Store


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation result and record count, quarantining rejected payloads."""
    tables = open_tables(spark, data_dir)
    validated = ingest.validate_and_quarantine_payloads(
        create_scratch_store(tables), tables.payloads(), parse_records=False
    )
    return validated.select("payload_id", "run_id", "attempt", "verdict", "n_records")


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid payloads into typed records, each with its position in the listing."""
    return payloads.parse_feed_records(open_tables(spark, data_dir).payloads())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: keys that the provider adds, omits or sends as another type."""
    return drift.schema_drift(
        payloads.deduplicate_payloads(open_tables(spark, data_dir).payloads())
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed records mapped to the store schema, with their snapshot hour."""
    return records.clean_records(open_tables(spark, data_dir).records()).select(
        "ingest_seq",
        "coin_id",
        *IDENTITY_COLS,
        "snapshot_timestamp",
        *SNAPSHOT_VALUE_COLS
    )


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records missing an id, price or market cap, and return them with the reason."""
    batch = _create_feed_batch(spark, data_dir)
    batch.quarantine_dropped()
    return batch.store.dropped_records.read().select(
        "ingest_seq", "fetched_at", "id", "reason"
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched, cleaned and dropped records for each hour of the feed."""
    return records.batch_counts(open_tables(spark, data_dir).records())


def coins_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the coin table and return the updated table."""
    batch = _create_feed_batch(spark, data_dir)
    batch.write_coins()
    return batch.store.coins()


def snapshots_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append snapshots whose (coin, hour) key is not yet stored and return the appended rows."""
    batch = _create_feed_batch(spark, data_dir)
    batch.store.snapshot_table.append(batch.absent_snapshots())
    return batch.store.snapshot_table.appended()


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ingest on all raw payloads and return each run's status and counts."""
    tables = open_tables(spark, data_dir)
    return ingest.ingest(create_scratch_store(tables), tables.payloads()).runs


def replay_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained payloads of failed runs and return the recovery results per run."""
    tables = open_tables(spark, data_dir)
    return ingest.replay_failed_runs(create_scratch_store(tables), tables.payloads())


def ingest_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire feed in one call and read back the snapshot table."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    backfill.backfill(store, tables.records())
    return store.snapshot_table.read()


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed with a simulated restart and return each coin with its snapshot stats."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    recovery.simulate_backfill_restart(store, tables.records())
    return (
        store.coins()
        .join(analytics.coin_stats(store.snapshots()), "coin_id", "left")
        .select(*COINS.names, "n_snapshots", "first_snapshot", "last_snapshot")
        .fillna({"n_snapshots": 0})
    )


def store_bootstrap(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Bootstrap a new store from raw payloads and return each coin with its price and tier."""
    tables = open_tables(spark, data_dir)
    store = Store(spark, scratch_path(spark, "store"))
    refresh.bootstrap(store, tables.payloads(), tables.regulated(), as_of)
    coins = analytics.join_coin_metadata(
        analytics.summarize_coins(store.snapshots()), store.coins()
    )
    return analytics.join_labels(coins, store.labels()).select(
        *COINS.names,
        "n_snapshots",
        "price_usd",
        tier_or_default(F.col("tier")).alias("tier")
    )


def feed_to_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_AS_OF
) -> DataFrame:
    """Run end to end: load the feed, refresh the labels and return the analytics view."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    return refresh.load_and_score(store, tables.records(), tables.regulated(), as_of)


def coin_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored history per coin, then update the stats incrementally from the feed."""
    tables = open_tables(spark, data_dir)
    return refresh.update_coin_stats(create_scratch_store(tables), tables.records())


def _create_feed_batch(spark: SparkSession, data_dir: str) -> RecordLoadBatch:
    tables = open_tables(spark, data_dir)
    return RecordLoadBatch(create_scratch_store(tables), tables.records())
