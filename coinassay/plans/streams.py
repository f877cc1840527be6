"""Queries that replay a table through a streaming job and return its output table.

The input arrives in several batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinassay.functions.times import hour_number
from coinassay.plans.context import STORE_AS_OF, open_tables, create_scratch_store
from coinassay.sources.scratch import scratch_path
from coinassay.sources.tables import Tables
from coinassay.streaming import analytics, dedup, feed, ingest, stablecoins
from coinassay.streaming.replay import split_into_batches, replay
from coinassay.streaming.sinks import read_table


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw payloads as they arrive and return the snapshots appended to the store."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    batches = split_into_batches(tables.payloads(), F.col("payload_id"))
    replay(batches, partial(ingest.start_ingest, store_root=store.root.path))
    return store.snapshot_table.appended()


def stream_hourly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the live feed to one record per coin and hour."""
    output_dir = scratch_path(spark, "hourly-quotes")
    replay(
        _record_batches(open_tables(spark, data_dir)),
        partial(dedup.start_hourly_dedup, folder=output_dir),
    )
    return spark.read.parquet(output_dir)


def stream_analytics(
    spark: SparkSession, data_dir: str, as_of: datetime = STORE_AS_OF
) -> DataFrame:
    """Refresh the analytics table after each batch of snapshots and return the final table."""
    tables = open_tables(spark, data_dir)
    start_query = partial(analytics.start_analytics, data=tables, as_of=as_of)
    return _replay_and_read_table(spark, _snapshot_batches(tables), start_query)


def stream_depeg_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per stablecoin and hour in which the live feed shows a depeg."""
    tables = open_tables(spark, data_dir)
    start_query = partial(stablecoins.start_depeg_alerts, labels=tables.labels())
    return _replay_and_read_table(spark, _record_batches(tables), start_query)


def stream_stablecoin_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each coin's stablecoin status from its 24 latest snapshots as they arrive."""
    batches = _snapshot_batches(open_tables(spark, data_dir))
    return _replay_and_read_table(
        spark, batches, stablecoins.start_stablecoin_watch
    ).drop("prices")


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of invalid feed records over a one-day window sliding every six hours."""
    return _replay_and_read_table(
        spark, _record_batches(open_tables(spark, data_dir)), feed.start_feed_quality
    )


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the live feed into periods in which each coin was continuously listed."""
    return _replay_and_read_table(
        spark,
        _record_batches(open_tables(spark, data_dir)),
        feed.start_listing_sessions,
    )


def _record_batches(tables: Tables) -> list[DataFrame]:
    return split_into_batches(tables.records(), F.col("ingest_seq"))


def _snapshot_batches(tables: Tables) -> list[DataFrame]:
    return split_into_batches(
        tables.snapshots(), hour_number(F.col("snapshot_timestamp"))
    )


def _replay_and_read_table(
    spark: SparkSession,
    deliveries: list[DataFrame],
    start: Callable[..., StreamingQuery],
) -> DataFrame:
    output_dir = scratch_path(spark, "stream-table")
    replay(deliveries, partial(start, folder=output_dir))
    return read_table(spark, output_dir)
