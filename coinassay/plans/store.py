"""Store lifecycle queries: reader-visible state across loads, and table maintenance."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay.functions.flags import FLAGS
from coinassay.functions.times import hour_number
from coinassay.jobs.backfill import backfill
from coinassay.jobs.classify import classify
from coinassay.jobs.compact import compute_control_totals, count_files_per_day
from coinassay.jobs.drilldown import DrilldownRequest, drill_down
from coinassay.jobs.ingest import ingest
from coinassay.jobs.publish import publish_database, write_release
from coinassay.jobs.recovery import simulate_compaction_restart
from coinassay.operators.audit import stack
from coinassay.operators.reports import flag_table
from coinassay.plans.context import (
    FEED_AS_OF,
    STORE_AS_OF,
    open_tables,
    create_scratch_store,
)
from coinassay.sources.scratch import scratch_path, stage_to_scratch

logger = logging.getLogger(__name__)

# A pattern search, a tier filter as of days after the last snapshot, and a coin lookup before it.
EXAMPLE_REQUESTS = (
    DrilldownRequest(pattern="^wrapped|dollar", as_of=FEED_AS_OF),
    DrilldownRequest(
        tier_display="Tier 3: Mid-cap", as_of=datetime(2026, 5, 1, 12, 30)
    ),
    DrilldownRequest(coin_id="brightcairn", as_of=datetime(2026, 4, 20)),
)
_READER_COLUMNS = (
    "coin_id",
    "symbol",
    "name",
    "first_seen_at",
    "latest_snapshot",
    "price_usd",
    "market_cap",
    "volume_24h",
    "n_snapshots",
    "tier_display",
    *FLAGS,
)


def live_analytics_view(
    spark: SparkSession, data_dir: str, database: str = "coinassay_live"
) -> DataFrame:
    """Query the SQL view initially and after ingest, a ten-day advance, backfill and labelling."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    view = publish_database(store, database, STORE_AS_OF)
    stages = (
        lambda: None,
        lambda: ingest(store, tables.payloads()),
        lambda: publish_database(store, database, FEED_AS_OF),
        lambda: backfill(store, tables.records()),
        lambda: classify(store, tables.regulated(), FEED_AS_OF),
    )
    results = {}
    for stage_id, run_stage in enumerate(stages, start=1):
        run_stage()
        results[stage_id] = stage_to_scratch(
            spark.sql(f"SELECT {', '.join(_READER_COLUMNS)} FROM {view}"), "seen"
        )
    write_release(
        scratch_path(spark, "dashboard"), {"flag_counts": flag_table(spark.table(view))}
    )
    return stack(results, "stage")


def store_drilldown(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[DrilldownRequest] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """Load the feed, look up coins by pattern, tier or id, and return their seven-day details."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    backfill(store, tables.records())
    results = {
        n: drill_down(store, request) for n, request in enumerate(requests, start=1)
    }
    return stack(results, "request")


def store_compaction(spark: SparkSession, data_dir: str, loads: int = 4) -> DataFrame:
    """Load the feed in interleaved batches, compact with one restart, and return daily totals."""
    tables = open_tables(spark, data_dir)
    store = create_scratch_store(tables)
    batch_key = F.pmod(hour_number(F.col("fetched_at")), F.lit(loads))
    # Stage the feed partitioned by batch so that partition pruning avoids a full scan per load.
    feed = stage_to_scratch(
        tables.records().withColumn("turn", batch_key), "feed", partition_by="turn"
    )
    for batch_id in range(loads):
        backfill(store, feed.filter(F.col("turn") == batch_id).drop("turn"))

    files_before = count_files_per_day(store.snapshots()).toDF("day", "files_before")
    simulate_compaction_restart(store)
    logger.info("No longer needed: %s", store.superseded_versions(keep=1))
    files_after = count_files_per_day(store.snapshots()).toDF("day", "files_after")
    daily_metrics = (
        compute_control_totals(store.snapshots()),
        files_before,
        files_after,
    )
    return reduce(lambda left, right: left.join(right, "day"), daily_metrics)
