"""Load a single batch of records into the store.

Two Parquet tables cannot be updated in one transaction, so loads are idempotent instead.
Coins are written first: a failure between the two writes leaves at worst coins without snapshots,
which the analytics view excludes, and a retry appends exactly the missing snapshots.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from coinassay.functions.times import day_bitmask, day_of
from coinassay.operators.merge import aggregate_batch_coins, merge_coins, new_snapshots
from coinassay.operators.records import FEED_ORDER, clean_records, dropped_records
from coinassay.schemas import SNAPSHOTS
from coinassay.session import run_concurrently
from coinassay.sources.parquet import empty_table
from coinassay.sources.scratch import stage_to_scratch
from coinassay.sources.store import Store

logger = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Counts of a load's valid records (including duplicates) and inserted snapshots."""

    coins_affected: int
    rows_inserted: int


class BatchStats(NamedTuple):
    """Count, min and max fetch time, and day bitmask of a batch's valid records."""

    n_valid: int
    first: datetime | None
    last: datetime | None
    day_bits: int | None


class RecordLoadBatch:
    """A batch of raw records to load into a store.

    `order` lists the columns that determine the order in which records are applied. Excluding
    `fetched_at`, they must form a unique key. A load scans `raw` three times with column pruning,
    which for Parquet is cheaper than caching every column. Stage `raw` first if it is expensive
    to compute.
    """

    def __init__(self, store: Store, raw: DataFrame, order: Sequence[str] = FEED_ORDER):
        self.store = store
        self.raw = raw
        self.order = order
        self.clean = clean_records(raw)

    def load(self) -> LoadCounts:
        """Quarantine invalid records, upsert the coins, then append the new snapshots."""
        rows_inserted = self.store.snapshot_table.append(self.prepare())
        counts = LoadCounts(self.extent.n_valid, rows_inserted)
        logger.info("Loaded %d valid records, which added %d snapshots.", *counts)
        return counts

    def prepare(self, keep: Sequence[str] = ()) -> DataFrame:
        """Upsert the coins, quarantine invalid records, and return the snapshots to append."""
        run_concurrently(self.store.spark, [self.write_coins, self.quarantine_dropped])
        return self.absent_snapshots(keep)

    def quarantine_dropped(self) -> None:
        """Quarantine full invalid records with their drop reason, skipping any already quarantined."""
        quarantine = self.store.dropped_records
        dropped = dropped_records(self.raw)
        key_cols = [name for name in self.order if name != "fetched_at"]
        # Stage the records because deduplicating against an existing quarantine reads them twice.
        quarantine.append_unseen(
            stage_to_scratch(dropped, "dropped") if quarantine.exists() else dropped,
            key_cols,
        )

    def write_coins(self) -> None:
        """Upsert this batch by rewriting the coin table, and collect batch stats in the same pass.

        `observe` is slow, so it runs on the per-coin aggregates rather than on every record.
        """
        observation = Observation()
        batch_coins = aggregate_batch_coins(
            self.clean, self.order, *_record_stats_aggregates()
        )
        observed = batch_coins.observe(
            observation, *_batch_stats_aggregates(*BatchStats._fields)
        )
        self.store.coin_table.replace(merge_coins(self.store.coins(), observed))
        # Spark reports no metrics for a plan branch that it has pruned as empty.
        if (metrics := observation.get).get("n_valid"):
            self.extent = BatchStats(**metrics)

    def absent_snapshots(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return snapshots not yet in the store, comparing only against the days in this batch."""
        n_valid, first_fetch, last_fetch, day_bits = self.extent
        if n_valid:
            first_hour = first_fetch.replace(minute=0, second=0, microsecond=0)
            existing = self.store.snapshot_table.between(
                first_hour, last_fetch, day_bits
            )
        else:
            existing = empty_table(self.store.spark, SNAPSHOTS)
        return new_snapshots(existing, self.clean, self.order, keep)

    @cached_property
    def extent(self) -> BatchStats:
        """Batch statistics. Requires an extra scan unless `write_coins` already collected them."""
        ((n_valid, *other_stats),) = self.clean.agg(
            *_record_stats_aggregates()
        ).collect()
        return BatchStats(n_valid or 0, *other_stats)


def _batch_stats_aggregates(*cols: Column | str) -> list[Column]:
    """Return the aggregate expressions for `BatchStats`, which can also merge partial results."""
    agg_funcs = F.sum, F.min, F.max, F.bit_or
    return [
        agg_func(col).alias(name)
        for agg_func, col, name in zip(agg_funcs, cols, BatchStats._fields)
    ]


def _record_stats_aggregates() -> list[Column]:
    fetched_at = F.col("fetched_at")
    return _batch_stats_aggregates(
        F.lit(1), fetched_at, fetched_at, day_bitmask(day_of(fetched_at))
    )
