"""Backfill parsed feed records in a single run or in resumable batches."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.functions.times import age_days, timestamp_literal
from coinassay.jobs.load import RecordLoadBatch, LoadCounts
from coinassay.jobs.run_log import logged_load
from coinassay.sources.scratch import stage_to_scratch
from coinassay.sources.store import Store


def backfill(store: Store, records: DataFrame) -> LoadCounts:
    """Load records spanning any number of hours as one logged run. The load is idempotent."""
    with logged_load(store) as run_log:
        counts = RecordLoadBatch(store, records).load()
        run_log.success(counts.rows_inserted)
    return counts


def backfill_in_batches(
    store: Store, records: DataFrame, n_batches: int
) -> list[LoadCounts]:
    """Load records oldest first in equal time intervals and return the counts per loaded batch.

    Each completed batch writes a marker file to the store, keyed by a fingerprint of the input.
    Rerunning after an interruption skips the completed batches and retries the interrupted one.
    """
    fetched_at = F.col("fetched_at")
    min_ts, max_ts, fingerprint = records.agg(
        F.min(fetched_at),
        F.max(fetched_at),
        F.sum(F.xxhash64("ingest_seq", fetched_at).cast("decimal(38,0)")),
    ).first()
    if min_ts is None:
        return []

    progress_dir = store.root / "progress" / f"backfill_{fingerprint}"
    markers = {
        index: progress_dir / f"{index + 1}_of_{n_batches}"
        for index in range(n_batches)
    }
    pending_batches = [
        index for index, marker in markers.items() if not marker.exists()
    ]
    batch_col = F.col("batch")
    batched_df = records.withColumn(
        "batch", _time_bucket_index(fetched_at, min_ts, max_ts, n_batches)
    )
    if len(pending_batches) > 1:
        # Stage the input once, partitioned by batch, to avoid a full scan for every batch.
        batched_df = stage_to_scratch(
            batched_df.filter(batch_col.isin(pending_batches)),
            "backlog",
            partition_by="batch",
        )

    batch_counts = []
    for index in pending_batches:
        batch_counts.append(
            backfill(store, batched_df.filter(batch_col == index).drop("batch"))
        )
        markers[index].write_text()
    return batch_counts


def _time_bucket_index(
    time: Column, start: datetime, end: datetime, n_buckets: int
) -> Column:
    """Return the zero-based index of `time` in `n_buckets` equal intervals from `start` to `end`."""
    fraction = F.try_divide(
        age_days(timestamp_literal(start), time),
        F.lit((end - start) / timedelta(days=1)),
    )
    return F.least(F.floor(fraction * n_buckets), F.lit(n_buckets - 1))
