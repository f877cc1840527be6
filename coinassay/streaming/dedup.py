"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinassay.functions.times import hour_number
from coinassay.operators.records import clean_records
from coinassay.schemas import SNAPSHOT_KEY
from coinassay.session import runs_in_tasks
from coinassay.streaming.sinks import StreamRunner

_SECONDS_PER_HOUR = 3600


def deduplicate_before_shuffle(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch of a task.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before the
    shuffle, so every row of a hot key would be sent to a single task.
    """
    return df.mapInArrow(
        lambda batches: _keep_first_per_key(batches, list(key)), df.schema
    )


def hourly_quotes(records: DataFrame, lateness: str | None = None) -> DataFrame:
    """Return one valid record per coin and hour, from the first micro-batch that contains one.

    By default state is kept indefinitely, so late records are never dropped. Setting `lateness`,
    e.g. `3 days`, adds a watermark that bounds the state and drops records for older hours.
    """
    output_cols = [*SNAPSHOT_KEY, "ingest_seq", "price_usd", "market_cap"]
    quotes_df = deduplicate_before_shuffle(
        clean_records(records).select(output_cols), SNAPSHOT_KEY
    )
    if lateness is None:
        return quotes_df.dropDuplicates(SNAPSHOT_KEY)
    # Watermarks require a timezone-aware timestamp.
    hour = F.timestamp_seconds(
        hour_number(F.col("snapshot_timestamp")) * _SECONDS_PER_HOUR
    )
    watermarked_df = quotes_df.withColumn("hour", hour).withWatermark("hour", lateness)
    return watermarked_df.dropDuplicates(["coin_id", "hour"]).drop("hour")


def start_hourly_dedup(
    records: DataFrame, folder: str, run: StreamRunner, lateness: str | None = None
) -> StreamingQuery:
    """Start a query that appends `hourly_quotes` to Parquet files in `folder` exactly once."""
    return run.append_to(hourly_quotes(records, lateness), folder)


@runs_in_tasks
def _keep_first_per_key(
    batches: Iterator[pa.RecordBatch], key: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(key)).append_column(
            "row", [np.arange(len(batch))]
        )
        first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())
