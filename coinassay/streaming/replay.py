"""Replay an archived table through a streaming job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coinassay.session import get_shuffle_partitions
from coinassay.sources.landing import read_landing_stream
from coinassay.sources.scratch import scratch_path
from coinassay.streaming.sinks import StreamRunner

_SPLIT_QUANTILE_ACCURACY = 100
_ROWS_PER_STATE_PARTITION = 500_000


def split_into_batches(
    df: DataFrame, order_col: Column, count: int = 3
) -> list[DataFrame]:
    """Split `df` into up to `count` batches by quantiles of a non-null numeric column."""
    quantiles = [i / count for i in range(1, count + 1)]
    upper_bounds = (
        df.agg(
            F.percentile_approx(order_col, quantiles, _SPLIT_QUANTILE_ACCURACY)
        ).first()[0]
        or []
    )
    batches, remaining_df = [], df
    for upper_bound in upper_bounds[:-1]:
        batches.append(remaining_df.filter(order_col <= upper_bound))
        remaining_df = df.filter(order_col > upper_bound)
    return [*batches, remaining_df]


def replay(
    batches: Sequence[DataFrame], start_query: Callable[..., StreamingQuery]
) -> None:
    """Write each batch to a landing directory and process it with `start_query(stream, run=...)`.

    The query stops after each batch and resumes from its checkpoint for the next, as it does
    under an hourly scheduler.
    """
    spark = batches[0].sparkSession
    replay_dir = scratch_path(spark, "replay")
    num_partitions = _state_partition_count(spark, batches[0].count() * len(batches))
    runner = StreamRunner(f"{replay_dir}/checkpoint", state_partitions=num_partitions)
    for batch_df in batches:
        batch_df.write.mode("append").parquet(f"{replay_dir}/landing")
        stream_df = read_landing_stream(spark, f"{replay_dir}/landing", batch_df.schema)
        start_query(stream_df, run=runner).awaitTermination()


def _state_partition_count(spark: SparkSession, num_rows: int) -> int:
    """Scale state partitions with the row count, since each writes files in every micro-batch."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_STATE_PARTITION
    )
    return min(target_partitions, get_shuffle_partitions(spark))
