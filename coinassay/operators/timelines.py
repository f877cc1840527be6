"""Ordered per-key window functions that tolerate arbitrary key skew.

Spark processes each window partition in a single task. That is fine for a coin's snapshots, which
are limited to one per hour, but not for the raw records of a continuously polled coin. Hot keys
are therefore isolated and range-partitioned into slices, while the other keys need one shuffle.

The task count is derived from the row count. Adaptive query execution (AQE) would use compressed
shuffle bytes, but a timeline takes about twenty times as much memory once hashed and sorted.
"""

import math
from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import materialize

HOT_KEY_ROWS = 10_000

# This many feed records use a few hundred megabytes of memory in a task.
MAX_ROWS_PER_TASK = 250_000

_SLICE_COL = "_slice"


class Timeline:
    """Window functions for keys that each fit in one task. `order` must be unique within a key."""

    def __init__(self, key: str, order: Sequence[str]):
        self.key = key
        self.order = order
        self._window = Window.partitionBy(key).orderBy(*order)

    def with_neighbours(
        self, df: DataFrame, lag_value: Column, lead_value: Column
    ) -> DataFrame:
        """Add the prior row's `lag_value` as `previous` and the next's `lead_value` as `following`.

        Both must be non-null, since null means "no such row"; wrap a nullable value in a struct.
        """
        neighbours = {"previous": F.lag(lag_value), "following": F.lead(lead_value)}
        return df.withColumns(
            {name: f.over(self._window) for name, f in neighbours.items()}
        )

    def with_running_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add a per-key running count of rows matching `condition`, including the current row."""
        return self._with_running(
            df, output_col, F.when(condition, 1).otherwise(0), F.sum, add
        )

    def with_running_max(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add a per-key running maximum of `value`, including the current row."""
        return self._with_running(df, output_col, value, F.max, F.greatest)

    def per_group(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        **values: tuple[Callable, Column],
    ) -> DataFrame:
        """Aggregate by key and `group_cols`. Each value pairs min, max or sum with a column."""
        agg_exprs = (
            agg_func(value).alias(name) for name, (agg_func, value) in values.items()
        )
        return df.groupBy(self.key, *group_cols).agg(*agg_exprs)

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable,
        merge_func: Callable,
    ) -> DataFrame:
        """Add a running `agg_func` of `value`. `merge_func` combines two partial results."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(output_col, agg_func(value).over(running_window))


class _SlicedTimeline(Timeline):
    """Evaluates windows within each slice, using one summary row per slice to bridge boundaries.

    There are at most three slices per task, so the summaries are small enough to broadcast.
    """

    def __init__(self, key: str, order: Sequence[str], num_tasks: int):
        super().__init__(key, order)
        self._tasks = num_tasks
        self._window = Window.partitionBy(key, _SLICE_COL).orderBy(*order)
        self._slices = Window.partitionBy(key).orderBy(_SLICE_COL)

    def with_neighbours(
        self, df: DataFrame, lag_value: Column, lead_value: Column
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        boundary_values = self._per_slice(
            df,
            F.lag(F.max_by(lag_value, sort_key)).over(self._slices).alias("_before"),
            F.lead(F.min_by(lead_value, sort_key)).over(self._slices).alias("_after"),
        )
        return (
            self._attach(
                super().with_neighbours(df, lag_value, lead_value), boundary_values
            )
            .withColumn("previous", F.coalesce("previous", "_before"))
            .withColumn("following", F.coalesce("following", "_after"))
            .drop("_before", "_after")
        )

    def per_group(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        **values: tuple[Callable, Column],
    ) -> DataFrame:
        # A key may have one huge group or one group per row, so pre-aggregate, then repartition.
        partial_aggs = super().per_group(df, [_SLICE_COL, *group_cols], **values)
        merge_specs = {
            name: (agg_func, F.col(name)) for name, (agg_func, _) in values.items()
        }
        return super().per_group(
            partial_aggs.repartition(self._tasks, self.key, *group_cols),
            group_cols,
            **merge_specs,
        )

    def _with_running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        agg_func: Callable,
        merge_func: Callable,
    ) -> DataFrame:
        preceding_slices = self._slices.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = self._per_slice(
            df, agg_func(agg_func(value)).over(preceding_slices).alias("_before")
        )
        prefix_value = F.col("_before")
        slice_value = F.col(output_col)
        return (
            self._attach(
                super()._with_running(df, output_col, value, agg_func, merge_func),
                prefix_aggs,
            )
            .withColumn(
                output_col,
                F.coalesce(
                    merge_func(prefix_value, slice_value), slice_value, prefix_value
                ),
            )
            .drop("_before")
        )

    def _per_slice(self, df: DataFrame, *agg_exprs: Column) -> DataFrame:
        return df.groupBy(self.key, _SLICE_COL).agg(*agg_exprs)

    def _attach(self, df: DataFrame, summaries: DataFrame) -> DataFrame:
        return df.join(F.broadcast(summaries), [self.key, _SLICE_COL], "left")


def apply_timeline_windows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[Timeline, DataFrame], DataFrame],
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Deduplicate `df` and apply `transform` to it. The `key` column must not be null.

    `transform` runs separately on hot and cold keys, so it must process each key independently.
    """
    spark, total_rows = df.sparkSession, df.count()
    hot_key_counts = _find_hot_keys(
        df, key, hot_key_rows, _task_count(spark, total_rows)
    )
    is_hot = F.col(key).isin(list(hot_key_counts))
    total_hot_rows = sum(hot_key_counts.values())
    # A heavily duplicated key would be hot, so cold keys need no deduplication before the shuffle.
    cold_df = df.filter(~is_hot).repartition(
        _task_count(spark, total_rows - total_hot_rows), key
    )
    result = transform(Timeline(key, order), cold_df.distinct())
    if not hot_key_counts:
        return result
    num_slices = _task_count(spark, total_hot_rows)
    hot_df = df.filter(is_hot).distinct().repartitionByRange(num_slices, key, *order)
    sliced_df = materialize(hot_df.withColumn(_SLICE_COL, F.spark_partition_id()))
    # Pin the partitioning: one key's sorted rows compress so well that AQE would coalesce slices.
    partitioned_df = sliced_df.repartitionById(num_slices, _SLICE_COL)
    return result.unionByName(
        transform(_SlicedTimeline(key, order, num_slices), partitioned_df)
    )


def _task_count(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed `MAX_ROWS_PER_TASK`."""
    return max(get_shuffle_partitions(spark), math.ceil(row_count / MAX_ROWS_PER_TASK))


def _find_hot_keys(df: DataFrame, key: str, hot_key_rows: int, num_tasks: int) -> dict:
    """Return the row counts of the hottest keys, limited to two keys per task.

    Any other key has fewer than `hot_key_rows` rows or less than half a task's share of the rows.
    """
    key_counts = df.groupBy(key).count().filter(F.col("count") >= hot_key_rows)
    hot_keys = key_counts.orderBy(F.desc("count")).limit(2 * num_tasks)
    return {row[key]: row["count"] for row in hot_keys.collect()}
