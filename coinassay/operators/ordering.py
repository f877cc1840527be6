"""Assign global row numbers without moving all rows into a single window partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.functions.numbers import array_literal
from coinassay.sources.scratch import materialize

_PARTITION_ID_COL = "_slice"
_ROW_ID_COL = "_serial"


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `position`, a 1-based global row number in `order`.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding
    partitions. Only one row per partition is collected to the driver. The checkpoint ensures that
    the offsets are computed from and applied to the same partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                _PARTITION_ID_COL: F.spark_partition_id(),
                _ROW_ID_COL: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy(_PARTITION_ID_COL)
        .agg(F.min(_ROW_ID_COL), F.count("*"))
        .collect()
    )
    first_positions = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=1
    )
    offsets = [0] * (
        partition_stats[-1][_PARTITION_ID_COL] + 1 if partition_stats else 1
    )
    for (partition_id, first_row_id, _), first_position in zip(
        partition_stats, first_positions
    ):
        offsets[partition_id] = first_position - first_row_id
    position = (
        F.col(_ROW_ID_COL) + array_literal(offsets, "long")[F.col(_PARTITION_ID_COL)]
    )
    return sorted_df.withColumn("position", position).drop(
        _PARTITION_ID_COL, _ROW_ID_COL
    )


def top_k_rows(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows in `order` with their `position`. No task keeps over `k` rows."""
    top_df = df.orderBy(*order).limit(k)
    return top_df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
