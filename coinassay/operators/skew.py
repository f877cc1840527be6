"""Skew-resistant group aggregates and many-to-many joins that spread hot keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinassay.session import get_shuffle_partitions
from coinassay.sources.scratch import materialize, stage_to_scratch

TILE_ROWS = 1_000

_SALT_COL = "_salt"
_MIN_SALT_BUCKETS = 64


def with_group_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[Column], Column],
    value: Column,
    group_cols: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Add `agg_func(value)` per group, like a window but without sending a group to one task.

    `agg_func` must be able to merge its own partial results, as `min`, `max` and `sum` do. Groups
    are salted by `salt_by`, a column that varies within each group, so the final merge reads only
    one partial result per salt. Rows with a null in `group_cols` get null.
    """
    salted = _with_salt(df, F.col(salt_by))
    partial_aggs = salted.groupBy(*group_cols, _SALT_COL).agg(
        agg_func(value).alias(output_col)
    )
    group_aggs = partial_aggs.withColumn(
        output_col, agg_func(F.col(output_col)).over(Window.partitionBy(*group_cols))
    )
    return salted.join(group_aggs, [*group_cols, _SALT_COL], "left").drop(_SALT_COL)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column
) -> DataFrame:
    """Inner join a skewed `df` to a `lookup_df` that has few rows per `key`, using salting.

    `df` is salted by `salt_by`, which must vary within a key, and is read twice. Each lookup row
    is replicated only to the salts that actually occur for its key.
    """
    salted = _with_salt(df, salt_by)
    replicated_lookup = salted.select(key, _SALT_COL).distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, _SALT_COL]).drop(_SALT_COL)


def replicate_to_triangular_tiles(
    df: DataFrame, key: str, bucket_by: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Replicate rows so that any two rows with the same `key` share a `tile` of bounded size.

    A hot key is hashed by `bucket_by` into buckets of about `tile_rows` rows. Each pair of buckets
    forms a tile, as does each bucket on its own. `side` is 0 in a single-bucket tile; otherwise it
    is -1 for the lower-numbered bucket and 1 for the higher. `df` is read twice.
    """
    num_buckets = F.ceil(F.count("*") / tile_rows).alias("_strips")
    hot_keys = stage_to_scratch(
        df.groupBy(key).agg(num_buckets).filter(F.col("_strips") > 1), "crowded-keys"
    )
    num_buckets = F.coalesce("_strips", F.lit(1))
    replicated = df.join(hot_keys, key, "left").select(
        *df.columns,
        F.pmod(F.xxhash64(bucket_by), num_buckets).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_other"),
    )
    own_bucket = F.col("_own")
    other_bucket = F.col("_other")
    tile = F.shiftleft(F.least(own_bucket, other_bucket), 32) + F.greatest(
        own_bucket, other_bucket
    )
    side = F.signum(own_bucket - other_bucket).cast("int")
    return replicated.select(*df.columns, tile.alias("tile"), side.alias("side"))


def pairs_within_key(
    df: DataFrame, key: str, bucket_by: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each unordered pair of rows sharing a `key` as structs `a` and `b`, in one shuffle.

    Pairs are generated lazily, so those dropped by a downstream filter are never materialized.
    """
    row_struct = F.struct(*df.drop(key).columns)
    side = F.col("side")
    tiles = (
        replicate_to_triangular_tiles(df, key, bucket_by, tile_rows)
        .repartition(get_shuffle_partitions(df.sparkSession), key, "tile")
        .groupBy(key, "tile")
        .agg(
            F.collect_list(F.when(side <= 0, row_struct)).alias("earlier"),
            F.collect_list(F.when(side > 0, row_struct)).alias("later"),
            F.bool_and(side == 0).alias("alone"),
        )
    )
    remaining_rows = F.slice("earlier", F.col("place") + 2, F.size("earlier"))
    paired_rows = F.when(F.col("alone"), remaining_rows).otherwise(F.col("later"))
    exploded = tiles.select("*", F.posexplode("earlier").alias("place", "a"))
    return exploded.select("a", F.explode(paired_rows).alias("b"))


def join_tiled(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on `key`, splitting hot keys into tiles of about `tile_rows` rows per side.

    Each hot key gets a square grid of tiles. A left row is replicated across one grid row and a
    right row across one grid column, so each match is produced exactly once.
    Both inputs are read twice and should be cheap to recompute.
    """
    key_counts = left.select(key).union(right.select(key)).groupBy(key).count()
    grid_sizes = key_counts.select(
        key, F.ceil(F.col("count") / (2 * tile_rows)).alias("_side")
    )
    hot_keys = materialize(grid_sizes.filter(F.col("_side") > 1))
    if hot_keys.isEmpty():
        return _join_with_fixed_partitions(left, right, [key])

    grid_size = F.coalesce("_side", F.lit(1))

    def replicate_to_grid(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        return df.join(hot_keys, key, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), grid_size).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), grid_size - 1)).alias(replicate_axis),
        )

    tiled_inputs = replicate_to_grid(left, "_row", "_column"), replicate_to_grid(
        right, "_column", "_row"
    )
    return _join_with_fixed_partitions(*tiled_inputs, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _with_salt(df: DataFrame, salt_by: Column) -> DataFrame:
    """Add a salt column. One salt per partition suffices; more only add partials to merge."""
    num_salts = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(df.sparkSession))
    return df.withColumn(_SALT_COL, F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))


def _join_with_fixed_partitions(
    left: DataFrame, right: DataFrame, key: list[str]
) -> DataFrame:
    """Join with a fixed partition count, since AQE sizes tasks by input and ignores join fan-out."""
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *key).join(
        right.repartition(num_partitions, *key).hint("merge"), key
    )
