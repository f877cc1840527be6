"""Merge clean records into stored tables.

On duplicate keys, the coin table keeps the last record and the snapshot table keeps the first. Both
merges deduplicate a batch with map-side aggregation before the shuffle, so a hot key costs no more
than scanning its records. Both are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.operators.records import (
    FEED_ORDER,
    select_coin_columns,
    select_snapshot_columns,
)
from coinassay.schemas import IDENTITY_COLS, SNAPSHOT_KEY, SNAPSHOT_VALUE_COLS


def upsert(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    on_conflict: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Upsert `changes` into `table`. Both inputs must be unique on `key`.

    `on_conflict` receives the stored and incoming values of a matched key as structs and returns
    the struct to keep. By default, incoming values overwrite stored ones, even when null.
    """
    value_struct = F.struct(*(name for name in table.columns if name not in key))
    joined_df = table.select(*key, value_struct.alias("stored")).join(
        changes.select(*key, value_struct.alias("incoming")), list(key), "full"
    )
    stored = F.col("stored")
    incoming = F.col("incoming")
    merged_values = (
        F.when(incoming.isNull(), stored)
        .when(stored.isNull(), incoming)
        .otherwise(on_conflict(stored, incoming) if on_conflict else incoming)
    )
    return joined_df.select(*key, merged_values.alias("kept")).select(*key, "kept.*")


def upsert_coins(
    coins: DataFrame, clean_df: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Upsert a batch into the coin table, using each coin's last symbol, name and image.

    A new coin takes `first_seen_at` from its first record in `order`, so the result is independent
    of batch boundaries. An existing coin keeps its `first_seen_at`, `last_updated_at` never
    decreases, and no coin is deleted.
    """
    return merge_coins(coins, aggregate_batch_coins(clean_df, order))


def aggregate_batch_coins(
    clean_df: DataFrame, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate a batch to one coin table row per coin, plus any `extra_aggs` over `fetched_at`."""
    coin_records = select_coin_columns(
        clean_df.withColumn("arrival", F.struct(*order)), "arrival", "fetched_at"
    )
    per_coin = coin_records.groupBy("coin_id").agg(
        F.max_by(F.struct(*IDENTITY_COLS), "arrival").alias("identity"),
        F.min_by("fetched_at", "arrival").alias("first_seen_at"),
        F.max("fetched_at").alias("last_updated_at"),
        *extra_aggs,
    )
    return per_coin.selectExpr("* EXCEPT (identity)", "identity.*")


def merge_coins(coins: DataFrame, batch_coins: DataFrame) -> DataFrame:
    """Upsert the output of `aggregate_batch_coins` into the coin table."""

    def merge_timestamps(stored: Column, incoming: Column) -> Column:
        last_updated = F.greatest(
            stored["last_updated_at"], incoming["last_updated_at"]
        )
        first_seen = stored["first_seen_at"]
        return incoming.withField("first_seen_at", first_seen).withField(
            "last_updated_at", last_updated
        )

    return upsert(coins, batch_coins, ["coin_id"], merge_timestamps)


def first_snapshots(
    clean_df: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by coin and hour, taking all values and `extra_cols` from the first record."""
    return (
        select_snapshot_columns(
            clean_df.withColumn("arrival", F.struct(*order)), "arrival", *extra_cols
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.min_by(F.struct(*SNAPSHOT_VALUE_COLS, *extra_cols), "arrival").alias(
                "first"
            )
        )
        .select(*SNAPSHOT_KEY, "first.*")
    )


def new_snapshots(
    snapshots: DataFrame,
    clean_df: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the batch's deduplicated snapshots whose coin and hour are not yet stored."""
    return first_snapshots(clean_df, order, extra_cols).join(
        snapshots, SNAPSHOT_KEY, "left_anti"
    )
