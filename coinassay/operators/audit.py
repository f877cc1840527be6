"""Table inventory, consistency checks and screens on the latest hour of snapshots.

"Latest" here is the most recent hour in the whole table. The analytics view instead uses each
coin's own latest snapshot, and `stale_coins` lists the coins for which the two differ.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.numbers import total
from coinassay.functions.peg import is_near_peg
from coinassay.functions.times import hour_number
from coinassay.functions.turnover import audit_turnover, turnover_exceeds
from coinassay.operators.analytics import join_coin_metadata, get_latest_snapshots
from coinassay.operators.ordering import top_k_rows, with_global_row_number
from coinassay.operators.series import snapshots_since
from coinassay.operators.skew import with_group_aggregate
from coinassay.sources.scratch import materialize

PEG_PREVIEW_ROWS = 30
VOLUME_PREVIEW_ROWS = 20


def stack(dfs_by_name: Mapping[str | int, DataFrame], name_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    tagged_dfs = (
        df.select(F.lit(name).alias(name_column), "*")
        for name, df in dfs_by_name.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact `row_count` of each named table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return stack(counts, "table_name")


def list_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column, with its 1-based `position` and the table's `row_count`."""
    columns_by_table = F.map_from_arrays(
        F.lit(list(tables)),
        F.array([F.lit(table.columns) for table in tables.values()]),
    )
    exploded_columns = F.posexplode(columns_by_table[F.col("table_name")]).alias(
        "position", "column_name"
    )
    columns_df = table_counts(tables).select(
        "table_name", exploded_columns, "row_count"
    )
    return columns_df.withColumn("position", F.col("position") + 1)


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Return one row with the snapshot count, distinct hour count, and first and last hour."""
    return (
        snapshots.groupBy("snapshot_timestamp")
        .count()
        .agg(
            total("count").alias("snapshot_rows"),
            F.count("*").alias("distinct_hours"),
            F.min("snapshot_timestamp").alias("first_snapshot"),
            F.max("snapshot_timestamp").alias("last_snapshot"),
        )
    )


def latest_hour_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots from the latest hour in the table."""
    return snapshots_since(
        snapshots, snapshots.agg(F.max("snapshot_timestamp")).scalar()
    )


def latest_listing(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the known coins in the latest hour with their turnover, as input for all screens."""
    return join_coin_metadata(latest_hour_snapshots(snapshots), coins).select(
        "coin_id",
        "market_cap_rank",
        "name",
        "symbol",
        "price_usd",
        "market_cap",
        "volume_24h",
        audit_turnover(F.col("volume_24h"), F.col("market_cap")).alias("turnover"),
    )


def top_by_market_cap(listing: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` coins in the listing by market cap."""
    top_df = top_k_rows(listing, [F.desc("market_cap"), "coin_id"], k)
    return top_df.select("coin_id", "position", *listing.drop("coin_id").columns)


def peg_candidates(listing: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return all coins in the listing that are priced near the peg, labelled or not."""
    output_cols = ["symbol", "name", "price_usd", "market_cap_rank"]
    return _rank_screen_rows(listing.filter(_is_peg_candidate(rules)), output_cols)


def suspicious_volume(listing: DataFrame) -> DataFrame:
    """Return all coins in the listing whose volume exceeds market cap, including stablecoins."""
    output_cols = [
        "symbol",
        "name",
        "market_cap",
        "volume_24h",
        "market_cap_rank",
        "turnover",
    ]
    return _rank_screen_rows(listing.filter(_has_suspicious_volume()), output_cols)


def preview_screen(screen: DataFrame, k: int) -> DataFrame:
    """Return the first `k` rows of a screen, with its `total` and `remaining` row counts."""
    preview_df = top_k_rows(screen, _screen_order(), k)
    counted_df = preview_df.withColumn("total", screen.agg(F.count("*")).scalar())
    return counted_df.withColumn("remaining", F.greatest(F.col("total") - k, F.lit(0)))


def screen_previews(
    listing: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return previews of both screens, keyed by screen name."""
    return {
        "peg_candidates": preview_screen(
            listing.filter(_is_peg_candidate(rules)), PEG_PREVIEW_ROWS
        ),
        "suspicious_volume": preview_screen(
            listing.filter(_has_suspicious_volume()), VOLUME_PREVIEW_ROWS
        ),
    }


def audit_summary(
    coins: DataFrame,
    snapshots: DataFrame,
    labels: DataFrame,
    listing: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row with the hours covered and the row counts of the tables and both screens."""

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    return snapshot_coverage(snapshots).select(
        count_rows(coins).alias("coin_rows"),
        "snapshot_rows",
        count_rows(labels).alias("label_rows"),
        "distinct_hours",
        "first_snapshot",
        "last_snapshot",
        count_rows(listing.filter(_is_peg_candidate(rules))).alias("peg_candidates"),
        count_rows(listing.filter(_has_suspicious_volume())).alias("suspicious_coins"),
    )


def find_orphan_ids(
    coins: DataFrame, snapshots: DataFrame, labels: DataFrame, regulated: DataFrame
) -> DataFrame:
    """Find ids unmatched between the coin table and other tables, whose rows the view omits."""
    snapshot_counts = snapshots.groupBy("coin_id").agg(F.count("*").alias("n_rows"))
    unmatched_df = snapshot_counts.join(coins, "coin_id", "full").filter(
        F.col("n_rows").isNull() | F.col("first_seen_at").isNull()
    )
    mismatch_type = F.when(
        F.col("n_rows").isNull(), "coin_without_snapshots"
    ).otherwise("snapshots_without_coin")
    referenced_ids = labels.select(
        F.lit("label_without_coin").alias("problem"), "coin_id"
    ).union(regulated.select(F.lit("regulated_without_coin"), "coin_id"))
    return (
        unmatched_df.select(mismatch_type.alias("problem"), "coin_id", "n_rows")
        .unionByName(
            referenced_ids.join(coins, "coin_id", "left_anti"), allowMissingColumns=True
        )
        .fillna({"n_rows": 1})
    )


def stale_coins(coins: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return known coins missing from the latest hour, and whether their rank was reassigned."""
    latest_ts = F.col("latest_snapshot")
    latest_df = materialize(
        get_latest_snapshots(snapshots).select(
            "coin_id", latest_ts, "market_cap", "market_cap_rank"
        )
    )
    latest_hour = latest_df.agg(hour_number(F.max(latest_ts))).scalar()
    staleness_df = latest_df.withColumn(
        "hours_stale", latest_hour - hour_number(latest_ts)
    )
    is_listed = F.col("hours_stale") == 0
    rank_reuse_df = with_group_aggregate(
        staleness_df, "rank_reused", F.max, is_listed, ["market_cap_rank"], "coin_id"
    )
    return (
        rank_reuse_df.filter(~is_listed)
        .join(coins, "coin_id", "left_semi")
        .select(
            "coin_id",
            latest_ts,
            "hours_stale",
            "market_cap",
            "market_cap_rank",
            "rank_reused",
        )
        .fillna({"rank_reused": False})
    )


def _is_peg_candidate(rules: Rules) -> Column:
    return is_near_peg(F.col("price_usd"), rules)


def _has_suspicious_volume() -> Column:
    return turnover_exceeds(F.col("volume_24h"), F.col("market_cap"))


def _screen_order() -> list[Column]:
    """Return the sort order for screens. Unlike the dashboard, the audit sorts null ranks first."""
    return [F.asc_nulls_first("market_cap_rank"), F.asc("coin_id")]


def _rank_screen_rows(screen: DataFrame, output_cols: list[str]) -> DataFrame:
    numbered_df = with_global_row_number(
        screen.select("coin_id", *output_cols), _screen_order()
    )
    return numbered_df.select("coin_id", "position", *output_cols)
