"""Single-pass approximate aggregates that merge sketches in two stages instead of shuffling rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinassay.config import DEFAULT_RULES, Rules
from coinassay.functions.tiers import tier_display
from coinassay.functions.times import day_of
from coinassay.functions.turnover import turnover_ratio
from coinassay.operators.analytics import join_labels
from coinassay.operators.records import has_id, is_valid
from coinassay.session import get_shuffle_partitions

# A theta sketch of 2^14 hashes is exact up to that many values and has a standard error of 0.8%
# beyond that. Unlike a HyperLogLog sketch, its estimate does not depend on row order.
_THETA_LG_NOM_ENTRIES = 14
_DAYS_PER_WEEK = 7
# A KLL sketch is exact up to this many values and has a rank error of about 0.02% beyond that.
_QUANTILE_SKETCH_SIZE = 16_384
# A frequent-items sketch has a count error of at most 3.5 * (total rows) / (items tracked).
_TRACKED_ITEMS_MULTIPLIER = 10


def feed_coverage(raw: DataFrame) -> DataFrame:
    """Return daily valid record counts and approximate distinct counts of coins and coin-hours.

    `coins_7d` merges the sketches of each day and the previous six, without another scan.
    """
    fetched_at = F.col("fetched_at")
    day = F.col("day")
    daily_sketches = (
        raw.filter(is_valid())
        .groupBy(day_of(fetched_at).alias("sketched_day"), _sketch_merge_key(raw))
        .agg(
            F.count("*").alias("n_records"),
            F.theta_sketch_agg(F.xxhash64("id"), _THETA_LG_NOM_ENTRIES).alias("coins"),
            F.theta_sketch_agg(
                F.xxhash64("id", F.hour(fetched_at)), _THETA_LG_NOM_ENTRIES
            ).alias("coin_hours"),
        )
    )
    sketched_day = F.col("sketched_day")

    def same_day_value(col_name: str) -> Column:
        return F.when(day == sketched_day, F.col(col_name))

    def estimate_distinct(sketch: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, _THETA_LG_NOM_ENTRIES))

    window_end_days = F.sequence(sketched_day, sketched_day + (_DAYS_PER_WEEK - 1))
    return (
        daily_sketches.withColumn("day", F.explode(window_end_days))
        .groupBy(day)
        .agg(
            F.sum(same_day_value("n_records")).alias("n_records"),
            estimate_distinct(same_day_value("coins")).alias("coins_day"),
            estimate_distinct(same_day_value("coin_hours")).alias("coin_hours_day"),
            estimate_distinct(F.col("coins")).alias("coins_7d"),
        )
        .filter(F.col("n_records").isNotNull())
    )


def turnover_quantiles(
    snapshots: DataFrame, labels: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the p50, p90 and p99 turnover per tier over the full history.

    If the labels are too large to broadcast, the join shuffles each snapshot's coin ID, rank and
    turnover.
    """
    volume = F.col("volume_24h")
    cap = F.col("market_cap")
    turnover_df = snapshots.filter((cap > 0) & volume.isNotNull()).select(
        "coin_id", "market_cap_rank", turnover_ratio(volume, cap).alias("turnover")
    )
    tier = tier_display(F.col("tier"), F.col("market_cap_rank"), rules)
    sketches = (
        join_labels(turnover_df, labels)
        .groupBy(tier.alias("tier_display"), _sketch_merge_key(snapshots))
        .agg(F.kll_sketch_agg_double("turnover", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("tier_display")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.select(
        "tier_display",
        F.kll_sketch_get_n_double("sketch").alias("n_snapshots"),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(n)
            for n, q in quantiles.items()
        ),
    )


def heavy_coins(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: coins accounting for at least `min_share` of the feed rows with an ID.

    Counts are never underestimated and are overestimated by at most 0.35 * `min_share` of the
    rows, so there are no false negatives and no coin below 0.65 * `min_share` is reported.
    """
    max_heavy_hitters = math.ceil(1 / min_share)
    max_items_tracked = F.lit(_TRACKED_ITEMS_MULTIPLIER * max_heavy_hitters)
    partial_sketches = (
        raw.filter(has_id(F.col("id")))
        .groupBy(_sketch_merge_key(raw))
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that an empty feed yields no rows; combining zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("feed")).agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * max_heavy_hitters)
    )
    return (
        merged_sketch.select("rows", F.inline(top_items))
        .filter(F.col("count") >= F.col("rows") * min_share)
        .select(F.col("item").alias("coin_id"), F.col("count").alias("estimated_rows"))
    )


def _sketch_merge_key(df: DataFrame) -> Column:
    """Return a key for two-stage merging, so that no task gets a sketch from every partition."""
    num_buckets = math.isqrt(get_shuffle_partitions(df.sparkSession)) + 1
    return (F.spark_partition_id() % num_buckets).alias("merger")
