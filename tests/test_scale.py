"""Test the operators for large and skewed data, and the physical plans of the main queries."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinassay import Tables
from coinassay.functions.numbers import array_literal
from coinassay.operators import delivery, feed_checks, sketches
from coinassay.operators.merge import upsert_coins
from coinassay.operators.ordering import with_global_row_number
from coinassay.operators.records import clean_records
from coinassay.operators.skew import (
    join_tiled,
    join_salted,
    pairs_within_key,
    with_group_aggregate,
)
from coinassay.operators.timelines import apply_timeline_windows
from coinassay.plans.directory import named_queries
from coinassay.session import SHUFFLE_PARTITIONS_KEY, session_settings
from tests.compare import assert_same_table, find_plan_lines, run_reference_sql
from tests.rows import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

QUERIES = named_queries()


def largest_partition_share(partition_ids: list[int]) -> float:
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture
def one_partition(spark, many_partitions):
    """Configure an undersized session in which each shuffle defaults to a single partition."""
    settings = {
        SHUFFLE_PARTITIONS_KEY: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(spark, settings):
        yield


def count_rows_per_task(df: DataFrame) -> list[int]:
    task_counts = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [row["count"] for row in task_counts.collect()]


def make_large_feed(
    spark: SparkSession, num_records: int, num_coins: int, *exprs: str
) -> DataFrame:
    """Generate clean records with each coin polled once a second. `exprs` may reference `poll`."""
    polled = spark.range(num_records).withColumn("poll", F.expr(f"id DIV {num_coins}"))
    fetched_at = "timestampadd(SECOND, poll, TIMESTAMP_NTZ '2026-01-01') AS fetched_at"
    return polled.selectExpr(
        f"string(id % {num_coins}) AS coin_id", fetched_at, "id AS ingest_seq", *exprs
    )


def test_global_row_number_distributes_skewed_sort_key(spark):
    ranks = random.Random(1).choices([None, None, None, 1, 2], k=2000)
    df = spark.createDataFrame(list(enumerate(ranks)), "id long, rank int")
    numbered = with_global_row_number(df, [F.asc_nulls_last("rank"), "id"])
    actual = collect_sorted_tuples(
        numbered.select("position", "id", F.spark_partition_id())
    )
    sorted_ids = sorted(
        range(len(ranks)), key=lambda n: (ranks[n] is None, ranks[n], n)
    )
    assert [row[:2] for row in actual] == list(enumerate(sorted_ids, start=1))
    assert largest_partition_share([row[2] for row in actual]) < 0.25


def test_timeline_windows_are_exact_when_hot_key_spans_partitions(spark):
    def apply_windows(timeline, df):
        neighbours_df = timeline.with_neighbours(df, F.col("id"), F.col("id"))
        counted = timeline.with_running_count(
            neighbours_df, "evens", F.col("id") % 2 == 0
        )
        return counted.select(
            "key", "id", "previous", "following", "evens", F.spark_partition_id()
        )

    sizes = {"busy": 3000, "calm": 5}
    hot_df, cold_df = (
        spark.range(n).withColumn("key", F.lit(key)) for key, n in sizes.items()
    )
    actual = collect_sorted_tuples(
        apply_timeline_windows(
            hot_df.union(cold_df).union(hot_df), "key", ["id"], apply_windows, 100
        )
    )
    assert [row[:5] for row in actual] == [
        (key, n, n - 1 if n else None, n + 1 if n + 1 < size else None, n // 2 + 1)
        for key, size in sizes.items()
        for n in range(size)
    ]
    assert largest_partition_share([row[5] for row in actual]) < 0.5


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_feed_checks_match_reference_sql_when_hot_keys_are_split(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    source_tables = Tables(spark, folder)
    clean_df = clean_records(source_tables.records())
    versions = feed_checks.identity_history(clean_df, busy_rows=12)
    assert_same_table(versions.toArrow(), run_reference_sql("identity_history", folder))
    jumps = feed_checks.price_jumps(clean_df, source_tables.snapshots(), busy_rows=12)
    assert_same_table(jumps.toArrow(), run_reference_sql("feed_price_jumps", folder))
    lateness = delivery.feed_lateness(clean_df, busy_rows=12)
    assert_same_table(lateness.toArrow(), run_reference_sql("feed_lateness", folder))


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize("coins", [3, 6000])
def test_price_jumps_bounds_partition_size_on_large_feed(spark, store, coins):
    clean_df = make_large_feed(
        spark, 1_200_000, coins, "IF(poll % 2 = 0, 1D, 3D) AS price_usd"
    )
    partition_sizes = count_rows_per_task(
        feed_checks.price_jumps(clean_df, store.snapshots())
    )
    assert sum(partition_sizes) == 1_200_000 - coins
    assert max(partition_sizes) < 350_000


@pytest.mark.usefixtures("one_partition")
@pytest.mark.parametrize("coins", [1, 6000])
def test_identity_history_bounds_partition_size_on_large_feed(spark, coins):
    identity_exprs = (
        "'A' AS symbol",
        "string(poll % 2) AS name",
        "string(NULL) AS image_url",
    )
    clean_df = make_large_feed(spark, 600_000, coins, *identity_exprs)
    partition_sizes = count_rows_per_task(feed_checks.identity_history(clean_df))
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 350_000


def test_group_aggregate_distributes_hot_key(spark):
    df = spark.range(1000).withColumn("group", F.least("id", F.lit(3)))
    aggregated = with_group_aggregate(df, "size", F.sum, F.lit(1), ["group"], "id")
    actual = collect_sorted_tuples(
        aggregated.select("id", "size", F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [
        (n, 1 if n < 3 else 997) for n in range(1000)
    ]
    assert largest_partition_share([row[2] for row in actual]) < 0.35


def test_tiled_join_distributes_hot_key_without_missing_or_duplicate_matches(spark):
    df = spark.range(120).select(F.least("id", F.lit(4)), "id")
    joined = join_tiled(df.toDF("key", "a"), df.toDF("key", "b"), "key", tile_rows=10)
    actual = collect_sorted_tuples(joined.select("a", "b", F.spark_partition_id()))
    expected = [
        (a, b) for a in range(120) for b in range(120) if min(a, 4) == min(b, 4)
    ]
    assert [row[:2] for row in actual] == expected
    assert largest_partition_share([row[2] for row in actual]) < 0.35


def test_pairs_within_key_distributes_hot_key_and_emits_each_pair_once(spark):
    df = spark.range(120).select(F.least("id", F.lit(4)).alias("key"), "id")
    pairs = pairs_within_key(df, "key", "id", tile_rows=10)
    ordered_ids = F.least("a.id", "b.id"), F.greatest("a.id", "b.id")
    actual = collect_sorted_tuples(pairs.select(*ordered_ids, F.spark_partition_id()))
    assert [row[:2] for row in actual] == list(combinations(range(4, 120), 2))
    assert largest_partition_share([row[2] for row in actual]) < 0.35


def test_salted_join_distributes_hot_key(spark):
    df = spark.range(1000).withColumn("key", F.least("id", F.lit(2)))
    lookup_df = spark.createDataFrame(
        [(1, "x"), (2, "y"), (2, "z"), (3, "w")], "key long, name string"
    )
    joined = join_salted(df, lookup_df, "key", F.col("id"))
    actual = collect_sorted_tuples(joined.select("id", "name", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (1, "x"),
        *((n, c) for n in range(2, 1000) for c in "yz"),
    ]
    assert largest_partition_share([row[2] for row in actual]) < 0.35


def test_quantile_sketches_merge_in_two_stages_within_rank_error(spark, store):
    count = 2_000_000
    snapshots = spark.range(1, count + 1, numPartitions=16).selectExpr(
        "'a' AS coin_id",
        "1D AS market_cap",
        "double(id) AS volume_24h",
        "900 AS market_cap_rank",
    )
    quantiles = sketches.turnover_quantiles(snapshots, store.labels())
    assert len(find_plan_lines(quantiles, "Exchange")) == 2
    assert quantiles.first()[1:] == pytest.approx(
        (count, 1e6, 1.8e6, 1.98e6), abs=count / 1000
    )


@pytest.mark.parametrize("name", ["browse_by_tier", "lookalike_groups", "ingest_run"])
def test_result_is_recoverable_after_shuffle_and_cache_loss(spark, odd_dir, name):
    df = QUERIES[name](spark, odd_dir)
    df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert collect_sorted_tuples(df) == collect_sorted_tuples(
        spark.createDataFrame(run_reference_sql(name, odd_dir), df.schema)
    )


def test_view_scans_each_table_once_and_shuffles_only_aggregates(spark, odd_dir):
    view = QUERIES["coin_analytics"](spark, odd_dir)
    assert len(find_plan_lines(view, "Scan parquet")) == 3
    assert len(find_plan_lines(view, "Exchange")) == 3
    assert len(find_plan_lines(view, "HashAggregate")) == 2
    assert not find_plan_lines(view, "Window|SortAggregate")


@pytest.mark.parametrize(
    "name",
    [
        "recent_snapshots",
        "daily_price_bars",
        "rolling_week_stats",
        "return_volatility",
        "stablecoin_backtest",
        "hourly_series_filled",
        "reported_change_check",
        "price_spikes",
        "identity_history",
        "feed_price_jumps",
    ],
)
def test_per_coin_queries_use_one_shuffle_and_no_python_udfs(spark, odd_dir, name):
    df = QUERIES[name](spark, odd_dir)
    assert len(find_plan_lines(df, "Exchange")) == 1
    assert not find_plan_lines(df, r"\w*(?:Python|Pandas|Arrow|Cartesian|NestedLoop)")


def test_detection_reads_three_columns_and_reduces_before_each_shuffle(spark, odd_dir):
    df = QUERIES["detect_stablecoins"](spark, odd_dir)
    assert find_plan_lines(df, "ReadSchema")[0].count(":") == 1 + 3
    plan_lines = find_plan_lines(df, "HashAggregate|WindowGroupLimit|Exchange")
    assert [line.split()[1] for line in plan_lines[:5]] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "WindowGroupLimit",
        "Exchange",
    ]
    assert (
        len(find_plan_lines(df, "Exchange"))
        == len(find_plan_lines(df, "WindowGroupLimit"))
        == 2
    )


def test_upsert_into_missing_table_skips_join(spark, odd_dir, store):
    merged = upsert_coins(
        store.coins(), clean_records(Tables(spark, odd_dir).records())
    )
    assert not find_plan_lines(merged, r"\w*Join")


def test_array_literal_is_exact_and_constant_folded(spark):
    lookup_array = array_literal([2**63 - 1, -5], "long")
    df = spark.range(2).select(lookup_array[F.col("id")].alias("value"))
    assert collect_sorted_tuples(df) == [(-5,), (2**63 - 1,)]
    assert not any("from_json" in line for line in find_plan_lines(df, "Output"))


def test_coin_filter_is_pushed_down_to_every_scan(spark, odd_dir):
    pushed_filters = find_plan_lines(
        QUERIES["coin_inspector"](spark, odd_dir, "btc"), "PushedFilters"
    )
    assert len(pushed_filters) == 3
    assert all("EqualTo(coin_id,btc)" in filters for filters in pushed_filters)


def test_feed_scan_does_not_parse_json_in_filters(spark, odd_dir):
    conditions = find_plan_lines(QUERIES["feed_scan"](spark, odd_dir), "Condition")
    assert not any("from_json" in condition for condition in conditions)
