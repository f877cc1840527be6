"""Tests comparing sketch estimates and the turnover baseline with exact computations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinassay import Tables
from coinassay.functions.times import add_hours, timestamp_literal
from coinassay.operators import sketches
from coinassay.operators.baseline import turnover_baseline
from coinassay.plans import quality
from coinassay.schemas import SNAPSHOTS
from tests.compare import run_reference_sql
from tests.rows import START_TIME, make_df, make_snapshot, collect_sorted_tuples

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["odd_dir", "large_dir"], indirect=True
)


@pytest.fixture
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_matches_reference_clipping(snapshots_df, **options) -> None:
    valid_pdf = (
        snapshots_df.where("market_cap > 0 AND volume_24h > 0").toArrow().to_pandas()
    )
    actual = {
        day: metrics
        for day, *metrics in collect_sorted_tuples(
            turnover_baseline(snapshots_df, **options)
        )
    }
    log_turnover_by_day = np.log(valid_pdf.volume_24h / valid_pdf.market_cap).groupby(
        valid_pdf.snapshot_timestamp.dt.date
    )
    assert set(actual) == set(log_turnover_by_day.groups)
    for day, values in log_turnover_by_day:
        inliers = values.to_numpy()
        while (
            np.ptp(inliers) > 0
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
        turnovers = np.exp([inliers.mean(), inliers.mean() + 3 * inliers.std()])
        assert actual[day] == pytest.approx(
            [len(values), len(inliers), *turnovers], rel=1e-9
        )


@parametrize_datasets
def test_baseline_matches_exact_sigma_clipping(spark, folder):
    assert_matches_reference_clipping(Tables(spark, folder).snapshots())


def test_baseline_is_exact_when_clipping_bounds_fall_inside_bins(spark):
    rng = np.random.default_rng(2)
    volumes_by_hour = {
        0: np.exp(rng.standard_t(3, 3000) / 20),
        24: [7.0] * 50 + [1e9],
        48: [3.0],
    }
    rows = [
        make_snapshot(f"coin {i}", hour, volume_24h=volume)
        for hour, volumes in volumes_by_hour.items()
        for i, volume in enumerate(volumes)
    ]
    assert_matches_reference_clipping(make_df(SNAPSHOTS, rows), bins_per_unit=16)


@parametrize_datasets
def test_feed_coverage_approximates_exact_counts(spark, folder):
    valid_pdf = run_reference_sql("valid_records", folder).to_pandas()
    fetch_dates = valid_pdf.fetched_at.dt.date
    actual = collect_sorted_tuples(quality.approx_feed_coverage(spark, folder))
    assert [row[0] for row in actual] == sorted(set(fetch_dates))
    for day, n_records, *estimates in actual:
        day_pdf = valid_pdf[fetch_dates == day]
        week_pdf = valid_pdf[fetch_dates.between(day - timedelta(days=6), day)]
        n_coin_hours = day_pdf.groupby(["coin_id", "snapshot_timestamp"]).ngroups
        assert n_records == len(day_pdf)
        exact_counts = [
            day_pdf.coin_id.nunique(),
            n_coin_hours,
            week_pdf.coin_id.nunique(),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    row_id = F.col("id")
    # Of 300,000 rows, three coins have 100,000, 301 and 149 rows; every other coin appears once.
    coin_id = (
        F.when(row_id % 3 == 0, "flood")
        .when(row_id % 999 == 1, "heavy")
        .when(row_id % 2022 == 2, "light")
    )
    feed_df = spark.range(300_000).select(
        coin_id.otherwise(row_id.cast("string")).alias("id"),
        add_hours(timestamp_literal(START_TIME), row_id % 24).alias("fetched_at"),
        F.lit(1.0).alias("current_price"),
        F.lit(1.0).alias("market_cap"),
    )
    heavy_hitters = dict(collect_sorted_tuples(sketches.heavy_coins(feed_df)))
    assert heavy_hitters == pytest.approx({"flood": 100_000, "heavy": 301}, abs=150)

    (coverage,), (duplicated_coverage,) = (
        collect_sorted_tuples(sketches.feed_coverage(df))
        for df in (feed_df, feed_df.union(feed_df))
    )
    assert (
        coverage[2:]
        == duplicated_coverage[2:]
        == pytest.approx([199_550] * 3, rel=0.05)
    )


@parametrize_datasets
def test_heavy_hitters_stay_within_error_bounds(spark, folder):
    coin_ids = (
        Tables(spark, folder)
        .records()
        .where("id <> ''")
        .select("id")
        .toArrow()
        .to_pandas()
        .id
    )
    counts = coin_ids.value_counts()
    tolerance = 0.0005 * len(coin_ids)
    actual = dict(collect_sorted_tuples(quality.approx_heavy_coins(spark, folder)))
    assert set(actual) >= set(counts.index[counts >= 2 * tolerance])
    assert set(actual) <= set(counts.index[counts >= tolerance])
    assert actual == pytest.approx(counts[list(actual)].to_dict(), abs=tolerance)


@parametrize_datasets
def test_turnover_quantiles_are_observed_values_within_rank_error(spark, folder):
    rated_pdf = (
        run_reference_sql("rated_snapshots", folder)
        .to_pandas()
        .dropna(subset="turnover_ratio")
    )
    turnover_by_tier = {
        tier: np.sort(values)
        for tier, values in rated_pdf.groupby("tier_display").turnover_ratio
    }
    actual = collect_sorted_tuples(quality.approx_turnover_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (tier, len(values)) for tier, values in turnover_by_tier.items()
    ]
    for tier, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(turnover_by_tier[tier] == estimate) + 1
            assert abs(ranks - quantile * n).min() <= 0.001 * n + 1
