"""Test model examples against brute-force results and check accuracy on held-out data."""

import hashlib
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinassay import Tables
from coinassay.models import anomalies, clusters, stablecoins, volume
from coinassay.plans import models
from coinassay.schemas import LABELS, SNAPSHOTS
from tests.compare import run_reference_sql
from tests.rows import (
    at_hour,
    collect_by_coin,
    make_df,
    label,
    make_hourly_snapshots,
    make_snapshot,
    collect_sorted_tuples,
)

HOUR = timedelta(hours=1)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def load_coin_histories(folder: str):
    return run_reference_sql("rated_snapshots", folder).to_pandas().groupby("coin_id")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (models.stablecoin_classifier, 0.9),
        (models.depeg_early_warning, 0.7),
        (models.dropout_risk, 0.8),
    ],
)
def test_models_meet_minimum_auc_on_test_split(spark, large_dir, query, least_area):
    predictions = to_pandas(query(spark, large_dir))
    test_split = predictions[predictions.split == "test"]
    assert predictions.score.between(0, 1).all()
    assert compute_roc_auc(test_split.label, test_split.score) >= least_area


def test_classifier_examples_match_brute_force(spark, odd_dir):
    expected = [
        (
            coin_id,
            (
                "test"
                if hashlib.md5(coin_id.encode()).hexdigest()[0] in "0123"
                else "train"
            ),
            int(history.is_stablecoin.all()),
        )
        for coin_id, history in load_coin_histories(odd_dir)
        if len(history) >= 3
    ]
    assert (
        collect_sorted_tuples(
            models.stablecoin_classifier(spark, odd_dir).drop("score")
        )
        == expected
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    train_labels = tables.labels().where(F.md5("coin_id") >= "4")
    scores, train_only_scores = (
        collect_by_coin(
            stablecoins.stablecoin_classifier(tables.snapshots(), labels), "score"
        )
        for labels in (tables.labels(), train_labels)
    )
    assert train_only_scores == pytest.approx(scores)


def test_single_class_training_data_falls_back_to_base_rate(spark):
    snapshots = make_df(
        SNAPSHOTS,
        make_hourly_snapshots("b", [1.0] * 3) + make_hourly_snapshots("c", [9.0] * 3),
    )
    scored = stablecoins.stablecoin_classifier(snapshots, make_df(LABELS, []))
    assert collect_sorted_tuples(scored) == [
        ("b", "train", 0, 0.25),
        ("c", "train", 0, 0.25),
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_early_warning_examples_match_brute_force(spark, request, tables):
    folder = request.getfixturevalue(tables)
    test_start = datetime(2026, 4, 11)
    expected = []
    for coin_id, history in load_coin_histories(folder):
        stable = history[history.is_stablecoin]
        off_peg = dict(zip(stable.snapshot_timestamp, stable.flag_stablecoin_depeg))
        for time in sorted(off_peg):
            future_flags = [
                off_peg[t] for n in range(1, 7) if (t := time + n * HOUR) in off_peg
            ]
            if future_flags and not off_peg[time]:
                pre_test_split = "train" if time < test_start - 6 * HOUR else "gap"
                split = pre_test_split if time < test_start else "test"
                expected.append((coin_id, time, split, max(future_flags)))
    assert (
        collect_sorted_tuples(models.depeg_early_warning(spark, folder).drop("score"))
        == expected
    )


def test_watchlist_ranks_drifting_stablecoin_above_pegged_one(spark):
    decline = [0.995, 0.99, 0.985, 0.975]
    depeg_cycles = ([1.0] * 20 + decline + [0.9]) * 4
    recent_prices = {
        "firm": [1.0] * 19,
        "slipping": [1.0] * 20 + decline,
        "off already": [1.0] * 19 + decline + [0.9],
        "gone": [1.0] * 14 + decline,
    }
    rows = [
        row
        for coin_id, prices in recent_prices.items()
        for row in make_hourly_snapshots(coin_id, depeg_cycles + prices)
    ]
    snapshots = make_df(SNAPSHOTS, rows + make_hourly_snapshots("unlabelled", decline))
    watchlist = stablecoins.depeg_watchlist(
        snapshots, make_df(LABELS, map(label, recent_prices))
    )
    assert collect_sorted_tuples(
        watchlist, "position", "coin_id", "price_usd", "age_hours", "status"
    ) == [
        (1, "slipping", 0.975, 0, "live"),
        (2, "firm", 1.0, 5, "live"),
        (3, "off already", 0.9, 0, "off_peg"),
        (4, "gone", 0.975, 6, "stale"),
    ]
    assert collect_sorted_tuples(watchlist.where("score IS NULL"), "position") == [
        (3,),
        (4,),
    ]


def test_dropout_examples_match_brute_force(spark, odd_dir):
    splits = {day: "train" for day in range(3, 9)} | {
        day: "test" for day in range(10, 14)
    }
    expected = []
    for coin_id, history in load_coin_histories(odd_dir):
        for day, split in splits.items():
            cutoff = datetime(2026, 4, day)
            hours_after = (history.snapshot_timestamp - cutoff) / HOUR
            if hours_after.between(-24, -1).any():
                expected.append(
                    (coin_id, cutoff, split, int(not hours_after.between(0, 47).any()))
                )
    assert (
        collect_sorted_tuples(models.dropout_risk(spark, odd_dir).drop("score"))
        == expected
    )


@pytest.mark.parametrize(
    ("query", "time"),
    [
        (models.depeg_early_warning, "snapshot_timestamp"),
        (models.dropout_risk, "cutoff"),
    ],
)
def test_future_snapshots_do_not_leak_into_earlier_scores(
    spark, sample_dir, tmp_path, query, time
):
    tables = Tables(spark, sample_dir)
    change_at = "TIMESTAMP_NTZ '2026-04-12 00:00:00'"
    factor = F.expr(f"IF(snapshot_timestamp >= {change_at}, 0.5, 1)")
    halved_cols = {name: F.col(name) * factor for name in ("price_usd", "market_cap")}
    modified_tables = Tables(spark, str(tmp_path))
    tables.snapshots().withColumns(halved_cols).write.parquet(
        modified_tables.path("price_snapshots")
    )
    tables.labels().write.parquet(modified_tables.path("coin_classifications"))

    before_change = f"{time} {'<=' if time == 'cutoff' else '<'} {change_at}"
    original_scores, modified_scores = (
        [
            row[-1]
            for row in collect_sorted_tuples(query(spark, folder).where(before_change))
        ]
        for folder in (sample_dir, modified_tables.folder)
    )
    assert modified_scores == pytest.approx(original_scores)


def test_volume_regression_requires_two_distinct_market_caps(spark):
    rows = [
        make_snapshot("a", 0),
        make_snapshot("a", 1, volume_24h=5.0),
        make_snapshot("b", 0, market_cap=0.0),
    ]
    assert collect_sorted_tuples(
        volume.expected_volume_model(make_df(SNAPSHOTS, rows))
    ) == [("a", 2, None, None, None)]


def test_cluster_features_match_brute_force(spark, odd_dir):
    clustered = models.coin_behaviour_clusters(spark, odd_dir)
    actual = {
        coin_id: values
        for coin_id, *values in collect_sorted_tuples(clustered.drop("cluster"))
    }
    valid_histories = {
        coin_id: history.query("price_usd > 0 and market_cap > 0 and volume_24h > 0")
        for coin_id, history in load_coin_histories(odd_dir)
    }
    assert set(actual) == {
        coin_id for coin_id, history in valid_histories.items() if len(history) >= 24
    }
    for coin_id, features in actual.items():
        logs = np.log(
            valid_histories[coin_id][["market_cap", "turnover_ratio", "price_usd"]]
        )
        expected = [
            logs.market_cap.mean(),
            logs.turnover_ratio.mean(),
            np.ptp(logs.price_usd),
        ]
        assert features == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_clusters_have_low_within_cluster_variance(spark, request, tables):
    coins = to_pandas(
        models.coin_behaviour_clusters(spark, request.getfixturevalue(tables))
    )
    features = coins[list(clusters.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(coins.cluster).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == coins.cluster).mean() >= 0.9
    assert distances[coins.index, coins.cluster].sum() <= 0.55 * scaled.size


def test_identical_coins_share_one_cluster(spark):
    snapshots = make_df(
        SNAPSHOTS,
        make_hourly_snapshots("a", [0.1] * 24) + make_hourly_snapshots("b", [0.1] * 31),
    )
    assert collect_by_coin(clusters.behaviour_clusters(snapshots), "cluster") == {
        "a": 0,
        "b": 0,
    }


def test_injected_anomalies_get_highest_scores(spark):
    rng, rows = np.random.default_rng(6), {}
    for coin_index in range(20):
        prices = 10.0 ** (coin_index - 8) * np.exp(np.cumsum(rng.normal(0, 0.01, 50)))
        for hour, price in enumerate(prices):
            rows[coin_index, hour] = make_snapshot(
                f"coin {coin_index}",
                hour,
                price,
                market_cap=price * 1e12,
                volume_24h=price * 1e11 * rng.lognormal(0, 0.2) if hour % 9 else None,
                circulating_supply=1e12,
            )
    injected = {
        (1, 10): ("price_usd", 3.0),
        (2, 20): ("price_usd", 0.0),
        (3, 30): ("market_cap", 0.5),
        (4, 40): ("volume_24h", 200.0),
        (5, 49): ("circulating_supply", 2.0),
        (6, 0): ("market_cap_rank", 10),
    }
    for row_key, (field, factor) in injected.items():
        rows[row_key][field] *= factor

    snapshots = make_df(SNAPSHOTS, [*rows.values(), make_snapshot("new", 0)])
    scored = anomalies.snapshot_anomaly_scores(snapshots)
    flagged = collect_sorted_tuples(
        scored.where("is_anomaly"), "coin_id", "snapshot_timestamp", "main_signal"
    )
    assert scored.where("anomaly_score >= 0").count() == len(rows) + 1
    assert [row[:2] for row in flagged] == [
        (f"coin {n}", at_hour(hour)) for n, hour in injected
    ]
    expected_signals = ["price", "price", "cap", "volume", "supply", "rank"]
    assert [row[2] for row in flagged] == [
        f"{signal}_jump" for signal in expected_signals
    ]
    top_rows = scored.orderBy(F.desc("anomaly_score")).take(len(injected))
    assert all(row.is_anomaly for row in top_rows)


def test_rare_injected_anomalies_outrank_common_sample_anomalies(spark, sample_dir):
    fields = [
        "price_usd",
        "market_cap",
        "volume_24h",
        "circulating_supply",
        "market_cap_rank",
    ]
    hash_bucket = F.pmod(F.hash("coin_id", "snapshot_timestamp"), F.lit(2000))
    corrupted_cols = {
        name: F.col(name) * F.when(hash_bucket == index, 500).otherwise(1)
        for index, name in enumerate(fields)
    }
    snapshots = Tables(spark, sample_dir).snapshots().withColumns(corrupted_cols)
    scored = anomalies.snapshot_anomaly_scores(snapshots)
    scored_pdf = to_pandas(scored.withColumn("planted", hash_bucket < len(fields)))
    assert scored_pdf.anomaly_score.rank(pct=True)[scored_pdf.planted].median() > 0.99
