"""Tests for stablecoin detection and the classification label table."""

import pytest

from coinassay import Tables
from coinassay.functions.tiers import REGULATED, STABLECOIN
from coinassay.jobs.classify import classify, write_classification_report
from coinassay.operators.classify import detect_stablecoins, build_regulated_df
from coinassay.plans.context import create_scratch_store
from coinassay.schemas import SNAPSHOTS
from tests.rows import (
    AS_OF_TIME,
    collect_by_coin,
    coin,
    make_df,
    label,
    make_hourly_snapshots,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def labelled_store(spark, tmp_path):
    prices = {
        "listed": 1.0,
        "delisted": 1.0,
        "new": 1.0,
        "collapsed": 0.5,
        "dipped": 0.9,
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        coins=[coin(coin_id) for coin_id in prices],
        price_snapshots=[
            row
            for coin_id in prices
            for row in make_hourly_snapshots(coin_id, [prices[coin_id]] * 3)
        ],
        coin_classifications=[
            label("delisted", REGULATED),
            *map(label, ["listed", "collapsed", "dipped"]),
        ],
    )
    return create_scratch_store(Tables(spark, tables_dir))


def test_stablecoin_detection_at_thresholds(spark):
    cases = {
        "too short": ([1.0] * 2, False),
        "just long enough": ([1.0] * 3, True),
        "touches both bounds": ([0.95, 1.0, 1.05], True),
        "leaves the band": ([0.9499, 1.0, 1.05], False),
        "mean too high": ([1.04] * 3, False),
        "old crash forgotten": ([0.5] + [1.0] * 24, True),
        "crash still in the window": ([0.5] + [1.0] * 23, False),
    }
    rows = [
        row
        for coin_id, (prices, _) in cases.items()
        for row in make_hourly_snapshots(coin_id, prices)
    ]
    detected = collect_by_coin(
        detect_stablecoins(make_df(SNAPSHOTS, rows)), "n_snapshots"
    )
    assert set(detected) == {
        coin_id for coin_id, (_, is_stable) in cases.items() if is_stable
    }
    assert detected["old crash forgotten"] == 24


def test_labels_are_merged_and_never_removed_or_demoted(spark, labelled_store):
    regulated_df = build_regulated_df(spark, ["listed"])
    result = classify(labelled_store, regulated_df, AS_OF_TIME)
    assert collect_sorted_tuples(result.labels, "coin_id", "tier", "classified_at") == [
        ("collapsed", STABLECOIN, None),
        ("delisted", REGULATED, None),
        ("dipped", STABLECOIN, None),
        ("listed", REGULATED, AS_OF_TIME),
        ("new", STABLECOIN, AS_OF_TIME),
    ]
    assert collect_sorted_tuples(
        classify(labelled_store, regulated_df, AS_OF_TIME).labels
    ) == collect_sorted_tuples(result.labels)
    assert collect_by_coin(spark.table("v_coin_analytics"), "tier")["new"] == STABLECOIN


def test_report_sorts_off_peg_stablecoins_by_descending_deviation(
    spark, labelled_store, tmp_path
):
    result = classify(labelled_store, build_regulated_df(spark, []), AS_OF_TIME)
    report = write_classification_report(result, str(tmp_path / "report"))
    assert collect_sorted_tuples(report["off_peg"], "position", "coin_id") == [
        (1, "collapsed"),
        (2, "dipped"),
    ]


def test_classify_seeds_empty_store_with_default_regulated_list(spark, store):
    tiers = collect_by_coin(classify(store, build_regulated_df(spark)).labels, "tier")
    assert len(tiers) == 16
    assert tiers["bitcoin"] == REGULATED
