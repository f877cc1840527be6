"""Test report options and the datasets written by the dashboard and audit jobs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from coinassay import DEFAULT_RULES, Tables
from coinassay.jobs.audit import audit_store
from coinassay.jobs.dashboard import refresh_dashboard
from coinassay.jobs.publish import build_analytics_view, read_release
from coinassay.operators.analytics import turnover_outliers, with_custom_flags
from coinassay.operators.market import market_history
from coinassay.plans import dashboard
from coinassay.plans.context import create_scratch_store
from coinassay.schemas import COINS, SNAPSHOTS
from tests.compare import assert_same_table, run_reference_sql
from tests.rows import (
    AS_OF_TIME,
    collect_by_coin,
    coin,
    make_df,
    label,
    make_hourly_snapshots,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("small"),
        coins=[coin(coin_id) for coin_id in ("alpha", "alpine", "beta", "dollar")],
        price_snapshots=[
            *make_hourly_snapshots(
                "alpha", [100.0, 2.0, 4.0], 167, price_change_pct_24h=-1.5
            ),
            make_snapshot("alpine", 0, market_cap_rank=None, volume_24h=900.0),
            make_snapshot("beta", 200, market_cap_rank=250),
            make_snapshot("dollar", 200, 1.0),
        ],
        coin_classifications=[label("dollar")],
    )


def test_dashboard_datasets_match_reference_sql(spark, odd_dir, tmp_path):
    refresh_dashboard(Tables(spark, odd_dir), str(tmp_path), AS_OF_TIME)
    datasets = read_release(spark, str(tmp_path))
    datasets["dashboard_refresh"] = datasets.pop("headline")
    assert len(datasets) == 8
    assert ("Stablecoin off-peg (>3%)",) in collect_sorted_tuples(
        datasets["flag_counts"], "caption"
    )
    datasets["flag_counts"] = datasets["flag_counts"].drop("caption")
    for name, df in datasets.items():
        assert_same_table(df.toArrow(), run_reference_sql(name, odd_dir))


def test_audit_reports_screening_results_without_modifying_store(
    spark, large_dir, tmp_path
):
    store = create_scratch_store(Tables(spark, large_dir))
    entries_before = store.root.names()
    report = audit_store(store, str(tmp_path))

    assert store.root.names() == entries_before
    assert_same_table(
        report["inventory"].toArrow(), run_reference_sql("store_catalog", large_dir)
    )
    top_query = "top_by_market_cap"
    assert_same_table(
        report[top_query].toArrow(), run_reference_sql(top_query, large_dir)
    )
    for screen, limit in {"peg_candidates": 30, "suspicious_volume": 20}.items():
        all_ids = (
            run_reference_sql(screen, large_dir)
            .sort_by("position")["coin_id"]
            .to_pylist()
        )
        assert collect_sorted_tuples(
            report[screen], "position", "coin_id", "remaining"
        ) == [
            (position, coin_id, len(all_ids) - limit)
            for position, coin_id in enumerate(all_ids[:limit], start=1)
        ]


def test_history_and_inspector_for_single_coin(spark, small_dir):
    history = dashboard.coin_history(spark, small_dir, "alpha")
    assert collect_sorted_tuples(history, "position", "price_usd") == [
        (1, 2.0),
        (2, 4.0),
    ]
    assert collect_sorted_tuples(
        dashboard.coin_inspector(spark, small_dir, "alpha")
    ) == [("alpha", 4.0, -1.5, "Tier 4: Small-cap", 4.0, 2.0, 3.0, 2)]


def test_formats_card_values_for_display(spark, small_dir):
    small_cap = "🔴 Tier 4: Small-cap"
    assert collect_sorted_tuples(dashboard.format_amounts(spark, small_dir))[:2] == [
        ("alpha", "$4.0000", "-1.50%", small_cap, "$4.0000", "$2.0000", "$3.0000", 2),
        ("alpine", "$10.0000", None, small_cap, None, None, None, 0),
    ]


def test_browse_counts_only_rows_matching_search_or_tier_filter(spark, small_dir):
    def browse(**filters) -> list:
        df = dashboard.browse_by_tier(spark, small_dir, **filters)
        return collect_sorted_tuples(df, "position", "coin_id", "tier_size")

    assert browse(pattern="^ALP") == [(1, "alpha", 2), (2, "alpine", 2)]
    assert browse(tier_display="Tier S: Stablecoin") == [(1, "dollar", 1)]


def test_custom_flags_accept_sql_and_preserve_existing_columns(spark, small_dir):
    view = build_analytics_view(Tables(spark, small_dir), AS_OF_TIME)
    extended = with_custom_flags(view, {"flag_falling": "price_change_pct_24h < 0"})
    assert collect_by_coin(extended, "total_flags") == {
        "alpha": 2,
        "alpine": 1,
        "beta": 1,
        "dollar": 1,
    }
    assert collect_sorted_tuples(extended, *view.columns) == collect_sorted_tuples(view)
    with pytest.raises(ValueError, match="flag_low_history"):
        with_custom_flags(view, {"flag_low_history": F.lit(False)})


def test_view_flags_unlabelled_turnover_outliers_only_when_enabled(spark, small_dir):
    for enabled in (False, True):
        rules = replace(DEFAULT_RULES, flag_unlabelled_turnover=enabled)
        outliers = turnover_outliers(
            build_analytics_view(Tables(spark, small_dir), AS_OF_TIME, rules)
        )
        assert collect_by_coin(outliers, "missed_by_view") == {"alpine": not enabled}


def test_extreme_market_cap_does_not_affect_later_totals(spark):
    caps = [0.1, 1e300, 0.25, 0.0]
    rows = [make_snapshot("btc", hour, market_cap=cap) for hour, cap in enumerate(caps)]
    history = market_history(make_df(COINS, [coin("btc")]), make_df(SNAPSHOTS, rows))
    hourly_totals = collect_sorted_tuples(
        history, "snapshot_timestamp", "total_market_cap", "btc_dominance"
    )
    assert [row[1:] for row in hourly_totals] == [
        (0.1, 100),
        (1e300, 100),
        (0.25, 100),
        (0, 0),
    ]
