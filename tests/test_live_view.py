"""Tests that the catalog and temporary analytics views reflect changes to the store."""

from datetime import timedelta
from functools import partial

import pytest

from coinassay import DEFAULT_RULES, Rules, Store, Tables
from coinassay.functions.times import utc_now
from coinassay.jobs.backfill import backfill
from coinassay.jobs.classify import classify
from coinassay.jobs.ingest import ingest, replay_failed_runs
from coinassay.jobs.publish import (
    build_analytics_view,
    publish_analytics,
    publish_database,
)
from coinassay.operators.classify import build_regulated_df
from coinassay.operators.reports import flag_table
from coinassay.plans.context import create_scratch_store
from coinassay.schemas import (
    COINS,
    FEED_PAYLOADS,
    FEED_RECORDS,
    SNAPSHOTS,
    STORE_TABLES,
)
from coinassay.streaming.ingest import start_ingest
from coinassay.streaming.replay import replay
from tests.compare import assert_same_table, find_plan_lines
from tests.rows import (
    AS_OF_TIME,
    collect_by_coin,
    coin,
    make_df,
    make_listing_item,
    make_payload,
    make_record,
    make_snapshot,
    collect_sorted_tuples,
)

CUSTOM_RULES = Rules(
    depeg_distance=0.005,
    large_cap_rank=3,
    mid_cap_rank=60,
    high_turnover=0.05,
    extreme_turnover=2.0,
    flag_unlabelled_turnover=True,
    recent_listing_days=20,
    low_history_snapshots=3,
)


@pytest.mark.parametrize("rules", [DEFAULT_RULES, CUSTOM_RULES])
def test_catalog_view_matches_dataframe_implementation(spark, odd_dir, rules):
    store = create_scratch_store(Tables(spark, odd_dir))
    view_df = spark.table(publish_database(store, "stated", AS_OF_TIME, rules))
    assert len(find_plan_lines(view_df, "Scan parquet")) == 3
    assert_same_table(
        view_df.toArrow(), build_analytics_view(store, AS_OF_TIME, rules).toArrow()
    )


def test_views_reflect_every_load_type_without_manual_refresh(spark, store):
    view_name = publish_database(store, "live", AS_OF_TIME)
    other_session = spark.newSession()
    publish_analytics(store, AS_OF_TIME)

    def collect_from_views(column: str = "price_usd") -> list[dict]:
        view_dfs = (
            spark.table(view_name),
            other_session.table(view_name),
            spark.table("v_coin_analytics"),
        )
        return [collect_by_coin(df, column) for df in view_dfs]

    def make_response_df(seq: int, **overrides):
        return make_df(
            FEED_PAYLOADS,
            [make_payload(seq, [make_listing_item("a", seq)], seq, **overrides)],
        )

    assert collect_from_views() == [{}] * 3
    ingest(
        Store(spark, store.root.path),
        make_response_df(1).union(make_response_df(2, http_status=500)),
    )
    assert collect_from_views() == [{"a": 1}] * 3
    replay_failed_runs(store, make_response_df(3, run_id=2))
    assert collect_from_views() == [{"a": 3}] * 3
    backfill(store, make_df(FEED_RECORDS, [make_record(1, 4, "a", 4)]))
    assert collect_from_views() == [{"a": 4}] * 3
    replay([make_response_df(5)], partial(start_ingest, store_root=store.root.path))
    assert collect_from_views() == [{"a": 5}] * 3
    classify(store, build_regulated_df(spark, ["a"]))
    assert collect_from_views("tier") == [{"a": "TIER_1_CFTC"}] * 3

    table_types = {
        t.name: t.tableType
        for t in spark.catalog.listTables("live")
        if not t.isTemporary
    }
    assert table_types == dict.fromkeys(STORE_TABLES, "EXTERNAL") | {
        "v_coin_analytics": "VIEW"
    }


def test_load_does_not_affect_database_repointed_to_another_store(spark, tmp_path):
    old_store, new_store = (
        Store(spark, str(tmp_path / name)) for name in ("it's earlier", "later")
    )
    publish_database(old_store, "handed_over")
    view_name = publish_database(new_store, "handed_over")
    backfill(old_store, make_df(FEED_RECORDS, [make_record(1, 0, "a")]))
    assert spark.table(view_name).count() == 0


def test_view_uses_query_time_when_as_of_is_omitted(spark, store):
    week_ago = utc_now() - timedelta(days=7)
    one_hour = timedelta(hours=1)
    coins = [
        coin("new", first_seen_at=week_ago + one_hour),
        coin("old", first_seen_at=week_ago - one_hour),
    ]
    store.coin_table.replace(make_df(COINS, coins))
    store.snapshot_table.append(
        make_df(SNAPSHOTS, [make_snapshot("new", 0), make_snapshot("old", 0)])
    )
    view_name = publish_database(store, "present")
    for df in (spark.table(view_name), build_analytics_view(store)):
        assert collect_by_coin(df, "flag_recent_listing") == {"new": 1, "old": 0}
    assert "now()" in spark.sql(f"SHOW CREATE TABLE {view_name}").first()[0]
    assert collect_sorted_tuples(
        flag_table(spark.table(view_name)), "position", "caption", "n_coins"
    ) == [
        (1, "Stablecoin off-peg (>3%)", 0),
        (2, "Extreme turnover (>5x mcap)", 0),
        (3, "High turnover (>2x mcap)", 0),
        (4, "Recently listed (<7d)", 1),
        (5, "Low history (<24 snapshots)", 2),
    ]
