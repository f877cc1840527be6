"""Tests for named queries on small inputs with manually computed expected results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from coinassay.functions.tiers import REGULATED
from coinassay.plans.directory import named_queries
from tests.rows import (
    at_hour,
    coin,
    label,
    make_listing_item,
    make_payload,
    make_record,
    run,
    make_hourly_snapshots,
    make_snapshot,
    collect_sorted_tuples,
    write_tables,
)

SMALL = "Tier 4: Small-cap"
STABLE = "Tier S: Stablecoin"
LAST_HOUR = 14 * 24 - 1
FAR_FUTURE_HOUR = 50_000_000


def april_date(day: int) -> date:
    return date(2026, 4, day)


def make_last_day_snapshots(
    coin_id: str, price: float = 10.0, **overrides
) -> list[dict]:
    return make_hourly_snapshots(coin_id, [price] * 24, LAST_HOUR - 23, **overrides)


# Maps each query name to (input tables, expected rows in ascending order).
CASES = {
    "daily_price_bars": (
        {
            "price_snapshots": make_hourly_snapshots("a", [4, 9, -1], 20)
            + make_hourly_snapshots("a", [2, 7], 23, volume_24h=None)
        },
        [
            ("a", april_date(1), 4, 9, -1, 2, 3.5, 4, 100, None),
            ("a", april_date(2), 7, 7, 7, 7, 7, 1, 100, None),
        ],
    ),
    "rolling_week_stats": (
        {
            "price_snapshots": [
                make_snapshot("a", 0, 9),
                make_snapshot("a", 168, 1),
                make_snapshot("a", 169, 3),
            ]
        },
        [
            ("a", at_hour(0), 9, 9, 9, 1),
            ("a", at_hour(168), 9, 1, 5, 2),
            ("a", at_hour(169), 3, 1, 2, 2),
        ],
    ),
    "return_volatility": (
        {
            "price_snapshots": make_hourly_snapshots("a", [4, 8, 4, 0])
            + make_hourly_snapshots("a", [1], 9)
            + make_hourly_snapshots("b", [1, 2])
        },
        [("a", 2, math.log(2) * math.sqrt(2), 0.875, False), ("b", 1, None, 0, False)],
    ),
    "hourly_series_filled": (
        {
            "price_snapshots": [
                make_snapshot("a", 0, 1, volume_24h=None),
                make_snapshot("a", 26, 2),
            ]
        },
        [
            *(("a", at_hour(age), 1, 100, None, age) for age in range(24)),
            ("a", at_hour(26), 2, 100, 10, 0),
        ],
    ),
    "snapshot_gaps": (
        {
            "price_snapshots": [
                *make_hourly_snapshots("a", [1, 1]),
                make_snapshot("a", 5),
                make_snapshot("b", 3),
            ]
        },
        [("a", at_hour(2), at_hour(4), 3, 2)],
    ),
    "tier_transitions": (
        {
            "price_snapshots": [
                make_snapshot(coin_id, 2 * i, market_cap_rank=rank)
                for coin_id in ("a", "regulated")
                for i, rank in enumerate([50, 51, 200, None, 201])
            ],
            "coin_classifications": [label("regulated", REGULATED)],
        },
        [
            ("a", at_hour(2), at_hour(0), 2, 3, 50, 51),
            ("a", at_hour(6), at_hour(4), 3, 4, 200, None),
        ],
    ),
    "depeg_episodes": (
        {
            "price_snapshots": [
                *make_hourly_snapshots("s", [1, 0.75, 1.25, 1.02, 1.03]),
                *make_hourly_snapshots("a", [5, 5]),
            ],
            "coin_classifications": [label("s")],
        },
        [
            ("s", at_hour(1), at_hour(2), at_hour(3), 2, 0.75),
            ("s", at_hour(4), at_hour(4), None, 1, 1.03),
        ],
    ),
    "wash_trading_persistence": (
        {
            "price_snapshots": [
                make_snapshot(coin_id, hour, volume_24h=volume)
                for coin_id in "as"
                for hour, volume in enumerate([200, 201, None, 500, 501, 10, 900])
            ],
            "coin_classifications": [label("s")],
        },
        [("a", 6, 2, 2, 4 / 6, 3, 9)],
    ),
    "stablecoin_backtest": (
        {
            "price_snapshots": [
                *make_hourly_snapshots("back", [1, 1, 1, 0.5] + [1] * 25),
                *make_hourly_snapshots("lost", [1, 1.05, 0.95, 2]),
                *make_hourly_snapshots("never", [1.04] * 3),
            ]
        },
        [
            ("back", at_hour(2), at_hour(28), 3, 1, True),
            ("lost", at_hour(2), at_hour(2), 1, 1, False),
        ],
    ),
    "listing_churn": (
        {
            "price_snapshots": [make_snapshot("a", hour) for hour in (0, 1, 48)]
            + [make_snapshot("b", hour) for hour in (24, 71, 96)]
        },
        [
            (april_date(1), 1, 1, 0, 0),
            (april_date(2), 1, 1, 0, 1),
            (april_date(3), 2, 0, 1, 0),
            (april_date(5), 1, 0, 1, 0),
        ],
    ),
    "suspect_volume_share": (
        {
            "price_snapshots": [
                make_snapshot("a", 0, volume_24h=900),
                make_snapshot("a", 1, volume_24h=100),
                make_snapshot("b", 0, volume_24h=300),
                make_snapshot("s", 0, volume_24h=None),
            ],
            "coin_classifications": [label("s")],
        },
        [
            (april_date(1), SMALL, 2, 1, 400, 300, 0.75),
            (april_date(1), STABLE, 1, 0, 0, 0, None),
        ],
    ),
    "identity_history": (
        {
            "feed_records": [
                *[make_record(1, 0, "a")] * 2,
                make_record(2, 1, "a", symbol="SYM"),
                make_record(3, 5, "a"),
                make_record(4, 3, "a", name=None),
            ]
        },
        [
            ("a", 1, "SYM", "Name", None, at_hour(0), at_hour(3), 2),
            ("a", 2, "SYM", None, None, at_hour(3), at_hour(5), 1),
            ("a", 3, "SYM", "Name", None, at_hour(5), None, 1),
        ],
    ),
    "conflicting_quotes": (
        {
            "feed_records": [
                *[make_record(1, 0.5, "a", 8)] * 2,
                *(
                    make_record(*row)
                    for row in [(2, 0.25, "a", 4), (3, 0.5, "a", 2), (4, 1, "a", 9)]
                ),
                *(
                    make_record(*row)
                    for row in [(5, 0, "b", 0), (6, 0, "b", 1), (7, 1.5, "a", 9)]
                ),
            ]
        },
        [("a", at_hour(0), 3, 4, 2, 2, 8, 150), ("b", at_hour(0), 2, 0, 1, 0, 1, None)],
    ),
    "feed_price_jumps": (
        {
            "price_snapshots": [make_snapshot("a", 1, 10)],
            "feed_records": [
                make_record(1, 1, "a", 20),
                make_record(2, 3, "a", 4),
                make_record(3, 2, "a", 50),
            ],
        },
        [
            (2, "a", at_hour(3), 4, at_hour(2), 50, 0.08),
            (3, "a", at_hour(2), 50, at_hour(1), 20, 2.5),
        ],
    ),
    "reported_change_check": (
        {
            "price_snapshots": make_hourly_snapshots("a", [8, 8, 0])
            + make_hourly_snapshots("a", [10, 12, 5, 5], 24, price_change_pct_24h=26)
        },
        [("a", at_hour(25), 26, 50)],
    ),
    "cap_supply_check": (
        {
            "price_snapshots": [
                make_snapshot("a", hour, circulating_supply=supply)
                for hour, supply in enumerate([30, 5, 10.5, None])
            ]
            + [make_snapshot("b", 0, market_cap=0, circulating_supply=1)]
        },
        [("a", 3, 2, 2, at_hour(1))],
    ),
    "frozen_prices": (
        {
            "price_snapshots": [
                *make_hourly_snapshots("a", [1, 1, 1, 2, 2, 1, 1]),
                make_snapshot("a", 30, 1),
                *make_hourly_snapshots("s", [1, 1, 1]),
            ],
            "coin_classifications": [label("s")],
        },
        [
            ("a", at_hour(0), at_hour(2), 3, 1, False),
            ("a", at_hour(5), at_hour(30), 3, 1, True),
        ],
    ),
    "price_spikes": (
        {"price_snapshots": make_hourly_snapshots("a", [2, 90, 4, 8, 30, 0])},
        [("a", at_hour(4), 30, 6, 5), ("a", at_hour(5), 0, 8, 0)],
    ),
    "run_reconciliation": (
        {
            "price_snapshots": [
                *make_hourly_snapshots("a", [1, 1]),
                make_snapshot("b", 0),
            ],
            "run_log": [
                run(1, 0.5, rows_inserted=2),
                run(2, 0.75, "failed", rows_inserted=7),
                run(3, 2, rows_inserted=3),
            ],
        },
        [(at_hour(0), 2, 2, 2, 0), (at_hour(1), 0, 0, 1, 1), (at_hour(2), 1, 3, 0, -3)],
    ),
    "ingest_outages": (
        {
            "run_log": [
                *(run(i, hours) for i, hours in enumerate([1.5, 2, 6])),
                *(
                    run(9 + i, hours, "failed")
                    for i, hours in enumerate([0, 1, 4, 4.5, FAR_FUTURE_HOUR])
                ),
            ]
        },
        [
            (at_hour(0), at_hour(0), 1, 1, 0),
            (at_hour(3), at_hour(5), 3, 2, 2),
            (
                at_hour(7),
                at_hour(FAR_FUTURE_HOUR),
                FAR_FUTURE_HOUR - 6,
                1,
                FAR_FUTURE_HOUR - 7,
            ),
        ],
    ),
    "stale_coins": (
        {
            "coins": [coin("a"), coin("b"), coin("never")],
            "price_snapshots": [
                *make_hourly_snapshots("a", [1, 1], market_cap_rank=7),
                make_snapshot("b", 4, market_cap_rank=None),
                make_snapshot("unknown", 5, market_cap_rank=7),
            ],
        },
        [("a", at_hour(1), 4, 100, 7, True), ("b", at_hour(4), 1, 100, None, False)],
    ),
    "orphan_audit": (
        {
            "coins": [coin("a"), coin("b")],
            "price_snapshots": [
                make_snapshot("a", 0),
                *make_hourly_snapshots("A", [1, 1]),
            ],
            "coin_classifications": [label("a"), label("A")],
            "regulated_coins": [{"coin_id": "b"}, {"coin_id": "z"}],
        },
        [
            ("coin_without_snapshots", "b", 1),
            ("label_without_coin", "A", 1),
            ("regulated_without_coin", "z", 1),
            ("snapshots_without_coin", "A", 2),
        ],
    ),
    "retry_outcomes": (
        {
            "feed_payloads": [
                *[make_payload(1, [make_listing_item("a")])] * 2,
                make_payload(2, "[]"),
                make_payload(
                    3, [make_listing_item("a")], hours=0.25, run_id=2, attempt=2
                ),
                make_payload(
                    4, [make_listing_item("a")], hours=0.5, run_id=2, attempt=3
                ),
                make_payload(5, None, http_status=None),
                make_payload(6, "oops", hours=1, run_id=5, attempt=2),
            ]
        },
        [(1, 1, 0, 0), (2, 1, 1, 900)],
    ),
    "feed_lateness": (
        {
            "feed_records": [
                make_record(seq, hours, coin_id)
                for seq, (hours, coin_id) in enumerate(
                    zip([0, 100, 0.5, 99.5, 76], "aaabc")
                )
            ]
        },
        [(1, 2, 0.5), (6, 1, 0.25), (24, 1, 0.25), (72, 0, 0), (168, 0, 0)],
    ),
    "headline_breakdown": (
        {
            "coins": [
                coin(coin_id)
                for coin_id in ("fine", "gone", "odd", "slip", "wash", "young")
            ],
            "price_snapshots": [
                *make_last_day_snapshots("fine", volume_24h=200, circulating_supply=10),
                make_snapshot("gone", LAST_HOUR - 24, market_cap=-1),
                *make_last_day_snapshots("odd", circulating_supply=11, volume_24h=900),
                *make_last_day_snapshots("slip", 0.97, volume_24h=None),
                *make_last_day_snapshots("wash", volume_24h=201),
                make_snapshot("young", LAST_HOUR - 23),
            ],
            "coin_classifications": [label("slip")],
        },
        [
            ("implausible_cap", 1, 100, 900),
            ("none", 1, 100, 200),
            ("off_peg", 1, 100, 0),
            ("stale", 1, -1, 10),
            ("suspect_volume", 1, 100, 201),
            ("thin_history", 1, 100, 10),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since each is too small to use all available cores."""
    root = tmp_path_factory.mktemp("by-hand")

    def run_query(name: str) -> list[tuple]:
        return collect_sorted_tuples(
            named_queries()[name](spark, write_tables(root / name, **CASES[name][0]))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in CASES}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[name][1]
    ]
    assert results[name].result() == expected
