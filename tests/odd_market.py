"""A small synthetic market dataset in which nearly every row exercises a rule's edge case."""

import random

from coinassay.functions.tiers import REGULATED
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
)

LAST_HOUR = 335

_IDS = ["btc", "Btc", " ", "éclair", "日本", "😀", "￮", "a'b", "wrapped", "z", "orphan"]
_SYMBOLS = ["BTC", "btc", "", " BTC", "straße", "ﬁ", "b\nc", "ÉCLA"]
_NAMES = [
    None,
    "",
    "  ",
    "Wrapped One",
    " wrapped one ",
    "x\nwrapped",
    "éclat",
    "ecla",
    "DOLLAR\t",
]
_IMAGES = [None, "", "BTC", "a.png", "b.png", "c.png", "d.png"]
_PRICES = [
    0.0,
    -1.0,
    3e-9,
    0.5,
    0.95,
    0.97,
    1.0,
    1.0,
    1.01,
    1.03,
    1.05,
    2.0,
    2.5,
    50_000.0,
]
_CAPS = [0.0, -1.0, 100.0, 100.0, 100.0, 250.0, 1.5e12]
_VOLUMES = [None, 0.0, -5.0, 0.5, 100.0, 101.0, 200.0, 201.0, 500.0, 501.0]
_RANKS = [None, -1, 1, 50, 50, 51, 200, 201]
_CHANGES = [None, 0.0, 10.0, -10.5, 100.0]
_SUPPLIES = [None, 0.0, 100.0, 105.0]
# Synthetic response bodies that are deliberately invalid.
_BAD_BODIES = [
    None,
    "",
    " [ ]\n",
    "null",
    '{"error": "busy"}',
    "<html></html>",
    '[{"id": "cu',
]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(7)
    return {
        "coins": _generate_coins(rng),
        "price_snapshots": _generate_snapshots(rng),
        "coin_classifications": [
            label("btc", REGULATED),
            label("steady", REGULATED),
            label("wrapped", "SOME_OTHER_TIER"),
            label("z", "UNCLASSIFIED"),
            *map(label, ["éclair", "日本", "😀", "collapsed", "unknown"]),
        ],
        "regulated_coins": [
            {"coin_id": coin_id} for coin_id in ("日本", "Btc", "nowhere")
        ],
        "feed_records": _generate_records(rng),
        "feed_payloads": _generate_payloads(rng),
        "run_log": _generate_runs(rng),
    }


def _generate_coins(rng: random.Random) -> list[dict]:
    first_seen_hours = [0, 168, 168 + 1 / 3600, 400]
    return [
        coin(
            coin_id,
            symbol=rng.choice(_SYMBOLS),
            name=rng.choice(_NAMES),
            image_url=rng.choice(_IMAGES),
            first_seen_at=at_hour(first_seen_hours[index % len(first_seen_hours)]),
            last_updated_at=at_hour(rng.choice([10, 500])),
        )
        for index, coin_id in enumerate(
            [*_IDS[:-1], "steady", "pegged", "collapsed", "silent"]
        )
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    hours = [*range(90, 110), *range(160, 200), *range(300, LAST_HOUR + 1)]
    random_snapshots = [
        make_snapshot(
            coin_id,
            hour,
            rng.choice(_PRICES),
            market_cap=rng.choice(_CAPS),
            volume_24h=rng.choice(_VOLUMES),
            price_change_pct_24h=rng.choice(_CHANGES),
            circulating_supply=rng.choice(_SUPPLIES),
            market_cap_rank=rng.choice(_RANKS),
        )
        for coin_id, count in zip(_IDS, [96, 90, 1, 80, 70, 2, 23, 24, 96, 85, 90])
        for hour in rng.sample(hours, count)
    ]
    return [
        *random_snapshots,
        make_snapshot("orphan", 3),
        *make_hourly_snapshots(
            "steady", [1.0] * 30, 306, volume_24h=500.0, market_cap_rank=None
        ),
        *make_hourly_snapshots(
            "pegged", [0.5, *[0.95, 1.0, 1.05] * 8], 311, volume_24h=501.0
        ),
        *make_hourly_snapshots("collapsed", [1.0, 1.0, 1.0, 0.5, 1.5, 1.0, 0.25], 20),
    ]


def _generate_listing_values(rng: random.Random) -> dict:
    return {
        "coin_id": rng.choice([*_IDS, *["btc"] * 8, "newcomer", "", None]),
        "price": rng.choice([*_PRICES, None]),
        "symbol": rng.choice([*_SYMBOLS, *["btc"] * 30, None]),
        "name": rng.choice([*_NAMES, *["Name"] * 30]),
        "market_cap": rng.choice([*_CAPS, None]),
        "total_volume": rng.choice(_VOLUMES),
        "market_cap_rank": rng.choice(_RANKS),
    }


def _generate_records(rng: random.Random) -> list[dict]:
    fetch_hours = [
        5,
        98,
        98.5,
        334,
        334,
        334.25,
        335,
        336,
        336.5,
        361.5,
        387,
        387.75,
        600,
    ]
    rows = [
        make_record(seq * 3, rng.choice(fetch_hours), **_generate_listing_values(rng))
        for seq in range(400)
    ]
    return rows + rng.choices(rows, k=40) + [rows[0]] * 100


def _generate_payloads(rng: random.Random) -> list[dict]:
    def generate_listing() -> list:
        malformed_items = [
            None,
            7,
            make_listing_item("quoted", "1.5"),
            make_listing_item("ranked", market_cap_rank=2**31),
        ]
        return [
            make_listing_item(**_generate_listing_values(rng)) for _ in range(6)
        ] + [rng.choice(malformed_items)]

    rows = [
        make_payload(
            payload_id,
            generate_listing() if rng.random() < 0.6 else rng.choice(_BAD_BODIES),
            rng.choice([98.5, 335, 335.5, 340, 340, 340.5, 341]),
            run_id=rng.randrange(25),
            attempt=rng.randint(1, 3),
            http_status=rng.choice([200, 200, 200, 200, 399, 400, 503, None]),
        )
        for payload_id in range(60)
    ]
    return rows + rng.choices(rows, k=10)


def _generate_runs(rng: random.Random) -> list[dict]:
    return [
        run(
            run_id,
            rng.choice([0, 0.5, 1, 2.9, 3, 7, 23.99, 24, 25, 30, 75]) + run_id // 10,
            rng.choice(["success", "failed", "failed", "SUCCESS"]),
            rows_inserted=rng.randrange(5),
            duration_seconds=rng.choice([0.0, 1.25, 1.25, 60.5]),
            error_message=rng.choice(
                [None, "", "B: x", "A: y:z", " A: x", "no colon\nat all"]
            ),
        )
        for run_id in range(5, 45)
    ]
