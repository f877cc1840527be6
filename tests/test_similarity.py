"""Test lookalike groups and mirrored coins against brute-force results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coinassay import Tables
from coinassay.operators import mirrors
from coinassay.operators.components import connected_components
from coinassay.operators.lookalikes import lookalike_groups
from coinassay.operators.mirrors import (
    PATTERNS_PER_BUCKET,
    mirrored_coins,
    plan_lsh_bands,
)
from coinassay.plans.quality import double_counted_cap
from coinassay.schemas import COINS, SNAPSHOTS
from tests.rows import (
    collect_by_coin,
    coin,
    make_df,
    make_hourly_snapshots,
    collect_sorted_tuples,
    write_tables,
)


def brute_force_similar_pairs(snapshots: pd.DataFrame) -> dict:
    prices = snapshots.pivot(
        index="snapshot_timestamp", columns="coin_id", values="price_usd"
    )
    moves = np.sign(prices.asfreq("h").diff()).fillna(0)
    moves = moves.loc[:, moves.abs().sum() >= 100]
    counts = moves.abs().sum()
    similarity = (moves.T @ moves / np.sqrt(np.outer(counts, counts))).stack()
    return {
        (a, b): value for (a, b), value in similarity.items() if a < b and value >= 0.8
    }


def assert_finds_similar_pairs(snapshots, at_least: int, **options) -> dict:
    expected = brute_force_similar_pairs(snapshots.toArrow().to_pandas())
    rows = collect_sorted_tuples(mirrored_coins(snapshots, **options))
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(expected) >= at_least
    assert len(rows) == len(actual) >= 0.9 * len(expected)
    assert actual == pytest.approx({pair: expected.get(pair) for pair in actual})
    return actual


def make_price_walk(
    coin_id: str, moves: np.ndarray, level: float = 0.0, first_hour: int = 0
) -> list[dict]:
    return make_hourly_snapshots(coin_id, level + np.cumsum([0.0, *moves]), first_hour)


def flip_random_signs(
    rng: np.random.Generator, moves: np.ndarray, count: int
) -> np.ndarray:
    return moves * rng.permutation([-1] * count + [1] * (len(moves) - count))


def test_finds_mirrored_coins_in_sample_data(spark, large_dir):
    assert_finds_similar_pairs(Tables(spark, large_dir).snapshots(), at_least=10)


def test_finds_pairs_at_similarity_threshold(spark):
    rng, rows = np.random.default_rng(3), []
    for index in range(100):
        moves = rng.choice([-1, 1], 200)
        rows += make_price_walk(f"{index} original", moves)
        if index % 2:
            rows += make_price_walk(
                f"{index} noisy", flip_random_signs(rng, moves, 20), level=1e6
            )
        else:
            rows += make_price_walk(f"{index} listed late", moves[72:], first_hour=72)
        rows += make_price_walk(f"{index} too noisy", flip_random_signs(rng, moves, 21))
    assert_finds_similar_pairs(make_df(SNAPSHOTS, rows), at_least=100)


@pytest.mark.usefixtures("many_partitions")
def test_finds_all_pairs_in_large_near_duplicate_group(spark):
    rng = np.random.default_rng(4)
    moves = rng.choice([-1, 1], 100)
    rows = [
        *(
            row
            for n in range(25)
            for row in make_price_walk(f"copy {n}", moves, level=n)
        ),
        *(
            row
            for n in range(15)
            for row in make_price_walk(f"near {n}", flip_random_signs(rng, moves, 1))
        ),
        *make_price_walk("inverse", -moves),
        *make_price_walk("one move short", moves[:99]),
        *make_price_walk("flat", moves * 0),
    ]
    pairs = assert_finds_similar_pairs(
        make_df(SNAPSHOTS, rows), at_least=1, tile_rows=4
    )
    assert len(pairs) == 40 * 39 // 2


def test_transitive_mirrors_are_attributed_to_largest_listed_coin(spark, tmp_path):
    rng = np.random.default_rng(8)
    moves, unrelated = rng.choice([-1, 1], (2, 200))
    direct_mirror, transitive_mirror = (
        moves * np.repeat([-1, 1], [count, 200 - count]) for count in (12, 24)
    )
    histories = {
        "a copy": (direct_mirror, 30.0),
        "a copy of it": (transitive_mirror, 5.0),
        "original": (moves, 900.0),
        "twin in debt": (moves, -30.0),
        "single": (unrelated, 70.0),
        "unlisted twin": (unrelated, 80.0),
    }
    folder = write_tables(
        tmp_path,
        coins=[coin(coin_id) for coin_id in histories if coin_id != "unlisted twin"],
        price_snapshots=[
            row | {"market_cap": cap}
            for coin_id, (pattern, cap) in histories.items()
            for row in make_price_walk(coin_id, pattern)
        ],
    )
    assert collect_sorted_tuples(double_counted_cap(spark, folder)) == [
        ("original", 3, 900.0, 35.0)
    ]


def test_identical_coins_add_no_graph_edges(spark, monkeypatch):
    rng, edge_counts = np.random.default_rng(9), []
    moves = rng.choice([-1, 1], 100)
    coin_ids = F.explode(F.sequence(F.lit(1), F.lit(5_000)).cast("array<string>"))
    duplicates = make_df(SNAPSHOTS, make_price_walk("any", moves)).withColumn(
        "coin_id", coin_ids
    )

    def connected_components_spy(pairs):
        edge_counts.append(pairs.count())
        return connected_components(pairs)

    monkeypatch.setattr(mirrors, "connected_components", connected_components_spy)
    near_duplicate = make_df(
        SNAPSHOTS, make_price_walk("near", flip_random_signs(rng, moves, 1))
    )
    groups = (
        mirrors.mirror_groups(duplicates.union(near_duplicate))
        .groupBy("group_id")
        .count()
    )
    assert (collect_sorted_tuples(groups, "count"), edge_counts) == ([(5_001,)], [1])


def test_lsh_band_width_grows_with_coin_count():
    narrow_bands, wide_bands = (
        plan_lsh_bands(count, 0.8, 0.98) for count in (1_000, 100_000_000)
    )
    assert len(narrow_bands[0]) < len(wide_bands[0])
    assert 100_000_000 / 2 ** len(wide_bands[0]) <= PATTERNS_PER_BUCKET


def test_long_chain_and_shared_ticker_each_form_one_group(spark):
    ids = [f"link {n:03d}" for n in np.random.default_rng(5).permutation(120)]
    chain = [
        coin(
            coin_id,
            symbol=f"S{index // 2}",
            name=" " * (index % 2) + f"N{(index + 1) // 2}",
        )
        for index, coin_id in enumerate(ids)
    ]
    same_ticker = [coin(f"crowd {n:03d}", symbol="BTC", name=None) for n in range(200)]
    singletons = [
        coin(coin_id, symbol="", name="  ", image_url="") for coin_id in ("x", "y")
    ]
    cross_column_match = coin("z", name="BTC", image_url="BTC")
    groups = lookalike_groups(
        make_df(COINS, [*chain, *same_ticker, *singletons, cross_column_match])
    )
    assert collect_sorted_tuples(groups.groupBy("group_id", "group_size").count()) == [
        ("crowd 000", 200, 200),
        ("link 000", 120, 120),
        ("x", 1, 1),
        ("y", 1, 1),
        ("z", 1, 1),
    ]


def test_name_matching_ignores_only_case_and_surrounding_spaces(spark):
    names = {"a": "ÉCLAT", "b": " éclat ", "c": "éclat\t", "d": "eclat"}
    groups = lookalike_groups(
        make_df(COINS, [coin(coin_id, name=name) for coin_id, name in names.items()])
    )
    assert collect_by_coin(groups, "group_id") == {
        "a": "a",
        "b": "a",
        "c": "c",
        "d": "d",
    }
