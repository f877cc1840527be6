"""End-to-end CLI tests, from store initialization to reporting."""

import json
from datetime import timedelta
from pathlib import Path

from coinassay import Store
from coinassay.cli import main
from coinassay.functions.times import utc_now
from coinassay.plans.directory import named_queries
from coinassay.streaming.sinks import read_table
from tests.compare import assert_same_table, run_reference_sql
from tests.rows import make_listing_item, collect_sorted_tuples


def cli(*args) -> int:
    return main([str(arg) for arg in args])


def test_end_to_end_from_landing_files_to_analytics_view(spark, tmp_path, capsys):
    store_dir, landing_dir, output_dir = (
        tmp_path / name for name in ("store", "landing", "result")
    )
    landing_dir.mkdir()
    body = json.dumps(
        [
            make_listing_item("bitcoin", 5e4, symbol="btc"),
            make_listing_item("dollar", 1.0),
        ]
    )
    for hour in range(3):
        (landing_dir / f"{hour}_{hour}_1_20260401T0{hour}0500.response").write_text(
            f"{body}\n200"
        )

    assert cli("dashboard", store_dir, tmp_path / "dashboard") == 1
    assert cli("init", store_dir) == 0
    assert (
        cli("stream-ingest", store_dir, landing_dir, tmp_path / "checkpoint", "--files")
        == 0
    )
    (landing_dir / "9_9_1_20260401T090500.response").write_text("busy\n503")
    assert cli("ingest", store_dir, landing_dir, "--files") == 1
    assert cli("classify", store_dir) == 0
    assert (
        cli("dashboard", store_dir, tmp_path / "dashboard", "--as-of", "2026-04-02")
        == 0
    )
    assert "50.0%" in capsys.readouterr().out

    statement = "SELECT tier, count(*) n FROM v_coin_analytics JOIN price_snapshots USING (coin_id)"
    assert (
        cli(
            "sql",
            store_dir,
            f"{statement} GROUP BY 1",
            "--database",
            "cli",
            "--out",
            output_dir,
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(output_dir))) == [
        ("TIER_1_CFTC", 3),
        ("TIER_S_STABLECOIN", 3),
    ]


def test_repeated_ingest_and_live_store_queries(spark, tmp_path, capsys):
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_response_file(run_id: int, days_ago: int, status: int = 200) -> None:
        fetched_at = utc_now() - timedelta(days=days_ago)
        coins = [
            make_listing_item("wrap", run_id, name="Wrapped Thing"),
            make_listing_item("mid", market_cap_rank=99),
        ]
        filename = f"{run_id}_{run_id}_1_{fetched_at:%Y%m%dT%H%M%S}.response"
        (landing_dir / filename).write_text(f"{json.dumps(coins)}\n{status}")

    def run_and_collect(*args, columns: str) -> list[tuple]:
        output_dir = tmp_path / f"answer-{len(list(tmp_path.iterdir()))}"
        assert cli(*args, "--out", output_dir) == 0
        return collect_sorted_tuples(
            spark.read.parquet(str(output_dir)), *columns.split()
        )

    assert cli("init", store_dir) == 0
    write_response_file(1, days_ago=9)
    write_response_file(2, days_ago=8, status=503)
    assert cli("ingest", store_dir, landing_dir, "--files") == 1
    write_response_file(3, days_ago=1)
    assert cli("ingest", store_dir, landing_dir, "--files") == 0
    assert collect_sorted_tuples(Store(spark, str(store_dir)).runs(), "run_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert cli("compact", store_dir) == 0
    assert cli("superseded", store_dir, "--keep", 1) == 0
    superseded_paths = capsys.readouterr().out.splitlines()
    assert (
        set()
        < set(map(str, store_dir.glob("price_snapshots/load_id=*")))
        < set(superseded_paths)
    )

    search_rows = run_and_collect(
        "query", "search_coins", store_dir, "--pattern", "^wrapped", columns="coin_id"
    )
    history_rows = run_and_collect(
        "query", "coin_history", store_dir, "--coin", "wrap", columns="price_usd"
    )
    assert (search_rows, history_rows) == ([("wrap",)], [(3.0,)])
    assert cli("query", "run_health", store_dir, "--coin", "wrap") == 1
    columns = "coin_id position flags"
    assert run_and_collect("find", store_dir, "--tier", 3, columns=columns) == [
        ("mid", 1, "Low history")
    ]
    future_args = ("--pattern", "thing", "--as-of", "2999-01-01")
    assert run_and_collect("find", store_dir, *future_args, columns=columns) == [
        ("wrap", 0, "Low history")
    ]


def test_readme_lists_every_named_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in named_queries() if f"| `{name}` |" not in readme] == []


def test_query_writes_output_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    args = ("query", "run_health", odd_dir, "--out", tmp_path / "health")
    assert cli(*args) == 0
    assert cli(*args) == 1
    output_df = spark.read.parquet(str(tmp_path / "health"))
    assert_same_table(output_df.toArrow(), run_reference_sql("run_health", odd_dir))


def test_incremental_commands_on_store_initialized_from_export(
    spark, odd_dir, tmp_path
):
    store_dir = tmp_path / "store"
    records_glob = f"{odd_dir}/feed_records*"
    classify_args = (
        "--regulated",
        f"{odd_dir}/regulated_coins.parquet",
        "--as-of",
        "2026-04-25",
    )
    assert cli("init", store_dir, "--export", odd_dir) == 0
    assert (
        cli(
            "watch-pegs",
            store_dir,
            records_glob,
            tmp_path / "alerts",
            tmp_path / "progress",
        )
        == 0
    )
    assert (
        cli(
            "stats",
            store_dir,
            records_glob,
            "--out",
            tmp_path / "coin_stats_incremental",
        )
        == 0
    )
    assert (
        cli(
            "refresh",
            store_dir,
            records_glob,
            *classify_args,
            "--out",
            tmp_path / "feed_to_analytics",
        )
        == 0
    )

    alerts_df = read_table(spark, str(tmp_path / "alerts"))
    assert_same_table(
        alerts_df.toArrow(), run_reference_sql("stream_depeg_alerts", odd_dir)
    )
    for name in ("coin_stats_incremental", "feed_to_analytics"):
        output_df = spark.read.parquet(str(tmp_path / name))
        assert_same_table(output_df.toArrow(), run_reference_sql(name, odd_dir))


def test_bootstrap_from_archive(spark, odd_dir, tmp_path):
    assert cli("bootstrap", tmp_path, f"{odd_dir}/feed_payloads.parquet") == 0
    coins = Store(spark, str(tmp_path)).coins().toArrow()
    assert_same_table(
        coins, run_reference_sql("store_bootstrap", odd_dir).select(coins.column_names)
    )


def test_watch_feed_writes_quality_metrics(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "quality"
    assert (
        cli(
            "watch-feed",
            "quality",
            f"{odd_dir}/feed_records*",
            output_dir,
            tmp_path / "progress",
        )
        == 0
    )
    output_df = read_table(spark, str(output_dir))
    assert_same_table(
        output_df.toArrow(), run_reference_sql("stream_feed_quality", odd_dir)
    )
