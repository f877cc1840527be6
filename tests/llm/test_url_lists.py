"""Test point-in-time URL list matching with fixed cases and history replay. URLs are synthetic."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinassay.llm.url_lists import (
    ACTIONS,
    match_captures_to_entries,
    build_validity_intervals,
)
from tests.llm.corpus import table

URL_LIST_SCHEMA = pa.schema(
    dict.fromkeys(("pattern", "action", "category"), pa.string())
    | dict.fromkeys(("listed_on", "expires_on"), pa.date32())
)


def date_at(day_offset: int) -> date:
    return date(2025, 3, 31) + timedelta(days=day_offset)


def midnight_at(day_offset: int) -> datetime:
    return datetime(2025, 3, 31) + timedelta(days=day_offset)


def make_captures_df(spark, rows: list[tuple]):
    captures_df = spark.createDataFrame(
        rows, "page_id long, url string, fetched_at timestamp_ntz"
    )
    return captures_df.withColumns(
        {name: F.lit("mine") for name in ("pattern", "host", "entry")}
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("A.test.", "block", "spam", date_at(1)),
        ("https://a.test/", "block", "spam", date_at(1)),
        ("a.test", "remove", None, date_at(1)),
        ("a.test", "remove", None, date_at(3)),
        ("a.test", "block", "fraud", date_at(5), date_at(20)),
        ("a.test", "allow", None, date_at(8), date_at(9)),
        ("b.test/x/", "block", "spam", date_at(2)),
        ("c.test", "block", "spam", date_at(2), date_at(2)),
        (None, "block", "spam", date_at(1)),
        ("", "block", "spam", date_at(1)),
        ("d.test", None, "spam", date_at(1)),
        ("d.test", "ban", "spam", date_at(1)),
        ("d.test", "block", "spam", None),
    ]
    intervals_df = build_validity_intervals(table(spark, history, URL_LIST_SCHEMA))
    assert sorted(row[:5] for row in intervals_df.collect()) == [
        ("a.test", "allow", None, date_at(8), date_at(9)),
        ("a.test", "block", "fraud", date_at(5), date_at(8)),
        ("a.test", "block", "spam", date_at(1), date_at(3)),
        ("b.test/x", "block", "spam", date_at(2), None),
    ]


def test_handles_interval_boundaries_edge_case_urls_and_empty_tables(spark):
    history = [
        ("bad.test", "block", "spam", date_at(1), date_at(3)),
        ("ok.bad.test", "allow", None, date_at(2)),
        ("host.test/ads", "block", "ads", date_at(1)),
        ("[::1]", "block", None, date_at(1)),
    ]
    one_microsecond = timedelta(microseconds=1)
    cases = [
        ("http://bad.test", midnight_at(1) - one_microsecond, "unlisted"),
        ("http://bad.test", midnight_at(1), "block"),
        ("http://bad.test", midnight_at(3) - one_microsecond, "block"),
        ("http://bad.test", midnight_at(3), "unlisted"),
        (" HTTPS://me:x@WWW.Bad.Test.:8080/a?b#c", midnight_at(2), "block"),
        ("http://bad.test@fine.test/?u=bad.test", midnight_at(2), "unlisted"),
        ("http://notbad.test/bad.test", midnight_at(2), "unlisted"),
        ("ok.bad.test/page", midnight_at(1), "block"),
        ("ok.bad.test/page", midnight_at(2), "allow"),
        ("//host.test/ads/1", midnight_at(2), "block"),
        ("//host.test/adsl", midnight_at(2), "unlisted"),
        ("http://[::1]:80/", midnight_at(2), "block"),
        (
            "http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000,
            midnight_at(2),
            "block",
        ),
        ("http://bad.test", None, "invalid"),
        ("", midnight_at(2), "invalid"),
        (None, midnight_at(2), "invalid"),
    ]
    rows = [
        (page_id or None, url, fetched_at)
        for page_id, (url, fetched_at, _) in enumerate(cases)
    ]
    captures_df = make_captures_df(spark, rows * 2)
    entries_df = table(spark, history, URL_LIST_SCHEMA)
    results = sorted(
        match_captures_to_entries(captures_df, entries_df).collect(),
        key=lambda row: row.page_id or 0,
    )
    assert [row.verdict for row in results] == [verdict for *_, verdict in cases]
    assert results[1][3:] == (True, "block", "bad.test", "spam", date_at(1), date_at(3))
    assert match_captures_to_entries(captures_df, entries_df.limit(0)).filter(
        "NOT blocked"
    ).count() == len(cases)
    assert match_captures_to_entries(captures_df.limit(0), entries_df).count() == 0


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_verdicts_match_replay_of_random_history(
    spark, many_partitions, broadcast_bytes
):
    rng = random.Random(2)
    patterns_by_specificity = [
        "a.test",
        "a.test/x",
        "a.test/x/y",
        "w.a.test",
        "w.a.test/x",
        "b.test",
    ]
    history = [
        (
            pattern,
            rng.choice(ACTIONS),
            "any",
            date_at(day),
            rng.choice([None, date_at(day + 2)]),
        )
        for pattern in patterns_by_specificity
        for day in sorted(rng.sample(range(30), 7))
    ]
    urls = ["w.a.test/x/y"] * 5 + ["a.test/x/z", "v.a.test", "b.test/x", "c.test"]
    rows = [
        (
            page_id,
            rng.choice(urls),
            midnight_at(0) + timedelta(hours=rng.randrange(800)),
        )
        for page_id in range(600)
    ]

    def replay_history(url: str, fetched_at: datetime) -> tuple:
        latest_entries = {
            entry[0]: entry for entry in history if entry[3] <= fetched_at.date()
        }
        for pattern, action, _, _, expires_on in reversed(latest_entries.values()):
            is_active = expires_on is None or fetched_at.date() < expires_on
            if f".{pattern}/" in f".{url}/" and action != "remove" and is_active:
                return action, pattern
        return "unlisted", None

    verdicts_df = match_captures_to_entries(
        make_captures_df(spark, rows),
        table(spark, history, URL_LIST_SCHEMA),
        broadcast_bytes,
    )
    actual_df = verdicts_df.select("page_id", "verdict", "pattern")
    assert sorted(actual_df.collect()) == [
        (page_id, *replay_history(url, fetched_at)) for page_id, url, fetched_at in rows
    ]
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert ("Broadcast" in plan) == bool(broadcast_bytes)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
