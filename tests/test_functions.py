"""Boundary-value tests for the scalar column functions."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from coinassay import DEFAULT_RULES
from coinassay.functions import display, flags, peg, text, tiers, times, turnover
from tests.rows import AS_OF_TIME

REGULATED = tiers.REGULATED
STABLE = tiers.STABLECOIN


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on each tuple of Python values."""

    def to_literal(value):
        return (
            times.timestamp_literal(value)
            if isinstance(value, datetime)
            else F.lit(value)
        )

    def evaluate_cases(column_fn, *cases, **options):
        columns = [column_fn(*map(to_literal, case), **options) for case in cases]
        return list(spark.range(1).select(columns).first())

    return evaluate_cases


def test_tier_label_takes_precedence_over_rank(evaluate):
    cases = [
        (REGULATED, 999),
        (STABLE, 999),
        *((None, rank) for rank in (50, 51, 200, 201, None)),
    ]
    assert [name[:6] for name in evaluate(tiers.tier_display, *cases)] == [
        f"Tier {code}" for code in "1S23344"
    ]
    assert (
        evaluate(tiers.risk_color, *cases)
        == ["green"] * 3 + ["yellow"] * 2 + ["red"] * 2
    )


def test_unknown_tier_has_neutral_badge_and_null_color(evaluate):
    cases = [("Tier 3: Mid-cap",), ("Tier 9",)]
    assert evaluate(tiers.tier_badge, *cases) == ["🟡", "⚪"]
    assert evaluate(tiers.tier_color, *cases) == ["#eab308", None]


def test_three_cent_deviation_counts_as_depegged(evaluate):
    cases = [
        (STABLE, 1.029),
        (STABLE, 1.03),
        (STABLE, 0.97),
        (REGULATED, 5.0),
        (None, 5.0),
    ]
    assert evaluate(flags.flag_stablecoin_depeg, *cases) == [0, 1, 1, 0, 0]
    assert evaluate(peg.peg_health, (1.005,), (1.01,), (0.98,), (1.03,)) == [
        "Healthy",
        "Drift",
        "Drift",
        "Off-peg",
    ]


def test_turnover_flags_are_mutually_exclusive(evaluate):
    cases = [
        (REGULATED, volume, 100.0) for volume in (200.0, 201.0, 500.0, 501.0, None)
    ]
    assert evaluate(flags.flag_high_turnover, *cases) == [0, 1, 1, 0, 0]
    assert evaluate(flags.flag_extreme_turnover, *cases) == [0, 0, 0, 1, 0]


def test_turnover_flags_are_opt_in_for_unlabelled_coins(evaluate):
    cases = [(None, 600.0, 100.0), (STABLE, 600.0, 100.0), (REGULATED, 600.0, -1.0)]
    opt_in_rules = replace(DEFAULT_RULES, flag_unlabelled_turnover=True)
    assert evaluate(flags.flag_extreme_turnover, *cases) == [0, 0, 0]
    assert evaluate(flags.flag_extreme_turnover, *cases, rules=opt_in_rules) == [
        1,
        0,
        0,
    ]


def test_view_and_audit_turnover_differ_for_non_positive_market_cap(evaluate):
    cases = [(10.0, 0.0), (10.0, -5.0), (None, 5.0), (None, 0.0)]
    assert evaluate(turnover.turnover_ratio, *cases) == [None] * 4
    assert evaluate(turnover.audit_turnover, *cases) == [0.0, -2.0, None, 0.0]


def test_listing_is_recent_until_exactly_seven_days_have_passed(evaluate):
    week_ago = AS_OF_TIME - timedelta(days=7)
    first_seen_times = [
        week_ago,
        week_ago + timedelta(microseconds=1),
        AS_OF_TIME + timedelta(days=30),
    ]
    assert evaluate(
        flags.flag_recent_listing, *((ts, AS_OF_TIME) for ts in first_seen_times)
    ) == [0, 1, 1]
    assert evaluate(flags.flag_low_history, (23,), (24,)) == [1, 0]


def test_time_functions_ignore_dst_in_session_timezone(evaluate):
    dst_gap_time = datetime(2026, 10, 4, 2, 15, 7, 500)
    assert evaluate(times.snapshot_hour, (dst_gap_time,)) == [datetime(2026, 10, 4, 2)]
    assert evaluate(times.timestamp_text, (dst_gap_time,)) == ["2026-10-04 02:15:07"]
    assert evaluate(
        times.age_days, (datetime(2026, 10, 3), datetime(2026, 10, 4, 12))
    ) == [1.5]


def test_hour_numbers_round_trip_before_and_after_epoch(evaluate):
    cases = [(datetime(1969, 12, 31, 23, 30),), (datetime(1970, 1, 2, 1, 59),)]
    assert evaluate(times.hour_number, *cases) == [-1, 25]
    assert evaluate(times.hour_start, (-1,), (25,)) == evaluate(
        times.snapshot_hour, *cases
    )


def test_timezone_aware_datetime_is_converted_to_utc(evaluate):
    noon = datetime(2026, 4, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate(times.snapshot_hour, (noon,)) == [datetime(2026, 4, 1, 10)]


def test_normalize_symbol_applies_full_unicode_uppercasing(evaluate):
    assert evaluate(
        text.normalize_symbol, (" bté ",), ("straße",), ("ŉ",), (None,)
    ) == [
        " BTÉ ",
        "STRASSE",
        "ʼN",
        "",
    ]


@pytest.mark.parametrize(
    ("value", "pattern", "literal", "found"),
    [
        ("BTC", "b.c", False, True),
        ("BTC", "b.c", True, False),
        (r"a(\E.", r"A(\E.", True, True),
        ("b\nc", "b.c", False, False),
        ("b\rc", "b.c", False, True),
        ("éclat", "ÉCLA", False, True),
        ("eclat", "ÉCLA", False, False),
        ("x\nwrapped", "^wrapped", False, False),
        (None, ".*", False, False),
    ],
)
def test_search_patterns(evaluate, value, pattern, literal, found):
    assert evaluate(text.matches, (value,), pattern=pattern, literal=literal) == [found]


def test_display_formatting(evaluate):
    labels = evaluate(display.coin_label, (1, "Alpha", "A"), (None, "Beta", "B"))
    assert labels == ["#1 Alpha (A)", None]
    assert evaluate(display.trillions_text, (2.414e12,), (1.5e15,)) == [
        "$2.41T",
        "$1500.00T",
    ]
    assert evaluate(display.billions_text, (98.26e9,)) == ["$98.3B"]
    assert evaluate(display.price_text, (51791.2,), (None,)) == ["$51791.2000", None]
    assert evaluate(display.price_text, (51791.2,), separators=True) == ["$51,791.2000"]
    assert evaluate(display.percent_text, (-1.234,), decimals=2) == ["-1.23%"]
    assert evaluate(display.stability_note, (1.0, 0.999, 1.001, 24)) == [
        "Avg $1.0000, range [0.9990, 1.0010], 24 snapshots"
    ]
