"""Test validation and parsing of raw responses. The malformed bodies here are synthetic."""

import json
import random

import pytest
from pyspark.errors import PySparkException

from coinassay.operators import payloads
from coinassay.operators.drift import schema_drift
from coinassay.schemas import FEED_PAYLOADS, LISTING_RECORD
from coinassay.sources.landing import read_response_files
from tests.rows import (
    at_hour,
    make_df,
    make_listing_item,
    make_payload,
    collect_sorted_tuples,
)

BODIES_BY_VERDICT = {
    "accepted": ["[1]", " \n[ null , {} ]\t", '[{"a": 1, "a": 2}]', "[[]]", '["]"]'],
    "empty": ["[]", " [\n] "],
    "not_array": ["null", "3", '"[1]"', '{"coins": [1]}', "true"],
    "malformed": [
        None,
        "",
        "  ",
        "<html></html>",
        '[{"id": "cu',
        "[1",
        "[1,]",
        "[1] trailing",
        "[1]]",
        "[1],[2]",
        "[1][2]",
        "1],[2",
        "{} {}",
        "[{'id': 1}]",
        "[{id: 1}]",
        "[NaN]",
        "[01]",
        '[{"id": tru}]',
        '["raw\ttab"]',
        r'["\x"]',
        "[1] // comment",
    ],
}


def parse_non_null_fields(body: str | list) -> list[dict]:
    """Parse a response body and return the non-null fields of each array element."""
    records = payloads.parse_feed_records(
        make_df(FEED_PAYLOADS, [make_payload(1, body)])
    ).orderBy("position")
    return [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in records.select(LISTING_RECORD.names).collect()
    ]


def corrupt_body(body: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        start = rng.randrange(len(body) + 1)
        end = start + rng.choice([0, 0, 1, 1, 4, 40, 400])
        body = (
            body[:start] + rng.choice(["", "null", *'[]{}",:\\ \n0-.et']) + body[end:]
        )
    return body


def parse_with_stdlib_json(body: str) -> tuple[str, list | None]:
    """Return the expected verdict and prices for a body using the standard library JSON parser."""
    try:
        value = json.loads(body, parse_int=float)
    except ValueError:
        return "malformed", None
    if not isinstance(value, list):
        return "not_array", None
    prices = [
        item.get("current_price") if isinstance(item, dict) else None for item in value
    ]
    return "accepted" if value else "empty", [
        x if isinstance(x, float) else None for x in prices
    ]


def test_accepts_only_a_single_well_formed_nonempty_array(spark):
    cases = [
        (body, verdict)
        for verdict, bodies in BODIES_BY_VERDICT.items()
        for body in bodies
    ]
    raw_df = make_df(
        FEED_PAYLOADS, [make_payload(n, body) for n, (body, _) in enumerate(cases)]
    )
    verdicts = collect_sorted_tuples(
        payloads.validate_payloads(raw_df), "payload_id", "verdict"
    )
    assert [(cases[n][0], verdict) for n, verdict in verdicts] == cases


def test_parsing_fuzzed_bodies_matches_stdlib_json(spark):
    rng = random.Random(11)
    coins = [
        make_listing_item("a", 1.5, market_cap_rank=3, tags=["x", {"y": None}]),
        make_listing_item('b"\\', None),
    ]
    bodies = [
        corrupt_body(json.dumps(coins, indent=n % 2 or None), rng) for n in range(3000)
    ]
    raw_df = make_df(
        FEED_PAYLOADS, [make_payload(n, body) for n, body in enumerate(bodies)]
    )
    validated = payloads.validate_payloads(raw_df)
    actual = collect_sorted_tuples(
        validated, "payload_id", "verdict", "records.current_price"
    )
    assert [(body, *row[1:]) for body, row in zip(bodies, actual)] == [
        (body, *parse_with_stdlib_json(body)) for body in bodies
    ]


def test_http_status_is_validated_before_body(spark):
    raw_rows = [
        make_payload(n, "[1, 2]", http_status=code)
        for n, code in enumerate([None, 399, 400])
    ]
    validated = payloads.validate_payloads(make_df(FEED_PAYLOADS, raw_rows))
    assert collect_sorted_tuples(
        validated, "payload_id", "verdict", "n_records", "body"
    ) == [
        (0, "no_response", 0, "[1, 2]"),
        (1, "accepted", 2, None),
        (2, "http_error", 0, "[1, 2]"),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_fields = [
        {"current_price": "1.5"},
        {"current_price": "NaN"},
        {"market_cap": ""},
        {"market_cap": [1, {"id": "inner"}]},
        {"total_volume": {"usd": 1}},
        {"circulating_supply": True},
        {"market_cap_rank": 2**31},
        {"market_cap_rank": 1.5},
        {"market_cap_rank": "3"},
        {"ID": "other", "issuer": {"name": "nested"}},
    ]
    elements = [
        fields | {"id": "a"} for fields in [*invalid_fields, {"market_cap": 10**400}]
    ]
    assert parse_non_null_fields(elements) == [{"id": "a"}] * len(elements)

    single_record_payloads = make_df(
        FEED_PAYLOADS,
        [make_payload(n, [element]) for n, element in enumerate(elements)],
    )
    id_only_row = ("a", *[None] * 9)
    assert collect_sorted_tuples(
        payloads.parse_feed_records(single_record_payloads), *LISTING_RECORD.names
    ) == [id_only_row] * len(elements)


def test_string_fields_preserve_non_string_values_as_json(spark):
    body = r'[{"id": 7, "symbol": true, "name": " é\n😀", "image": {"s":["x",1]}}]'
    assert parse_non_null_fields(body) == [
        {"id": "7", "symbol": "true", "name": " é\n😀", "image": '{"s":["x",1]}'}
    ]


def test_string_fields_preserve_numeric_literals_verbatim(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "1E400",
        "0.12345678901234567890123",
        '{"a":[1.0,"2.50"]}',
    ]
    elements = [
        f'{{"name": {text}, "id": "1.0 \\" 2", "market_cap": 1.50}}' for text in numbers
    ]
    expected = [
        {"id": '1.0 " 2', "name": number, "market_cap": 1.5} for number in numbers
    ]
    assert parse_non_null_fields(f"[{', '.join(elements)}, 7, null]") == [
        *expected,
        {},
        {},
    ]
    assert parse_non_null_fields(r'[{"\u0069d": 2.0e0}]') == [{"id": "2.0e0"}]


@pytest.mark.parametrize("odd_element", ["", ", 7", ', {"market_cap": "x"}', ', "{}"'])
def test_deeply_nested_and_long_values_do_not_drop_records(spark, odd_element):
    values = [
        "9" * 1_100,
        "[" * 1_100 + "]" * 1_100,
        '{"a":' * 1_100 + "1" + "}" * 1_100,
    ]
    bodies = [f'[{{"extra": {value}, "id": "a"}}{odd_element}]' for value in values]
    raw_df = make_df(
        FEED_PAYLOADS, [make_payload(n, body) for n, body in enumerate(bodies)]
    )
    expected_ids = ["a", None] if odd_element else ["a"]
    assert (
        collect_sorted_tuples(payloads.validate_payloads(raw_df), "records.id")
        == [(expected_ids,)] * 3
    )


def test_parses_very_long_strings(spark):
    assert (
        len(parse_non_null_fields([{"name": "x" * 21_000_000}])[0]["name"])
        == 21_000_000
    )


def test_schema_drift_distinguishes_types_and_keys(spark):
    body = r"""[
        {"id": "1", "ID": [], "name": "t", "name": null, "image": "{", " x": {"id": 1}},
        {"id": 1E400, "name": false, "": "null"}, {}, null, "{\"id\": 2}", [{"id": 3}]
    ]"""
    raw_rows = [
        make_payload(1, body),
        make_payload(2, "[{}", 24),
        make_payload(3, "[{}]", 24, http_status=500),
    ]
    drift = schema_drift(make_df(FEED_PAYLOADS, raw_rows))
    missing_field_stats = dict.fromkeys(
        LISTING_RECORD.names, (True, 3, 3, 0, 0, 0, 0, 0)
    )
    assert collect_sorted_tuples(drift.select("day").distinct()) == [
        (at_hour(0).date(),)
    ]
    assert {row.field: row[2:] for row in drift.collect()} == missing_field_stats | {
        "id": (True, 3, 1, 0, 1, 1, 0, 0),
        "name": (True, 3, 1, 1, 0, 0, 1, 0),
        "image": (True, 3, 2, 0, 0, 1, 0, 0),
        "ID": (False, 3, 2, 0, 0, 0, 0, 1),
        " x": (False, 3, 2, 0, 0, 0, 0, 1),
        "": (False, 3, 2, 0, 0, 1, 0, 0),
    }


def test_non_object_elements_keep_their_position_as_null_records(spark):
    coin = {"id": "a", "name": '{"x'}
    body = [None, 3, [coin], json.dumps(coin), coin]
    assert parse_non_null_fields(body) == [{}, {}, {}, {}, coin]


def test_json_round_trip_preserves_records(spark):
    coins = [
        {
            "id": f"c{n}",
            "name": "é" * 5000,
            "current_price": 0.1 * 3.0**-n,
            "market_cap": 7.0**n,
        }
        for n in range(250)
    ]
    assert parse_non_null_fields(json.dumps(coins, indent=2)) == coins


def test_run_selects_first_accepted_attempt_or_reports_last_error(spark):
    raw_rows = [
        make_payload(1, [make_listing_item("a")], run_id=1, attempt=3),
        make_payload(4, [make_listing_item("b")], run_id=1, attempt=2),
        make_payload(3, [make_listing_item("c")], run_id=1, attempt=2),
        make_payload(2, "[]", run_id=1, attempt=1),
        make_payload(5, "", run_id=2, attempt=2, http_status=503),
        make_payload(6, "[]", run_id=2, attempt=1),
    ]
    runs = payloads.select_payload_per_run(
        payloads.validate_payloads(make_df(FEED_PAYLOADS, raw_rows))
    )
    assert collect_sorted_tuples(runs, "run_id", "payload_id", "error_message") == [
        (1, 3, None),
        (2, None, "HTTPError: the provider answered with status 503"),
    ]


def test_response_files_are_read_as_payload_rows(spark, tmp_path):
    (tmp_path / "late").mkdir()
    (tmp_path / "7_3_1_20260401T013000.response").write_text(
        '[\n{"id": "é"}\n]\n200', "utf-8"
    )
    (tmp_path / "late" / "8_4_2_20260401T020000.response").write_text("\n\n000")
    (tmp_path / "notes.txt").write_text("not a response")
    assert collect_sorted_tuples(read_response_files(spark, str(tmp_path))) == [
        (7, 3, 1, at_hour(1.5), 200, '[\n{"id": "é"}\n]'),
        (8, 4, 2, at_hour(2), None, "\n"),
    ]


def test_response_with_empty_body_is_not_skipped(spark, tmp_path):
    (tmp_path / "8_4_2_20260401T020000.response").write_text("\n503")
    assert collect_sorted_tuples(read_response_files(spark, str(tmp_path))) == [
        (8, 4, 2, at_hour(2), 503, "")
    ]


def test_invalid_response_filename_raises(spark, tmp_path):
    (tmp_path / "listing.response").write_text("[1]\n200")
    with pytest.raises(PySparkException, match="Not the name of a landed response"):
        read_response_files(spark, str(tmp_path)).collect()
