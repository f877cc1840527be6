"""Test named queries against their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from typing import NamedTuple

import pytest

from coinassay import Tables
from coinassay.jobs.compact import compact
from coinassay.plans.context import create_scratch_store
from coinassay.plans.directory import named_queries
from tests.compare import assert_same_table, run_reference_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("coinassay.plans") / "sql" / f"{name}.sql").is_file()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
EXPECTED_EMPTY_QUERIES = {
    "sample_dir": (),
    "odd_dir": ("mirrored_coins", "double_counted_cap"),
    "empty_dir": QUERIES_WITHOUT_SQL,
}


class QueryRun(NamedTuple):
    tables: str
    folder: str
    results: dict[str, Future]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def trial(spark, request):
    """Run the selected queries on one dataset concurrently, as none saturates a machine alone."""
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec for item in request.session.items if "trial" in item.fixturenames
    ]
    names = [
        case.params["name"] for case in cases if case.params["trial"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), folder).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield QueryRun(
            request.param, folder, {n: pool.submit(run_query, n) for n in names}
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(trial, name):
    expected = run_reference_sql(name, trial.folder)
    assert expected.num_rows > 0 or trial.tables == "empty_dir"
    assert_same_table(trial.results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_is_empty_exactly_when_expected(trial, name):
    assert (trial.results[name].result().num_rows == 0) == (
        name in EXPECTED_EMPTY_QUERIES[trial.tables]
    )


def test_read_only_queries_match_reference_sql_on_live_store(spark, odd_dir):
    store = create_scratch_store(Tables(spark, odd_dir))
    compact(store)

    def verify_if_supported(name: str) -> bool:
        try:
            df = QUERIES[name](spark.newSession(), store.root.path)
        except ValueError as error:
            assert "export" in str(error)
            return False
        assert_same_table(df.toArrow(), run_reference_sql(name, odd_dir))
        return True

    # A store has no list of regulated coins, so two queries fall back to the built-in list.
    excluded_prefixes = ("stream_", "orphan_audit", "label_review")
    names = [
        name for name in QUERIES_WITH_SQL if not name.startswith(excluded_prefixes)
    ]
    with ThreadPoolExecutor(6) as pool:
        assert sum(pool.map(verify_if_supported, names)) >= 50
