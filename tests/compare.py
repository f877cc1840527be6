"""Helpers for comparing query results with DuckDB reference SQL and inspecting query plans."""

import io
import math
import re
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from coinassay import schemas
from coinassay.plans.context import load_query_sql

_FOUR_DECIMALS_PATTERN = re.compile(r"(\d\.\d{4})")


def run_reference_sql(name: str, folder: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the tables in `folder`."""
    with duckdb.connect() as conn:
        for table in schemas.STORE_TABLES | schemas.INPUT_TABLES:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(load_query_sql(name)).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert all(
                _values_match(actual_row[name], expected_row[name])
                for name in actual_row
            ), f"{actual_row} != {expected_row}"


def find_plan_lines(df: DataFrame, pattern: str) -> list[str]:
    """Return the physical plan detail lines that start with the regex `pattern`."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return re.findall(rf"^(?:\(\d+\) )?(?:{pattern}).*$", plan.getvalue(), re.MULTILINE)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-18)
    if (
        isinstance(actual, str)
        and isinstance(expected, str)
        and actual.startswith("Avg $")
    ):
        return _notes_match(actual, expected)
    return actual == expected


def _notes_match(actual: str, expected: str) -> bool:
    """Compare notes with a tolerance on the mean, since a halfway value may round either way."""
    (_, actual_mean, actual_suffix), (_, expected_mean, expected_suffix) = (
        _FOUR_DECIMALS_PATTERN.split(note, maxsplit=1) for note in (actual, expected)
    )
    return (
        actual_suffix == expected_suffix
        and abs(float(actual_mean) - float(expected_mean)) < 1.5e-4
    )
