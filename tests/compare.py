"""Helpers for comparing results against expected rows and DuckDB reference queries."""

import math
from datetime import datetime

import duckdb

from forecourt.plans.statements import build_statement

TABLES = (
    "dealer_listings",
    "listing_updates",
    "yearly_births",
    "us_ad_messages",
    "eu_ad_messages",
    "us_ad_lines",
    "eu_ad_lines",
)
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df):
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [
        tuple(
            (
                value.replace(tzinfo=None) - value.utcoffset()
                if isinstance(value, datetime)
                else value
            )
            for value in row
        )
        for row in zip(*columns)
    ]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, within float tolerance. Either input may be a DataFrame or tuples."""
    actual, expected = (
        sorted(
            collect_rows(data) if hasattr(data, "schema") else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(expected)


def connect(data_dir):
    """Open an in-memory DuckDB connection with a view over each of the ``TABLES`` in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def query_statement(name, data_dir, query="SELECT * FROM stated"):
    """Run ``query`` with the named SQL statement available as the CTE ``stated``, and return the rows."""
    return (
        connect(data_dir)
        .sql(f"WITH stated AS ({build_statement(name)}) {query}")
        .fetchall()
    )


def assert_matches_statement(result, name, data_dir):
    """Assert that ``result`` has the same columns, types and rows as the output of the named SQL statement."""
    connection = connect(data_dir)
    expected = connection.sql(build_statement(name))
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result, expected.fetchall())
