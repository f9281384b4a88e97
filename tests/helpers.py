"""Helpers for building small test inputs and comparing results."""

import math
from datetime import datetime
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa

from trisketch.functions.hashing import HashParams, HashRow

EDGE_SCHEMA = "u BIGINT, v BIGINT"
MIN_ID, MAX_ID = -(2**63), 2**63 - 1
HASH_PARAMS = HashParams(
    (
        HashRow(0, 1237, 4567, 911, 77),
        HashRow(1, 7001, 13, 4099, 5000),
        HashRow(2, 3571, 2718, 6007, 123),
        HashRow(3, 5003, 8000, 1543, 3333),
        HashRow(4, 2749, 1618, 7919, 2024),
    )
)
ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def clique(vertices):
    return list(combinations(vertices, 2))


def wheel_graph(spokes):
    """Return the edges of a cycle of ``spokes`` vertices, each also connected to hub vertex 0."""
    return [(i, i % spokes + 1) for i in range(1, spokes + 1)] + [
        (0, i) for i in range(1, spokes + 1)
    ]


def make_arrow_table(data, schema):
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in data], ARROW_TYPES[sql_type])
        for i, (name, sql_type) in enumerate(fields)
    }
    return pa.table(columns)


def frame(spark, data, schema=EDGE_SCHEMA):
    return spark.createDataFrame(make_arrow_table(data, schema))


def make_item_df(spark, items):
    return frame(spark, [(item,) for item in items], "item BIGINT")


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return int(value) if isinstance(value, Decimal) else value


def sort_rows(data):
    tuples = (tuple(map(_normalize_value, row)) for row in data)
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sort_rows(df.collect())


def assert_rows_equal(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for x, y in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(x, float)
                and y is not None
                and math.isclose(x, y, rel_tol=1e-11, abs_tol=1e-13)
            )
            assert x == y or is_close, f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df, sql, table_dir):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query over the same tables."""
    connection = duckdb.connect()
    for table_path in Path(table_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_rows_equal(df.collect(), expected.fetchall())


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def write_files(root, files):
    """Write ``{relative path: text}`` under ``root`` and return ``root`` as a string."""
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(root)
