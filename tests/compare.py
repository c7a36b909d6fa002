"""Compare query results against DuckDB reference queries."""

import math

import duckdb
import pyarrow as pa

from fleetmeter.schemas import INPUT_SCHEMAS
from fleetmeter.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a 1e-9 relative tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_column = actual[name]
        expected_column = expected[name]
        if actual_column.equals(expected_column):
            continue
        for row_index, (a, b) in enumerate(
            zip(actual_column.to_pylist(), expected_column.to_pylist())
        ):
            is_close = (
                name in float_columns
                and None not in (a, b)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            )
            assert (
                a == b or is_close
            ), f"{name} is {a!r}, not {b!r}, in {actual.slice(row_index, 1).to_pylist()[0]}"
