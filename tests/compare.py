"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatledger.schemas import INPUT_TABLES


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(input_dir, f"{table.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def run_sql(input_dir: str, query: str) -> pa.Table:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(query).to_arrow_table()


def _sort_canonically(table: pa.Table) -> pa.Table:
    exact = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    # The offset moves short decimals off rounding boundaries, where floating-point error could change the order.
    rounded = {
        name: pc.round(pc.add(table[name], 1.3e-7), 4)
        for name in table.column_names
        if name not in exact
    }
    sort_keys = pa.table(exact | rounded)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats may differ by ``tolerance``."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=tolerance
            )
        else:
            is_equal = pc.fill_null(pc.equal(left, right), False).to_numpy()
        mismatches = np.flatnonzero(
            ~(is_equal | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )
