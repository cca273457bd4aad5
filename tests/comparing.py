"""Helpers for order-insensitive result comparison with floating-point tolerance."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def data_folder(name: str) -> str:
    """Return the path of the named test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(directory: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``directory``."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. NULL and NaN are treated as distinct."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def sort_table(table: pa.Table) -> pa.Table:
        sort_keys = {name: table[name] for name in exact_columns} | {
            name: pc.round(table[name], 7) for name in float_columns
        }
        return table.take(
            pc.sort_indices(
                pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
            )
        )

    actual, expected = sort_table(actual), sort_table(expected)
    for name in [*exact_columns, *float_columns]:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, expected {expected_col.type}"
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has NULL in other rows"
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"
