"""Assertions that compare a DataFrame with a DuckDB query result or another DataFrame."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barcast.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str | Path, atol: float = 1e-9
) -> None:
    assert_same_rows(df, run_sql(sql, data_dir), atol=atol)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing a float tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        while pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(
                expected_col.value_lengths()
            ), f"lengths of {name}"
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name}"
            arrays = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(*arrays, rtol=rtol, atol=atol, err_msg=name)
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(f"{name}: {[(a, b) for a, b in pairs if a != b][:5]}")


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    return table.take(pc.sort_indices(table, sort_keys))
