"""Helpers for comparing a DataFrame with DuckDB reference results from the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from timepoint.catalog import load_reference_sql
from timepoint.schemas import TABLE_SCHEMAS
from timepoint.sources.tables import table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            if path.exists():
                file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
                )
        return conn.sql(sql).to_arrow_table()


def expected(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL query and return its result."""
    return run_sql(data_dir, load_reference_sql(name))


def assert_same_rows(actual: DataFrame | pa.Table, expected_table: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual_table = _normalize_table(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected_table = _normalize_table(expected_table)
    assert actual_table.schema == expected_table.schema
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if pa.types.is_floating(actual_table[name].type):
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), name
            np.testing.assert_allclose(
                actual_table[name],
                expected_table[name],
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_table[name].equals(
                expected_table[name]
            ), _describe_first_mismatch(actual_table, expected_table, name)


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast to naive timestamps and nullable fields, then sort by all columns, floats last."""
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def _describe_first_mismatch(
    actual_table: pa.Table, expected_table: pa.Table, name: str
) -> str:
    row_pairs = zip(actual_table.to_pylist(), expected_table.to_pylist())
    return next(
        f"{actual_row} != {expected_row}"
        for actual_row, expected_row in row_pairs
        if actual_row[name] != expected_row[name]
    )
