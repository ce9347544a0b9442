"""Helpers for comparing Spark results with DuckDB reference results computed from the same files."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimsieve.sources.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run `query` in DuckDB against views of the input tables in `data_dir`."""
    with duckdb.connect(config={"threads": 1}) as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return conn.sql(query).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-12."""
    actual = actual.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    double_cols = [
        name for name, dtype in _get_column_types(expected) if dtype == "double"
    ]

    actual_rows, expected_rows = (
        _rows(table.drop_columns(double_cols)) for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=str)[:3]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=str)[:3]}"
    )

    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.column_names, key=double_cols.__contains__)
    ]
    for name in double_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name].to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-12, err_msg=name
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*[column.to_pylist() for column in table.columns]))
