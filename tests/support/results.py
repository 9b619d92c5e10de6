"""Helpers for collecting and comparing Spark and DuckDB results."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql.functions import col

from rowtide.plans.shop import SCHEMAS


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic order, optionally selecting columns."""
    rows = df.select(*columns).collect() if columns else df.collect()
    return sorted(map(tuple, rows), key=repr)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the shop tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result.

    Row order is ignored, but duplicate counts must match.
    """
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    # Arrow cannot represent a null struct with non-nullable fields.
    nullable_cols = [
        col(field.name).cast(field.dataType) for field in df.schema.toNullable()
    ]
    actual_rows = _to_multiset(df.select(*nullable_cols).toArrow())
    expected_rows = _to_multiset(expected)
    extra_rows = sorted(actual_rows - expected_rows, key=repr)
    missing_rows = sorted(expected_rows - actual_rows, key=repr)
    assert (extra_rows, missing_rows) == ([], [])


def _to_multiset(table):
    return Counter(map(_to_hashable, table.to_pylist(maps_as_pydicts="strict")))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple((key, _to_hashable(value[key])) for key in sorted(value))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
