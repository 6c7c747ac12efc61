"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding doubles to 12 significant digits."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collected
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = _arrow_to_multiset(actual)
    expected_rows = _arrow_to_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def _arrow_to_multiset(table: pa.Table) -> Counter:
    # Compare dates as days since the epoch, because Python cannot represent dates before year 1.
    columns = (
        c.cast(pa.int32()) if pa.types.is_date(c.type) else c for c in table.columns
    )
    return to_multiset(zip(*(column.to_pylist() for column in columns)))
