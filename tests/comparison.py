"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in an in-process DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the query, counting duplicates and ignoring row order."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    unexpected = sorted((actual_rows - expected_rows).elements(), key=repr)
    missing = sorted((expected_rows - actual_rows).elements(), key=repr)
    assert len(unexpected) == len(missing) and all(
        map(_is_close, unexpected, missing)
    ), f"{len(unexpected)} surplus rows such as {unexpected[:3]}, {len(missing)} lacking such as {missing[:3]}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _is_close(left: tuple, right: tuple) -> bool:
    """Check whether two rows are equal within floating-point tolerance."""
    return all(
        (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
