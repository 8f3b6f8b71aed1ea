"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: Path | str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return conn.sql(query).to_arrow_table()


def fetch_sql_rows(folder: Path | str, query: str) -> list[tuple]:
    return to_tuples(run_sql(folder, query))


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_counts(df: DataFrame) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(to_tuples(df.toArrow()))


def collect_by_key(df: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping each key to its value or tuple of values. Fail on duplicate keys."""
    pairs = [
        (k, v[0] if len(v) == 1 else tuple(v))
        for k, *v in to_tuples(df.select(key_col, *value_cols).toArrow())
    ]
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df: DataFrame, folder: Path | str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Row order is ignored, and doubles are compared with a tolerance for rounding error.
    """
    actual = result_df.toArrow()
    expected = run_sql(folder, query)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _sort_rows(table: pa.Table) -> list[tuple]:
    sort_indices = [
        index for index, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        to_tuples(table),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices],
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
