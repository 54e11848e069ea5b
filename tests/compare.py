"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quoteloom.plans import catalog
from quoteloom.plans.inputs import TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _row_sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        non_float_keys,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows(df, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final plan chosen by adaptive query execution."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    plan = physical_plan(df)
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert node not in plan, f"The plan has a {node}"


def with_plan_check(method: Callable) -> Callable:
    """Wrap a DataFrame method to check the plan first, since only a scan remains after a write or checkpoint."""

    def wrapper(df: DataFrame, *args, **kwargs):
        assert_scalable(df)
        return method(df, *args, **kwargs)

    return wrapper


def check_query(query: catalog.Query, spark: SparkSession, data_dir: Path) -> None:
    """Assert that the query is scalable and matches its reference SQL. If it has none, the tables must be empty."""
    result_df = query(spark, str(data_dir))
    assert_scalable(result_df)
    if sql := catalog.get_reference_sql(query):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.collect() == []
