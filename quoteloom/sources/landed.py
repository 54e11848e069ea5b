"""Batch and streaming readers for landed feed files, and helpers to build small DataFrames from Python values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import schemas


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files with an explicit schema. Malformed records fail the read instead of being parsed as nulls."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )


def read_responses(
    spark: SparkSession,
    path: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read landed candle or sentiment responses, pushing the inclusive ``ds`` range filter down to the file scan."""
    responses_df = read_files(spark, path, schemas.RESPONSES, file_format)
    if start is not None:
        responses_df = responses_df.where(F.col("ds") >= start)
    if end is not None:
        responses_df = responses_df.where(F.col("ds") <= end)
    return responses_df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files under ``path`` recursively as a stream. ``options`` are passed to Spark's file source."""
    # By default, Spark silently skips files more than a week older than the newest file it has seen.
    defaults = {
        "mode": "FAILFAST",
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(schema)
        .options(**defaults | options)
        .format(file_format)
        .load(path)
    )


def create_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a symbol list, from Python tuples, preserving nulls and 64-bit integers."""
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    if not rows:
        return empty_dataframe(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so joins and unions with it are optimized away."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")
