"""Export DataFrames to external systems as directories of JSON documents or through any Spark data source."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quoteloom.sources.landed import read_files

log = logging.getLogger(__name__)


def is_empty(df: DataFrame) -> bool:
    """Check if ``df`` is empty, stopping at the first non-empty split. ``DataFrame.isEmpty`` runs a task per split."""
    return not df.select().take(1)


def append_rows(
    df: DataFrame, data_source: str, *, has_rows: bool = False, **options: str
) -> int:
    """Append ``df`` using a file format or connector and return the number of rows written.

    ``options``, such as ``path`` or a connector's update mode, are passed through to the writer. Empty batches are
    skipped. The emptiness check evaluates part of ``df`` twice, so set ``has_rows`` if it is known to be non-empty.
    """
    num_written = 0
    if has_rows or not is_empty(df):
        write_obs = Observation()
        observed_df = df.observe(write_obs, F.count("*").alias("rows"))
        observed_df.write.format(data_source).options(**options).mode("append").save()
        num_written = write_obs.get["rows"]
    log.info("Appended %d rows through %s", num_written, data_source)
    return num_written


def append_documents(df: DataFrame, path: str, *, has_rows: bool = False) -> int:
    """Append one JSON document per row to ``path``. Null fields are included, so every document has every key."""
    return append_rows(
        df, "json", has_rows=has_rows, path=path, ignoreNullFields="false"
    )


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_files(spark, path, schema, "json")
