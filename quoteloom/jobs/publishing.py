"""Publish tables as JSON document collections, using the field names that downstream consumers expect."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteloom.operators.prices import latest_candles, daily_changes, is_complete
from quoteloom.runtime import run_concurrently
from quoteloom.sources import exports
from quoteloom.sources.files import Folder
from quoteloom.sources.landed import empty_dataframe

log = logging.getLogger(__name__)

# Maps table column names to document field names where they differ.
DOCUMENT_FIELD_MAPPING = {
    "day_timestamp": "timestamp",
    "price_date": "date",
    "positive_mention": "positiveMention",
    "negative_mention": "negativeMention",
    "positive_score": "positiveScore",
    "negative_score": "negativeScore",
}


def _to_documents(df: DataFrame) -> DataFrame:
    return df.drop("row_id").withColumnsRenamed(DOCUMENT_FIELD_MAPPING)


class DocumentCollections:
    """Document collections for raw prices, processed prices, sentiment and bars, each in a folder under ``path``."""

    def __init__(
        self, raw_df: DataFrame, sentiments: DataFrame, bars: DataFrame, path: str
    ):
        self._spark = raw_df.sparkSession
        self._folder = Folder(self._spark, path)
        self._raw = raw_df
        processed_df = daily_changes(latest_candles(raw_df))
        tables = {
            "raw_prices": raw_df,
            "processed_prices": processed_df,
            "sentiments": sentiments,
            "bars": bars,
        }
        self._documents = {name: _to_documents(df) for name, df in tables.items()}

    def publish(self) -> dict[str, int]:
        """Write all collections and return their document counts. No folder is created for an empty collection.

        Documents have no ID to deduplicate on after a rerun, so the output folders must not already exist.
        """
        if existing_names := [
            name for name in self._documents if self._folder.has(name)
        ]:
            raise FileExistsError(
                f"{self._folder.path} already holds {', '.join(existing_names)}"
            )
        write_tasks = (
            self._write_prices,
            partial(self._write, "sentiments"),
            partial(self._write, "bars"),
        )
        price_counts, sentiment_count, bar_count = run_concurrently(
            self._spark, *write_tasks
        )
        document_counts = dict(
            zip(self._documents, (*price_counts, sentiment_count, bar_count))
        )
        log.info("Documents published: %s", document_counts)
        return document_counts

    def _write(self, name: str, has_rows: bool = False) -> int:
        return exports.append_documents(
            self._documents[name], self._path(name), has_rows=has_rows
        )

    def _write_prices(self) -> tuple[int, int]:
        """Write the raw prices, then the processed prices, and return both counts.

        The newest raw row is always the latest candle for its key. If the first write observes that it is
        complete, the processed prices are non-empty, which avoids recomputing the latest candles just to check.
        """
        if exports.is_empty(self._raw):
            return 0, 0
        observation = Observation()
        observed_df = self._raw.observe(
            observation, F.max_by(is_complete(), "row_id").alias("is_complete")
        )
        raw_count = exports.append_documents(
            _to_documents(observed_df), self._path("raw_prices"), has_rows=True
        )
        return raw_count, self._write(
            "processed_prices", has_rows=bool(observation.get["is_complete"])
        )

    def read(self, name: str) -> DataFrame:
        schema = self._documents[name].schema
        if not self._folder.has(name):
            return empty_dataframe(self._spark, schema)
        return exports.read_documents(self._spark, self._path(name), schema)

    def field_profile(self) -> DataFrame:
        """Profile the published documents: total and non-null counts, min and max per collection, symbol and field."""
        return reduce(DataFrame.unionByName, map(self._field_profile, self._documents))

    def _field_profile(self, name: str) -> DataFrame:
        documents, field_stats = self.read(name), []
        for field, dtype in documents.drop("company").dtypes:
            numeric_value = F.lit(None if dtype == "string" else F.col(field)).cast(
                "double"
            )
            counts = F.count("*").alias("documents"), F.count(field).alias("filled")
            min_max = F.min(numeric_value).alias("least_value"), F.max(
                numeric_value
            ).alias("greatest_value")
            field_stats.append(
                F.struct(F.lit(field).alias("field_name"), *counts, *min_max)
            )
        company_stats = documents.groupBy("company").agg(
            F.array(*field_stats).alias("fields")
        )
        return company_stats.select(
            F.lit(name).alias("collection_name"), "company", F.inline("fields")
        )

    def _path(self, name: str) -> str:
        return f"{self._folder.path}/{name}"
