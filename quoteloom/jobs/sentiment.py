"""Validate, blend and load landed social sentiment responses.

The run for ``ds`` covers the previous day, from midnight through 23:00:00.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day, sentiment_ds, sentiment_range
from quoteloom.jobs.loading import LoadReport, quarantine_rejected_rows
from quoteloom.operators import requests, sentiment
from quoteloom.runtime import materialize
from quoteloom.schemas import REQUEST_KEY
from quoteloom.sources import edits
from quoteloom.sources.landed import read_responses
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The first day of the sentiment schedule.
SCHEDULE_START = dt.date(2021, 11, 8)


def run(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    start: dt.date | None = None,
    end: dt.date | None = None,
    file_format: str = "parquet",
    fail_on_reject: bool = False,
) -> LoadReport:
    """Reload every day in the range that has a response."""
    responses = read_responses(warehouse.spark, responses_path, start, end, file_format)
    return _load_days(
        warehouse,
        responses,
        symbols,
        requests.get_response_dates(responses),
        fail_on_reject,
    )


def reload_day(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    day: dt.date,
    file_format: str = "parquet",
    fail_on_reject: bool = False,
) -> LoadReport:
    """Overwrite the tracked symbols' rows in one run's time range, so reruns do not create duplicates."""
    responses = read_responses(warehouse.spark, responses_path, day, day, file_format)
    return _load_days(warehouse, responses, symbols, [day], fail_on_reject)


def backfill(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    start: dt.date = SCHEDULE_START,
    end: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load each symbol and day in the range that has no stored rows. ``end`` defaults to the latest response date.

    Existing rows are never modified. Returns, per ``ds``, the number of requests that were ``present``,
    ``loaded``, ``rejected`` or ``unanswered``, along with ``rows_added`` and ``mentions_added``.
    """
    responses = read_responses(warehouse.spark, responses_path, start, end, file_format)
    end = end or requests.get_response_date_range(responses)[1]
    stored_df = warehouse.sentiments.read(
        day - 1 for day in requests.epoch_day_range(start, end)
    )
    stored_keys = stored_df.select(
        "company", sentiment_ds("seconds_timestamp").alias("ds")
    )
    present_keys = materialize(symbols.keep(stored_keys.distinct()))
    pending_responses = requests.latest_responses(responses, symbols).join(
        present_keys, REQUEST_KEY, "left_anti"
    )
    validated_df, _ = _validate_responses(warehouse, pending_responses)
    log.info(
        "Backfilled %d sentiment rows",
        warehouse.sentiments.append(_build_sentiment_rows(warehouse, validated_df)),
    )

    outcomes = requests.summarize_daily_outcomes(
        requests.build_calendar(warehouse.spark, start, end),
        symbols,
        present_keys,
        validated_df,
        loaded=F.count_if(sentiment.is_accepted()),
        rejected=F.count_if(~sentiment.is_accepted()),
    )
    added_counts = (
        sentiment.blend_platforms(validated_df)
        .groupBy("ds")
        .agg(F.count("*").alias("rows_added"), F.sum("mention").alias("mentions_added"))
    )
    return outcomes.join(added_counts, "ds", "left").fillna(
        {"rows_added": 0, "mentions_added": 0}
    )


def _validate_responses(
    warehouse: Warehouse, responses: DataFrame, fail_on_reject: bool = False
) -> tuple[DataFrame, LoadReport]:
    validated_df = sentiment.validate_for_blending(responses)
    return quarantine_rejected_rows(
        warehouse.rejected_sentiments,
        validated_df,
        ~sentiment.is_accepted(),
        "response_id",
        fail_on_reject,
    )


def _build_sentiment_rows(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    return edits.with_row_ids(
        sentiment.blend_platforms(validated_df),
        warehouse.sentiments,
        ["company", "at_time"],
    )


def _load_days(
    warehouse: Warehouse,
    responses: DataFrame,
    symbols: Symbols,
    days: list[dt.date],
    fail_on_reject: bool,
) -> LoadReport:
    validated_df, report = _validate_responses(
        warehouse, requests.latest_responses(responses, symbols), fail_on_reject
    )
    in_run_range = F.col("seconds_timestamp").between(
        *sentiment_range(sentiment_ds("seconds_timestamp"))
    )
    change_counts = edits.replace_rows(
        warehouse.sentiments,
        [epoch_day(day) - 1 for day in days],
        lambda stored_df: stored_df.where(~in_run_range).unionByName(
            symbols.drop(stored_df.where(in_run_range))
        ),
        _build_sentiment_rows(warehouse, validated_df),
    )
    report = report.after(change_counts)
    log.info("Sentiment, %d days: %s", len(days), report)
    return report
