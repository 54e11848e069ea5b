"""Provider requests: one per symbol and calendar day ``ds``, each with any number of attempts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions.numbers import zero_if_null
from quoteloom.functions.times import epoch_day
from quoteloom.operators.latest import latest_per_key
from quoteloom.schemas import REQUEST_KEY
from quoteloom.sources.symbols import Symbols


def latest_responses(responses: DataFrame, symbols: Symbols) -> DataFrame:
    """Return the latest response per request for tracked symbols, whether or not it succeeded."""
    return symbols.keep(latest_per_key(responses, REQUEST_KEY, "response_id"))


def get_response_dates(responses: DataFrame) -> list[dt.date]:
    """Return the sorted dates that have at least one response."""
    return sorted(responses.agg(F.collect_set("ds")).collect()[0][0])


def get_response_date_range(
    responses: DataFrame,
) -> tuple[dt.date | None, dt.date | None]:
    """Return the earliest and latest dates that have a response."""
    return tuple(responses.agg(F.min("ds"), F.max("ds")).collect()[0])


def epoch_day_range(start: dt.date, end: dt.date | None) -> range:
    """Return the epoch days from ``start`` to ``end`` inclusive; empty if ``end`` is ``None``."""
    return range(0) if end is None else range(epoch_day(start), epoch_day(end) + 1)


def _date_sequence(start: dt.date | None, end: dt.date | None) -> Column:
    if start is None or end is None or start > end:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start), F.lit(end))


def build_calendar(
    spark: SparkSession, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Return one row per ``ds`` from ``start`` to ``end`` inclusive; empty if either is ``None``."""
    return spark.range(1, numPartitions=1).select(
        F.explode(_date_sequence(start, end)).alias("ds")
    )


def request_grid(
    symbols: Symbols, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Return one request per symbol and date in the range, including weekends."""
    return symbols.frame.withColumn("ds", F.explode(_date_sequence(start, end)))


def unanswered_requests(responses: DataFrame, symbols: Symbols) -> DataFrame:
    """Return the requests with no attempts between the earliest and latest response dates."""
    expected_dates = _date_sequence(*get_response_date_range(responses))
    answered = responses.groupBy("company").agg(F.collect_set("ds").alias("answered"))
    missing_dates = F.coalesce(
        F.array_except(expected_dates, "answered"), expected_dates
    )
    return symbols.frame.join(answered, "company", "left").select(
        "company", F.explode(missing_dates).alias("ds")
    )


def summarize_daily_outcomes(
    calendar: DataFrame,
    symbols: Symbols,
    existing: DataFrame,
    answered: DataFrame,
    **aggs: Column,
) -> DataFrame:
    """Summarize the outcomes of a backfill's requests per ``ds``.

    ``present`` counts the ``existing`` (already stored) requests, and ``aggs`` are computed over the ``answered``
    ones. ``unanswered`` is derived by subtraction, so the full request grid is never built.
    """
    existing_counts = existing.groupBy("ds").agg(F.count("*").alias("present"))
    answered_totals = answered.groupBy("ds").agg(
        F.count("*").alias("answered"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    unanswered = symbols.count() - zero_if_null("present") - zero_if_null("answered")
    count_cols = [zero_if_null(name).alias(name) for name in ("present", *aggs)]
    joined = calendar.join(existing_counts, "ds", "left").join(
        answered_totals, "ds", "left"
    )
    return joined.select("ds", *count_cols, unanswered.alias("unanswered"))
