"""UTC calendar arithmetic on epoch values, dates and the provider's timestamp strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteloom.functions.numbers import as_column, floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MILLIS_PER_SECOND = 1_000

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def epoch_day(day: dt.date) -> int:
    """Convert a Python date to days since 1970-01-01."""
    return (day - dt.date(1970, 1, 1)).days


def to_epoch_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to UTC days since 1970-01-01, rounding down."""
    return floor_div(seconds, DAY)


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return F.date_from_unix_date(to_epoch_day(seconds).try_cast("int"))


def to_iso_date(seconds: Column | str) -> Column:
    """Format epoch seconds as a UTC ``yyyy-MM-dd`` string."""
    return utc_day(seconds).cast("string")


def day_start_epoch(day: Column | str) -> Column:
    """Return midnight UTC at the start of ``day``, in epoch seconds."""
    return F.unix_date(day).cast("long") * DAY


def period_start(day: Column | str, period_kind: str) -> Column:
    """Truncate a date to the start of its ``day``, ``week`` (Monday), ``month`` or ``quarter``."""
    return as_column(day) if period_kind == "day" else F.trunc(day, period_kind)


def explode_periods(day: Column | str, period_kinds: tuple[str, ...]) -> Column:
    """Generate one row with ``period_kind`` and ``period_start`` for each of ``period_kinds``."""
    periods = [
        F.struct(
            F.lit(kind).alias("period_kind"),
            period_start(day, kind).alias("period_start"),
        )
        for kind in period_kinds
    ]
    return F.inline(F.array(*periods))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string to epoch seconds, returning null for any other input."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.unix_seconds(F.concat(text, F.lit("Z")).try_cast("timestamp")),
    )


def time_text(seconds: Column) -> Column:
    """Format epoch seconds as a UTC ``yyyy-MM-dd HH:mm:ss`` string."""
    second_of_day = F.pmod(seconds, F.lit(DAY))
    time_parts = [
        floor_div(second_of_day, HOUR),
        floor_div(second_of_day % HOUR, MINUTE),
        second_of_day % MINUTE,
    ]
    return F.format_string("%s %02d:%02d:%02d", to_iso_date(seconds), *time_parts)


def sentiment_range(ds: Column | str) -> tuple[Column, Column]:
    """Return the inclusive epoch-second range of the sentiment run for ``ds``: 00:00 to 23:00 the previous day."""
    start = day_start_epoch(ds) - DAY
    return start, start + 23 * HOUR


def sentiment_ds(seconds: Column | str) -> Column:
    """Return the sentiment run date for an epoch timestamp, which is the following UTC day."""
    return F.date_add(utc_day(seconds), 1)
