"""Intraday time series computed from the stored one-second bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import intraday
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs

_OHLC = (
    f"{sql.FIRST_PRICE} AS o, max(price) AS h, min(price) AS l, {sql.LAST_PRICE} AS c"
)


def intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars into one-minute, five-minute and hourly candles."""
    return intraday.candles(Inputs(spark, data_dir).bars)


INTRADAY_CANDLES_SQL = f"WITH {sql.BARS_CTE}" + " UNION ALL ".join(f"""
    SELECT company, {width} AS width_seconds, {sql.floor_to("seconds_timestamp", width)} AS bucket_start, {_OHLC},
           sum(volume) AS v, if(v > 0, sum(price * volume) / v, NULL) AS vwap, count(*) AS bars
    FROM bars GROUP BY company, bucket_start""" for width in (60, 300, 3600))


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative daily VWAP and trailing five-minute VWAP."""
    return intraday.compute_running_vwap(Inputs(spark, data_dir).bars)


RUNNING_VWAP_SQL = f"""
WITH {sql.BARS_CTE}
SELECT company, seconds_timestamp, price, sum(volume) OVER today AS day_volume,
       if(day_volume > 0, sum(price * volume) OVER today / day_volume, NULL) AS day_vwap,
       if(sum(volume) OVER recent > 0, sum(price * volume) OVER recent / sum(volume) OVER recent, NULL) AS vwap_5m
FROM bars
WINDOW today AS (PARTITION BY company, utc_day ORDER BY seconds_timestamp),
       recent AS (PARTITION BY company ORDER BY seconds_timestamp RANGE 299 PRECEDING)
QUALIFY row_id = max(row_id) OVER (PARTITION BY company, seconds_timestamp)
"""


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gapless one-minute series per symbol and day, forward-filling missing prices."""
    return intraday.forward_fill_minutes(Inputs(spark, data_dir).bars)


MINUTE_GRID_FILL_SQL = f"""
WITH {sql.BARS_CTE},
traded AS (
    SELECT company, utc_day, {sql.floor_to("seconds_timestamp", 60)} AS start, {sql.LAST_PRICE} AS price,
           sum(volume) AS volume
    FROM bars GROUP BY ALL
),
grid AS (
    SELECT company, unnest(generate_series(min(start), max(start), 60)) AS minute_start
    FROM traded GROUP BY company, utc_day
)
SELECT g.company, minute_start, price, if(start = minute_start, volume, 0) AS volume,
       ((minute_start - start) // 60)::INT AS stale_minutes
FROM grid g ASOF JOIN traded t ON t.company = g.company AND minute_start >= start
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from five-minute log returns."""
    return intraday.compute_realized_volatility(Inputs(spark, data_dir).bars)


REALIZED_VOLATILITY_SQL = f"""
WITH {sql.BARS_CTE},
buckets AS (
    SELECT company, utc_day, {sql.floor_to("seconds_timestamp", 300)} AS start, {sql.LAST_PRICE} AS price
    FROM bars GROUP BY ALL
)
SELECT company, utc_day, count(move) AS moves, sqrt(sum(move * move)) AS realized_volatility,
       max(abs(move)) AS largest_move
FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY company, utc_day ORDER BY start)) AS move FROM buckets)
GROUP BY ALL
"""


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's intraday volume distribution in 30-minute buckets."""
    return intraday.compute_volume_profile(Inputs(spark, data_dir)["stored_bars"])


INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH slots AS (
    SELECT company, ((seconds_timestamp - {sql.floor_to("seconds_timestamp", 86400)}) // 1800)::INT AS slot,
           sum(volume) AS volume, count(DISTINCT {sql.date_of("seconds_timestamp")}) AS active_days
    FROM stored_bars WHERE volume > 0 GROUP BY ALL
)
SELECT *, sum(volume_share) OVER (PARTITION BY company ORDER BY slot) AS cumulative_share
FROM (SELECT *, volume / sum(volume) OVER (PARTITION BY company) AS volume_share FROM slots)
"""


def volume_clock_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles of approximately equal volume rather than equal duration."""
    return intraday.build_volume_candles(Inputs(spark, data_dir).bars)


VOLUME_CLOCK_CANDLES_SQL = f"""
WITH {sql.BARS_CTE},
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY company ORDER BY seconds_timestamp, row_id) - amount AS earlier
    FROM (SELECT *, volume::DECIMAL(18, 3) AS amount FROM bars) WHERE amount > 0
)
SELECT company, floor(earlier)::BIGINT // 10000 AS candle_number, min(seconds_timestamp) AS first_second,
       max(seconds_timestamp) AS last_second, {_OHLC}, sum(amount)::DOUBLE AS v, count(*) AS bars
FROM running GROUP BY ALL
"""
