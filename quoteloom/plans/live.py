"""Queries that replay stored logs through the streaming jobs in batches, restarting each job between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs
from quoteloom.runtime import scratch_path
from quoteloom.schemas import SECOND_KEY
from quoteloom.streaming.bars import MinuteCandles, SecondBars, SlidingVwap, TradeBursts
from quoteloom.streaming.intake import TradeStream
from quoteloom.streaming.quotes import LatestQuotes, PriceJumpAlerts
from quoteloom.streaming.replay import (
    LogReplay,
    compute_equal_count_bounds,
    compute_equal_range_bounds,
    replay,
)
from quoteloom.streaming.revisions import RevisionMerge
from quoteloom.streaming.sentiment import HourlyActivity, SentimentUpsert

DELIVERIES = 2

_IDS = {
    "trade_messages": "msg_seq",
    "sentiment_responses": "response_id",
    "price_revisions": "revision_id",
}


def _build_log_replay(data: Inputs, table: str) -> LogReplay:
    return LogReplay(
        data[table],
        _IDS[table],
        compute_equal_range_bounds(data[table], _IDS[table], DELIVERIES),
    )


def _replay_trades(data: Inputs, job_cls: type[TradeStream], **options) -> DataFrame:
    job = job_cls(
        data.spark, scratch_path(data.spark, "stream"), data.symbols, **options
    )
    return replay(job, _build_log_replay(data, "trade_messages"))


def _run_even_flushes(data: Inputs, num_flushes: int) -> SecondBars:
    """Run the bar stream with the distinct messages split evenly across ``num_flushes`` micro-batches."""
    job = SecondBars(data.spark, scratch_path(data.spark, "stream"), data.symbols)
    messages = data["trade_messages"]
    replay(
        job,
        LogReplay(
            messages,
            "msg_seq",
            compute_equal_count_bounds(messages, "msg_seq", num_flushes),
        ),
    )
    return job


def _even_flushes_sql(num_flushes: int) -> str:
    return f"""
    SELECT msg_seq, epoch_us(received_at) // 1000 AS received_ms,
           {num_flushes} * (row_number() OVER (ORDER BY msg_seq) - 1) // count(*) OVER () AS push_count
    FROM (SELECT DISTINCT * FROM trade_messages)"""


_RANGE_FLUSHES = f"""
    SELECT msg_seq, len([n FOR n IN range(1, {DELIVERIES}) IF msg_seq >= low + span * n // {DELIVERIES}]) AS push_count
    FROM (SELECT DISTINCT msg_seq, min(msg_seq) OVER () AS low, max(msg_seq) OVER () - low AS span
          FROM trade_messages)"""


def _flushed_bars_sql(flushes_sql: str) -> str:
    return f"""
    WITH {sql.TRADE_CTES}
    SELECT company, seconds_timestamp, push_count, last(price ORDER BY msg_seq, list_index) AS price,
           sum(volume) AS volume
    FROM trades JOIN ({flushes_sql}) USING (msg_seq) GROUP BY ALL"""


def trade_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-second bars, merging the partial bars created by late trades."""
    return _replay_trades(Inputs(spark, data_dir), SecondBars)


TRADE_BARS_STREAM_SQL = f"""
SELECT company, seconds_timestamp, arg_max(price, push_count) AS price, sum(volume) AS volume, count(*) AS flushes
FROM ({_flushed_bars_sql(_RANGE_FLUSHES)}) GROUP BY ALL
"""


def trade_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct message ingested by the bar stream, with its micro-batch ID."""
    receipts = _run_even_flushes(
        Inputs(spark, data_dir), DELIVERIES
    ).messages.receipts.read()
    received_ms = F.unix_millis("received_at").alias("received_ms")
    return receipts.select(
        "msg_seq", received_ms, F.col("batch_id").alias("push_count")
    )


TRADE_STREAM_SOURCE_SQL = _even_flushes_sql(DELIVERIES)


def stream_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar count, symbol count and total volume for each flush of the bar stream."""
    bars = _run_even_flushes(Inputs(spark, data_dir), DELIVERIES).bars.read()
    return bars.groupBy("push_count").agg(
        F.count("*").alias("bars"),
        F.count_distinct("company").alias("companies"),
        F.sum("volume").alias("volume"),
    )


STREAM_FLUSH_SQL = f"""
SELECT push_count, count(*) AS bars, count(DISTINCT company) AS companies, sum(volume) AS volume
FROM ({_flushed_bars_sql(_even_flushes_sql(DELIVERIES))}) GROUP BY ALL
"""


def stream_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three flushes and return the partial bars that late trades add to previously flushed seconds."""
    bars = _run_even_flushes(Inputs(spark, data_dir), 3).bars.read()
    first_flush = (
        F.min("push_count")
        .over(Window.partitionBy(*SECOND_KEY))
        .alias("first_push_count")
    )
    return bars.select(*SECOND_KEY, "push_count", "price", "volume", first_flush).where(
        "push_count > first_push_count"
    )


STREAM_LATE_TRADES_SQL = f"""
SELECT *, min(push_count) OVER (PARTITION BY company, seconds_timestamp) AS first_push_count
FROM ({_flushed_bars_sql(_even_flushes_sql(3))}) QUALIFY push_count > first_push_count
"""


def trade_bars_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars from six flushes with restarts in between. The output matches an uninterrupted run."""
    bars = _run_even_flushes(Inputs(spark, data_dir), 6).bars.read()
    return bars.select(*SECOND_KEY, "push_count", "price", "volume")


TRADE_BARS_RESTART_SQL = _flushed_bars_sql(_even_flushes_sql(6))

_ON_TIME = "abs(received_ms - trade_ms) <= 30000"


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute candles by event time, using only on-time trades."""
    return _replay_trades(Inputs(spark, data_dir), MinuteCandles)


STREAM_MINUTE_CANDLES_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT company, {sql.floor_to("seconds_timestamp", 60)} AS minute_start,
       first(price ORDER BY trade_ms, msg_seq, list_index) AS o, max(price) AS h, min(price) AS l,
       last(price ORDER BY trade_ms, msg_seq, list_index) AS c, sum(volume) AS v, count(*) AS trades
FROM trades WHERE {_ON_TIME} GROUP BY ALL
"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and VWAP per symbol over five-minute windows sliding each minute, updated by late trades."""
    return _replay_trades(Inputs(spark, data_dir), SlidingVwap)


STREAM_SLIDING_VWAP_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT company, {sql.floor_to("seconds_timestamp", 60)} - back AS window_start, count(*) AS trades,
       sum(volume) AS volume, if(sum(volume) > 0, sum(price * volume) / sum(volume), NULL) AS vwap
FROM (SELECT *, unnest(range(0, 300, 60)) AS back FROM trades) GROUP BY ALL
"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest trade and its price relative to the prior stored close."""
    data = Inputs(spark, data_dir)
    return _replay_trades(data, LatestQuotes, closes=lambda: data.closes)


STREAM_LATEST_QUOTES_SQL = f"""
WITH {sql.TRADE_CTES}, {sql.CLOSE_CTES},
quotes AS (
    SELECT company, last(price ORDER BY trade_ms, msg_seq, list_index) AS price, max(trade_ms) AS trade_ms,
           count(*) AS trades, {sql.floor_to("max(seconds_timestamp)", 86400)} AS day_start
    FROM trades GROUP BY company
)
SELECT q.company, price, trade_ms, trades, c AS prior_close, price / c AS close_ratio
FROM quotes q ASOF LEFT JOIN closes k ON k.company = q.company AND day_start > epoch(utc_day)::BIGINT
"""


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol's price changes by more than 5% between consecutive trades."""
    return _replay_trades(Inputs(spark, data_dir), PriceJumpAlerts)


STREAM_PRICE_JUMP_ALERTS_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT msg_seq, list_index, company, trade_ms, price,
       lag(price) OVER (PARTITION BY company ORDER BY msg_seq, list_index) AS previous_price,
       price / previous_price AS price_ratio
FROM trades WHERE price > 0 QUALIFY price_ratio NOT BETWEEN 0.95e0 AND 1.05e0
"""


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts using a one-minute inactivity gap."""
    return _replay_trades(Inputs(spark, data_dir), TradeBursts)


STREAM_TRADE_BURSTS_SQL = f"""
WITH {sql.TRADE_CTES},
paused AS (
    SELECT *, trade_ms - lag(trade_ms) OVER (PARTITION BY company ORDER BY trade_ms) AS pause
    FROM trades WHERE {_ON_TIME}
)
SELECT company, min(trade_ms) AS start_ms, max(trade_ms) AS end_ms, count(*) AS trades, sum(volume) AS volume,
       max(price) AS high, min(price) AS low
FROM (SELECT *, count(*) FILTER (pause > 60000) OVER (PARTITION BY company ORDER BY trade_ms) AS burst FROM paused)
GROUP BY company, burst
"""


def stream_sentiment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert blended sentiment as responses arrive, keeping the latest valid response per request."""
    data = Inputs(spark, data_dir)
    job = SentimentUpsert(spark, scratch_path(spark, "stream"), data.symbols)
    return replay(job, _build_log_replay(data, "sentiment_responses"))


STREAM_SENTIMENT_UPSERT_SQL = f"""
WITH {sql.SENTIMENT_CTES}
SELECT company, at_time, response_id, seconds_timestamp, {sql.BLEND_COLUMNS}
FROM (SELECT company, ds, max(response_id) AS response_id FROM judged_sentiment
      WHERE verdict = 'ok' AND {sql.TRACKED_FILTER} GROUP BY ALL)
JOIN paired_records USING (response_id)
"""


def stream_revision_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the price table as they arrive. Stale revisions never overwrite newer ones."""
    data = Inputs(spark, data_dir)
    job = RevisionMerge(spark, scratch_path(spark, "stream"))
    job.seed(data["raw_daily_prices"])
    return replay(job, _build_log_replay(data, "price_revisions"))


STREAM_REVISION_MERGE_SQL = """
SELECT company, day_timestamp, c, o, l, h, v, revision_id
FROM (SELECT * FROM raw_daily_prices UNION ALL BY NAME SELECT * FROM price_revisions)
QUALIFY row_number() OVER (PARTITION BY company, day_timestamp ORDER BY revision_id DESC NULLS LAST, row_id DESC) = 1
"""


def stream_trades_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each symbol's hourly trade aggregates with that hour's sentiment, which arrives a day or more later."""
    data = Inputs(spark, data_dir)
    job = HourlyActivity(spark, scratch_path(spark, "stream"), data.symbols)
    return replay(
        job,
        _build_log_replay(data, "trade_messages"),
        _build_log_replay(data, "sentiment_responses"),
    )


STREAM_TRADES_WITH_SENTIMENT_SQL = f"""
WITH {sql.TRADE_CTES}, {sql.SENTIMENT_CTES}
SELECT *
FROM (SELECT company, {sql.floor_to("seconds_timestamp", 3600)} AS hour_start, count(*) AS trades, sum(volume) AS volume
      FROM trades GROUP BY ALL)
LEFT JOIN (SELECT company, {sql.floor_to("seconds_timestamp", 3600)} AS hour_start,
                  sum(coalesce(mention, 0))::BIGINT AS mention,
                  sum(coalesce(positive_mention, 0) - coalesce(negative_mention, 0))::BIGINT AS net_mention
           FROM blended GROUP BY ALL) USING (company, hour_start)
"""
