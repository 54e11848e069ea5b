"""Health and data quality reports for the feeds and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import feeds, quality, sketches
from quoteloom.jobs import maintenance
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.operators.trades import judge_messages, explode_trades
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs

_STORES = {
    "raw_daily_prices": "day_timestamp",
    "stored_sentiments": "seconds_timestamp",
    "stored_bars": "seconds_timestamp",
}


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and symbols per table and day to detect incomplete or duplicate loads."""
    data = Inputs(spark, data_dir)
    return quality.compute_table_counts(
        **{table: (data[table], time_col) for table, time_col in _STORES.items()}
    )


STORE_ROW_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS store, {sql.date_of(time_col)} AS utc_day, count(*) AS row_count,
           count(DISTINCT (company, {time_col})) AS key_count, count(DISTINCT company) AS companies,
           row_count - key_count AS surplus_rows
    FROM {table} GROUP BY utc_day""" for table, time_col in _STORES.items())


def raw_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and invalid stored candles per symbol."""
    data = Inputs(spark, data_dir)
    return quality.audit_prices(data["raw_daily_prices"], data.symbols)


RAW_PRICE_AUDIT_SQL = f"""
WITH classed AS (
    SELECT *, c + o + l + h + v IS NULL AS has_null,
           (c <= 0 OR o <= 0 OR l <= 0 OR h <= 0 OR v < 0) IS TRUE AS nonpositive,
           (l > h OR o < l OR c < l OR o > h OR c > h) IS TRUE AS out_of_range,
           count(*) OVER (PARTITION BY company, day_timestamp) > 1 AS repeated
    FROM raw_daily_prices
)
SELECT company, {sql.TRACKED_FILTER} AS tracked, count(row_id) AS row_count,
       count(DISTINCT day_timestamp) FILTER (repeated) AS repeated_days, count(*) FILTER (has_null) AS null_rows,
       count(*) FILTER (nonpositive) AS nonpositive_rows, count(*) FILTER (out_of_range) AS range_rows,
       count(*) FILTER (NOT (has_null OR nonpositive OR out_of_range)) AS clean_rows
FROM (SELECT * FROM classed FULL JOIN tracked_symbols USING (company)) GROUP BY company
"""


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days to backfill for each tracked symbol."""
    data = Inputs(spark, data_dir)
    return quality.find_history_gaps(data["raw_daily_prices"], data.symbols)


PRICE_HISTORY_GAPS_SQL = f"""
WITH present AS (SELECT DISTINCT company, {sql.date_of("day_timestamp")} AS utc_day FROM raw_daily_prices),
market AS (SELECT utc_day, row_number() OVER (ORDER BY utc_day) AS number FROM present GROUP BY utc_day),
missed AS (
    SELECT company, utc_day, number - row_number() OVER ({sql.DAILY_WINDOW}) AS run
    FROM (SELECT company, min(utc_day) AS first_day FROM present WHERE {sql.TRACKED_FILTER} GROUP BY ALL)
    JOIN market ON utc_day > first_day ANTI JOIN present USING (company, utc_day)
)
SELECT company, min(utc_day) AS gap_start, max(utc_day) AS gap_end, count(*) AS missing_days,
       gap_end = (SELECT max(utc_day) FROM market) AS open_ended
FROM missed GROUP BY company, run
"""


def bars_candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live feed bars against the provider's candles per symbol and day."""
    data = Inputs(spark, data_dir)
    return quality.reconcile_bars(data.bars, data.closes)


BARS_CANDLE_RECONCILIATION_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.BARS_CTE}
SELECT company, utc_day,
       CASE WHEN c IS NULL THEN 'bars_only' WHEN count(price) = 0 THEN 'candle_only' ELSE 'both' END AS presence,
       {sql.LAST_PRICE} AS bar_close, sum(volume) AS bar_volume, c AS candle_close, v AS candle_volume,
       bar_close / c AS close_ratio, if(v > 0, bar_volume / v, NULL) AS volume_share,
       if(presence = 'both', count(*) FILTER (price < l OR price > h), NULL) AS bars_outside
FROM bars FULL JOIN (SELECT * FROM closes WHERE utc_day IN (SELECT utc_day FROM bars)) USING (company, utc_day)
GROUP BY company, utc_day, c, v
"""


def symbol_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close, live price and sentiment for each tracked symbol."""
    data = Inputs(spark, data_dir)
    return quality.build_latest_snapshot(
        data.symbols, data.closes, data.bars, data.sentiments
    )


SYMBOL_SNAPSHOT_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.BARS_CTE}, {sql.MENTION_CTES}
SELECT company, close_day, last_close, bar_second, bar_price, sentiment_second,
       coalesce(recent, 0)::BIGINT AS mention_24h
FROM tracked_symbols
LEFT JOIN (SELECT company, max(utc_day) AS close_day, arg_max(c, utc_day) AS last_close FROM closes GROUP BY ALL)
     USING (company)
LEFT JOIN (SELECT company, max(seconds_timestamp) AS bar_second, {sql.LAST_PRICE} AS bar_price FROM bars GROUP BY ALL)
     USING (company)
LEFT JOIN (SELECT company, max(seconds_timestamp) AS sentiment_second,
                  sum(mention) FILTER (newest - seconds_timestamp < 86400) AS recent
           FROM (SELECT *, max(seconds_timestamp) OVER () AS newest FROM mention_rows) GROUP BY ALL) USING (company)
"""


def request_grid_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (symbol, day) requests with no response, along with the time range to fetch."""
    data = Inputs(spark, data_dir)
    return feeds.find_unanswered_requests(
        data["candle_responses"], data["sentiment_responses"], data.symbols
    )


_RESPONSES = """responses AS (
    SELECT 'candles' AS feed, * FROM candle_responses UNION ALL SELECT 'sentiment', * FROM sentiment_responses
)"""

REQUEST_GRID_GAPS_SQL = f"""
WITH {_RESPONSES},
days AS (
    SELECT feed, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM responses GROUP BY feed
),
gaps AS (
    SELECT *, if(feed = 'candles', ds, ds - 1)::TIMESTAMP AS starts,
           if(feed = 'candles', starts, starts + INTERVAL 23 HOUR) AS ends
    FROM days JOIN tracked_symbols ON true ANTI JOIN responses USING (feed, company, ds)
)
SELECT feed, company, ds, starts::VARCHAR AS range_from, ends::VARCHAR AS range_to,
       epoch(starts)::BIGINT AS from_timestamp
FROM gaps
"""


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch attempts and retry duration per feed and day."""
    data = Inputs(spark, data_dir)
    return feeds.summarize_retries(
        data["candle_responses"], data["sentiment_responses"]
    )


FETCH_RETRY_REPORT_SQL = f"""
WITH {_RESPONSES}
SELECT feed, ds, count(*) AS requests, sum(tries)::BIGINT AS attempts, count(*) FILTER (tries > 1) AS retried,
       max(tries) AS max_attempts, max(span) AS longest_seconds, sum(landed - tries)::BIGINT AS repeated_rows
FROM (SELECT feed, ds, company, count(DISTINCT response_id) AS tries, count(*) AS landed,
             (max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) // 1000000 AS span
      FROM responses GROUP BY ALL)
GROUP BY ALL
"""


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys observed in the three feeds to detect schema drift (added or removed fields)."""
    data = Inputs(spark, data_dir)
    return feeds.detect_schema_drift(
        data["candle_responses"], data["sentiment_responses"], data["trade_messages"]
    )


PAYLOAD_KEY_DRIFT_SQL = f"""
WITH docs AS (
    SELECT 'candles' AS feed, ds, doc FROM ({sql.select_json_documents("candle_responses")})
    UNION ALL SELECT 'sentiment', ds, doc FROM ({sql.select_json_documents("sentiment_responses")})
    UNION ALL SELECT 'trades', {sql.date_of("epoch_us(received_at) // 1000000")}, doc
              FROM ({sql.select_json_documents("trade_messages")})
),
objects AS (
    SELECT feed, ds, 0 AS depth, doc AS item FROM docs
    UNION ALL SELECT feed, ds, 1, unnest(json_extract(doc, '$.twitter[*]')) FROM docs WHERE feed = 'sentiment'
    UNION ALL SELECT feed, ds, 1, unnest(json_extract(doc, '$.reddit[*]')) FROM docs WHERE feed = 'sentiment'
    UNION ALL SELECT feed, ds, 1, unnest(json_extract(doc, '$.data[*]')) FROM docs WHERE feed = 'trades'
)
SELECT feed, depth, key_name, count(*) AS objects, count(*) FILTER (value_type = 'NULL') AS null_values,
       min(ds) AS first_day, max(ds) AS last_day
FROM (SELECT *, unnest(json_keys(item)) AS key_name, unnest(json_type(item, '$.*')) AS value_type FROM objects)
GROUP BY ALL
"""


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed connection's lifetime, redeliveries and idle periods."""
    return feeds.summarize_connection_health(Inputs(spark, data_dir)["trade_messages"])


FEED_CONNECTION_HEALTH_SQL = f"""
WITH {sql.TRADE_CTES},
timed AS (
    SELECT *, ms - lag(ms) OVER (PARTITION BY connection_id ORDER BY msg_seq) AS pause
    FROM (SELECT connection_id, msg_seq, message_type, epoch_us(received_at) // 1000 AS ms FROM judged_messages)
)
SELECT connection_id, count(*) AS messages, max(landed) - count(*) AS redelivered,
       count(*) FILTER (message_type = 'ping') AS pings, min(ms) AS first_ms, max(ms) AS last_ms,
       max(pause) AS longest_pause_ms, count(*) FILTER (pause >= 30000) AS long_pauses
FROM timed JOIN (SELECT connection_id, count(*) AS landed FROM trade_messages GROUP BY ALL) USING (connection_id)
GROUP BY ALL
"""


def late_trade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and out-of-order trades per symbol and day."""
    return feeds.summarize_late_trades(Inputs(spark, data_dir).trades)


LATE_TRADE_REPORT_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT company, {sql.date_of("received_ms // 1000")} AS utc_day, count(*) AS trades,
       count(*) FILTER (delay > 30000) AS late_trades, count(*) FILTER (newest > trade_ms) AS out_of_order,
       coalesce(sum(volume) FILTER (delay > 30000), 0) AS late_volume, max(delay) AS max_delay_ms
FROM (SELECT *, received_ms - trade_ms AS delay,
             max(trade_ms) OVER (PARTITION BY company ORDER BY msg_seq, list_index) AS newest
      FROM trades)
GROUP BY ALL
"""


def untracked_trade_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """List untracked symbols in the trade feed, with any tracked symbol that differs only in case or padding."""
    data = Inputs(spark, data_dir)
    validated = judge_messages(deduplicate_by_id(data["trade_messages"], "msg_seq"))
    return feeds.find_untracked_symbols(explode_trades(validated), data.symbols)


UNTRACKED_TRADE_SYMBOLS_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT company, count(*) AS trades, sum(volume) AS volume,
       (SELECT min(s.company) FROM tracked_symbols s WHERE upper(trim(s.company)) = upper(trim(t.company))) AS resembles
FROM valid_trades t WHERE NOT {sql.TRACKED_FILTER} GROUP BY company
"""


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests to retry because their latest response is invalid, with the last valid response ID, if any."""
    data = Inputs(spark, data_dir)
    return feeds.find_rejected_requests(
        data["candle_responses"], data["sentiment_responses"], data.symbols
    )


SPOILED_REQUESTS_SQL = f"WITH {sql.CANDLE_CTES}, {sql.SENTIMENT_CTES}" + sql.format_each(
    ("candles", "sentiment"),
    """
    SELECT '{x}' AS feed, company, ds, response_id, verdict,
           (SELECT max(response_id) FROM judged_{x} j
            WHERE j.company = k.company AND j.ds = k.ds AND j.verdict IN ('ok', 'no_data')) AS usable_id
    FROM counting_{x} k WHERE verdict NOT IN ('ok', 'no_data')""",
    " UNION ALL ",
)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median and tail feed latency, for tuning the flush interval."""
    return sketches.compute_latency_quantiles(Inputs(spark, data_dir).trades)


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of turnover per bar, for setting block-trade thresholds."""
    return sketches.compute_turnover_quantiles(Inputs(spark, data_dir)["stored_bars"])


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbols and symbol-seconds per day, week and month from stored daily sketches."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    maintenance.update_coverage_sketches(warehouse, data["stored_bars"])
    return sketches.estimate_coverage(warehouse.coverage_sketches.read())


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter symbols in each day's bars, for load balancing across collectors."""
    return sketches.find_heavy_hitter_symbols(Inputs(spark, data_dir)["stored_bars"])
