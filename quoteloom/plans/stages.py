"""Individual stages of the candle, sentiment and trade loads, for tracing the lineage of stored values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.functions import payloads, times
from quoteloom.operators import bars, candles, prices, requests, sentiment, trades
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs
from quoteloom.schemas import (
    COUNTS,
    DAY_KEY,
    DIFFS,
    MEASURES,
    REQUEST_KEY,
    SCORES,
    SECOND_KEY,
)

# Requests and their latest responses


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join tracked symbols with every calendar day in the date range of the landed candle responses."""
    data = Inputs(spark, data_dir)
    return requests.request_grid(
        data.symbols, *requests.get_response_date_range(data["candle_responses"])
    )


REQUEST_GRID_SQL = """
SELECT company, unnest((SELECT generate_series(min(ds), max(ds), INTERVAL 1 DAY) FROM candle_responses))::DATE AS ds
FROM tracked_symbols
"""


def date_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle request with its date as epoch seconds at midnight UTC."""
    return request_grid(spark, data_dir).withColumn(
        "day_timestamp", times.day_start_epoch("ds")
    )


DATE_TO_EPOCH_SQL = (
    f"SELECT *, epoch(ds)::BIGINT AS day_timestamp FROM ({REQUEST_GRID_SQL})"
)


def sentiment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range of each sentiment request that has a response."""
    range_start, range_end = map(times.time_text, times.sentiment_range("ds"))
    requests_df = (
        Inputs(spark, data_dir)["sentiment_responses"].select(*REQUEST_KEY).distinct()
    )
    return requests_df.withColumns({"range_from": range_start, "range_to": range_end})


SENTIMENT_BOUNDS_SQL = """
SELECT DISTINCT company, ds, (ds - 1) || ' 00:00:00' AS range_from, (ds - 1) || ' 23:00:00' AS range_to
FROM sentiment_responses
"""


def _latest_responses_sql(responses: str) -> str:
    return f"SELECT * EXCLUDE (fetched_at) FROM ({sql.latest(responses, 'company, ds', 'response_id')})"


def candle_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest candle response for each tracked symbol and request date."""
    return (
        Inputs(spark, data_dir)
        .latest("candle_responses")
        .select("response_id", *REQUEST_KEY, "payload")
    )


CANDLE_SOURCE_SQL = (
    f"{_latest_responses_sql('candle_responses')} WHERE {sql.TRACKED_FILTER}"
)


def sentiment_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sentiment response for each tracked symbol and request date."""
    return (
        Inputs(spark, data_dir)
        .latest("sentiment_responses")
        .select("response_id", *REQUEST_KEY, "payload")
    )


SENTIMENT_SOURCE_SQL = (
    f"{_latest_responses_sql('sentiment_responses')} WHERE {sql.TRACKED_FILTER}"
)


# Candles


def _load_validated_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.validate_responses(
        Inputs(spark, data_dir).latest("candle_responses")
    )


def candle_status_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each request's latest response to ``keep``, ``skip`` or ``fail`` based only on its status."""
    validation_result = F.col("verdict")
    route = F.when(validation_result == "no_data", "skip").when(
        validation_result.isin("unreadable", "bad_status"), "fail"
    )
    return _load_validated_candles(spark, data_dir).select(
        *REQUEST_KEY, route.otherwise("keep").alias("route")
    )


CANDLE_STATUS_ROUTE_SQL = f"""
WITH {sql.CANDLE_CTES}
SELECT company, ds, CASE status WHEN 'ok' THEN 'keep' WHEN 'no_data' THEN 'skip' ELSE 'fail' END AS route
FROM counting_candles
"""


def candle_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per required key missing from a candle response with status ``ok``, including retries."""
    validated_df = candles.validate_responses(
        deduplicate_by_id(Inputs(spark, data_dir)["candle_responses"], "response_id")
    )
    missing_key = F.explode(payloads.missing_keys(candles.REQUIRED_KEYS)).alias(
        "missing_key"
    )
    return validated_df.where(F.col("verdict") == "missing_keys").select(
        "response_id", *REQUEST_KEY, missing_key
    )


CANDLE_REQUIRED_KEYS_SQL = f"""
WITH {sql.CANDLE_CTES}
SELECT response_id, company, ds, missing_key
FROM (SELECT *, unnest(['c', 'o', 'l', 'h', 'v', 't']) AS missing_key FROM judged_candles WHERE status = 'ok')
WHERE NOT list_contains(json_keys(doc), missing_key)
"""


def ohlcv_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the OHLCV values of the latest responses to double. Nulls identify the invalid values."""
    parsed_df = payloads.with_document(
        Inputs(spark, data_dir).latest("candle_responses")
    )
    return parsed_df.withColumns(candles.first_values()).select(*REQUEST_KEY, *MEASURES)


OHLCV_TO_DOUBLE_SQL = f"""
WITH {sql.CANDLE_CTES}
SELECT company, ds, {sql.format_each_measure("if(isfinite({x}), {x}, NULL) AS {x}")}
FROM candle_values SEMI JOIN counting_candles USING (response_id)
"""


def candle_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw candles from the valid responses."""
    return candles.extract_candles(_load_validated_candles(spark, data_dir))


CANDLE_FLATTEN_SQL = f"""
WITH {sql.CANDLE_CTES} SELECT company, day_timestamp, c, o, l, h, v FROM counting_candles WHERE verdict = 'ok'
"""


def raw_price_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored raw candles without the ``row_id`` surrogate key."""
    return Inputs(spark, data_dir)["raw_daily_prices"].select(*DAY_KEY, *MEASURES)


RAW_PRICE_SCAN_SQL = "SELECT * EXCLUDE (row_id) FROM raw_daily_prices"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (symbol, day) keys in the raw price table."""
    return Inputs(spark, data_dir)["raw_daily_prices"].select(*DAY_KEY).distinct()


DISTINCT_KEYS_SQL = "SELECT DISTINCT company, day_timestamp FROM raw_daily_prices"


def epoch_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored (symbol, day) key with its UTC date."""
    return distinct_keys(spark, data_dir).withColumn(
        "utc_day", times.utc_day("day_timestamp")
    )


EPOCH_TO_DATE_SQL = (
    f"SELECT *, {sql.date_of('day_timestamp')} AS utc_day FROM ({DISTINCT_KEYS_SQL})"
)


def date_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored (symbol, day) key with the ISO date string used in the processed table."""
    return distinct_keys(spark, data_dir).withColumn(
        "price_date", times.to_iso_date("day_timestamp")
    )


DATE_TO_STRING_SQL = f"SELECT company, day_timestamp, utc_day::VARCHAR AS price_date FROM ({EPOCH_TO_DATE_SQL})"


def previous_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lagged OHLCV values used for each complete candle's changes, or 0 on a symbol's first day."""
    latest_df = prices.latest_candles(Inputs(spark, data_dir)["raw_daily_prices"])
    return prices.with_previous_measures(latest_df.where(prices.is_complete())).drop(
        "row_id", *MEASURES
    )


PREVIOUS_OHLCV_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT company, day_timestamp, {sql.format_each_measure("lag({x}, 1, 0) OVER w AS previous_{x}")}
FROM current_candles WHERE c + o + l + h + v IS NOT NULL WINDOW w AS (PARTITION BY company ORDER BY day_timestamp)
"""


def daily_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily OHLCV changes for each complete candle without storing them."""
    latest_df = prices.latest_candles(Inputs(spark, data_dir)["raw_daily_prices"])
    return prices.daily_changes(latest_df).select(*DAY_KEY, *DIFFS)


DAILY_DIFFS_SQL = f"""
WITH {sql.CLOSE_CTES} SELECT * EXCLUDE (price_date, c, o, l, h, v) FROM ({sql.select_daily_changes("current_candles")})
"""


# Sentiment

_RECORD = ["company", "ds", "platform", "list_index", "at_time", *COUNTS, *SCORES]
_LISTED_RECORDS = f"""
WITH {sql.SENTIMENT_CTES}
SELECT * REPLACE (list_index::INT AS list_index) FROM listed_records JOIN well_formed USING (response_id)"""


def _load_decoded_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.decode_responses(
        Inputs(spark, data_dir).latest("sentiment_responses")
    )


def _load_validated_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.judge_responses(
        Inputs(spark, data_dir).latest("sentiment_responses")
    )


def _load_blended_sentiment(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return sentiment.blend_platforms(_load_validated_sentiment(spark, data_dir)).select(
        "company", "at_time", *columns
    )


def _blended_sql(*columns: str) -> str:
    return f"WITH {sql.SENTIMENT_CTES} SELECT company, at_time, {', '.join(columns)} FROM blended"


def sentiment_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each request's latest response has the three required keys and the requested symbol."""
    has_valid_envelope = F.col("verdict").isin("ok", "bad_records").alias("sound")
    return _load_decoded_sentiment(spark, data_dir).select(
        *REQUEST_KEY, has_valid_envelope
    )


SENTIMENT_ENVELOPE_CHECK_SQL = f"""
WITH {sql.SENTIMENT_CTES}
SELECT company, ds, verdict NOT IN ('unreadable', 'missing_keys', 'wrong_symbol') AS sound FROM counting_sentiment
"""


def sentiment_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode well-formed responses into one row per record, with its platform and array index."""
    return (
        _load_decoded_sentiment(spark, data_dir)
        .select(*REQUEST_KEY, F.inline("records"))
        .select(*_RECORD)
    )


SENTIMENT_EXPLODE_SQL = f"SELECT {', '.join(_RECORD)} FROM ({_LISTED_RECORDS})"


def sentiment_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records within each response's requested time range, including duplicates."""
    return (
        _load_decoded_sentiment(spark, data_dir)
        .select(*REQUEST_KEY, F.inline(sentiment.requested_records()))
        .select(*_RECORD)
    )


SENTIMENT_DAY_RANGE_SQL = f"{SENTIMENT_EXPLODE_SQL} WHERE requested"


def sentiment_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the array index of each platform's selected record per timestamp, or null if it has none."""
    index_cols = [
        F.col(platform)["list_index"].alias(f"{platform}_index")
        for platform in sentiment.PLATFORMS
    ]
    return sentiment.explode_aligned_times(
        _load_validated_sentiment(spark, data_dir)
    ).select("company", "at_time", *index_cols)


SENTIMENT_ALIGN_SQL = f"""
SELECT company, at_time, {sql.format_each(sentiment.PLATFORMS, "min(list_index) FILTER (platform = '{x}') AS {x}_index")}
FROM ({_LISTED_RECORDS}) WHERE requested GROUP BY ALL
"""


def sentiment_times_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both platforms' timestamps for each symbol."""
    return sentiment_align(spark, data_dir).select("company", "at_time")


SENTIMENT_TIMES_UNION_SQL = (
    f"SELECT DISTINCT company, at_time FROM ({SENTIMENT_DAY_RANGE_SQL})"
)


def attime_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blended record's stored timestamp in epoch seconds, truncated to the minute."""
    return _load_blended_sentiment(spark, data_dir, "seconds_timestamp")


ATTIME_TO_EPOCH_SQL = _blended_sql("seconds_timestamp")


def mention_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weight given to Twitter in each blended record."""
    return _load_blended_sentiment(spark, data_dir, "twitter_reddit_ratio")


MENTION_RATIO_SQL = _blended_sql("twitter_reddit_ratio")


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention-weighted positive and negative scores for each blended record."""
    return _load_blended_sentiment(spark, data_dir, *SCORES)


BLEND_SCORES_SQL = _blended_sql(*SCORES)


def sum_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blended record's total, positive and negative mentions, summed across both platforms."""
    return _load_blended_sentiment(spark, data_dir, *COUNTS)


SUM_MENTIONS_SQL = _blended_sql(*COUNTS)


# Trades

_TRADE = ["msg_seq", "list_index", "company", "price", "volume", "trade_ms"]


def _load_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.judge_messages(
        deduplicate_by_id(Inputs(spark, data_dir)["trade_messages"], "msg_seq")
    )


def parse_trade_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each feed message could be parsed, along with its declared type."""
    is_readable = (F.col("verdict") != "unreadable").alias("readable")
    return _load_validated_messages(spark, data_dir).select(
        "msg_seq", is_readable, "message_type"
    )


PARSE_TRADE_JSON_SQL = f"WITH {sql.TRADE_CTES} SELECT msg_seq, doc NOT NULL AS readable, message_type FROM judged_messages"


def trade_message_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages of type ``trade``, including those with invalid trades."""
    return (
        _load_validated_messages(spark, data_dir)
        .where(F.col("message_type") == "trade")
        .select("msg_seq", "payload")
    )


TRADE_MESSAGE_FILTER_SQL = f"""
WITH {sql.TRADE_CTES} SELECT msg_seq, payload FROM judged_messages WHERE message_type = 'trade'
"""


def trade_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid messages into one row per trade, including untracked symbols."""
    return trades.explode_trades(_load_validated_messages(spark, data_dir)).select(
        *_TRADE
    )


TRADE_EXPLODE_SQL = (
    f"WITH {sql.TRADE_CTES} SELECT {', '.join(_TRADE)} FROM valid_trades"
)


def tracked_symbols_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades whose symbol exactly matches a tracked symbol."""
    return Inputs(spark, data_dir).trades.select(*_TRADE)


TRACKED_SYMBOLS_FILTER_SQL = f"{TRADE_EXPLODE_SQL} WHERE {sql.TRACKED_FILTER}"


def millis_to_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked trade's timestamp floored to the epoch second of its bar."""
    return Inputs(spark, data_dir).trades.select(
        *trades.ARRIVAL_ORDER, "trade_ms", "seconds_timestamp"
    )


MILLIS_TO_SECONDS_SQL = f"WITH {sql.TRADE_CTES} SELECT msg_seq, list_index, trade_ms, seconds_timestamp FROM trades"


def second_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the volume per symbol and second, treating the entire log as a single flush."""
    return bars.aggregate_second_bars(Inputs(spark, data_dir).trades).select(
        *SECOND_KEY, "volume"
    )


SECOND_VOLUME_SQL = f"""
WITH {sql.TRADE_CTES} SELECT company, seconds_timestamp, sum(volume) AS volume FROM trades GROUP BY ALL
"""


def second_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last trade price by arrival order for each symbol and second, across the entire log."""
    return bars.aggregate_second_bars(Inputs(spark, data_dir).trades).select(
        *SECOND_KEY, "price"
    )


SECOND_LAST_PRICE_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT company, seconds_timestamp, last(price ORDER BY msg_seq, list_index) AS price FROM trades GROUP BY ALL
"""
