"""Batch loads for candles, sentiment and trades. Jobs that write data use a temporary warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.jobs import prices as price_jobs
from quoteloom.jobs import sentiment as sentiment_jobs
from quoteloom.jobs import ticks
from quoteloom.operators import candles, flushes, sentiment
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs
from quoteloom.schemas import MEASURES

# Default run date for single-day queries.
DEFAULT_DAY = dt.date(2022, 10, 20)


def daily_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed candles, reload the affected days and return the recomputed daily changes."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(raw_prices="raw_daily_prices")
    price_jobs.run(warehouse, data.path("candle_responses"), data.symbols)
    return warehouse.daily_prices.read()


DAILY_PRICES_JOB_SQL = f"""
WITH {sql.CANDLE_CTES}, {sql.CLOSE_CTES},
reloaded AS (
    SELECT company, day_timestamp, c, o, l, h, v FROM current_candles
    WHERE NOT ({sql.TRACKED_FILTER} AND day_timestamp IN (SELECT day_timestamp FROM judged_candles))
    UNION ALL SELECT company, day_timestamp, c, o, l, h, v FROM counting_candles WHERE verdict = 'ok'
)
{sql.select_daily_changes("reloaded")}
"""


def candle_day_reload(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Delete and reload the candles for one run date, then return the raw price table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(raw_prices="raw_daily_prices")
    price_jobs.reload_day(warehouse, data.path("candle_responses"), data.symbols, day)
    return warehouse.raw_prices.read().drop("row_id")


CANDLE_DAY_RELOAD_SQL = f"""
WITH {sql.CANDLE_CTES}
SELECT company, day_timestamp, c, o, l, h, v FROM raw_daily_prices
WHERE NOT ({sql.TRACKED_FILTER} AND day_timestamp = epoch(DATE '{DEFAULT_DAY}'))
UNION ALL
SELECT company, day_timestamp, c, o, l, h, v FROM counting_candles WHERE verdict = 'ok' AND ds = '{DEFAULT_DAY}'
"""


def daily_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored candle's changes from the symbol's previous candle, write them and read them back."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    price_jobs.refresh_changes(warehouse, data["raw_daily_prices"])
    return warehouse.daily_prices.read()


DAILY_PRICE_CHANGES_SQL = (
    f"WITH {sql.CLOSE_CTES} {sql.select_daily_changes('current_candles')}"
)


def price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing candles from the schedule start date and summarize request outcomes per day."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(raw_prices="raw_daily_prices")
    return price_jobs.backfill(warehouse, data.path("candle_responses"), data.symbols)


def _schedule_sql(start: dt.date, responses: str) -> str:
    date_series = f"generate_series(DATE '{start}', (SELECT max(ds) FROM {responses}), INTERVAL 1 DAY)"
    return (
        f"(SELECT unnest({date_series})::DATE AS ds) LEFT JOIN tracked_symbols ON true"
    )


PRICE_BACKFILL_SQL = f"""
WITH {sql.CANDLE_CTES},
outcomes AS (
    SELECT ds, v, CASE WHEN company IS NULL THEN NULL WHEN is_stored THEN 'present'
                       WHEN verdict IS NULL THEN 'unanswered'
                       WHEN verdict IN ('ok', 'no_data') THEN verdict ELSE 'rejected' END AS outcome
    FROM {_schedule_sql(price_jobs.SCHEDULE_START, "candle_responses")}
    LEFT JOIN (SELECT DISTINCT company, {sql.date_of("day_timestamp")} AS ds, true AS is_stored
               FROM raw_daily_prices) USING (company, ds)
    LEFT JOIN counting_candles USING (company, ds)
)
SELECT ds, count(*) FILTER (outcome = 'present') AS present, count(*) FILTER (outcome = 'ok') AS loaded,
       count(*) FILTER (outcome = 'no_data') AS no_data, count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'unanswered') AS unanswered,
       coalesce(sum(v) FILTER (outcome = 'ok'), 0) AS volume_loaded
FROM outcomes GROUP BY ds
"""


def atomic_day_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's candles atomically and report which days were committed."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(raw_prices="raw_daily_prices")
    return price_jobs.load_strictly(
        warehouse, data.path("candle_responses"), data.symbols
    )


STRICT_DAY_COMMIT_SQL = f"""
WITH {sql.CANDLE_CTES},
days AS (
    SELECT ds, count(verdict) AS responses, count(*) FILTER (verdict = 'ok') AS good,
           count(*) FILTER (verdict NOT IN ('ok', 'no_data')) AS bad_responses,
           min(company) FILTER (verdict NOT IN ('ok', 'no_data')) AS first_bad_company
    FROM (SELECT DISTINCT ds FROM candle_responses) LEFT JOIN counting_candles USING (ds) GROUP BY ds
)
SELECT ds, responses, bad_responses, first_bad_company, bad_responses = 0 AS committed,
       if(bad_responses = 0, good, 0)
       + (SELECT count(*) FROM raw_daily_prices
          WHERE day_timestamp = epoch(ds) AND (bad_responses > 0 OR NOT {sql.TRACKED_FILTER})) AS rows_after
FROM days
"""


def candle_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each candle response, including retries, with OHLCV values if valid."""
    validated_df = candles.validate_responses(
        deduplicate_by_id(Inputs(spark, data_dir)["candle_responses"], "response_id")
    )
    return validated_df.select("response_id", "company", "ds", "verdict", *MEASURES)


CANDLE_VERDICTS_SQL = f"WITH {sql.CANDLE_CTES} SELECT response_id, company, ds, verdict, c, o, l, h, v FROM judged_candles"


def sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed sentiment, blend Twitter and Reddit records and return the stored time series."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    sentiment_jobs.run(warehouse, data.path("sentiment_responses"), data.symbols)
    return warehouse.sentiments.read().drop("row_id")


SENTIMENT_JOB_SQL = f"WITH {sql.SENTIMENT_CTES} SELECT company, at_time, seconds_timestamp, {sql.BLEND_COLUMNS} FROM blended"


def sentiment_day_reload(
    spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY
) -> DataFrame:
    """Overwrite the rows covered by one scheduled run and return the sentiment table."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(sentiments="stored_sentiments")
    sentiment_jobs.reload_day(
        warehouse, data.path("sentiment_responses"), data.symbols, day
    )
    return warehouse.sentiments.read().drop("row_id", "at_time")


SENTIMENT_DAY_RELOAD_SQL = f"""
WITH {sql.SENTIMENT_CTES}
SELECT company, seconds_timestamp, {sql.BLEND_COLUMNS} FROM stored_sentiments
WHERE NOT ({sql.TRACKED_FILTER} AND seconds_timestamp - epoch(DATE '{DEFAULT_DAY}' - 1) BETWEEN 0 AND 23 * 3600)
UNION ALL SELECT company, seconds_timestamp, {sql.BLEND_COLUMNS} FROM blended WHERE ds = '{DEFAULT_DAY}'
"""


def sentiment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing sentiment from the schedule start date and summarize request outcomes per day."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse(sentiments="stored_sentiments")
    return sentiment_jobs.backfill(
        warehouse, data.path("sentiment_responses"), data.symbols
    )


SENTIMENT_BACKFILL_SQL = f"""
WITH {sql.SENTIMENT_CTES},
outcomes AS (
    SELECT ds, added, mentions,
           CASE WHEN company IS NULL THEN NULL WHEN is_stored THEN 'present' WHEN verdict IS NULL THEN 'unanswered'
                WHEN verdict = 'ok' THEN 'loaded' ELSE 'rejected' END AS outcome
    FROM {_schedule_sql(sentiment_jobs.SCHEDULE_START, "sentiment_responses")}
    LEFT JOIN (SELECT DISTINCT company, {sql.date_of("seconds_timestamp")} + 1 AS ds, true AS is_stored
               FROM stored_sentiments) USING (company, ds)
    LEFT JOIN counting_sentiment USING (company, ds)
    LEFT JOIN (SELECT response_id, count(*) AS added, sum(mention) AS mentions FROM blended GROUP BY ALL)
         USING (response_id)
)
SELECT ds, count(*) FILTER (outcome = 'present') AS present, count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'rejected') AS rejected, count(*) FILTER (outcome = 'unanswered') AS unanswered,
       coalesce(sum(added) FILTER (outcome = 'loaded'), 0)::BIGINT AS rows_added,
       coalesce(sum(mentions) FILTER (outcome = 'loaded'), 0)::BIGINT AS mentions_added
FROM outcomes GROUP BY ds
"""


def sentiment_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each sentiment response, including retries, with record counts if valid."""

    def count_platform_records(platform: str) -> Column:
        platform_records = F.filter(
            "records", lambda record: record["platform"] == platform
        )
        return (
            F.when(sentiment.is_accepted(), F.size(platform_records))
            .cast("long")
            .alias(f"{platform}_records")
        )

    validated_df = sentiment.judge_responses(
        deduplicate_by_id(Inputs(spark, data_dir)["sentiment_responses"], "response_id")
    )
    return validated_df.select(
        "response_id",
        "company",
        "ds",
        "verdict",
        *map(count_platform_records, sentiment.PLATFORMS),
    )


SENTIMENT_VERDICTS_SQL = f"""
WITH {sql.SENTIMENT_CTES}
SELECT response_id, company, ds, verdict,
       if(verdict = 'ok', json_array_length(doc, '$.twitter'), NULL)::BIGINT AS twitter_records,
       if(verdict = 'ok', json_array_length(doc, '$.reddit'), NULL)::BIGINT AS reddit_records
FROM judged_sentiment
"""


def sentiment_platform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-platform records before blending, keeping the first record for duplicate timestamps."""
    return sentiment.platform_records(
        Inputs(spark, data_dir).latest("sentiment_responses")
    )


SENTIMENT_PLATFORM_RECORDS_SQL = f"""
WITH {sql.SENTIMENT_CTES}
SELECT company, platform, at_time, mention, positive_mention, negative_mention, positive_score, negative_score,
       repeats
FROM first_records JOIN well_formed USING (response_id)
"""


def trade_message_validation_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed message's type, validation result and trade count. Invalid messages are quarantined."""
    data = Inputs(spark, data_dir)
    validated_df, _ = ticks.validate_messages(data.warehouse(), data["trade_messages"])
    return validated_df.select(
        "msg_seq",
        "message_type",
        "verdict",
        F.array_size("trades").cast("long").alias("trades"),
    )


TRADE_MESSAGE_VERDICTS_SQL = f"""
WITH {sql.TRADE_CTES}
SELECT msg_seq, message_type, verdict, if(verdict = 'ok', json_array_length(doc, '$.data'), NULL)::BIGINT AS trades
FROM judged_messages
"""


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the message log into one row per trade, retaining arrival order, and return the stored ticks."""
    data = Inputs(spark, data_dir)
    warehouse = data.warehouse()
    ticks.run(warehouse, data["trade_messages"], data.symbols)
    return warehouse.ticks.read()


TRADE_TICKS_SQL = f"WITH {sql.TRADE_CTES} SELECT * EXCLUDE (connection_id) FROM trades"


def trade_bars_flush_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each connection's 30-second bar flushes and flag the bars that would be lost on disconnect."""
    data = Inputs(spark, data_dir)
    return flushes.replay_flushes(data["trade_messages"], data.symbols)


TRADE_BARS_FLUSH_REPLAY_SQL = f"""
WITH {sql.TRADE_CTES},
clocks AS (
    SELECT connection_id,
           list_reduce(list([{{'msg_seq': msg_seq, 'us': epoch_us(received_at)}}] ORDER BY msg_seq),
                       lambda resets, message: if(message[1].us >= resets[-1].us + 30000000, resets || message, resets)
           )[2:] AS closing
    FROM message_docs GROUP BY connection_id
),
flushes AS (
    SELECT connection_id, unnest(closing).msg_seq AS last_seq, generate_subscripts(closing, 1) - 1 AS number FROM clocks
)
SELECT t.connection_id, coalesce(number, closed) AS push_count, company, seconds_timestamp,
       last(price ORDER BY msg_seq, list_index) AS price, sum(volume) AS volume, number IS NOT NULL AS flushed
FROM trades t JOIN (SELECT connection_id, len(closing) AS closed FROM clocks) USING (connection_id)
ASOF LEFT JOIN flushes f ON f.connection_id = t.connection_id AND msg_seq <= last_seq
GROUP BY ALL
"""
