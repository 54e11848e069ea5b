"""Shared DuckDB common table expressions (CTEs) and helpers for the SQL queries."""

from __future__ import annotations

from collections.abc import Iterable

from quoteloom.schemas import COUNTS, MEASURES, SCORES


def format_each(names: Iterable[str], template: str, separator: str = ", ") -> str:
    """Substitute each name for ``{x}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(x=name) for name in names)


def format_each_measure(template: str, separator: str = ", ") -> str:
    return format_each(MEASURES, template, separator)


def floor_to(expr: str, step: int) -> str:
    return f"(({expr}) - (({expr}) % {step} + {step}) % {step})"


def date_of(epoch_seconds: str) -> str:
    return f"(DATE '1970-01-01' + ({floor_to(epoch_seconds, 86400)} // 86400)::INT)"


def latest(table: str, partition_by: str, order_by: str) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by} DESC) = 1"


def select_daily_changes(candles_table: str) -> str:
    """Build the daily changes query. ``candles_table`` must have one candle per symbol and day."""
    return f"""
    SELECT company, day_timestamp, {date_of("day_timestamp")}::VARCHAR AS price_date, c, o, l, h, v,
           {format_each_measure("1 - {x} / (lag({x}, 1, 0) OVER w + 2.2250738585072014e-308) AS {x}_diff")}
    FROM {candles_table} WHERE {format_each_measure("{x} IS NOT NULL", " AND ")}
    WINDOW w AS (PARTITION BY company ORDER BY day_timestamp)"""


def select_json_documents(table: str) -> str:
    """Build a query for distinct feed rows with the payload parsed as ``doc`` (null unless a JSON object)."""
    return f"""
    SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
    FROM (SELECT DISTINCT * FROM {table})"""


def _json_field(json_expr: str, key: str, json_types: str, sql_type: str) -> str:
    return f"if(json_type({json_expr}, '$.{key}') IN ({json_types}), TRY_CAST({json_expr} ->> '$.{key}' AS {sql_type}), NULL)"


def json_string(json_expr: str, key: str) -> str:
    return _json_field(json_expr, key, "'VARCHAR'", "VARCHAR")


def json_integer(json_expr: str, key: str) -> str:
    return _json_field(json_expr, key, "'BIGINT', 'UBIGINT'", "BIGINT")


def json_number(json_expr: str, key: str) -> str:
    return _json_field(json_expr, key, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


TRACKED_FILTER = "company IN (SELECT company FROM tracked_symbols)"
DAILY_WINDOW = "PARTITION BY company ORDER BY utc_day"
BLEND_COLUMNS = "twitter_reddit_ratio, mention, positive_mention, negative_mention, positive_score, negative_score"

CANDLE_CTES = f"""
candle_values AS (
    SELECT *, {json_string("doc", "s")} AS status, {format_each_measure("TRY_CAST(doc ->> '$.{x}[0]' AS DOUBLE) AS {x}")}
    FROM ({select_json_documents("candle_responses")})
),
judged_candles AS (
    SELECT response_id, company, ds, epoch(ds)::BIGINT AS day_timestamp, doc, status,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN status = 'no_data' THEN 'no_data'
                WHEN status IS DISTINCT FROM 'ok' THEN 'bad_status'
                WHEN NOT list_has_all(json_keys(doc), ['c', 'o', 'l', 'h', 'v', 't']) THEN 'missing_keys'
                WHEN {format_each_measure("isfinite({x})", " AND ")} THEN 'ok'
                ELSE 'bad_value' END AS verdict,
           {format_each_measure("if(verdict = 'ok', {x}, NULL) AS {x}")}
    FROM candle_values
),
counting_candles AS (SELECT * FROM ({latest("judged_candles", "company, ds", "response_id")}) WHERE {TRACKED_FILTER})"""

SENTIMENT_CTES = f"""
sentiment_docs AS ({select_json_documents("sentiment_responses")}),
sentiment_items AS (
    SELECT response_id, company, ds, platform, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS list_index
    FROM (SELECT *, 'twitter' AS platform, json_extract(doc, '$.twitter[*]') AS items FROM sentiment_docs
          UNION ALL SELECT *, 'reddit', json_extract(doc, '$.reddit[*]') FROM sentiment_docs)
),
listed_records AS (
    SELECT response_id, company, ds, platform, list_index, {json_string("item", "atTime")} AS at_time,
           CASE WHEN strftime(try_strptime(at_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = at_time
                THEN epoch(try_strptime(at_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS at_second,
           at_second - epoch(ds - 1) BETWEEN 0 AND 23 * 3600 AS requested,
           {json_integer("item", "mention")} AS mention,
           {json_integer("item", "positiveMention")} AS positive_mention,
           {json_integer("item", "negativeMention")} AS negative_mention,
           {json_number("item", "positiveScore")} AS positive_score,
           {json_number("item", "negativeScore")} AS negative_score
    FROM sentiment_items
),
first_records AS (
    SELECT *, count(*) OVER (PARTITION BY response_id, platform, at_time) - 1 AS repeats
    FROM listed_records WHERE requested
    QUALIFY row_number() OVER (PARTITION BY response_id, platform, at_time ORDER BY list_index) = 1
),
paired_records AS (
    SELECT response_id, at_time, {floor_to("at_second", 60)} AS seconds_timestamp,
           t.platform IS NOT NULL AND r.platform IS NOT NULL AS paired,
           t.mention / nullif(t.mention + r.mention, 0) AS w,
           if(paired, w, (t.platform IS NOT NULL)::DOUBLE) AS twitter_reddit_ratio,
           {format_each(COUNTS, "if(paired, t.{x} + r.{x}, coalesce(t.{x}, r.{x})) AS {x}")},
           {format_each(SCORES, "if(paired, t.{x} * w + r.{x} * (1 - w), coalesce(t.{x}, r.{x})) AS {x}")}
    FROM (SELECT * FROM first_records WHERE platform = 'twitter') t
    FULL JOIN (SELECT * FROM first_records WHERE platform = 'reddit') r USING (response_id, at_time, at_second)
),
judged_sentiment AS (
    SELECT response_id, company, ds, doc,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN NOT list_has_all(json_keys(doc), ['symbol', 'twitter', 'reddit']) THEN 'missing_keys'
                WHEN {json_string("doc", "symbol")} IS DISTINCT FROM company THEN 'wrong_symbol'
                WHEN json_type(doc, '$.twitter') <> 'ARRAY' OR json_type(doc, '$.reddit') <> 'ARRAY'
                  OR response_id IN (SELECT response_id FROM listed_records WHERE at_second IS NULL)
                THEN 'bad_records'
                WHEN response_id IN (
                    SELECT response_id FROM paired_records
                    WHERE paired AND positive_mention + negative_mention + positive_score + negative_score IS NULL)
                THEN 'bad_pair'
                ELSE 'ok' END AS verdict
    FROM sentiment_docs
),
counting_sentiment AS (SELECT * FROM ({latest("judged_sentiment", "company, ds", "response_id")}) WHERE {TRACKED_FILTER}),
well_formed AS (SELECT response_id FROM counting_sentiment WHERE verdict IN ('ok', 'bad_pair')),
blended AS (SELECT * FROM counting_sentiment JOIN paired_records USING (response_id) WHERE verdict = 'ok')"""

TRADE_CTES = f"""
message_docs AS ({select_json_documents("trade_messages")}),
listed_trades AS (
    SELECT msg_seq, connection_id, list_index::INT AS list_index, {json_string("item", "s")} AS company,
           {json_number("item", "p")} AS price, {json_number("item", "v")} AS volume, {json_integer("item", "t")} AS trade_ms,
           {floor_to("trade_ms", 1000)} // 1000 AS seconds_timestamp, epoch_us(received_at) // 1000 AS received_ms
    FROM (SELECT msg_seq, connection_id, received_at, unnest(json_extract(doc, '$.data[*]')) AS item,
                 generate_subscripts(json_extract(doc, '$.data[*]'), 1) - 1 AS list_index
          FROM message_docs)
),
judged_messages AS (
    SELECT *, {json_string("doc", "type")} AS message_type,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN message_type IS NULL THEN 'no_type'
                WHEN message_type <> 'trade' THEN 'other'
                WHEN json_type(doc, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'bad_data'
                WHEN msg_seq IN (SELECT msg_seq FROM listed_trades
                                 WHERE company IS NULL OR price + volume + trade_ms IS NULL) THEN 'bad_trade'
                ELSE 'ok' END AS verdict
    FROM message_docs
),
valid_trades AS (
    SELECT * FROM listed_trades WHERE msg_seq IN (SELECT msg_seq FROM judged_messages WHERE verdict = 'ok')
),
trades AS (SELECT * FROM valid_trades WHERE {TRACKED_FILTER})"""

CLOSE_CTES = f"""
current_candles AS ({latest("raw_daily_prices", "company, day_timestamp", "row_id")}),
closes AS (
    SELECT *, row_number() OVER days AS day_index, lag(utc_day) OVER days AS previous_day,
           c / lag(c) OVER days - 1 AS day_return
    FROM (SELECT company, {date_of("day_timestamp")} AS utc_day, c, o, l, h, v FROM current_candles WHERE c > 0)
    WINDOW days AS ({DAILY_WINDOW})
),
day_returns AS (
    SELECT *, avg(day_return) OVER (PARTITION BY utc_day) AS market_return FROM closes WHERE day_return IS NOT NULL
)"""

CORRELATION_CTES = f"""{CLOSE_CTES},
correlations AS (
    SELECT a.company, b.company AS peer, corr(a.day_return, b.day_return) AS correlation, count(*) AS shared_days
    FROM day_returns a JOIN day_returns b ON a.utc_day = b.utc_day AND a.company <> b.company
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(a.day_return) < max(a.day_return) AND min(b.day_return) < max(b.day_return)
)"""

MENTION_CTES = f"""
current_sentiments AS ({latest("stored_sentiments", "company, seconds_timestamp", "row_id")}),
mention_rows AS (
    SELECT * REPLACE ({format_each(COUNTS, "coalesce({x}, 0) AS {x}")}), {date_of("seconds_timestamp")} AS utc_day,
           coalesce(positive_mention, 0) - coalesce(negative_mention, 0) AS net_mention
    FROM current_sentiments
),
mention_days AS (
    SELECT company, utc_day, sum(mention)::BIGINT AS mention,
           if(sum(mention) > 0, sum(net_mention) / sum(mention), NULL) AS tone
    FROM mention_rows GROUP BY ALL
),
spikes AS (
    SELECT d.company, d.utc_day, d.mention, coalesce(sum(e.mention), 0) / 14 AS baseline,
           if(baseline > 0, d.mention / baseline, NULL) AS spike_ratio, d.tone
    FROM mention_days d
    LEFT JOIN mention_days e ON e.company = d.company AND d.utc_day - e.utc_day BETWEEN 1 AND 14
    WHERE d.utc_day >= (SELECT min(utc_day) + 14 FROM mention_days) AND d.mention >= 20
    GROUP BY d.company, d.utc_day, d.mention, d.tone HAVING 14 * d.mention >= 3 * coalesce(sum(e.mention), 0)
)"""

BARS_CTE = f"bars AS (SELECT *, {date_of('seconds_timestamp')} AS utc_day FROM stored_bars WHERE price > 0)"
FIRST_PRICE = "first(price ORDER BY seconds_timestamp, row_id)"
LAST_PRICE = "last(price ORDER BY seconds_timestamp, row_id)"
