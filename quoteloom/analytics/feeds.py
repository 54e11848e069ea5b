"""Data quality reports for the three feeds: gaps, retries, schema drift, connection pauses and late trades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions import payloads
from quoteloom.functions.numbers import floor_div, zero_if_null
from quoteloom.functions.times import (
    MILLIS_PER_SECOND,
    day_start_epoch,
    sentiment_range,
    time_text,
    utc_day,
)
from quoteloom.operators import candles as candle_ops
from quoteloom.operators import sentiment as sentiment_ops
from quoteloom.operators.latest import latest_per_key, deduplicate_by_id
from quoteloom.operators.ordered import preceding_max, preceding_value, with_preceding
from quoteloom.operators.requests import unanswered_requests
from quoteloom.operators.trades import ARRIVAL_ORDER, FLUSH_SECONDS, delay_ms
from quoteloom.runtime import materialize
from quoteloom.schemas import REQUEST_KEY, STRING, columns
from quoteloom.sources.symbols import Symbols


def _union_feeds(**feeds: DataFrame) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()],
    )


def find_unanswered_requests(
    candles: DataFrame, sentiment: DataFrame, symbols: Symbols
) -> DataFrame:
    """Return unanswered requests, with the UTC time range to backfill from the provider."""

    def find_gaps(responses: DataFrame, start: Column, end: Column) -> DataFrame:
        return unanswered_requests(responses, symbols).withColumns(
            {
                "range_from": time_text(start),
                "range_to": time_text(end),
                "from_timestamp": start,
            }
        )

    return _union_feeds(
        candles=find_gaps(candles, day_start_epoch("ds"), day_start_epoch("ds")),
        sentiment=find_gaps(sentiment, *sentiment_range("ds")),
    )


def summarize_retries(candles: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Summarize attempt counts and the longest time from first to last attempt, per feed and day."""
    responses = _union_feeds(candles=candles, sentiment=sentiment)
    attempts = responses.groupBy("feed", *REQUEST_KEY, "response_id", "fetched_at").agg(
        F.count("*").alias("copies")
    )
    fetched_micros = F.unix_micros("fetched_at")
    requests = attempts.groupBy("feed", *REQUEST_KEY).agg(
        F.count("*").alias("attempts"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        floor_div(F.max(fetched_micros) - F.min(fetched_micros), 1_000_000).alias(
            "seconds"
        ),
    )
    return requests.groupBy("feed", "ds").agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.max("attempts").alias("max_attempts"),
        F.max("seconds").alias("longest_seconds"),
        F.sum("repeated_rows").alias("repeated_rows"),
    )


def detect_schema_drift(
    candles: DataFrame, sentiment: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report each feed's JSON keys with occurrence counts, null counts and the first and last day seen.

    Depth 0 is the top-level payload; depth 1 covers the objects in its record or trade arrays.
    """

    def extract_keys(
        df: DataFrame, id_column: str, day: Column, array_fields: tuple[str, ...]
    ) -> DataFrame:
        nested_arrays = [
            F.coalesce(payloads.field(name, "array<map<string, variant>>"), F.array())
            for name in array_fields
        ]
        objects = payloads.with_document(deduplicate_by_id(df, id_column)).select(
            day.alias("day"),
            F.posexplode(F.concat(F.array(payloads.entries()), *nested_arrays)).alias(
                "place", "object"
            ),
        )
        entries = objects.select(
            "day", "place", F.explode("object").alias("key_name", "value")
        )
        depth = (F.col("place") > 0).cast("int").alias("depth")
        return entries.select(
            "day", depth, "key_name", F.is_variant_null("value").alias("is_null")
        )

    observed_keys = _union_feeds(
        candles=extract_keys(candles, "response_id", F.col("ds"), ()),
        sentiment=extract_keys(
            sentiment, "response_id", F.col("ds"), sentiment_ops.PLATFORMS
        ),
        trades=extract_keys(
            messages, "msg_seq", utc_day(F.unix_seconds("received_at")), ("data",)
        ),
    )
    return observed_keys.groupBy("feed", "depth", "key_name").agg(
        F.count("*").alias("objects"),
        F.count_if("is_null").alias("null_values"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def summarize_connection_health(messages: DataFrame) -> DataFrame:
    """Summarize each connection's lifetime, redeliveries, pings and pauses. A collector cannot flush during a pause."""
    # A ping payload contains either the literal "ping" or a Unicode escape, so skip parsing all other payloads.
    payload = F.col("payload")
    ping_candidate = F.when(payload.contains("ping") | payload.contains("\\u"), payload)
    arrivals = payloads.with_body(
        messages, columns(type=STRING), ping_candidate
    ).select(
        "connection_id",
        "msg_seq",
        F.unix_millis("received_at").alias("received_ms"),
        (F.col("body.type") == "ping").alias("is_ping"),
    )
    deduplicated = materialize(
        arrivals.groupBy(*arrivals.columns).agg(F.count("*").alias("copies"))
    )
    with_previous = with_preceding(
        deduplicated,
        ["connection_id"],
        ["msg_seq"],
        previous_ms=preceding_value("received_ms"),
    )
    pause_ms = F.col("received_ms") - F.col("previous_ms")
    return with_previous.groupBy("connection_id").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.count_if("is_ping").alias("pings"),
        F.min("received_ms").alias("first_ms"),
        F.max("received_ms").alias("last_ms"),
        F.max(pause_ms).alias("longest_pause_ms"),
        F.count_if(pause_ms >= FLUSH_SECONDS * MILLIS_PER_SECOND).alias("long_pauses"),
    )


def summarize_late_trades(trades: DataFrame) -> DataFrame:
    """Summarize trades that arrived more than a flush interval late or out of order, per symbol and arrival day.

    A trade is out of order if one with a later event time arrived before it, even on a previous day.
    """
    projected = materialize(
        trades.select("company", *ARRIVAL_ORDER, "trade_ms", "received_ms", "volume")
    )
    with_latest = with_preceding(
        projected, ["company"], ARRIVAL_ORDER, latest_ms=preceding_max("trade_ms")
    )
    is_late = (
        F.col("trade_ms") < F.col("received_ms") - FLUSH_SECONDS * MILLIS_PER_SECOND
    )
    return with_latest.groupBy(
        "company", utc_day(floor_div("received_ms", MILLIS_PER_SECOND)).alias("utc_day")
    ).agg(
        F.count("*").alias("trades"),
        F.count_if(is_late).alias("late_trades"),
        F.count_if(F.col("latest_ms") > F.col("trade_ms")).alias("out_of_order"),
        zero_if_null(F.sum(F.when(is_late, F.col("volume")))).alias("late_volume"),
        F.max(delay_ms()).alias("max_delay_ms"),
    )


def find_untracked_symbols(trades: DataFrame, symbols: Symbols) -> DataFrame:
    """Return untracked symbols, whose trades are excluded from loads.

    ``resembles`` holds a tracked symbol that matches when case and surrounding spaces are ignored, if one exists.
    """
    totals = trades.groupBy("company").agg(
        F.count("*").alias("trades"), F.sum("volume").alias("volume")
    )
    normalized_symbol = F.upper(F.trim("company")).alias("spelling")
    tracked = symbols.frame.groupBy(normalized_symbol).agg(
        F.min("company").alias("resembles")
    )
    return (
        symbols.drop(totals)
        .select("*", normalized_symbol)
        .join(tracked, "spelling", "left")
        .drop("spelling")
    )


def find_rejected_requests(
    candles: DataFrame, sentiment: DataFrame, symbols: Symbols
) -> DataFrame:
    """Return requests for tracked symbols whose latest attempt was rejected, leaving no value in the store.

    ``usable_id`` identifies the latest valid attempt to fall back on, if one exists.
    """

    def select_attempts(responses: DataFrame, is_rejected: Column) -> DataFrame:
        return responses.select(
            *REQUEST_KEY,
            "response_id",
            F.when(is_rejected, F.col("verdict")).alias("verdict"),
        )

    attempts = _union_feeds(
        candles=select_attempts(
            candle_ops.validate_responses(symbols.keep(candles)),
            candle_ops.is_rejected(),
        ),
        sentiment=select_attempts(
            sentiment_ops.judge_responses(symbols.keep(sentiment)),
            ~sentiment_ops.is_accepted(),
        ),
    )
    latest_valid_id = F.max(
        F.when(F.col("verdict").isNull(), F.col("response_id"))
    ).alias("usable_id")
    return latest_per_key(
        attempts, ["feed", *REQUEST_KEY], "response_id", latest_valid_id
    ).where(F.col("verdict").isNotNull())
