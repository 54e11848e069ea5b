"""Parse and validate live feed messages, and explode them into individual trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.functions import payloads
from quoteloom.functions.numbers import any_of, floor_div
from quoteloom.functions.times import MILLIS_PER_SECOND
from quoteloom.operators.latest import deduplicate_by_id
from quoteloom.runtime import evaluate_once
from quoteloom.schemas import DOUBLE, LONG, STRING, columns
from quoteloom.sources.symbols import Symbols

FLUSH_SECONDS = 30
ARRIVAL_ORDER = ["msg_seq", "list_index"]

# Trade fields in the feed: symbol, price, timestamp (epoch milliseconds) and volume.
_TRADE_SCHEMA = columns(s=STRING, p=DOUBLE, t=LONG, v=DOUBLE)
_MESSAGE_SCHEMA = columns(type=STRING, data=ArrayType(_TRADE_SCHEMA))


def judge_messages(messages: DataFrame) -> DataFrame:
    """Validate messages, adding ``message_type``, ``verdict`` and ``trades`` (null unless the verdict is ``ok``).

    ``verdict`` is the first matching status: ``unreadable`` (not a JSON object), ``no_type``, ``other`` (e.g. a
    ping), ``bad_data`` (no trades array), ``bad_trade`` (a trade has a missing or mistyped field), or ``ok``.
    """
    message_type = F.col("body.type")
    trades = F.col("body.data")
    verdict = (
        F.when(F.col("body").isNull(), "unreadable")
        .when(message_type.isNull(), "no_type")
        .when(message_type != "trade", "other")
        .when(trades.isNull(), "bad_data")
        .when(
            F.exists(
                trades,
                lambda trade: any_of(
                    trade[key].isNull() for key in _TRADE_SCHEMA.names
                ),
            ),
            "bad_trade",
        )
        .otherwise("ok")
    )
    return evaluate_once(
        payloads.with_body(messages, _MESSAGE_SCHEMA).withColumn("verdict", verdict),
        messages.columns,
        message_type=message_type,
        verdict=F.col("verdict"),
        trades=F.when(F.col("verdict") == "ok", trades),
    )


def is_rejected() -> Column:
    """Return whether a message failed validation. Non-trade messages are skipped rather than rejected."""
    return ~F.col("verdict").isin("ok", "other")


def explode_trades(validated: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode valid messages into one row per trade, including trades for untracked symbols.

    With ``keep_empty``, a message without trades produces one row with null trade fields.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    message_cols = ["msg_seq", "connection_id", "received_at"]
    return validated.select(
        *message_cols, explode("trades").alias("list_index", "trade")
    ).select(
        *message_cols,
        "list_index",
        F.col("trade.s").alias("company"),
        F.col("trade.p").alias("price"),
        F.col("trade.v").alias("volume"),
        F.col("trade.t").alias("trade_ms"),
        floor_div("trade.t", MILLIS_PER_SECOND).alias("seconds_timestamp"),
        F.unix_millis("received_at").alias("received_ms"),
    )


def tracked_trades(messages: DataFrame, symbols: Symbols) -> DataFrame:
    """Extract trades for tracked symbols from a message log, deduplicating redelivered messages."""
    return symbols.keep(
        explode_trades(judge_messages(deduplicate_by_id(messages, "msg_seq")))
    )


def delay_ms() -> Column:
    """Return arrival time minus event time in milliseconds; negative for future-dated trades."""
    return F.try_subtract("received_ms", "trade_ms")


def is_on_time() -> Column:
    """Return whether a trade's event time is within one flush interval before or after its arrival time."""
    tolerance_ms = FLUSH_SECONDS * MILLIS_PER_SECOND
    return F.col("trade_ms").between(
        F.col("received_ms") - tolerance_ms, F.col("received_ms") + tolerance_ms
    )
