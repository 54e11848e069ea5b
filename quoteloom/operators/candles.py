"""Validate the provider's daily candle responses and parse them into numeric rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions import payloads
from quoteloom.functions.times import day_start_epoch
from quoteloom.operators.prices import is_complete
from quoteloom.runtime import evaluate_once
from quoteloom.schemas import MEASURES

REQUIRED_KEYS = (*MEASURES, "t")


def first_values() -> dict[str, Column]:
    """Extract the first element of each measure's array from a parsed payload, or null if not a finite number."""
    return {
        name: payloads.parse_finite_number(payloads.field(f"{name}[0]", "string"))
        for name in MEASURES
    }


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a validation ``verdict`` to each response, plus the five measures when it is ``ok``.

    The verdict is the first that applies: ``unreadable`` (not a JSON object), ``no_data`` (the market was
    closed), ``bad_status``, ``missing_keys``, ``bad_value`` (a measure's array does not start with a finite
    number, quoted or not), or ``ok``.
    """
    parsed = payloads.with_document(responses).withColumns(
        {"status": payloads.field("s", "string"), **first_values()}
    )
    verdict = (
        F.when(payloads.is_malformed(), "unreadable")
        .when(F.col("status") == "no_data", "no_data")
        .when(~F.col("status").eqNullSafe("ok"), "bad_status")
        .when(is_complete() & payloads.field("t", "variant").isNotNull(), "ok")
        .when(payloads.has_missing_keys(REQUIRED_KEYS), "missing_keys")
        .otherwise("bad_value")
    )
    measures = {
        name: F.when(F.col("verdict") == "ok", F.col(name)) for name in MEASURES
    }
    validated = parsed.withColumn("verdict", verdict)
    return evaluate_once(
        validated, responses.columns, verdict=F.col("verdict"), **measures
    )


def is_rejected() -> Column:
    """Return a predicate for rejected responses. ``no_data`` marks a non-trading day and is not an error."""
    return ~F.col("verdict").isin("ok", "no_data")


def extract_candles(validated: DataFrame) -> DataFrame:
    """Return one candle per ``ok`` response, using the requested date rather than the payload's timestamp."""
    ok_responses = validated.where(F.col("verdict") == "ok")
    return ok_responses.select(
        "company", day_start_epoch("ds").alias("day_timestamp"), *MEASURES
    )
