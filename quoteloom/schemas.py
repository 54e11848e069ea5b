"""Explicit schemas for landed feeds and stored tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The provider's field names for a candle's close, open, low, high and volume.
MEASURES = ("c", "o", "l", "h", "v")
DIFFS = tuple(f"{measure}_diff" for measure in MEASURES)
COUNTS = ("mention", "positive_mention", "negative_mention")
SCORES = ("positive_score", "negative_score")
BLEND_COLUMNS = ("twitter_reddit_ratio", *COUNTS, *SCORES)

REQUEST_KEY = ["company", "ds"]
DAY_KEY = ["company", "day_timestamp"]
SECOND_KEY = ["company", "seconds_timestamp"]

_CANDLE_FIELDS = {
    "company": STRING,
    "day_timestamp": LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
}
_SENTIMENT_FIELDS = {
    "twitter_reddit_ratio": DOUBLE,
    **dict.fromkeys(COUNTS, LONG),
    **dict.fromkeys(SCORES, DOUBLE),
}
_RESPONSE_FIELDS = {
    "response_id": LONG,
    "company": STRING,
    "ds": DATE,
    "fetched_at": TIMESTAMP,
    "payload": STRING,
}
_MESSAGE_FIELDS = {
    "msg_seq": LONG,
    "connection_id": LONG,
    "received_at": TIMESTAMP,
    "payload": STRING,
}
_BAR_FIELDS = {
    "company": STRING,
    "seconds_timestamp": LONG,
    "price": DOUBLE,
    "volume": DOUBLE,
}

SYMBOLS = columns(company=STRING)
RESPONSES = columns(**_RESPONSE_FIELDS)
MESSAGES = columns(**_MESSAGE_FIELDS)
REVISIONS = columns(revision_id=LONG, **_CANDLE_FIELDS)

REJECTED_RESPONSES = columns(**_RESPONSE_FIELDS, verdict=STRING)
REJECTED_MESSAGES = columns(**_MESSAGE_FIELDS, verdict=STRING)

RAW_PRICES = columns(row_id=LONG, **_CANDLE_FIELDS)
DAILY_PRICES = columns(
    company=STRING,
    day_timestamp=LONG,
    price_date=STRING,
    **dict.fromkeys(MEASURES + DIFFS, DOUBLE),
)
REVISED_PRICES = columns(**_CANDLE_FIELDS, revision_id=LONG)
PRICE_VERSIONS = columns(
    company=STRING,
    day_timestamp=LONG,
    version_number=INT,
    origin=STRING,
    source_id=LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
    is_current=BOOLEAN,
)
DAY_COMMITS = columns(
    ds=DATE,
    responses=LONG,
    bad_responses=LONG,
    first_bad_company=STRING,
    committed=BOOLEAN,
)

STORED_SENTIMENTS = columns(
    row_id=LONG, company=STRING, seconds_timestamp=LONG, **_SENTIMENT_FIELDS
)
SENTIMENTS = columns(
    row_id=LONG,
    company=STRING,
    at_time=STRING,
    seconds_timestamp=LONG,
    **_SENTIMENT_FIELDS,
)
LIVE_SENTIMENTS = columns(
    company=STRING,
    at_time=STRING,
    response_id=LONG,
    seconds_timestamp=LONG,
    **_SENTIMENT_FIELDS,
)
CLEAN_SENTIMENTS = columns(
    company=STRING,
    seconds_timestamp=LONG,
    row_id=LONG,
    **_SENTIMENT_FIELDS,
    copies=LONG,
    conflicting=BOOLEAN,
)
SENTIMENT_DOCUMENTS = columns(
    row_id=LONG,
    company=STRING,
    seconds_timestamp=LONG,
    utc_date=STRING,
    **_SENTIMENT_FIELDS,
)

TICKS = columns(
    msg_seq=LONG,
    list_index=INT,
    company=STRING,
    price=DOUBLE,
    volume=DOUBLE,
    trade_ms=LONG,
    seconds_timestamp=LONG,
    received_ms=LONG,
)
STORED_BARS = columns(row_id=LONG, **_BAR_FIELDS, push_count=LONG)
COMPACT_BARS = columns(**_BAR_FIELDS, fragments=LONG)
SUSPECT_BARS = columns(
    row_id=LONG, **_BAR_FIELDS, push_count=LONG, local_median=DOUBLE, reason=STRING
)
COVERAGE_SKETCHES = columns(
    utc_day=DATE, row_count=LONG, companies=BINARY, company_seconds=BINARY
)
