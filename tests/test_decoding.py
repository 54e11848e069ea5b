"""Validation and decoding tests for the three feeds. Payloads are synthetic, and most are deliberately malformed."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from quoteloom import schemas
from quoteloom.functions import payloads, times
from quoteloom.functions.numbers import floor_div
from quoteloom.operators import candles, sentiment, trades
from quoteloom.schemas import BLEND_COLUMNS, DOUBLE, LONG, MEASURES, STRING, columns
from quoteloom.sources.landed import create_dataframe
from quoteloom.sources.symbols import Symbols
from tests import samples
from tests.compare import assert_rows, physical_plan
from tests.samples import (
    make_candle_payload,
    make_message,
    make_sentiment_record,
    make_response,
)


def responses(spark, raw_payloads):
    return create_dataframe(
        spark,
        [
            make_response(n, "AAA", 21, payload)
            for n, payload in enumerate(raw_payloads)
        ],
        schemas.RESPONSES,
    )


def messages(spark, raw_payloads):
    return create_dataframe(
        spark,
        [make_message(n, 5_000.9, payload) for n, payload in enumerate(raw_payloads)],
        schemas.MESSAGES,
    )


def test_validates_candle_responses(spark):
    expected = {
        None: "unreadable",
        "": "unreadable",
        "[]": "unreadable",
        make_candle_payload(1)[:-1]: "unreadable",
        make_candle_payload(1) + " and more": "unreadable",
        '{"a":1},{"b":2}]}': "unreadable",
        '{"s":"no_data","c":7}': "no_data",
        '{"s":"ok","s":"no_data"}': "no_data",
        '{"c":[1]}': "bad_status",
        make_candle_payload(1, s="OK"): "bad_status",
        make_candle_payload(1, s=["ok"]): "bad_status",
        make_candle_payload(1).replace('"t"', '"T"'): "missing_keys",
        make_candle_payload(None).replace('"v"', '"volume"'): "missing_keys",
        make_candle_payload(2).replace("[2]", "null"): "bad_value",
        make_candle_payload(2).replace("[2]", "2"): "bad_value",
        make_candle_payload(2).replace("[2]", "[]"): "bad_value",
        make_candle_payload(2).replace("[2]", "[1e999]"): "bad_value",
        **{
            make_candle_payload(value): "bad_value"
            for value in (None, True, "", "NaN", "1d", "0x1p3", [1])
        },
        make_candle_payload(1, t=None): "ok",
    }
    assert_rows(
        candles.validate_responses(responses(spark, expected)).select(
            "payload", "verdict"
        ),
        expected.items(),
    )


def test_candle_uses_first_array_elements_and_requested_day(spark):
    payload = '{"v": [7.5E+04, null], "t": [1], "s": "ok", "c": ["62.5"], "o": [100], "l": [-0.1], "h": [0.3], "x": 1}'
    candles_df = candles.extract_candles(
        candles.validate_responses(
            responses(spark, [payload, make_candle_payload("n/a")])
        )
    )
    assert candles_df.columns == ["company", "day_timestamp", *MEASURES]
    assert_rows(candles_df, [("AAA", 1666310400, 62.5, 100.0, -0.1, 0.3, 75000.0)])


def test_validates_sentiment_responses(spark):
    nine_am = "2022-10-20 09:00:00"
    late_time = "2022-10-20 23:00:01"
    make_payload = samples.sentiment
    expected = {
        "<html>": "unreadable",
        '{"symbol":"BBB","twitter":[]}': "missing_keys",
        make_payload("aaa"): "wrong_symbol",
        make_payload(None, None): "wrong_symbol",
        make_payload("AAA", None): "bad_records",
        make_payload("AAA", [nine_am]): "bad_records",
        make_payload(
            "AAA", [], [make_sentiment_record("2022-02-30 09:00:00")]
        ): "bad_records",
        make_payload("AAA", [], [make_sentiment_record(nine_am + "\n")]): "bad_records",
        make_payload(
            "AAA",
            [make_sentiment_record(nine_am, 0)],
            [make_sentiment_record(nine_am, 0)],
        ): "bad_pair",
        make_payload(
            "AAA",
            [make_sentiment_record(nine_am, 2**62)],
            [make_sentiment_record(nine_am, 2**62)],
        ): "bad_pair",
        make_payload(
            "AAA",
            [make_sentiment_record(nine_am)],
            [make_sentiment_record(nine_am, positive="1")],
        ): "bad_pair",
        make_payload(
            "AAA",
            [make_sentiment_record(nine_am, negative_score=None)],
            [make_sentiment_record(nine_am)],
        ): "bad_pair",
        make_payload(
            "AAA",
            [make_sentiment_record(late_time, 0)],
            [make_sentiment_record(late_time, 0)],
        ): "ok",
        make_payload(
            "AAA",
            [make_sentiment_record(nine_am), make_sentiment_record(nine_am, None)],
            [make_sentiment_record(nine_am)],
        ): "ok",
        make_payload("AAA", [make_sentiment_record(nine_am, None)]): "ok",
        make_payload("AAA"): "ok",
    }
    assert_rows(
        sentiment.judge_responses(responses(spark, expected)).select(
            "payload", "verdict"
        ),
        expected.items(),
    )


def test_blend_weights_first_record_per_platform_by_mentions(spark):
    twitter = [
        make_sentiment_record("2022-10-20 10:00:00", 4, 3, "1", 0.5, -0.25),
        make_sentiment_record("2022-10-20 09:00:00", 30, 20, 5, 0.75, -0.5),
        make_sentiment_record("2022-10-20 09:00:00", 999, 999, 0, 1.0, 0.0),
        make_sentiment_record("2022-10-19 23:59:59"),
    ]
    reddit = [
        make_sentiment_record("2022-10-20 09:00:00", 10, 2, 6, 0.25, -1),
        make_sentiment_record("2022-10-20 11:15:42", 2, 1, 1, 0.125, -0.75),
    ]
    blended = sentiment.blend_platforms(
        sentiment.judge_responses(
            responses(spark, [samples.sentiment("AAA", twitter, reddit)])
        )
    )
    assert_rows(
        blended.select("seconds_timestamp", *BLEND_COLUMNS),
        [
            (1666256400, 0.75, 40, 22, 11, 0.625, -0.625),
            (1666260000, 1.0, 4, 3, None, 0.5, -0.25),
            (1666264500, 0.0, 2, 1, 1, 0.125, -0.75),
        ],
    )


def test_validates_trade_messages(spark):
    valid_trade = ("AAA", 1, 1, 1)
    invalid_trades = [
        (7, 1, 1, 1),
        ("AAA", "1", 1, 1),
        ("AAA", 1, 1.0, 1),
        ("AAA", 1, 2**63, 1),
        ("AAA", 1, 1, True),
        ("AAA",),
    ]
    expected = {
        samples.trades(valid_trade)[1:]: "unreadable",
        '{"type":"trade","data":[{"s":"AAA","p":NaN,"t":1,"v":1}]}': "unreadable",
        '{"type":"ping"},{"end_of_payload":true}': "unreadable",
        '{"type":"ping"},{"end_of_payload":true}],"rest":[1': "unreadable",
        '1],"frame":[{"type":"ping"}': "unreadable",
        '{"type":null}': "no_type",
        '{"type" :\n5}': "no_type",
        '{"typ\\u0065":true}': "no_type",
        '{"type":"Trade","data":7}': "other",
        '{"data":{},"type":"trade"}': "bad_data",
        '{"data":[[]],"type":"trade"}': "bad_trade",
        **{
            samples.trades(valid_trade, trade, valid_trade): "bad_trade"
            for trade in invalid_trades
        },
        samples.trades(): "ok",
        samples.trades(("7", 0, -1, 0.5)): "ok",
    }
    assert_rows(
        trades.judge_messages(messages(spark, expected)).select("payload", "verdict"),
        expected.items(),
    )


def test_trades_preserve_list_index_and_match_symbols_exactly(spark):
    messages_df = messages(
        spark,
        [
            samples.trades(
                ("aaa", 1, 1, 1),
                ("AAA", 2, -1, 3),
                ("AAA ", 1, 1, 1),
                ("AAA", 2, 1999, 3),
            )
        ],
    )
    actual = trades.tracked_trades(
        messages_df.union(messages_df), Symbols.of(spark, ["AAA"])
    )
    assert_rows(
        actual.select("list_index", "seconds_timestamp", "received_ms"),
        [(1, -1, 5000), (3, 1, 5000)],
    )


def test_filters_on_decoded_values_do_not_reparse_json(spark, awkward_dir):
    responses_df = spark.read.parquet(str(awkward_dir / "sentiment_responses.parquet"))
    plan = physical_plan(
        sentiment.blend_platforms(sentiment.judge_responses(responses_df)).where(
            "mention > 3 AND positive_score < 1"
        )
    )
    assert (plan.count("from_json("), plan.count("parseJson(")) == (1, 1)
    assert "Exchange" not in plan


_SCHEMA = columns(
    a=STRING, b=LONG, items=ArrayType(columns(a=STRING, b=LONG, c=DOUBLE))
)
_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.floats(-1e30, 1e30)
    | st.text('1a"é\\:')
)
_KEYS = st.sampled_from(["a", "b", "c", "items", "A"])
_JSON = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(_KEYS, inner),
    max_leaves=8,
)
_BODIES = _JSON | st.fixed_dictionaries(
    {"items": st.lists(st.dictionaries(_KEYS, _JSON) | _JSON), "a": _SCALARS}
)


def _decode_strictly(value, data_type: DataType):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: _decode_strictly(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [_decode_strictly(item, data_type.elementType) for item in value]
    if data_type == DOUBLE and type(value) in (int, float):
        return float(value)
    if data_type == LONG and type(value) is int and -(2**63) <= value < 2**63:
        return value
    return value if data_type == STRING and isinstance(value, str) else None


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_BODIES, min_size=25, max_size=25))
def test_parsed_body_matches_python_json(spark, values):
    parsed = payloads.with_body(
        messages(spark, [json.dumps(value, ensure_ascii=False) for value in values]),
        _SCHEMA,
    )
    bodies = [
        row.asDict(recursive=True)["body"] for row in parsed.select("body").collect()
    ]
    assert bodies == [_decode_strictly(value, _SCHEMA) for value in values]


def test_time_functions_are_utc_and_exact(spark):
    values = [-86_401, -1, 0, 1647136800, 1666306799, 2**62 + 1]
    df = create_dataframe(spark, [(value,) for value in values], columns(n=LONG))
    assert_rows(
        df.select("n", floor_div("n", 1000)),
        [(value, value // 1000) for value in values],
    )
    formatted = times.time_text(F.col("n"))
    assert_rows(
        df.where("n < 1e10").select(
            formatted,
            times.parse_epoch_seconds(formatted),
            times.day_start_epoch(times.utc_day("n")),
        ),
        [
            ("1969-12-30 23:59:59", -86_401, -172_800),
            ("1969-12-31 23:59:59", -1, -86_400),
            ("1970-01-01 00:00:00", 0, 0),
            ("2022-03-13 02:00:00", 1647136800, 1647129600),
            ("2022-10-20 22:59:59", 1666306799, 1666224000),
        ],
    )
