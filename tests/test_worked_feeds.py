"""Check raw feed reports against hand-computed results: duplicates, nulls, day boundaries and exact thresholds."""

from __future__ import annotations

from quoteloom.plans import health, stages
from tests.compare import assert_rows
from tests.samples import (
    make_message,
    midnight_epoch,
    october_date,
    make_response,
    trades,
)

DAY_START_MS = midnight_epoch(20) * 1000


def test_invalid_response_is_not_reported_as_gap(ask):
    gaps_df = ask(
        health.request_grid_gaps,
        tracked_symbols=[("A",)],
        candle_responses=[
            make_response(1, "A", 21, None),
            make_response(2, "a", 22, "{}"),
        ],
        sentiment_responses=[make_response(1, "B", 20, "{}")],
    )
    assert_rows(
        gaps_df,
        [
            (
                "candles",
                "A",
                october_date(22),
                "2022-10-22 00:00:00",
                "2022-10-22 00:00:00",
                midnight_epoch(22),
            ),
            (
                "sentiment",
                "A",
                october_date(20),
                "2022-10-19 00:00:00",
                "2022-10-19 23:00:00",
                midnight_epoch(19),
            ),
        ],
    )


def test_duplicate_response_is_not_counted_as_retry(ask):
    # Sample fetch timestamps advance by 1.7 seconds per response ID.
    attempts = [
        make_response(response_id, company, 20, None)
        for response_id, company in ((1, "A"), (5, "A"), (9, "B"), (9, "B"))
    ]
    assert_rows(
        ask(health.fetch_retry_report, candle_responses=attempts),
        [("candles", october_date(20), 2, 3, 1, 2, 6, 1)],
    )


def test_key_drift_inspects_array_elements_one_level_deep(ask):
    first_message = make_message(
        1, DAY_START_MS - 1, '{"data":[{"p":1,"x":{"deep":1}},{"p":null},7]}'
    )
    messages = [
        first_message,
        first_message,
        make_message(2, DAY_START_MS, '{"data":null,"Data":[{"p":1}]}'),
        make_message(3, DAY_START_MS, "[{}]"),
    ]
    assert_rows(
        ask(health.payload_key_drift, trade_messages=messages).drop("feed"),
        [
            (0, "data", 2, 1, october_date(19), october_date(20)),
            (0, "Data", 1, 0, october_date(20), october_date(20)),
            (1, "p", 2, 1, october_date(19), october_date(19)),
            (1, "x", 1, 0, october_date(19), october_date(19)),
        ],
    )


def test_connection_health_flags_gaps_of_at_least_30_seconds(ask):
    ping = make_message(1, DAY_START_MS + 0.9, '{"type":"p\\u0069ng"}')
    messages = [
        ping,
        ping,
        make_message(2, DAY_START_MS + 30_000, '{"type":"Ping"}'),
        make_message(3, DAY_START_MS + 59_999, None),
    ]
    assert_rows(
        ask(
            health.feed_connection_health,
            trade_messages=[*messages, make_message(4, DAY_START_MS, '["ping"]', 2)],
        ),
        [
            (1, 3, 1, 1, DAY_START_MS, DAY_START_MS + 59_999, 30_000, 1),
            (2, 1, 0, 0, DAY_START_MS, DAY_START_MS, None, 0),
        ],
    )


def test_flags_trades_over_30_seconds_late_and_out_of_order_across_midnight(ask):
    second_message = make_message(
        2,
        DAY_START_MS,
        trades(
            ("A", 1, DAY_START_MS - 30_000, 2),
            ("A", 1, DAY_START_MS - 30_001, 4),
            ("A", 1, DAY_START_MS + 5, 8),
        ),
    )
    messages = [
        make_message(1, DAY_START_MS - 1, trades(("A", 1, DAY_START_MS + 5, 1))),
        second_message,
        second_message,
    ]
    assert_rows(
        ask(
            health.late_trade_report, trade_messages=messages, tracked_symbols=[("A",)]
        ),
        [
            ("A", october_date(19), 1, 0, 0, 0.0, -6),
            ("A", october_date(20), 3, 1, 2, 4.0, 30_001),
        ],
    )


def test_last_price_uses_arrival_order_for_any_int64_sequence_number(ask):
    messages = [
        make_message(
            2**63 - 1,
            DAY_START_MS,
            trades(("A", 4, DAY_START_MS + 9, 1), ("A", 5, DAY_START_MS, 1)),
        ),
        make_message(
            2**63 - 2, DAY_START_MS, trades(*[("A", 9, DAY_START_MS + 999, 1)] * 3)
        ),
        make_message(-(2**63), DAY_START_MS, trades(("A", 1, DAY_START_MS, 1))),
    ]
    last_price_df = ask(
        stages.second_last_price, trade_messages=messages, tracked_symbols=[("A",)]
    )
    assert_rows(last_price_df, [("A", midnight_epoch(20), 5.0)])
