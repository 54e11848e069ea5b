"""A small synthetic market dataset with every edge case the schemas allow. Payloads are deliberately corrupted.

The tables are skewed towards one symbol, one connection, one second and one stored day. Ids start
below zero, arrival times are out of order, trading spans midnight, and some symbols differ only in case.
"""

from __future__ import annotations

import json
import math
from random import Random

from tests.samples import (
    make_candle_payload,
    make_message,
    midnight_epoch,
    october_date,
    make_sentiment_record,
    make_response,
    sentiment,
    trades,
)

TRACKED_SYMBOLS = [
    "HOT",
    "hot",
    "A B",
    "",
    "7203",
    "Zoë",
    "Ｚ",
    "𝒵",
    "FLAT",
    "LATE",
    "SILENT",
]
ACTIVE_SYMBOLS = [*TRACKED_SYMBOLS[:-1], "HOT ", "OUT"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "[]",
    "null",
    '"ok"',
    "<html>",
    '{"s":"ok"',
    '{"s":"no_data"} x',
    "{'s':'no_data'}",
    "{}{}",
]


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    raw_prices = _generate_raw_prices(random)
    return {
        "tracked_symbols": [(symbol,) for symbol in TRACKED_SYMBOLS],
        "raw_daily_prices": raw_prices,
        "price_revisions": _with_duplicates(
            random, _generate_revisions(random, raw_prices)
        ),
        "candle_responses": _with_duplicates(
            random, _generate_responses(random, _generate_candle_payload)
        ),
        "sentiment_responses": _with_duplicates(
            random, _generate_responses(random, _generate_sentiment_payload)
        ),
        "trade_messages": _with_duplicates(random, _generate_messages(random)),
        "stored_sentiments": _generate_stored_sentiments(random),
        "stored_bars": _generate_bars(random),
    }


def _pick_skewed_symbol(random: Random) -> str:
    return "HOT" if random.random() < 0.35 else random.choice(ACTIVE_SYMBOLS)


def _maybe_edge_case(random: Random, default, *edge_cases, share: float = 0.04):
    return random.choice(edge_cases) if random.random() < share else default


def _with_ids(random: Random, rows: list[tuple]) -> list[tuple]:
    random.shuffle(rows)
    return [(3 * index - 100, *row) for index, row in enumerate(rows)]


def _with_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    rows = [*rows, *random.choices(rows, k=len(rows) // 10), *[rows[3]] * 40]
    random.shuffle(rows)
    return rows


def _generate_raw_prices(random: Random) -> list[tuple]:
    days = [
        day for day in range(-150, 22) if october_date(day).weekday() < 5 and day != -31
    ]
    sector_returns = [{day: random.gauss(0, 0.025) for day in days} for _ in range(3)]
    rows = []
    for index, company in enumerate(ACTIVE_SYMBOLS):
        close = 20.0 * (index + 1)
        for day in (
            days[-45:]
            if company == "LATE"
            else days[: -9 if company == "hot" else None]
        ):
            if company == "A B" and day in (-100, -10):
                close /= 4
            open_price = close
            if company != "FLAT" or day < -120:
                close = round(
                    close
                    * math.exp(
                        sector_returns[index % 3][day] + random.gauss(0.002, 0.016)
                    ),
                    3,
                )
            measures = (
                close,
                open_price,
                min(close, open_price),
                max(close, open_price),
                float(random.randrange(900)),
            )
            if random.random() < 0.96:
                for _ in range(_maybe_edge_case(random, 1, 2, 3)):
                    values = [
                        _maybe_edge_case(
                            random, value, None, None, 0.0, -1.0, share=0.02
                        )
                        for value in measures
                    ]
                    rows.append((company, midnight_epoch(day), *values))
    rows += [
        ("HOT", midnight_epoch(20), random.choice([25.0, 26.0]), 25.0, 24.0, 27.0, 5.0)
        for _ in range(150)
    ]
    return _with_ids(random, [*rows, ("ONCE", -86_400, 2.0, 2.0, 1.0, 4.0, 0.0)])


def _generate_revisions(random: Random, raw_prices: list[tuple]) -> list[tuple]:
    recent = [
        row[1:]
        for row in raw_prices
        if row[2] >= midnight_epoch(10) and row[1] != "OUT"
    ]
    updates = [
        (
            *row[:2],
            *(_maybe_edge_case(random, x, None, 7.5, share=0.2) for x in row[2:]),
        )
        for row in recent[::4]
    ]
    inserts = [
        (company, midnight_epoch(day), 3.0, 3.0, 2.0, 4.0, 9.0)
        for company in ("NEW", "hot")
        for day in (15, 24)
    ]
    return _with_ids(random, updates + inserts)


def _generate_responses(random: Random, generate_payload) -> list[tuple]:
    requests = [
        (company, day)
        for company in ACTIVE_SYMBOLS
        for day in (19, 20, 21, 22, 24, 25, 26)
        if random.random() < 0.9
    ]
    attempts = [
        *requests,
        *random.choices(requests, k=60),
        *[("HOT", 25)] * 30,
        ("OUT", 28),
    ]
    return [
        make_response(response_id, company, day, generate_payload(random, company, day))
        for response_id, company, day in _with_ids(random, attempts)
    ]


def _generate_candle_payload(random: Random, _: str, day: int) -> str | None:
    close = round(random.uniform(1, 99), 2)
    valid = [
        make_candle_payload(close),
        make_candle_payload(str(close), v="1e3"),
        make_candle_payload(close, t=None, extra=1),
        '{"s":"no_data"}',
    ]
    invalid_values = [
        make_candle_payload(value)
        for value in (None, "n/a", "NaN", "Infinity", True, [1], {"a": 1}, "")
    ]
    schema_violations = [
        make_candle_payload(1, s="OK"),
        make_candle_payload(1, s=None),
        "{}",
        '{"s":"ok","c":[1]}',
        make_candle_payload(1).replace("[1]", "1", 1),
    ]
    return _maybe_edge_case(
        random,
        random.choice(valid),
        *MALFORMED_PAYLOADS,
        *invalid_values,
        *schema_violations,
        share=0 if day == 21 else 0.45,
    )


def _generate_sentiment_payload(random: Random, company: str, day: int) -> str | None:
    times_of_day = [
        "00:00:00",
        "09:00:00",
        "09:00:42",
        "22:00:00",
        "23:00:00",
        "23:00:01",
    ]

    def generate_records() -> list[dict]:
        return [
            make_sentiment_record(
                f"{october_date(_maybe_edge_case(random, day - 1, day, day - 2))} {random.choice(times_of_day)}",
                *[
                    _maybe_edge_case(
                        random, random.randrange(7), None, "3", 2.5, True, share=0.02
                    )
                    for _ in range(3)
                ],
                *[
                    _maybe_edge_case(
                        random, sign * random.random(), None, "0.5", 1, [], share=0.02
                    )
                    for sign in (1, -1)
                ],
            )
            for _ in range(random.randrange(6))
        ]

    invalid_timestamps = [
        "2022-10-19T09:00:00Z",
        "2022-02-30 09:00:00",
        "2022-10-19 9:00:00",
        "2022-10-19 24:00:00",
        None,
        5,
    ]
    invalid_payloads = [
        sentiment(company, [make_sentiment_record(timestamp)])
        for timestamp in invalid_timestamps
    ]
    invalid_payloads += [
        sentiment(company, None),
        sentiment(company, [7]),
        sentiment(company, {}),
        sentiment(7203),
    ]
    invalid_payloads += [
        sentiment(None),
        json.dumps({"symbol": company, "twitter": []}),
    ]
    return _maybe_edge_case(
        random,
        sentiment(company, generate_records(), generate_records()),
        *MALFORMED_PAYLOADS,
        *invalid_payloads,
        share=0.3,
    )


def _generate_messages(random: Random) -> list[tuple]:
    edge_cases = [
        '{"type":"ping"}',
        '{"type":"p\\u0069ng"}',
        '{"type":"Trade"}',
        '{"type":5}',
        '{"data":[]}',
        trades(),
    ]
    edge_cases += [
        '{"type":"trade"}',
        '{"type":"trade","data":{}}',
        '{"type":"trade","data":[1]}',
    ]
    edge_cases += [
        trades(("HOT", 1, 1, 1), invalid_trade)
        for invalid_trade in (
            (7203, 1, 1, 1),
            ("A", "1", 1, 1),
            ("A", 1, 1.5, 1),
            ("A",),
        )
    ]
    delays_ms, now_ms = [0, 0, 700, 30_000, 30_001, -30_000, 7_200_000], (
        midnight_epoch(25) - 1_500
    ) * 1000
    nanosecond_payload = trades(
        ("Zoë", 100, now_ms * 10**6, 1), ("Zoë", 100, -now_ms * 1000, 1)
    )
    rows = [
        make_message(msg_seq, now_ms, nanosecond_payload, connection_id=6)
        for msg_seq in (-600, 2_500)
    ]
    for index in range(420):
        now_ms += random.choice(
            [0, 1, 400, 400, 5_000, 10_000, 30_000, 60_000, -20_000]
        )
        items = [
            (
                _pick_skewed_symbol(random),
                _maybe_edge_case(
                    random, round(random.uniform(98, 102), 2), 0, -3, 150, share=0.1
                ),
                _maybe_edge_case(
                    random, now_ms - random.choice(delays_ms), -1, now_ms // 1000
                ),
                _maybe_edge_case(random, random.randrange(50), 0, 0.125),
            )
            for _ in range(random.randrange(1, 5))
        ]
        payload = _maybe_edge_case(
            random, trades(*items), *MALFORMED_PAYLOADS, *edge_cases, share=0.25
        )
        rows.append(
            make_message(
                5 * index - 100,
                now_ms + 0.5,
                payload,
                _maybe_edge_case(random, 1, 2, 3, 4, share=0.4),
            )
        )
    return [
        *rows,
        make_message(2_600, now_ms, trades(("HOT", 99, now_ms, 1)), connection_id=5),
    ]


def _generate_stored_sentiments(random: Random) -> list[tuple]:
    company_days = [
        (company, day)
        for company in ACTIVE_SYMBOLS
        for day in range(-45, 22)
        for _ in range(random.randrange(3))
    ]
    company_days += [
        (_pick_skewed_symbol(random), random.choice([18, 19, 20])) for _ in range(250)
    ]
    rows = []
    for company, day in company_days:
        timestamp = (
            midnight_epoch(day)
            + random.choice([0, 1, 21, 22, 22, 23]) * 3600
            + _maybe_edge_case(random, 0, 1, 1800, share=0.3)
        )
        mentions = _maybe_edge_case(random, random.randrange(12), 90, 300, share=0.06)
        counts = [
            mentions,
            random.randint(0, mentions // 2),
            random.randint(0, mentions // 2),
        ]
        values = [
            _maybe_edge_case(random, value, None)
            for value in (*counts, random.random(), -random.random())
        ]
        rows += [
            (company, timestamp, random.choice([0.0, 1.0, 1 / 3]), *values)
        ] * _maybe_edge_case(random, 1, 2)
    return _with_ids(random, rows)


def _generate_bars(random: Random) -> list[tuple]:
    base_timestamps = [
        midnight_epoch(20),
        midnight_epoch(20),
        midnight_epoch(20) + 3600,
        midnight_epoch(19),
        midnight_epoch(-3),
        midnight_epoch(22),
    ]
    keys = [
        (
            _pick_skewed_symbol(random),
            random.choice(base_timestamps) + random.randint(-330, 330),
        )
        for _ in range(700)
    ]
    rows = [
        (
            company,
            timestamp,
            _maybe_edge_case(
                random,
                round(random.uniform(24, 26), 2),
                None,
                0.0,
                -1.0,
                2.5,
                250.0,
                share=0.1,
            ),
            _maybe_edge_case(
                random,
                float(random.randrange(400)),
                0.0,
                0.0004,
                0.333,
                25_000.0,
                share=0.1,
            ),
            random.randrange(3),
        )
        for company, timestamp in [
            *keys,
            *[("HOT", midnight_epoch(20))] * 200,
            ("ONCE", -1),
            ("OUT", midnight_epoch(20) - 1),
        ]
    ]
    return _with_ids(random, rows)
