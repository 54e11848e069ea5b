"""Builders for small test inputs. All symbols, prices and payloads are synthetic; malformed ones are intentional."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.functions.times import DAY, epoch_day
from quoteloom.plans.inputs import TABLES

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def october_date(day: int) -> dt.date:
    return dt.date(2022, 9, 30) + dt.timedelta(day)


def midnight_epoch(day: int) -> int:
    """Return the start of the given day of October 2022 in epoch seconds."""
    return epoch_day(october_date(day)) * DAY


def write(path: Path, schema: StructType, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> Path:
    """Write every input table to ``data_dir`` as Parquet. Tables not specified in ``rows`` are empty."""
    for table, schema in TABLES.items():
        write(data_dir / f"{table}.parquet", schema, rows.get(table, ()))
    return data_dir


def make_response(
    response_id: int, company: str, day: int, payload: str | None
) -> tuple:
    return (
        response_id,
        company,
        october_date(day),
        EPOCH + dt.timedelta(seconds=midnight_epoch(day) + response_id * 1.7),
        payload,
    )


def make_candle_payload(c, o=1, low=1, h=1, v=1, **overrides) -> str:
    return json.dumps(
        {
            "s": "ok",
            "t": [0],
            "c": [c],
            "o": [o],
            "l": [low],
            "h": [h],
            "v": [v],
            **overrides,
        }
    )


def make_sentiment_record(
    at_time, mention=1, positive=1, negative=0, positive_score=0.5, negative_score=-0.5
) -> dict:
    return {
        "atTime": at_time,
        "mention": mention,
        "positiveMention": positive,
        "negativeMention": negative,
        "positiveScore": positive_score,
        "negativeScore": negative_score,
    }


def sentiment(symbol, twitter=(), reddit=()) -> str:
    return json.dumps(
        {"symbol": symbol, "twitter": twitter, "reddit": reddit}, ensure_ascii=False
    )


def trades(*ticks: tuple) -> str:
    """Build a JSON trade payload from ``(symbol, price, epoch milliseconds, volume)`` tuples."""
    return json.dumps(
        {"type": "trade", "data": [dict(zip("sptv", tick)) for tick in ticks]},
        ensure_ascii=False,
    )


def make_message(
    msg_seq: int, received_ms: float, payload: str | None, connection_id: int = 1
) -> tuple:
    return (
        msg_seq,
        connection_id,
        EPOCH + dt.timedelta(milliseconds=received_ms),
        payload,
    )


def make_price_rows(
    closes: dict[str, Sequence[float | None]], first_day: int = 1
) -> list[tuple]:
    """Build raw candle rows for consecutive days from each symbol's closing prices. ``None`` skips a day."""
    candles = [
        (
            company,
            midnight_epoch(first_day + day_offset),
            close,
            close,
            close * 0.99,
            close * 1.01,
            1000.0,
        )
        for company, series in closes.items()
        for day_offset, close in enumerate(series)
        if close is not None
    ]
    return with_sequential_ids(candles)


def with_sequential_ids(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a sequential ID to each row, in input order."""
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def make_bar_rows(*bars: tuple) -> list[tuple]:
    """Build stored bar rows from ``(company, second, price, volume)`` tuples."""
    return with_sequential_ids((*bar, 0) for bar in bars)


def make_sentiment_rows(*records: tuple) -> list[tuple]:
    """Build stored sentiment rows from ``(company, second, mentions, positive mentions, negative mentions)`` tuples."""
    return with_sequential_ids(
        (company, second, 1.0, *counts, 0.5, -0.5)
        for company, second, *counts in records
    )
