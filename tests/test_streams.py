"""Tests for streaming jobs under restarts, batch retries, redeliveries and late or out-of-order input."""

from __future__ import annotations

from concurrent.futures import Future
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.operators import prices
from quoteloom.operators.trades import is_on_time, is_rejected, judge_messages
from quoteloom.plans import live
from quoteloom.plans.inputs import TABLES, Inputs
from quoteloom.sources.landed import create_dataframe
from quoteloom.sources.symbols import Symbols
from quoteloom.streaming.bars import MinuteCandles, SecondBars, SlidingVwap, TradeBursts
from quoteloom.streaming.quotes import LatestQuotes, PriceJumpAlerts
from quoteloom.streaming.replay import LogReplay, compute_equal_count_bounds, replay
from quoteloom.streaming.revisions import RevisionMerge
from quoteloom.streaming.sentiment import HourlyActivity, SentimentUpsert
from quoteloom.streaming.totals import PartialAggregateTable
from tests import awkward_market, samples
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import make_message, trades

START_SECONDS = 1666224000
START_MS = START_SECONDS * 1000


def flush(job, *inboxes: Path | str) -> None:
    job.start(*map(str, inboxes), flush_seconds=None).awaitTermination()


def flush_without_acknowledging(job, *inboxes: Path | str) -> None:
    """Write a batch to all of the job's tables, then fail before Spark commits it to the checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise ConnectionError("lost before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before the commit"
    ):
        patch.setattr(job, "process", process_then_fail)
        flush(job, *inboxes)


def simulate_partial_batch_failure(job, *inboxes: Path) -> None:
    """Let the job record a batch as ingested, then fail the write to its last table."""

    def fail(*_):
        raise ConnectionError("lost between two tables")

    last_table = list(job.tables.values())[-1]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between two tables"
    ):
        patch.setattr(last_table, "rewrite", fail)
        flush(job, *inboxes)


def test_late_trades_append_bars_and_empty_flushes_increment_push_count(
    spark, tmp_path
):
    first_message = make_message(
        0,
        START_MS,
        trades(
            ("AAA", 10, START_MS + 900, 1),
            ("AAA", 11, START_MS + 100, 2),
            ("AAA", 12, START_MS + 1000, 3),
        ),
    )
    malformed_message = make_message(1, START_MS, "{")
    batches = [
        [first_message, malformed_message],
        [make_message(2, START_MS, '{"type":"ping"}')],
        [
            first_message,
            malformed_message,
            make_message(
                3,
                START_MS + 9_000_000,
                trades(("AAA", 99, START_MS + 200, 50), ("OUT", 1, START_MS, 1)),
            ),
        ],
    ]
    job = SecondBars(spark, str(tmp_path / "job"), Symbols.of(spark, ["AAA"]))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(str(inbox), flush_seconds=1)
    try:
        for batch_id, rows in enumerate(batches):
            Path(samples.write(tmp_path / "landing", schemas.MESSAGES, rows)).rename(
                inbox / f"{batch_id}.parquet"
            )
            while not (tmp_path / f"job/progress/commits/{batch_id}").exists():
                query.processAllAvailable()
    finally:
        query.stop()

    assert_rows(
        job.bars.read().drop("row_id"),
        [
            ("AAA", START_SECONDS, 11.0, 3.0, 0),
            ("AAA", START_SECONDS + 1, 12.0, 3.0, 0),
            ("AAA", START_SECONDS, 99.0, 50.0, 2),
        ],
    )
    assert [row.push_count for row in job.bars.read().orderBy("row_id").collect()] == [
        0,
        0,
        2,
    ]
    assert len(list(Path(job.bars.path, "data").iterdir())) == 2
    assert_rows(
        job.result(),
        [
            ("AAA", START_SECONDS, 99.0, 53.0, 2),
            ("AAA", START_SECONDS + 1, 12.0, 3.0, 1),
        ],
    )
    assert_rows(
        job.messages.rejected.read().select("msg_seq", "payload", "verdict"),
        [(1, "{", "unreadable")],
    )


def test_short_log_replay_counts_empty_batches(spark, tmp_path):
    log_df = create_dataframe(
        spark,
        [make_message(n, START_MS, trades(("AAA", 1, START_MS, 1))) for n in (5, 5, 8)],
        schemas.MESSAGES,
    )
    job = SecondBars(spark, str(tmp_path), Symbols.of(spark, ["AAA"]))
    replay(
        job,
        LogReplay(log_df, "msg_seq", compute_equal_count_bounds(log_df, "msg_seq", 6)),
    )
    assert_rows(job.bars.read().select("push_count"), [(0,), (3,)])


def test_retrying_uncommitted_batch_does_not_duplicate_bars(
    spark, awkward_dir, tmp_path
):
    data = Inputs(spark, awkward_dir)
    log_replay = LogReplay(
        data["trade_messages"],
        "msg_seq",
        compute_equal_count_bounds(data["trade_messages"], "msg_seq", 6),
    )
    for batch_id in range(6):
        job = SecondBars(spark, str(tmp_path), data.symbols)
        log_replay.deliver(batch_id)
        (flush_without_acknowledging if batch_id == 2 else flush)(job, log_replay.inbox)
    bars_df = job.bars.read().select(
        *schemas.SECOND_KEY, "push_count", "price", "volume"
    )
    assert_matches_sql(bars_df, live.TRADE_BARS_RESTART_SQL, awkward_dir)


def test_prior_close_updates_with_trade_date_and_newly_loaded_closes(spark, tmp_path):
    loaded_closes = [10.0, 20.0, 30.0]

    def load_closes():
        return prices.closes(
            create_dataframe(
                spark,
                samples.make_price_rows({"AAA": loaded_closes}, 18),
                schemas.RAW_PRICES,
            )
        )

    job = LatestQuotes(
        spark,
        str(tmp_path / "job"),
        Symbols.of(spark, ["AAA"]),
        load_closes,
        refresh_seconds=0,
    )
    steps = [
        (18, [], None),
        (20, [], 20.0),
        (20, [], 20.0),
        (22, [], 30.0),
        (22, [40.0], 40.0),
    ]
    for batch_id, (day, new_closes, prior_close) in enumerate(steps):
        loaded_closes += new_closes
        trade_message = make_message(
            batch_id,
            START_MS,
            trades(("AAA", 60, samples.midnight_epoch(day) * 1000, 1)),
        )
        samples.write(
            tmp_path / f"inbox/{batch_id}.parquet", schemas.MESSAGES, [trade_message]
        )
        flush(job, tmp_path / "inbox")
        assert_rows(
            job.result().select("trades", "prior_close"), [(batch_id + 1, prior_close)]
        )


def _make_seeded_revision_job(data: Inputs, path: str) -> RevisionMerge:
    job = RevisionMerge(data.spark, path)
    job.seed(data["raw_daily_prices"])
    return job


def _make_job_factory(job_class):
    return lambda data, path: job_class(data.spark, path, data.symbols)


MESSAGES = "trade_messages"
RESPONSES = "sentiment_responses"
JOBS = {
    "minute_candles": (
        _make_job_factory(MinuteCandles),
        [MESSAGES],
        live.STREAM_MINUTE_CANDLES_SQL,
    ),
    "sliding_vwap": (
        _make_job_factory(SlidingVwap),
        [MESSAGES],
        live.STREAM_SLIDING_VWAP_SQL,
    ),
    "bursts": (
        _make_job_factory(TradeBursts),
        [MESSAGES],
        live.STREAM_TRADE_BURSTS_SQL,
    ),
    "jump_alerts": (
        _make_job_factory(PriceJumpAlerts),
        [MESSAGES],
        live.STREAM_PRICE_JUMP_ALERTS_SQL,
    ),
    "latest_quotes": (
        lambda data, path: LatestQuotes(
            data.spark, path, data.symbols, lambda: data.closes
        ),
        [MESSAGES],
        live.STREAM_LATEST_QUOTES_SQL,
    ),
    "sentiment": (
        _make_job_factory(SentimentUpsert),
        [RESPONSES],
        live.STREAM_SENTIMENT_UPSERT_SQL,
    ),
    "hourly_activity": (
        _make_job_factory(HourlyActivity),
        [MESSAGES, RESPONSES],
        live.STREAM_TRADES_WITH_SENTIMENT_SQL,
    ),
    "revisions": (
        _make_seeded_revision_job,
        ["price_revisions"],
        live.STREAM_REVISION_MERGE_SQL,
    ),
}


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir, tmp_path_factory, background) -> dict[str, Future]:
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    return {
        name: background.submit(
            check_rough_run, spark, awkward_dir, job_dirs[name], name
        )
        for name in JOBS
    }


@pytest.mark.parametrize("name", JOBS)
def test_handles_out_of_order_input_redelivery_and_batch_retries(rough_runs, name):
    rough_runs[name].result()


def check_rough_run(spark, awkward_dir: Path, tmp_path: Path, name: str) -> None:
    """Check a job's result after three batches that include redelivered rows.

    Input is out of order where the job supports it. The second batch fails twice before succeeding.
    """
    make_job, feeds, reference_sql = JOBS[name]
    data = Inputs(spark, awkward_dir)
    tables = awkward_market.tables()
    inboxes = [tmp_path / feed for feed in feeds]
    for batch_id in range(3):
        for feed, inbox in zip(feeds, inboxes):
            rows = (
                sorted(tables[feed], key=lambda row: row[0])
                if name == "jump_alerts"
                else tables[feed]
            )
            start, end = (
                len(rows) * boundary // 3 for boundary in (batch_id, batch_id + 1)
            )
            samples.write(
                inbox / f"{batch_id}.parquet",
                TABLES[feed],
                rows[start:end] + rows[:start:5],
            )
        job = make_job(data, str(tmp_path / "job"))
        if batch_id == 1:
            simulate_partial_batch_failure(job, *inboxes)
            flush_without_acknowledging(job, *inboxes)
        flush(job, *inboxes)

    assert_matches_sql(job.result(), reference_sql, awkward_dir)
    if MESSAGES in feeds:
        rejected_df = judge_messages(data[MESSAGES].distinct()).where(is_rejected())
        assert_rows(
            job.messages.rejected.read().select("msg_seq", "verdict"),
            rejected_df.select("msg_seq", "verdict"),
        )
    if name == "minute_candles":
        assert_rows(
            job.untimely_trades.read(),
            data.trades.where(~is_on_time()).select(*schemas.TICKS.names),
        )


def test_late_trade_merges_bursts_across_hour_boundary(spark, tmp_path):
    job = TradeBursts(spark, str(tmp_path / "job"), Symbols.of(spark, ["AAA"]))
    inbox = tmp_path / "inbox"
    for batch_id, offsets in enumerate([(-60_000, 60_000, 120_001), (0,)]):
        rows = [
            make_message(
                offset, START_MS + offset, trades(("AAA", 1, START_MS + offset, 1))
            )
            for offset in offsets
        ]
        samples.write(inbox / f"{batch_id}.parquet", schemas.MESSAGES, rows)
        flush(job, inbox)
    bursts_df = job.result().select(
        F.col("start_ms") - START_MS, F.col("end_ms") - START_MS, "trades"
    )
    assert_rows(bursts_df, [(-60_000, 60_000, 3), (120_001, 120_001, 1)])


STATEFUL_JOBS = [
    "minute_candles",
    "sliding_vwap",
    "bursts",
    "jump_alerts",
    "latest_quotes",
    "hourly_activity",
]


@pytest.fixture(scope="module")
def busy_hours(spark, tmp_path_factory, background) -> dict[str, Future]:
    return {
        name: background.submit(
            check_busy_hour, spark, tmp_path_factory.mktemp(name), name
        )
        for name in STATEFUL_JOBS
    }


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_flush_avoids_write_amplification(busy_hours, name):
    busy_hours[name].result()


def check_busy_hour(spark, tmp_path: Path, name: str) -> None:
    """Check write amplification over 20 flushes in one hour, each with a new symbol.

    Rewriting the whole hour on every flush would write each row about ten times on average.
    """
    companies = [f"S{i}" for i in range(20)]
    data = Inputs(
        spark,
        samples.write_tables(
            tmp_path, tracked_symbols=[(company,) for company in companies]
        ),
    )
    job = JOBS[name][0](data, str(tmp_path / "job"))
    for batch_id, company in enumerate(companies):
        timestamp_ms = START_MS + 600_000 + batch_id * 30_000
        batch_df = create_dataframe(
            spark,
            [
                make_message(
                    batch_id, timestamp_ms, trades((company, 1, timestamp_ms, 1))
                )
            ],
            schemas.MESSAGES,
        )
        job.process(
            job.combine(
                batch_df,
                *(create_dataframe(spark, [], schema) for schema in job.feeds[1:]),
            ),
            batch_id,
        )
    aggregate_table = next(
        table
        for table in job.tables.values()
        if isinstance(table, PartialAggregateTable)
    )
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in Path(aggregate_table.path).rglob("*.parquet")
    )
    assert (
        aggregate_table.read().select("company").distinct().count() == 20
        and rows_written < 2 * aggregate_table.read().count()
    )
