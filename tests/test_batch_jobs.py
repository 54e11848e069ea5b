"""End-to-end tests for batch jobs: reruns, interruptions, quarantine and load reports."""

from __future__ import annotations

import json
from math import inf
from pathlib import Path

import pytest

from quoteloom import schemas
from quoteloom.jobs import maintenance, prices, revisions, sentiment, ticks
from quoteloom.jobs.loading import LoadReport, RejectedInputError
from quoteloom.operators.prices import latest_candles, daily_changes
from quoteloom.plans.inputs import Inputs
from quoteloom.schemas import DIFFS
from quoteloom.sources.landed import create_dataframe
from quoteloom.sources.symbols import Symbols
from tests import samples
from tests.compare import assert_rows, collect_rows
from tests.samples import (
    make_candle_payload,
    midnight_epoch,
    october_date,
    make_sentiment_record,
    make_response,
)

CANDLE_RESPONSES = [
    make_response(1, "AAA", 20, '{"s":"error"}'),
    make_response(2, "AAA", 20, make_candle_payload(100, 80, 50, 200, 1000)),
    make_response(3, "AAA", 21, make_candle_payload(125, 100, 75, 150, 0)),
    make_response(4, "AAA", 22, '{"s":"no_data"}'),
    make_response(5, "AAA", 24, make_candle_payload("62.5", 100, 37.5, 112.5, 500)),
    make_response(6, "BBB", 20, make_candle_payload(2, 2, 1, 4, 0)),
    make_response(7, "BBB", 21, make_candle_payload(3)),
    make_response(8, "BBB", 21, make_candle_payload(None)),
    make_response(9, "OUT", 20, make_candle_payload(9)),
]


@pytest.fixture
def symbols(spark) -> Symbols:
    return Symbols.of(spark, ["AAA", "BBB"])


@pytest.fixture
def landed(tmp_path) -> str:
    return samples.write(
        tmp_path / "candles.parquet", schemas.RESPONSES, CANDLE_RESPONSES
    )


@pytest.fixture
def awkward(spark, awkward_dir) -> Inputs:
    return Inputs(spark, awkward_dir)


def store_closes(warehouse, closes: dict[str, list], first_day: int) -> None:
    prices_df = create_dataframe(
        warehouse.spark, samples.make_price_rows(closes, first_day), schemas.RAW_PRICES
    )
    maintenance.import_history(warehouse.raw_prices, prices_df)


def read_stored_closes(table) -> list[tuple]:
    """Return the table's rows as sorted ``(symbol, day of October, close)`` tuples."""
    return sorted(
        (row.company, (row.day_timestamp - midnight_epoch(0)) // 86_400, row.c)
        for row in table.read().collect()
    )


def test_price_job_computes_daily_changes_idempotently(warehouse, landed, symbols):
    assert prices.run(warehouse, landed, symbols) == (
        LoadReport(6, 1, 0, 4),
        LoadReport(4, 0, 0, 4),
    )
    assert prices.run(warehouse, landed, symbols) == (
        LoadReport(6, 1, 4, 4),
        LoadReport(4, 0, 4, 4),
    )
    assert_rows(
        warehouse.daily_prices.read().select("company", "price_date", *DIFFS),
        [
            ("AAA", "2022-10-20", -inf, -inf, -inf, -inf, -inf),
            ("AAA", "2022-10-21", -0.25, -0.25, -0.5, 0.25, 1.0),
            ("AAA", "2022-10-24", 0.5, 0.0, 0.5, 0.25, -inf),
            ("BBB", "2022-10-20", -(2.0**1023), -(2.0**1023), -(2.0**1022), -inf, 1.0),
        ],
    )
    rejected_df = warehouse.rejected_candles.read().select(
        "response_id", "payload", "verdict"
    )
    assert_rows(rejected_df, [(8, make_candle_payload(None), "bad_value")])


def test_price_job_reads_json_lines_within_date_range(warehouse, symbols, tmp_path):
    lines = [
        json.dumps(dict(zip(schemas.RESPONSES.names, row)), default=str)
        for row in CANDLE_RESPONSES
    ]
    (tmp_path / "candles.json").write_text("\n".join(lines))
    prices.run(
        warehouse,
        str(tmp_path / "candles.json"),
        symbols,
        october_date(21),
        october_date(23),
        file_format="json",
    )
    assert read_stored_closes(warehouse.daily_prices) == [("AAA", 21, 125.0)]


def test_daily_changes_drop_retracted_candle_but_retain_purged_day(
    warehouse, landed, symbols
):
    store_closes(warehouse, {"AAA": [5.0, None, None, 6.0]}, first_day=19)
    prices.refresh_changes(warehouse)
    assert [prices.purge_day(warehouse, october_date(19)) for _ in range(2)] == [1, 0]
    prices.run(warehouse, landed, symbols, october_date(22), october_date(22))
    assert warehouse.raw_prices.slices() == []
    assert read_stored_closes(warehouse.daily_prices) == [("AAA", 19, 5.0)]


def test_interrupted_day_reload_completes_on_retry(
    warehouse, landed, symbols, monkeypatch
):
    store_closes(warehouse, {"AAA": [5.0, 6.0], "OUT": [7.0]}, first_day=20)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.raw_prices.folder, "move", _interrupt)
        prices.reload_day(warehouse, landed, symbols, october_date(20))
    assert read_stored_closes(warehouse.raw_prices) == [
        ("AAA", 20, 5.0),
        ("AAA", 21, 6.0),
        ("OUT", 20, 7.0),
    ]

    assert prices.reload_day(
        warehouse, landed, symbols, october_date(20)
    ) == LoadReport(2, 0, 1, 2)
    ordered_rows = collect_rows(
        warehouse.raw_prices.read().orderBy("row_id").select("row_id", "c")
    )
    assert len({row_id for row_id, _ in ordered_rows}) == 4
    assert [{c for _, c in ordered_rows[:2]}, {c for _, c in ordered_rows[2:]}] == [
        {6.0, 7.0},
        {2.0, 100.0},
    ]


def _interrupt(*_):
    raise KeyboardInterrupt


def test_fail_on_reject_writes_only_to_quarantine(warehouse, landed, symbols):
    store_closes(warehouse, {"AAA": [5.0]}, first_day=21)
    with pytest.raises(RejectedInputError, match="1 of 2"):
        prices.reload_day(
            warehouse, landed, symbols, october_date(21), fail_on_reject=True
        )
    assert read_stored_closes(warehouse.raw_prices) == [("AAA", 21, 5.0)]
    assert warehouse.rejected_candles.read().count() == 1


def test_failed_day_keeps_existing_rows_and_does_not_block_other_days(
    warehouse, landed, symbols
):
    store_closes(warehouse, {"AAA": [5.0, 6.0]}, first_day=21)
    prices.load_strictly(warehouse, landed, symbols, start=october_date(21))
    assert read_stored_closes(warehouse.raw_prices) == [
        ("AAA", 21, 5.0),
        ("AAA", 24, 62.5),
    ]
    assert_rows(
        warehouse.day_commits.read().where("NOT committed"),
        [(october_date(21), 2, 1, "BBB", False)],
    )


def test_refresh_skips_write_when_raw_table_is_empty(warehouse):
    assert prices.refresh_changes(warehouse) == LoadReport()
    assert not Path(warehouse.path).exists()


@pytest.mark.parametrize(
    ("job", "responses", "table", "history"),
    [
        (prices, "candle_responses", "raw_prices", "raw_daily_prices"),
        (sentiment, "sentiment_responses", "sentiments", "stored_sentiments"),
    ],
    ids=["prices", "sentiment"],
)
def test_overlapping_backfills_match_single_run_without_duplicates(
    awkward, job, responses, table, history
):
    def run_backfills(*day_ranges: tuple[int, int]):
        warehouse = awkward.warehouse(**{table: history})
        for start, end in day_ranges:
            job.backfill(
                warehouse,
                awkward.path(responses),
                awkward.symbols,
                october_date(start),
                october_date(end),
            )
        return getattr(warehouse, table).read()

    single_run_df = run_backfills((19, 28))
    history_df = awkward[history]
    assert single_run_df.count() > history_df.count()
    assert history_df.exceptAll(single_run_df.select(*history_df.columns)).isEmpty()
    assert_rows(
        run_backfills((24, 24), (19, 28), (19, 28)).drop("row_id"),
        single_run_df.drop("row_id"),
    )


def test_sentiment_rerun_overwrites_only_rows_in_scope(
    spark, warehouse, symbols, tmp_path
):
    def make_stored_row(row_id: int, company: str, offset_seconds: int) -> tuple:
        return (
            row_id,
            company,
            midnight_epoch(20) + offset_seconds,
            1.0,
            99,
            None,
            None,
            None,
            None,
        )

    history = [
        make_stored_row(1, "AAA", -1),
        make_stored_row(2, "AAA", 0),
        make_stored_row(3, "BBB", 82_800),
        make_stored_row(4, "AAA", 82_801),
    ]
    history = create_dataframe(
        spark, [*history, make_stored_row(5, "OUT", 0)], schemas.STORED_SENTIMENTS
    )
    maintenance.import_history(warehouse.sentiments, history)
    payload = samples.sentiment(
        "AAA",
        [
            make_sentiment_record("2022-10-20 00:01:01", 5),
            make_sentiment_record("2022-10-20 00:01:02", 6),
        ],
    )
    responses = [
        make_response(1, "AAA", 21, payload),
        make_response(2, "BBB", 21, payload),
    ]
    input_path = samples.write(
        tmp_path / "sentiment.parquet", schemas.RESPONSES, responses
    )

    assert sentiment.run(warehouse, input_path, symbols) == LoadReport(2, 1, 2, 2)
    assert sentiment.reload_day(
        warehouse, input_path, symbols, october_date(21)
    ) == LoadReport(2, 1, 2, 2)
    assert_rows(
        warehouse.sentiments.read().selectExpr(
            "company", f"seconds_timestamp - {midnight_epoch(20)}", "mention"
        ),
        [
            ("AAA", -1, 99),
            ("AAA", 60, 5),
            ("AAA", 60, 6),
            ("AAA", 82_801, 99),
            ("OUT", 0, 99),
        ],
    )
    assert_rows(
        warehouse.rejected_sentiments.read().select("response_id", "verdict"),
        [(2, "wrong_symbol")],
    )


@pytest.mark.parametrize("apply", [revisions.upsert, revisions.append])
def test_incremental_changes_match_full_recompute(awkward, apply):
    warehouse = awkward.warehouse(raw_prices="raw_daily_prices")
    batch = awkward["price_revisions"]
    assert (
        prices.refresh_changes(warehouse).rejected
        == warehouse.incomplete_prices.read().count()
        > 0
    )
    changes_df = revisions.apply_incremental_revisions(warehouse, batch)
    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    apply(warehouse, batch)
    assert_rows(
        warehouse.daily_prices.read(),
        daily_changes(latest_candles(warehouse.raw_prices.read())),
    )
    assert revisions.apply_incremental_revisions(warehouse, batch).isEmpty()


def test_upsert_reports_updates_and_inserts(spark, warehouse):
    store_closes(warehouse, {"AAA": [5.0, 6.0]}, first_day=20)
    batch = create_dataframe(
        spark,
        samples.make_price_rows({"AAA": [7.0, 8.0], "BBB": [9.0]}, 21) * 2,
        schemas.REVISIONS,
    )
    assert revisions.upsert(warehouse, batch) == revisions.MergeReport(
        updated=1, inserted=2
    )
    assert revisions.upsert(warehouse, batch) == revisions.MergeReport(
        updated=3, inserted=0
    )
    expected = [("AAA", 20, 5.0), ("AAA", 21, 7.0), ("AAA", 22, 8.0), ("BBB", 21, 9.0)]
    assert read_stored_closes(warehouse.raw_prices) == expected


def test_overlapping_logs_do_not_duplicate_ticks_or_rejects(awkward, warehouse):
    messages_df = awkward["trade_messages"]
    partial_report = ticks.run(
        warehouse, messages_df.where("msg_seq < 900"), awkward.symbols
    )
    full_report = ticks.run(warehouse, messages_df, awkward.symbols)
    assert (
        partial_report.written + full_report.written
        == warehouse.ticks.read().count()
        == awkward.trades.count()
    )
    assert (
        warehouse.rejected_messages.read().count()
        == full_report.rejected
        > partial_report.rejected
        > 0
    )


def test_validation_routes_each_bar_to_clean_or_suspect_table(awkward, warehouse):
    bars_df = awkward["stored_bars"]
    assert min(maintenance.validate_bars(warehouse, bars_df)) > 0
    assert_rows(
        warehouse.clean_bars.read().union(
            warehouse.suspect_bars.read().select(*bars_df.columns)
        ),
        bars_df,
    )


def test_volume_check_raises_on_mismatch(awkward):
    bars_df = awkward["stored_bars"]
    with pytest.raises(maintenance.VolumeMismatchError, match="1 symbols .* HOT"):
        maintenance.check_volume(
            bars_df, bars_df.where("company <> 'HOT' OR volume <> 0.333")
        )


def test_import_history_rejects_non_empty_table(warehouse):
    store_closes(warehouse, {"AAA": [5.0]}, first_day=20)
    with pytest.raises(ValueError, match="already holds rows"):
        store_closes(warehouse, {"AAA": [5.0]}, first_day=20)
