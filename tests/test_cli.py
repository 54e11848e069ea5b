"""End-to-end CLI tests that run typical daily workflows against a warehouse."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pytest

from quoteloom import cli, schemas
from quoteloom.plans import catalog, daily, live, loads, stages
from quoteloom.sources import exports
from tests.compare import assert_matches_sql, assert_rows


@pytest.fixture
def call(spark, warehouse, awkward_dir):
    """Return a CLI runner that expands ``IN=table`` (input), ``SYMBOLS`` (tracked symbols) and ``HERE`` (warehouse)."""
    placeholders = {
        "SYMBOLS": f"--symbols=@{awkward_dir}/tracked_symbols.parquet",
        "HERE": f"--warehouse={warehouse.path}",
    }

    def expand_arg(arg: str) -> str:
        return (
            f"--input={awkward_dir}/{arg[3:]}.parquet"
            if arg.startswith("IN=")
            else placeholders.get(arg, arg)
        )

    return lambda command: cli.main([expand_arg(arg) for arg in command.split()], spark)


def test_imports_loads_and_revises_prices(call, warehouse, awkward_dir, capsys):
    call("import-history HERE --table raw_prices IN=raw_daily_prices")
    call("load-prices HERE SYMBOLS IN=candle_responses")
    assert_matches_sql(
        warehouse.daily_prices.read(), loads.DAILY_PRICES_JOB_SQL, awkward_dir
    )

    call("revise-prices HERE IN=price_revisions")
    revised_df = warehouse.daily_prices.read()
    call("refresh-changes HERE")
    assert_rows(revised_df, warehouse.daily_prices.read())
    capsys.readouterr()
    call("list-obsolete HERE --table daily_prices")
    assert [line.split("/")[-2] for line in capsys.readouterr().out.splitlines()] == [
        "data",
        "data",
        "index",
        "index",
    ]


def test_imports_external_documents_with_new_ids(call, warehouse, tmp_path):
    (tmp_path / "export.json").write_text(
        '{"company": "AAA", "timestamp": 86400, "c": 2, "v": 7}\n' * 2
    )
    command = f"import-history HERE --table raw_prices --input {tmp_path}/export.json --format json"
    for incomplete_options in ("--new-ids", "--rename timestamp=day_timestamp"):
        with pytest.raises(ValueError, match="2 rows .* have no time or no id"):
            call(f"{command} {incomplete_options}")
    call(f"{command} --new-ids --rename timestamp=day_timestamp")
    imported_df = warehouse.raw_prices.read()
    assert_rows(
        imported_df.distinct().drop("row_id"),
        [("AAA", 86400, 2.0, None, None, None, 7.0)] * 2,
    )
    call(
        f"read-table HERE --table raw_prices --rename timestamp=day_timestamp --output {tmp_path}/out"
    )
    assert_rows(
        warehouse.spark.read.parquet(f"{tmp_path}/out").select("timestamp"),
        [(86400,)] * 2,
    )


def test_publishes_collections_and_refuses_to_overwrite(
    call, warehouse, tmp_path, capsys
):
    call("import-history HERE --table raw_prices IN=raw_daily_prices")
    call(f"publish-collections HERE --target {tmp_path}/out")
    assert (
        f"'raw_prices': {warehouse.raw_prices.read().count()}"
        in capsys.readouterr().out
    )
    lines = [
        line
        for path in tmp_path.glob("out/raw_prices/*.json")
        for line in path.read_text().splitlines()
    ]
    assert {tuple(json.loads(line)) for line in lines} == {
        ("company", "timestamp", "c", "o", "l", "h", "v")
    }
    with pytest.raises(FileExistsError, match="raw_prices, processed_prices"):
        call(f"publish-collections HERE --target {tmp_path}/out")


def test_loads_backfills_and_exports_sentiment(call, spark, awkward_dir, tmp_path):
    call("load-sentiment HERE SYMBOLS IN=sentiment_responses --end 2022-10-21")
    call("backfill-sentiment HERE SYMBOLS IN=sentiment_responses")
    call(f"read-table HERE --table sentiments --format json --output {tmp_path}/out")
    exported_df = exports.read_documents(spark, f"{tmp_path}/out", schemas.SENTIMENTS)
    assert_matches_sql(exported_df.drop("row_id"), loads.SENTIMENT_JOB_SQL, awkward_dir)


@pytest.fixture
def inbox(awkward_dir, tmp_path):
    """Return a function that copies the named table into a landing directory and returns that directory."""

    def stage_table(table: str) -> Path:
        (tmp_path / table).mkdir(exist_ok=True)
        return Path(
            shutil.copy(awkward_dir / f"{table}.parquet", tmp_path / table)
        ).parent

    return stage_table


def test_streams_compacts_and_validates_bars(call, inbox, warehouse, awkward_dir):
    call(f"stream second-bars HERE SYMBOLS --once --inbox {inbox('trade_messages')}")
    call("compact-bars HERE")
    assert_matches_sql(
        warehouse.compact_bars.read().drop("price", "fragments"),
        stages.SECOND_VOLUME_SQL,
        awkward_dir,
    )
    call("screen-bars HERE")
    assert (
        warehouse.clean_bars.read().count() + warehouse.suspect_bars.read().count()
        == warehouse.bars.read().count()
    )


def test_streams_bootstrap_from_raw_prices(call, inbox, spark, awkward_dir, tmp_path):
    call("import-history HERE --table raw_prices IN=raw_daily_prices")
    call(
        f"stream latest-quotes HERE SYMBOLS --once --inbox {inbox('trade_messages')} --output {tmp_path}/quotes"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/quotes"),
        live.STREAM_LATEST_QUOTES_SQL,
        awkward_dir,
    )
    call(
        f"stream-revisions HERE --once --inbox {inbox('price_revisions')} --output {tmp_path}/revised"
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/revised"),
        live.STREAM_REVISION_MERGE_SQL,
        awkward_dir,
    )


def test_all_stream_tables_support_read_table_and_list_obsolete(
    call, inbox, spark, warehouse, tmp_path, capsys
):
    call(f"stream minute-candles HERE SYMBOLS --once --inbox {inbox('trade_messages')}")
    capsys.readouterr()
    call("list-tables HERE")
    table_names = [
        name
        for name in capsys.readouterr().out.split()
        if name.startswith("minute-candles/")
    ]
    streams_dir = Path(warehouse.path, "streams")
    assert {streams_dir / name for name in table_names} == {
        index.parent for index in streams_dir.glob("*/*/index")
    }
    for name in table_names:
        call(f"read-table HERE --table {name} --output {tmp_path}/out/{name}")
        assert spark.read.parquet(f"{tmp_path}/out/{name}").count()
        call(f"list-obsolete HERE --table {name}")
    with pytest.raises(SystemExit, match="no table minute-candles/progress"):
        call("read-table HERE --table minute-candles/progress")


def test_remaining_commands_update_their_target_tables(call, warehouse):
    for command, table in (
        (
            "reload-candles SYMBOLS IN=candle_responses --day 2022-10-21 --fail-on-reject",
            warehouse.raw_prices,
        ),
        ("purge-day --day 2022-10-21", warehouse.raw_prices),
        ("load-candles-strictly SYMBOLS IN=candle_responses", warehouse.day_commits),
        ("backfill-prices SYMBOLS IN=candle_responses", warehouse.daily_prices),
        ("record-versions IN=price_revisions", warehouse.price_versions),
        ("revise-prices IN=price_revisions --how replace", warehouse.daily_prices),
        (
            "reload-sentiment SYMBOLS IN=sentiment_responses --day 2022-10-20",
            warehouse.sentiments,
        ),
        ("deduplicate-sentiments", warehouse.clean_sentiments),
        ("load-ticks SYMBOLS IN=trade_messages", warehouse.ticks),
    ):
        slices_before = table.slices()
        call(f"{command} HERE")
        assert table.slices() != slices_before, command


def test_lists_and_runs_queries_by_name(call, spark, awkward_dir, tmp_path, capsys):
    call("list-queries")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog.get_queries())
    call(f"query max_drawdown --data {awkward_dir} --output {tmp_path}/out")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), daily.MAX_DRAWDOWN_SQL, awkward_dir
    )
