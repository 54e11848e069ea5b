"""The command line: one subcommand per job, for a scheduler to call."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.jobs import maintenance, prices, revisions, sentiment, ticks
from quoteloom.jobs.publishing import DocumentCollections
from quoteloom.operators.prices import closes
from quoteloom.operators.trades import FLUSH_SECONDS
from quoteloom.plans import catalog
from quoteloom.runtime import session_builder
from quoteloom.sources import exports
from quoteloom.sources.landed import read_files
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.table import Table
from quoteloom.sources.warehouse import Warehouse
from quoteloom.streaming.bars import MinuteCandles, SecondBars, SlidingVwap, TradeBursts
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.quotes import LatestQuotes, PriceJumpAlerts
from quoteloom.streaming.revisions import RevisionMerge
from quoteloom.streaming.sentiment import HourlyActivity, SentimentUpsert

_STREAMS = {
    "second-bars": SecondBars,
    "minute-candles": MinuteCandles,
    "sliding-vwap": SlidingVwap,
    "bursts": TradeBursts,
    "latest-quotes": LatestQuotes,
    "jump-alerts": PriceJumpAlerts,
    "sentiment": SentimentUpsert,
    "hourly-activity": HourlyActivity,
}
_REVISION_STREAM = "revisions"
_TABLES = [
    name
    for name, member in vars(Warehouse).items()
    if isinstance(member, cached_property)
]

_OPTIONS = {
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--input": {"required": True, "help": "file or folder to read"},
    "--inbox": {
        "required": True,
        "nargs": "+",
        "help": "folder in which files land; trades first if there are two",
    },
    "--format": {"default": "parquet", "help": "file format (default: %(default)s)"},
    "--symbols": {
        "required": True,
        "help": "comma-separated symbols, or @PATH of a Parquet table of them",
    },
    "--day": {"required": True, "type": dt.date.fromisoformat},
    "--start": {"type": dt.date.fromisoformat, "help": "first day of the range"},
    "--end": {"type": dt.date.fromisoformat, "help": "last day of the range"},
    "--fail-on-reject": {
        "action": "store_true",
        "help": "stop before any change if a response is bad",
    },
    "--how": {"choices": ("upsert", "append", "replace"), "default": "upsert"},
    "--table": {
        "required": True,
        "help": f"STREAM/TABLE as list-tables names it, or one of {', '.join(_TABLES)}",
    },
    "--rename": {
        "nargs": "*",
        "default": [],
        "metavar": "FIELD=COLUMN",
        "help": "the files' names for columns",
    },
    "--new-ids": {"action": "store_true", "help": "the files have no row_id"},
    "--flush-seconds": {"type": int, "default": FLUSH_SECONDS},
    "--once": {
        "action": "store_true",
        "help": "take what has landed so far, then stop",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--output": {
        "help": "folder to append the rows to, instead of showing the first ones"
    },
    "--target": {"required": True, "help": "new folder for the collections"},
    "stream": {"choices": _STREAMS},
    "query": {
        "choices": catalog.get_queries(),
        "metavar": "QUERY",
        "help": "a name from list-queries",
    },
}


class Run:
    """Context for a single CLI invocation. The Spark session is created lazily."""

    def __init__(self, args: argparse.Namespace, spark: SparkSession | None):
        self.args = args
        self._spark = spark

    @cached_property
    def spark(self) -> SparkSession:
        return self._spark or session_builder().getOrCreate()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def stream_job(self, name: str, symbols: Symbols) -> StreamJob:
        path = self.warehouse.stream_path(name)
        if name == _REVISION_STREAM:
            return RevisionMerge(self.spark, path)
        options = (
            {"closes": lambda: closes(self.warehouse.raw_prices.read())}
            if _STREAMS[name] is LatestQuotes
            else {}
        )
        return _STREAMS[name](self.spark, path, symbols, **options)

    @cached_property
    def tables(self) -> dict[str, Table]:
        """All batch and streaming tables, keyed by the name that ``--table`` accepts."""
        jobs = {
            name: self.stream_job(name, Symbols.of(self.spark, []))
            for name in (*_STREAMS, _REVISION_STREAM)
        }
        stream_tables = {
            f"{stream}/{name}": table
            for stream, job in jobs.items()
            for name, table in job.tables.items()
        }
        return {name: getattr(self.warehouse, name) for name in _TABLES} | stream_tables

    @property
    def table(self) -> Table:
        if self.args.table not in self.tables:
            raise SystemExit(
                f"There is no table {self.args.table}; list-tables names them all."
            )
        return self.tables[self.args.table]

    @property
    def field_names(self) -> dict[str, str]:
        """Mapping of table column names to file field names, parsed from ``--rename``."""
        return {
            column: field
            for field, column in (pair.split("=") for pair in self.args.rename)
        }

    @property
    def symbols(self) -> Symbols:
        if self.args.symbols.startswith("@"):
            return Symbols(
                read_files(self.spark, self.args.symbols[1:], schemas.SYMBOLS)
            )
        return Symbols.of(self.spark, self.args.symbols.split(","))

    def input(self, schema: StructType) -> DataFrame:
        return read_files(self.spark, self.args.input, schema, self.args.format)

    def load(self, job: Callable, *option_names: str):
        """Run a load job on landed responses, forwarding the named options that are not ``None``."""
        job_kwargs = {
            name: value
            for name in option_names
            if (value := getattr(self.args, name)) is not None
        }
        return job(
            self.warehouse,
            self.args.input,
            self.symbols,
            file_format=self.args.format,
            **job_kwargs,
        )

    def follow(self, job: StreamJob) -> DataFrame:
        """Run a stream until it is stopped or, with ``--once``, has processed all available input."""
        flush_seconds = None if self.args.once else self.args.flush_seconds
        job.start(
            *self.args.inbox, flush_seconds=flush_seconds, file_format=self.args.format
        ).awaitTermination()
        return job.result()


_commands: list[tuple[Callable[[Run], object], tuple[str, ...]]] = []


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[[Run], object]) -> Callable[[Run], object]:
        _commands.append((handler, options))
        return handler

    return register


_FILE_OPTIONS = ("--warehouse", "--input", "--format")
_DATE_RANGE_OPTIONS = (*_FILE_OPTIONS, "--symbols", "--start", "--end")
_SINGLE_DAY_OPTIONS = (*_FILE_OPTIONS, "--symbols", "--day", "--fail-on-reject")
_STREAMING_OPTIONS = (
    "--warehouse",
    "--inbox",
    "--format",
    "--flush-seconds",
    "--once",
    "--output",
)


@_register_command(*_DATE_RANGE_OPTIONS, "--fail-on-reject")
def load_prices(run: Run):
    """Reload the candles of a date range and recompute the daily changes."""
    return run.load(prices.run, "start", "end", "fail_on_reject")


@_register_command(*_SINGLE_DAY_OPTIONS)
def reload_candles(run: Run):
    """Reload one day of the raw price table."""
    return run.load(prices.reload_day, "day", "fail_on_reject")


@_register_command(*_DATE_RANGE_OPTIONS)
def load_candles_strictly(run: Run):
    """Reload only the days that have no bad response."""
    return run.load(prices.load_strictly, "start", "end").orderBy("committed", "ds")


@_register_command(*_DATE_RANGE_OPTIONS)
def backfill_prices(run: Run):
    """Add the missing candles of a date range and recompute the daily changes."""
    return run.load(prices.backfill, "start", "end").orderBy("ds", ascending=False)


@_register_command("--warehouse")
def refresh_changes(run: Run):
    """Recompute the daily changes from the raw price table."""
    return prices.refresh_changes(run.warehouse)


@_register_command("--warehouse", "--day")
def purge_day(run: Run):
    """Delete one day from the raw price table."""
    return prices.purge_day(run.warehouse, run.args.day)


@_register_command(*_FILE_OPTIONS, "--how")
def revise_prices(run: Run):
    """Apply a batch of refetched candles to the raw price table and the daily changes."""
    batch = run.input(schemas.REVISIONS)
    if run.args.how == "replace":
        return revisions.replace_by_key_sets(
            run.warehouse, batch
        ), prices.refresh_changes(run.warehouse)
    (revisions.upsert if run.args.how == "upsert" else revisions.append)(
        run.warehouse, batch
    )
    return (
        revisions.apply_incremental_revisions(run.warehouse, batch)
        .groupBy("change_type")
        .count()
    )


@_register_command(*_FILE_OPTIONS)
def record_versions(run: Run):
    """Rebuild the version history from the raw price table and a batch of revisions."""
    return revisions.rebuild_price_versions(run.warehouse, run.input(schemas.REVISIONS))


@_register_command(*_DATE_RANGE_OPTIONS, "--fail-on-reject")
def load_sentiment(run: Run):
    """Reload the sentiment of a date range."""
    return run.load(sentiment.run, "start", "end", "fail_on_reject")


@_register_command(*_SINGLE_DAY_OPTIONS)
def reload_sentiment(run: Run):
    """Reload the sentiment that one day's run covers."""
    return run.load(sentiment.reload_day, "day", "fail_on_reject")


@_register_command(*_DATE_RANGE_OPTIONS)
def backfill_sentiment(run: Run):
    """Add the missing sentiment of a date range."""
    return run.load(sentiment.backfill, "start", "end").orderBy("ds", ascending=False)


@_register_command("--warehouse")
def deduplicate_sentiments(run: Run):
    """Rebuild the clean sentiment table."""
    return maintenance.deduplicate_sentiments(
        run.warehouse, run.warehouse.sentiments.read()
    )


@_register_command(*_FILE_OPTIONS, "--symbols")
def load_ticks(run: Run):
    """Unpack a log of feed messages into single trades."""
    return ticks.run(run.warehouse, run.input(schemas.MESSAGES), run.symbols)


@_register_command("--warehouse")
def compact_bars(run: Run):
    """Rebuild the table of one bar per symbol and second."""
    return maintenance.compact_bars(run.warehouse, run.warehouse.bars.read())


@_register_command("--warehouse")
def screen_bars(run: Run):
    """Rebuild the tables of clean and of suspect bars."""
    return maintenance.validate_bars(run.warehouse, run.warehouse.bars.read())


@_register_command(*_FILE_OPTIONS, "--table", "--rename", "--new-ids")
def import_history(run: Run):
    """Fill an empty table with rows that were collected elsewhere, such as a document store's export."""
    template_df = run.table.read([]).drop(*["row_id"] if run.args.new_ids else [])
    source_df = run.input(template_df.withColumnsRenamed(run.field_names).schema)
    return maintenance.import_history(run.table, source_df.toDF(*template_df.columns))


@_register_command("--warehouse")
def list_tables(run: Run):
    """List the tables of the batch jobs and of the streams."""
    return "\n".join(run.tables)


@_register_command("--warehouse", "--table", "--output", "--format", "--rename")
def read_table(run: Run):
    """Show or export a table."""
    return run.table.read().withColumnsRenamed(run.field_names)


@_register_command("--warehouse", "--target")
def publish_collections(run: Run):
    """Publish prices, sentiment and bars as JSON documents under their readers' field names."""
    tables = run.warehouse.raw_prices, run.warehouse.sentiments, run.warehouse.bars
    return DocumentCollections(
        *(table.read().drop("at_time") for table in tables), run.args.target
    ).publish()


@_register_command("--warehouse", "--table")
def list_obsolete(run: Run):
    """List the paths that a table no longer reads."""
    return "\n".join(run.table.obsolete_paths())


@_register_command("stream", *_STREAMING_OPTIONS, "--symbols")
def stream(run: Run):
    """Start or resume a stream over trades or sentiment."""
    return run.follow(run.stream_job(run.args.stream, run.symbols))


@_register_command(*_STREAMING_OPTIONS)
def stream_revisions(run: Run):
    """Start or resume the stream that applies revisions to its own copy of the raw prices."""
    job = RevisionMerge(run.spark, run.warehouse.stream_path(_REVISION_STREAM))
    job.seed(run.warehouse.raw_prices.read())
    return run.follow(job)


@_register_command("query", "--data", "--output", "--format")
def query(run: Run):
    """Run a ready-made query over a data folder."""
    return catalog.get_queries()[run.args.query](run.spark, run.args.data)


@_register_command()
def list_queries(_: Run):
    """List the ready-made queries."""
    return "\n".join(
        f"{name}: {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in catalog.get_queries().items()
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quoteloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands:
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, output=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    result = args.command(Run(args, spark))
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output is None:
        result.show(truncate=False)
    elif args.format == "json":
        exports.append_documents(result, args.output)
    else:
        exports.append_rows(result, args.format, path=args.output)
