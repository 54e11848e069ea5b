"""Load landed candle responses into the raw price table, and daily changes into the processed table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import epoch_day, utc_day
from quoteloom.jobs.loading import LoadReport, quarantine_rejected_rows
from quoteloom.operators import candles, prices, requests
from quoteloom.runtime import materialize
from quoteloom.schemas import DAY_KEY, REQUEST_KEY
from quoteloom.sources import edits
from quoteloom.sources.landed import read_responses
from quoteloom.sources.symbols import Symbols
from quoteloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# The first day of the candle schedule.
SCHEDULE_START = dt.date(2021, 12, 12)


def run(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    start: dt.date | None = None,
    end: dt.date | None = None,
    file_format: str = "parquet",
    fail_on_reject: bool = False,
) -> tuple[LoadReport, LoadReport]:
    """Reload every day in the range that has a response, then recompute the processed table.

    Returns the load reports for the raw and processed tables.
    """
    responses = read_responses(warehouse.spark, responses_path, start, end, file_format)
    days = requests.get_response_dates(responses)
    raw_report = _load_days(warehouse, responses, symbols, days, fail_on_reject)
    return raw_report, refresh_changes(warehouse, reloaded=(symbols, days))


def reload_day(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    day: dt.date,
    file_format: str = "parquet",
    fail_on_reject: bool = False,
) -> LoadReport:
    """Overwrite one day's raw candles for the tracked symbols using their latest responses.

    A symbol with no valid response ends up with no candle. Other symbols and days are unaffected.
    """
    responses = read_responses(warehouse.spark, responses_path, day, day, file_format)
    return _load_days(warehouse, responses, symbols, [day], fail_on_reject)


def load_strictly(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    start: dt.date | None = None,
    end: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Reload only the days with no rejected responses; other days keep their existing rows.

    Returns each day's outcome (also saved to ``day_commits``) with its final row count in ``rows_after``.
    """
    responses = read_responses(warehouse.spark, responses_path, start, end, file_format)
    validated_df, _ = _validate_responses(
        warehouse, requests.latest_responses(responses, symbols)
    )
    response_dates = responses.select("ds").distinct()
    outcomes = materialize(
        validated_df.unionByName(response_dates, allowMissingColumns=True)
        .groupBy("ds")
        .agg(
            F.count("verdict").alias("responses"),
            F.count_if(candles.is_rejected()).alias("bad_responses"),
            F.min(F.when(candles.is_rejected(), F.col("company"))).alias(
                "first_bad_company"
            ),
        )
        .withColumn("committed", F.col("bad_responses") == 0)
    )
    valid_days = requests.get_response_dates(outcomes.where("committed"))
    _replace_days(
        warehouse, validated_df.where(F.col("ds").isin(valid_days)), symbols, valid_days
    )
    edits.upsert(warehouse.day_commits, outcomes, ["ds"])

    raw_table = warehouse.raw_prices
    stored_df = raw_table.read(raw_table.slices_touched_by(outcomes, F.unix_date("ds")))
    row_counts = stored_df.groupBy(utc_day("day_timestamp").alias("ds")).agg(
        F.count("*").alias("rows_after")
    )
    return outcomes.join(row_counts, "ds", "left").fillna({"rows_after": 0})


def backfill(
    warehouse: Warehouse,
    responses_path: str,
    symbols: Symbols,
    start: dt.date = SCHEDULE_START,
    end: dt.date | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Append the candles missing from the raw table in a date range. ``end`` defaults to the latest response date.

    Existing raw rows are never modified. Returns, per ``ds``, the number of requests that were ``present``,
    ``loaded``, ``no_data``, ``rejected`` or ``unanswered``, along with ``volume_loaded``.
    """
    responses = read_responses(warehouse.spark, responses_path, start, end, file_format)
    end = end or requests.get_response_date_range(responses)[1]
    raw_table = warehouse.raw_prices
    stored_keys = raw_table.read(requests.epoch_day_range(start, end)).select(
        "company", utc_day("day_timestamp").alias("ds")
    )
    present_keys = materialize(symbols.keep(stored_keys.distinct()))
    pending_responses = requests.latest_responses(responses, symbols).join(
        present_keys, REQUEST_KEY, "left_anti"
    )
    validated_df, _ = _validate_responses(warehouse, pending_responses)
    log.info(
        "Backfilled %d candles",
        raw_table.append(
            edits.with_row_ids(
                candles.extract_candles(validated_df), raw_table, DAY_KEY
            )
        ),
    )
    refresh_changes(warehouse)

    outcomes = requests.summarize_daily_outcomes(
        requests.build_calendar(warehouse.spark, start, end),
        symbols,
        present_keys,
        validated_df,
        loaded=F.count_if(F.col("verdict") == "ok"),
        no_data=F.count_if(F.col("verdict") == "no_data"),
        rejected=F.count_if(candles.is_rejected()),
        volume_loaded=F.sum("v"),
    )
    return outcomes.select(
        "ds", "present", "loaded", "no_data", "rejected", "unanswered", "volume_loaded"
    )


def refresh_changes(
    warehouse: Warehouse,
    raw_df: DataFrame | None = None,
    reloaded: tuple[Symbols, list[dt.date]] | None = None,
) -> LoadReport:
    """Recompute and write all day-over-day changes from ``raw_df``, which defaults to the warehouse's raw table.

    A processed row is replaced only if both its company and its day appear in the result, so a day purged
    from the raw table keeps its processed rows. The symbols and days in ``reloaded`` are added to the
    overwrite scope, so a candle removed by a reload does not leave a stale row.
    """
    raw_df = warehouse.raw_prices.read() if raw_df is None else raw_df
    latest_df = prices.latest_candles(raw_df, F.count("*").alias("copies"))
    latest_df, report = quarantine_rejected_rows(
        warehouse.incomplete_prices,
        latest_df,
        ~prices.is_complete(),
        "row_id",
        stands_for=F.col("copies"),
    )
    if not report.read and reloaded is None:
        log.info("The raw price table is empty")
        return report

    processed_table = warehouse.daily_prices
    complete_df = latest_df.where(prices.is_complete())
    companies = complete_df.select("company")
    days = processed_table.slices_touched_by(complete_df)
    if reloaded is not None:
        companies = companies.union(reloaded[0].frame)
        days = [*days, *map(epoch_day, reloaded[1])]
    report = report.after(
        edits.replace_rows(
            processed_table,
            days,
            Symbols(companies).drop,
            prices.daily_changes(latest_df),
        )
    )
    log.info("Processed prices: %s", report)
    return report


def purge_day(
    warehouse: Warehouse, day: dt.date, symbols: Symbols | None = None
) -> int:
    """Delete one day's raw candles for ``symbols`` (all symbols by default) and return the number deleted."""
    deleted_count = edits.delete_days(
        warehouse.raw_prices, [epoch_day(day)], symbols
    ).deleted
    log.info("Deleted %d raw candles of %s", deleted_count, day)
    return deleted_count


def _validate_responses(
    warehouse: Warehouse, responses: DataFrame, fail_on_reject: bool = False
) -> tuple[DataFrame, LoadReport]:
    validated_df = candles.validate_responses(responses)
    return quarantine_rejected_rows(
        warehouse.rejected_candles,
        validated_df,
        candles.is_rejected(),
        "response_id",
        fail_on_reject,
    )


def _load_days(
    warehouse: Warehouse,
    responses: DataFrame,
    symbols: Symbols,
    days: list[dt.date],
    fail_on_reject: bool,
) -> LoadReport:
    validated_df, report = _validate_responses(
        warehouse, requests.latest_responses(responses, symbols), fail_on_reject
    )
    report = report.after(_replace_days(warehouse, validated_df, symbols, days))
    log.info("Raw prices, %d days: %s", len(days), report)
    return report


def _replace_days(
    warehouse: Warehouse, validated_df: DataFrame, symbols: Symbols, days: list[dt.date]
) -> edits.ChangeCounts:
    """Atomically replace the symbols' raw candles for ``days``, so a failure cannot leave a day deleted but not reloaded."""
    raw_table = warehouse.raw_prices
    new_rows = edits.with_row_ids(
        candles.extract_candles(validated_df), raw_table, DAY_KEY
    )
    return edits.replace_rows(raw_table, map(epoch_day, days), symbols.drop, new_rows)
