"""Daily price series.

Each series is first deduplicated to one row per symbol and day. A symbol's row count is then bounded by the
number of calendar days, so per-symbol windows stay small however skewed the stored table is.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteloom.functions.numbers import all_of, zero_if_null
from quoteloom.functions.times import to_iso_date, utc_day
from quoteloom.operators.latest import latest_per_key, deduplicate_by_id
from quoteloom.operators.ordered import preceding_sum, preceding_value, with_preceding
from quoteloom.runtime import materialize
from quoteloom.schemas import DAY_KEY, DIFFS, MEASURES

TRADING_DAYS_PER_YEAR = 252
# Minimum number of returns required to report statistics for a symbol or pair.
MIN_RETURNS = 30


def daily_window() -> WindowSpec:
    """Return a per-symbol window ordered by ``utc_day``. Range frames over it count calendar days."""
    return Window.partitionBy("company").orderBy(F.unix_date("utc_day"))


def latest_candles(raw: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the last written candle for each symbol and day, with ``extra_aggs`` computed over that day's rows."""
    return latest_per_key(raw, DAY_KEY, "row_id", *extra_aggs)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each symbol and day."""
    return latest_per_key(revisions, DAY_KEY, "revision_id")


def is_complete() -> Column:
    return all_of(F.col(name).isNotNull() for name in MEASURES)


def candle_fault_conditions() -> dict[str, Column]:
    """Return the failure condition of each row-level candle check. A condition is null if all its inputs are null."""
    low, high = F.col("l"), F.col("h")
    return {
        "null": ~is_complete(),
        "nonpositive": (F.least("c", "o", low, high) <= 0) | (F.col("v") < 0),
        "range": (low > high)
        | (F.least("o", "c") < low)
        | (F.greatest("o", "c") > high),
    }


def closes(raw: DataFrame) -> DataFrame:
    """Return the latest candles that have a positive close, keyed by ``company`` and ``utc_day``."""
    valid_candles = latest_candles(raw).where(F.col("c") > 0)
    return valid_candles.select(
        "company", utc_day("day_timestamp").alias("utc_day"), *MEASURES
    )


def with_returns(daily_closes: DataFrame) -> DataFrame:
    """Add ``day_return``: the close divided by the previous close, minus 1. It is null on a symbol's first day."""
    return daily_closes.withColumn(
        "day_return", F.col("c") / F.lag("c").over(daily_window()) - 1
    )


def returns(daily_closes: DataFrame) -> DataFrame:
    """Add ``day_return`` and drop the rows where it is null."""
    return with_returns(daily_closes).where(F.col("day_return").isNotNull())


def with_market_return(daily_returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the day's mean return. The aggregate has one row per day, so it is broadcast."""
    market_returns = daily_returns.groupBy("utc_day").agg(
        F.avg("day_return").alias("market_return")
    )
    return daily_returns.join(F.broadcast(market_returns), "utc_day", "left")


def relative_change(current: Column, previous: Column) -> Column:
    """Compute ``1 - current / previous``. Unlike a return, this is negative for an increase.

    The smallest normal double is added to the divisor. The result is therefore huge or infinite when the
    previous value is 0, as it is for a symbol's first row.
    """
    return 1 - F.try_divide(current, previous + sys.float_info.min)


def with_previous_measures(candles: DataFrame) -> DataFrame:
    """Add ``previous_<measure>`` columns: the symbol's last preceding non-null value, however old, or 0 if none."""
    window = (
        Window.partitionBy("company")
        .orderBy("day_timestamp")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return candles.withColumns(
        {
            f"previous_{name}": zero_if_null(
                F.last(name, ignorenulls=True).over(window)
            )
            for name in MEASURES
        }
    )


def _change_columns() -> list[Column]:
    return [
        relative_change(F.col(name), F.col(f"previous_{name}")).alias(f"{name}_diff")
        for name in MEASURES
    ]


def daily_changes(candles: DataFrame) -> DataFrame:
    """Build the processed table: complete candles with each measure's change from the symbol's previous candle."""
    df = with_previous_measures(candles.where(is_complete()))
    return df.select(
        *DAY_KEY,
        to_iso_date("day_timestamp").alias("price_date"),
        *MEASURES,
        *_change_columns(),
    )


def build_revision_changeset(processed: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the rows to ``insert``, ``update`` or ``delete`` to apply ``revisions`` to a processed table.

    Only revised symbols are recomputed. Revising a day also affects the next day's change columns, and a
    revision with a null measure deletes its day.
    """
    current_revisions = latest_revisions(revisions)
    revised = current_revisions.select(
        *DAY_KEY,
        F.struct(
            *[F.when(is_complete(), F.col(name)).alias(name) for name in MEASURES]
        ).alias("new"),
    )
    existing = processed.join(current_revisions, "company", "left_semi").select(
        *DAY_KEY, F.struct(*MEASURES, *DIFFS).alias("old")
    )
    new, old = F.col("new"), F.col("old")
    effective_measures = {
        name: F.when(new.isNull(), old[name]).otherwise(new[name]) for name in MEASURES
    }
    merged = with_previous_measures(
        existing.join(revised, DAY_KEY, "full").withColumns(effective_measures)
    )
    change_type = (
        F.when(old.isNull() & is_complete(), "insert")
        .when(old.isNotNull() & ~is_complete(), "delete")
        .when(old != F.struct(*MEASURES, *DIFFS), "update")
    )
    return (
        merged.select(*DAY_KEY, "old", *MEASURES, *_change_columns())
        .select(*DAY_KEY, change_type.alias("change_type"), *MEASURES, *DIFFS)
        .where(F.col("change_type").isNotNull())
    )


def version_history(raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """Number the distinct versions of each candle: its stored rows by ID, then its revisions by ID.

    Consecutive rows with identical measures count as one version.
    """

    def to_history_rows(df: DataFrame, id_col: str, is_revision: bool) -> DataFrame:
        source_cols = [
            F.lit(is_revision).alias("revised"),
            F.col(id_col).alias("source_id"),
        ]
        return df.select(*DAY_KEY, *source_cols, F.struct(*MEASURES).alias("candle"))

    order_cols = ["revised", "source_id"]
    revision_rows = to_history_rows(
        deduplicate_by_id(revisions, "revision_id"), "revision_id", True
    )
    history = to_history_rows(raw, "row_id", False).unionByName(revision_rows)
    lagged = with_preceding(
        history, DAY_KEY, order_cols, before=preceding_value("candle")
    )
    versions = materialize(
        lagged.where(~F.col("candle").eqNullSafe(F.col("before"))).drop("before")
    )
    version_counts = versions.groupBy(*DAY_KEY).agg(F.count("*").alias("versions"))
    version_number = zero_if_null("earlier") + 1
    return (
        with_preceding(versions, DAY_KEY, order_cols, earlier=preceding_sum(F.lit(1)))
        .join(version_counts, DAY_KEY)
        .select(
            *DAY_KEY,
            version_number.cast("int").alias("version_number"),
            F.when(F.col("revised"), "revision").otherwise("stored").alias("origin"),
            "source_id",
            "candle.*",
            (version_number == F.col("versions")).alias("is_current"),
        )
    )
