"""One-second bars: the last price and total volume per symbol and second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import composite_sort_key, sorted_median
from quoteloom.functions.times import DAY, to_epoch_day
from quoteloom.operators.ordered import with_neighbours
from quoteloom.schemas import SECOND_KEY

BAR_ORDER = ["seconds_timestamp", "row_id"]


def aggregate_second_bars(trades: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate trades into one-second bars, taking the last price by arrival order rather than by trade time."""
    return trades.groupBy(*group_columns, *SECOND_KEY).agg(
        F.max_by("price", composite_sort_key("msg_seq", "list_index", 32)).alias(
            "price"
        ),
        F.sum("volume").alias("volume"),
    )


def merge_fragments(bars: DataFrame, written_order: str) -> DataFrame:
    """Merge bars per symbol and second into the last non-null price written, total volume and ``fragments`` count."""
    priced_order = F.when(F.col("price").isNotNull(), F.col(written_order))
    return bars.groupBy(*SECOND_KEY).agg(
        F.max_by("price", priced_order).alias("price"),
        F.sum("volume").alias("volume"),
        F.count("*").alias("fragments"),
    )


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Return the bars with a positive price."""
    return bars.where(F.col("price") > 0)


def intraday_order() -> Column:
    """Return a sort key that orders bars within a UTC day by time, then by write order."""
    return composite_sort_key(
        F.pmod("seconds_timestamp", F.lit(DAY)).cast("int"), "row_id", 64
    )


def last_price() -> Column:
    """Return an aggregate expression for the last bar's price. The group must lie within one UTC day."""
    return F.max_by("price", intraday_order())


def ohlc(order_by: Column | str) -> list[Column]:
    """Return aggregate expressions for the open, high, low and close of a group of bars."""
    open_price = F.min_by("price", order_by)
    close_price = F.max_by("price", order_by)
    return [
        open_price.alias("o"),
        F.max("price").alias("h"),
        F.min("price").alias("l"),
        close_price.alias("c"),
    ]


def turnover() -> Column:
    return F.col("price") * F.col("volume")


def suspect_bars(
    bars: DataFrame,
    window_radius: int = 5,
    min_neighbours: int = 4,
    band: tuple[float, float] = (0.9, 1.1),
) -> DataFrame:
    """Return the bars that fail price quality checks, each with a ``reason``.

    ``no_price`` means the price is null or not positive. ``spike`` means its ratio to ``local_median`` is outside
    ``band``. The median covers the ``window_radius`` priced bars on either side within the same day.
    """
    priced = filter_priced_bars(bars).withColumn(
        "day", to_epoch_day("seconds_timestamp")
    )
    windowed = with_neighbours(
        priced, ["company", "day"], BAR_ORDER, "price", window_radius
    )
    low, high = band
    price = F.col("price")
    # The median lies between the min and max, so this prefilter rules out most bars without sorting their neighbours.
    is_candidate = (price / F.array_min("neighbours") > high) | (
        price / F.array_max("neighbours") < low
    )
    spikes = (
        windowed.where(is_candidate)
        .withColumn("neighbours", F.sort_array(F.array_compact("neighbours")))
        .withColumn("local_median", sorted_median(F.col("neighbours")))
        .where(
            (F.size("neighbours") >= min_neighbours)
            & ~(price / F.col("local_median")).between(low, high)
        )
        .select(*bars.columns, "local_median", F.lit("spike").alias("reason"))
    )
    unpriced = bars.where(price.isNull() | (price <= 0)).withColumn(
        "reason", F.lit("no_price")
    )
    return spikes.unionByName(unpriced, allowMissingColumns=True)
