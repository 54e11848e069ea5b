"""Market-wide statistics and per-symbol risk metrics. Takes the output of ``operators.prices.closes``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import floor_div, pearson, slope
from quoteloom.operators import prices
from quoteloom.operators.ordered import with_row_index
from quoteloom.operators.prices import MIN_RETURNS, TRADING_DAYS_PER_YEAR
from quoteloom.runtime import materialize


def rank_top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top ``gainers``, ``losers`` and most ``active`` symbols by turnover.

    Spark keeps only each task's ``top_n`` rows per leaderboard before the shuffle.
    """
    day_return = F.col("day_return")
    turnover = F.col("c") * F.col("v")
    leaderboards = {
        "gainers": (day_return > 0, day_return, -day_return),
        "losers": (day_return < 0, day_return, day_return),
        "active": (F.col("v") > 0, turnover, -turnover),
    }
    entries = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("board"),
                score.alias("score"),
                sort_key.alias("order"),
            ),
        )
        for name, (condition, score, sort_key) in leaderboards.items()
    ]
    rank_window = Window.partitionBy("utc_day", "board").orderBy("order", "company")
    return (
        prices.with_returns(closes)
        .select("utc_day", "company", F.inline(F.array(*entries)))
        .where(F.col("board").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("utc_day", "board", "place", "company", "score")
    )


def compute_breadth_index(closes: DataFrame) -> DataFrame:
    """Compute an equal-weighted index (base 100), with daily advance/decline counts and the exact median return."""
    returns = materialize(
        prices.returns(closes).select("utc_day", "company", "day_return")
    )
    day_return = F.col("day_return")
    daily_stats = returns.groupBy("utc_day").agg(
        F.count_if(day_return > 0).alias("advancers"),
        F.count_if(day_return < 0).alias("decliners"),
        F.count_if(day_return == 0).alias("unchanged"),
        F.avg(day_return).alias("mean_return"),
    )
    # Compute the median by rank: the built-in median would hold a whole day's returns in one task's memory.
    last_index = F.col("advancers") + F.col("decliners") + F.col("unchanged") - 1
    median_rows = (
        with_row_index(returns, ["utc_day"], ["day_return", "company"])
        .join(F.broadcast(daily_stats), "utc_day")
        .where(F.abs(2 * F.col("place") - last_index) <= 1)
    )
    # An unpartitioned window is safe here because only one row per day remains.
    cumulative_window = Window.orderBy("utc_day")
    return (
        median_rows.groupBy(*daily_stats.columns)
        .agg(F.avg(day_return).alias("median_return"))
        .withColumn(
            "advance_line",
            F.sum(F.col("advancers") - F.col("decliners")).over(cumulative_window),
        )
        .withColumn(
            "index_level",
            100 * F.product(1 + F.col("mean_return")).over(cumulative_window),
        )
    )


def compute_betas(closes: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the equal-weighted market return."""
    beta = slope("day_return", "market_return")
    return (
        prices.with_market_return(prices.returns(closes))
        .groupBy("company")
        .agg(
            F.count("*").alias("return_days"),
            beta.alias("beta"),
            (F.avg("day_return") - beta * F.avg("market_return")).alias("alpha"),
            F.pow(pearson("day_return", "market_return"), 2).alias("r_squared"),
        )
        .where(F.col("return_days") >= MIN_RETURNS)
    )


def compute_value_at_risk(closes: DataFrame) -> DataFrame:
    """Compute each symbol's historical 95% value at risk, expected shortfall and annualized volatility."""
    rank_window = Window.partitionBy("company").orderBy("day_return")
    tail_size = floor_div(F.count("*").over(Window.partitionBy("company")) + 19, 20)
    tail_return = F.when(
        F.row_number().over(rank_window) <= tail_size, F.col("day_return")
    )
    return (
        prices.returns(closes)
        .withColumn("tail_return", tail_return)
        .groupBy("company")
        .agg(
            F.count("*").alias("return_days"),
            (0 - F.max("tail_return")).alias("var_95"),
            (0 - F.avg("tail_return")).alias("shortfall_95"),
            (F.stddev_samp("day_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "annual_volatility"
            ),
        )
        .where(F.col("return_days") >= MIN_RETURNS)
    )
