"""Approximate aggregations using bounded-size sketches. Each task builds its own, so only sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.times import explode_periods, utc_day
from quoteloom.operators.bars import turnover
from quoteloom.operators.trades import delay_ms
from quoteloom.schemas import SECOND_KEY

# A KLL sketch of this size retains actual input values, with a rank error within 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384
# Each key's sketches are merged in this many intermediate groups before the final merge.
_MERGE_FAN_IN = 64
# 2**15 registers estimate a distinct count with a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# With this many counters, the count error is less than 0.1% of the total row count.
_MAX_SYMBOLS_TRACKED = 4_096


def _build_quantile_sketches(df: DataFrame, key: str, value_type: str) -> DataFrame:
    """Compute the row ``count``, maximum (``greatest``) and KLL ``sketch`` of the ``value`` column per ``key``."""
    sketch = F.call_function(
        f"kll_sketch_agg_{value_type}", "value", F.lit(_QUANTILE_SKETCH_SIZE)
    )
    partials = df.withColumn("part", F.spark_partition_id() % _MERGE_FAN_IN).groupBy(
        key, "part"
    )
    partials = partials.agg(
        F.count("*").alias("count"),
        F.max("value").alias("greatest"),
        sketch.alias("sketch"),
    )
    return _merged(partials, key, value_type)


def _merged(sketches: DataFrame, key: str, value_type: str) -> DataFrame:
    sketch = F.call_function(
        f"kll_merge_agg_{value_type}", "sketch", F.lit(_QUANTILE_SKETCH_SIZE)
    )
    summary_aggs = F.sum("count").alias("count"), F.max("greatest").alias("greatest")
    return sketches.groupBy(key).agg(*summary_aggs, sketch.alias("sketch"))


def _extract_quantiles(value_type: str, **probabilities: float) -> list[Column]:
    quantiles = F.call_function(
        f"kll_sketch_get_quantile_{value_type}",
        "sketch",
        F.lit(list(probabilities.values())),
    )
    return [
        F.when(F.col("greatest").isNotNull(), quantiles)[index].alias(name)
        for index, name in enumerate(probabilities)
    ]


def compute_latency_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 trade-to-arrival latency per symbol, in milliseconds with full 64-bit precision."""
    sketches = _build_quantile_sketches(
        trades.select("company", delay_ms().alias("value")), "company", "bigint"
    )
    quantiles = _extract_quantiles("bigint", p50_ms=0.5, p95_ms=0.95, p99_ms=0.99)
    return sketches.select("company", F.col("count").alias("trades"), *quantiles)


def compute_turnover_quantiles(bars: DataFrame) -> DataFrame:
    """Compute bar turnover quantiles and the maximum per day, and overall (``all``) by merging the daily sketches."""
    traded_bars = bars.where((F.col("price") > 0) & (F.col("volume") > 0))
    bar_turnover = traded_bars.select(
        utc_day("seconds_timestamp").alias("utc_day"), turnover().alias("value")
    )
    daily_sketches = _build_quantile_sketches(bar_turnover, "utc_day", "double")
    period_names = F.array_compact(
        F.array(F.col("utc_day").cast("string"), F.lit("all"))
    )
    return _merged(
        daily_sketches.withColumn("period_name", F.explode(period_names)),
        "period_name",
        "double",
    ).select(
        "period_name",
        F.col("count").alias("bars"),
        *_extract_quantiles("double", p50=0.5, p90=0.9, p99=0.99),
        F.col("greatest").alias("max_turnover"),
    )


def build_daily_coverage_sketches(bars: DataFrame) -> DataFrame:
    """Build daily bar counts and mergeable HyperLogLog sketches of distinct symbols and symbol-seconds."""
    return bars.groupBy(utc_day("seconds_timestamp").alias("utc_day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("company"), _HLL_LG_CONFIG_K).alias("companies"),
        F.hll_sketch_agg(F.xxhash64(*SECOND_KEY), _HLL_LG_CONFIG_K).alias(
            "company_seconds"
        ),
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count, self-unioning the sketch because an unmerged one's estimate depends on row order."""
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def estimate_coverage(
    sketches: DataFrame, period_kinds: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Estimate the feed's distinct symbols and symbol-seconds per period, using only the daily sketches."""
    estimates = [
        _estimate_distinct_count(name).alias(name)
        for name in ("companies", "company_seconds")
    ]
    return (
        sketches.select("*", explode_periods("utc_day", period_kinds))
        .groupBy("period_kind", "period_start")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def find_heavy_hitter_symbols(bars: DataFrame) -> DataFrame:
    """Find symbols with at least 1% of a day's bars. False positives are possible, but none below 0.5%."""
    # The threshold lies between 0.5% and 1%, with a margin on each side that exceeds the sketch's error bound.
    threshold = 0.0075
    top_symbols = F.call_function(
        "approx_top_k",
        F.col("company"),
        F.lit(int(1 / threshold) * 2),
        F.lit(_MAX_SYMBOLS_TRACKED),
    )
    return (
        bars.groupBy(utc_day("seconds_timestamp").alias("utc_day"))
        .agg(top_symbols.alias("top"), F.count("*").alias("day_rows"))
        .select(
            "utc_day", F.inline("top").alias("company", "estimated_rows"), "day_rows"
        )
        .where(F.col("estimated_rows") >= F.col("day_rows") * threshold)
    )
