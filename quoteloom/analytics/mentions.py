"""Social mention reports. ``sentiments`` is the output of ``operators.sentiment.latest_mention_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.functions.numbers import (
    floor_to,
    zero_if_null,
    divide_if_positive,
    weighted_mean,
)
from quoteloom.functions.times import DAY, HOUR, utc_day
from quoteloom.operators import sentiment
from quoteloom.operators.prices import daily_window
from quoteloom.schemas import COUNTS, SCORES


def aggregate_daily_sentiment(sentiments: DataFrame) -> DataFrame:
    """Aggregate sentiment per symbol and day, weighting scores and the platform ratio by hourly mentions."""
    weighted_columns = (*SCORES, "twitter_reddit_ratio")
    daily_totals = sentiment.daily_totals(
        sentiments,
        *[weighted_mean(name, "mention").alias(name) for name in weighted_columns],
    )
    return daily_totals.select(
        "company", "utc_day", "records", *COUNTS, "tone", *weighted_columns
    )


def count_platform_disagreements(responses: DataFrame) -> DataFrame:
    """Count each symbol's timestamps where only one platform has data, and where the two have opposite polarity."""
    twitter = F.col("twitter")
    reddit = F.col("reddit")
    twitter_polarity, reddit_polarity = (
        F.signum(
            zero_if_null(platform["positive_mention"])
            - zero_if_null(platform["negative_mention"])
        )
        for platform in (twitter, reddit)
    )
    return (
        sentiment.explode_aligned_times(sentiment.judge_responses(responses))
        .groupBy("company")
        .agg(
            F.count("*").alias("all_times"),
            F.count_if(twitter.isNotNull() & reddit.isNotNull()).alias("both_times"),
            F.count_if(reddit.isNull()).alias("twitter_only"),
            F.count_if(twitter.isNull()).alias("reddit_only"),
            F.count_if(twitter_polarity * reddit_polarity < 0).alias("opposed_times"),
            F.sum(zero_if_null(twitter["mention"])).alias("twitter_mentions"),
            F.sum(zero_if_null(reddit["mention"])).alias("reddit_mentions"),
        )
    )


def detect_mention_spikes(
    sentiments: DataFrame,
    baseline_days: int = 14,
    min_mentions: int = 20,
    min_ratio: int = 3,
) -> DataFrame:
    """Return days when a symbol's mentions reach ``min_ratio`` times its mean over the preceding calendar days.

    Days with no data count as 0. Days without a full baseline period in the table are skipped.
    """
    first_day = sentiments.agg(utc_day(F.min("seconds_timestamp"))).scalar()
    mentions = F.col("mention")
    prior_mentions = F.col("earlier")
    baseline = prior_mentions / baseline_days
    return (
        sentiment.daily_totals(sentiments)
        .withColumn(
            "earlier",
            zero_if_null(
                F.sum(mentions).over(daily_window().rangeBetween(-baseline_days, -1))
            ),
        )
        .where(F.datediff("utc_day", first_day) >= baseline_days)
        .where(
            (mentions >= min_mentions)
            & (mentions * baseline_days >= prior_mentions * min_ratio)
        )
        .select(
            "company",
            "utc_day",
            mentions,
            baseline.alias("baseline"),
            divide_if_positive(mentions, baseline).alias("spike_ratio"),
            "tone",
        )
    )


def rank_trending_symbols(sentiments: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the most mentioned symbols over the trailing 24 hours, for each hour present in the input.

    A symbol's total changes only when an hour enters or leaves its window, so only those deltas are
    shuffled. The hours in between are forward-filled within the task that ranks them.
    """
    hour = floor_to("seconds_timestamp", HOUR)
    entry_delta = F.struct(hour.alias("since"), F.col("mention").alias("step"))
    exit_delta = F.struct(
        (hour + DAY).alias("since"), (-F.col("mention")).alias("step")
    )
    symbol_window = Window.partitionBy("company").orderBy("since")
    rolling_totals = (
        sentiments.select("company", F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("company", "since")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "mention_24h": F.sum("step").over(symbol_window),
                "until": F.lead("since").over(symbol_window) - HOUR,
            }
        )
        .where(F.col("mention_24h") > 0)
        .select(
            "company",
            "mention_24h",
            F.explode(F.sequence("since", "until", F.lit(HOUR))).alias("hour_start"),
        )
    )
    market_totals = (
        rolling_totals.groupBy("hour_start")
        .agg(F.sum("mention_24h").alias("all_mentions"))
        .join(
            sentiments.select(hour.alias("hour_start")).distinct(),
            "hour_start",
            "left_semi",
        )
    )
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("mention_24h"), "company"
    )
    mention_share = (F.col("mention_24h") / F.col("all_mentions")).alias(
        "mention_share"
    )
    return (
        rolling_totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(market_totals, "hour_start")
        .select("hour_start", "place", "company", "mention_24h", mention_share)
    )
