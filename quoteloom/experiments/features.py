"""Feature engineering for predictive models. Each day's features use only rows dated before that day."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.numbers import clip, zero_if_null
from quoteloom.operators import prices, sentiment
from quoteloom.operators.prices import daily_window
from quoteloom.runtime import materialize_with_metrics

PRICE_FEATURES = ("last_return", "week_return", "month_return", "month_move")
SENTIMENT_FEATURES = ("last_tone", "week_tone", "mention_surprise")
VOLUME_FEATURES = (
    "last_volume",
    "week_volume",
    "quarter_volume",
    "last_move",
    "mention_surprise",
)

# Tone is smoothed with this many neutral pseudo-mentions, so that a few posts cannot produce an extreme value.
_PRIOR_MENTIONS = 5
# Returns are clipped to this size. Larger moves are mostly unadjusted splits or bad closes, and would dominate a fit.
MAX_MOVE = 0.15


def build_daily_features(closes: DataFrame, sentiments: DataFrame) -> DataFrame:
    """Return one row per close with ``day_return``, ``previous_v``, ``usual_log_volume`` and all features.

    Features that cannot be computed from the history, such as sentiment for a symbol with no mentions, default to 0.
    """
    daily_mentions = sentiment.daily_totals(sentiments).select(
        "company", "utc_day", "mention", "net_mention"
    )

    def trailing_sum(days: int, col_name: str) -> Column:
        return zero_if_null(
            F.sum(col_name).over(daily_window().rangeBetween(-days, -1))
        )

    def trailing_mentions(days: int) -> Column:
        return F.greatest(trailing_sum(days, "mention"), F.lit(0))

    def trailing_tone(days: int) -> Column:
        return clip(
            trailing_sum(days, "net_mention")
            / (trailing_mentions(days) + _PRIOR_MENTIONS),
            -1,
            1,
        )

    with_sentiment = (
        closes.select("company", "utc_day", "c", "v")
        .unionByName(daily_mentions, allowMissingColumns=True)
        .withColumns(
            {
                "last_tone": trailing_tone(1),
                "week_tone": trailing_tone(7),
                "mention_surprise": F.log1p(trailing_mentions(1))
                - F.log1p(trailing_mentions(7) / 7),
            }
        )
        .where(F.col("c").isNotNull())
    )

    def trailing_mean(num_rows: int, value: Column) -> Column:
        return F.avg(value).over(daily_window().rowsBetween(-num_rows, -1))

    clipped_return = clip(F.col("day_return"), -MAX_MOVE, MAX_MOVE)
    log_volume = F.log("v")
    baseline_log_volume = trailing_mean(20, log_volume)
    price_volume_features = {
        "last_return": trailing_mean(1, clipped_return),
        "week_return": trailing_mean(5, clipped_return),
        "month_return": trailing_mean(20, clipped_return),
        "last_move": trailing_mean(1, F.abs(clipped_return)),
        "month_move": trailing_mean(20, F.abs(clipped_return)),
        "last_volume": trailing_mean(1, log_volume) - baseline_log_volume,
        "week_volume": trailing_mean(5, log_volume) - baseline_log_volume,
        "quarter_volume": trailing_mean(60, log_volume) - baseline_log_volume,
    }
    return prices.with_returns(with_sentiment).select(
        "company",
        "utc_day",
        "day_return",
        "v",
        F.lag("v").over(daily_window()).alias("previous_v"),
        baseline_log_volume.alias("usual_log_volume"),
        *SENTIMENT_FEATURES,
        *[
            zero_if_null(value).alias(name)
            for name, value in price_volume_features.items()
        ],
    )


def prepare_time_holdout(
    df: DataFrame, holdout_fraction: Fraction
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a predicate that selects the holdout rows.

    The holdout covers the latest ``holdout_fraction`` of the distinct days, rounded up.
    """
    df, metrics = materialize_with_metrics(
        df, days=F.sort_array(F.collect_set(F.unix_date("utc_day")))
    )
    days = metrics["days"]
    return df, F.unix_date("utc_day") >= (
        days[-math.ceil(len(days) * holdout_fraction)] if days else 0
    )
