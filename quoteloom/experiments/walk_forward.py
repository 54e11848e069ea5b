"""Walk-forward training, tuning and backtesting of return models, one month at a time.

The models are ridge regressions, whose sufficient statistics are sums of cross products. A single
aggregation computes these per month, and the model for any month and penalty is fitted by adding them up,
so the whole search takes two passes over the examples regardless of the number of models.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.experiments.features import (
    MAX_MOVE,
    PRICE_FEATURES,
    SENTIMENT_FEATURES,
    build_daily_features,
)
from quoteloom.functions.numbers import clip, zero_if_null, pearson, divide_if_positive
from quoteloom.operators.prices import TRADING_DAYS_PER_YEAR
from quoteloom.runtime import materialize
from quoteloom.schemas import DATE, DOUBLE, LONG, STRING
from quoteloom.sources.landed import create_dataframe

EXPERIMENTS = {
    "price": PRICE_FEATURES,
    "sentiment": SENTIMENT_FEATURES,
    "price_and_sentiment": PRICE_FEATURES + SENTIMENT_FEATURES,
}
PENALTIES = (10.0, 1.0, 0.1, 0.001)

_MODEL_FIELDS = {
    "experiment": STRING,
    "test_month": DATE,
    "penalty": DOUBLE,
    "training_examples": LONG,
}


class _MonthlyStats(NamedTuple):
    """One month's statistics. ``products`` is the cross-product matrix of the features and the target (last)."""

    start: dt.date
    examples: int
    products: np.ndarray


def _compute_monthly_stats(
    examples: DataFrame, feature_names: Sequence[str]
) -> Iterator[_MonthlyStats]:
    cols = [*map(F.col, feature_names), clip(F.col("day_return"), -MAX_MOVE, MAX_MOVE)]
    sum_exprs = [F.sum(x * y) for x, y in combinations_with_replacement(cols, 2)]
    for start, count, *sums in sorted(
        examples.groupBy("test_month").agg(F.count("*"), *sum_exprs).collect()
    ):
        upper = np.zeros((len(cols), len(cols)))
        upper[np.triu_indices(len(cols))] = sums
        yield _MonthlyStats(start, count, upper + np.triu(upper, 1).T)


def _fit_ridge(
    products: np.ndarray, feature_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights for the selected features, with no intercept and a penalty proportional to each feature's scale."""
    indices = np.flatnonzero(feature_mask & (products.diagonal()[:-1] > 0))
    gram = products[np.ix_(indices, indices)]
    weights = np.zeros(len(feature_mask))
    weights[indices] = np.linalg.solve(
        gram + penalty * np.diag(gram.diagonal()), products[indices, -1]
    )
    return weights


def _squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    residual_coeffs = np.append(weights, -1)
    return residual_coeffs @ products @ residual_coeffs


def _fit_monthly_models(
    months: list[_MonthlyStats], feature_mask: np.ndarray, penalties: Sequence[float]
) -> Iterator[tuple]:
    """For each month from the third on, tune the penalty on the previous month, then refit on all prior months."""
    for i in range(2, len(months)):
        training, validation = (
            sum(month.products for month in months[: i - 1]),
            months[i - 1].products,
        )
        errors = [
            _squared_error(validation, _fit_ridge(training, feature_mask, penalty))
            for penalty in penalties
        ]
        penalty = penalties[int(np.argmin(errors))]
        example_count = sum(month.examples for month in months[:i])
        yield months[i].start, penalty, example_count, *_fit_ridge(
            training + validation, feature_mask, penalty
        ).tolist()


def _backtest_predictions(predictions: DataFrame) -> DataFrame:
    predicted = F.col("predicted")
    actual = F.col("day_return")
    portfolio_return = F.col("earned")
    daily_metrics = predictions.groupBy(*_MODEL_FIELDS, "utc_day").agg(
        F.count("*").alias("examples"),
        F.count_if(predicted != 0).alias("positions"),
        F.count_if(predicted * actual > 0).alias("hits"),
        pearson(predicted, actual).alias("correlation"),
        zero_if_null(
            divide_if_positive(F.sum(predicted * actual), F.sum(F.abs(predicted)))
        ).alias("earned"),
    )
    monthly_metrics = daily_metrics.groupBy(*_MODEL_FIELDS).agg(
        F.sum("examples").alias("examples"),
        divide_if_positive(F.sum("hits"), F.sum("positions")).alias("hit_rate"),
        F.avg("correlation").alias("correlation"),
        (F.product(1 + portfolio_return) - 1).alias("month_return"),
        (
            divide_if_positive(F.avg(portfolio_return), F.stddev_samp(portfolio_return))
            * math.sqrt(TRADING_DAYS_PER_YEAR)
        ).alias("sharpe"),
    )
    cumulative_window = Window.partitionBy("experiment").orderBy("test_month")
    rank_window = Window.partitionBy("test_month").orderBy(
        F.round("month_return", 9).desc()
    )
    return monthly_metrics.withColumns(
        {
            "growth": F.product(1 + F.col("month_return")).over(cumulative_window),
            "place": F.rank().over(rank_window),
        }
    )


def search(
    closes: DataFrame,
    sentiments: DataFrame,
    experiments: Mapping[str, Sequence[str]] = EXPERIMENTS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return out-of-sample metrics per experiment and month, using models trained only on earlier months.

    Each day, one unit of capital is allocated across the symbols, long or short, in proportion to their
    predicted returns. ``month_return`` compounds the daily portfolio returns, ``growth`` compounds the monthly
    returns, and ``place`` ranks the experiments within the month. ``hit_rate`` and ``correlation`` compare
    predicted and actual returns.
    """
    feature_names = sorted(
        {name for feature_set in experiments.values() for name in feature_set}
    )
    examples = materialize(
        build_daily_features(closes, sentiments)
        .where(F.col("day_return").isNotNull())
        .select(
            "utc_day",
            F.trunc("utc_day", "month").alias("test_month"),
            "day_return",
            *feature_names,
        )
    )
    months = list(_compute_monthly_stats(examples, feature_names))
    model_rows = [
        (experiment, *model)
        for experiment, feature_set in experiments.items()
        for model in _fit_monthly_models(
            months, np.isin(feature_names, feature_set), penalties
        )
    ]
    weight_fields = {f"{name}_weight": DOUBLE for name in feature_names}
    models = create_dataframe(
        closes.sparkSession,
        model_rows,
        schemas.columns(**_MODEL_FIELDS, **weight_fields),
    )
    predicted = sum(
        F.col(name) * F.col(weight_name)
        for name, weight_name in zip(feature_names, weight_fields)
    )
    return _backtest_predictions(
        examples.join(F.broadcast(models), "test_month").withColumn(
            "predicted", predicted
        )
    )
