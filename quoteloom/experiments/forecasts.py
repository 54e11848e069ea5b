"""Next-day forecasts from Spark ML models, trained on earlier days and evaluated on the latest 20% of days."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.experiments import features
from quoteloom.functions.numbers import clip
from quoteloom.runtime import run_concurrently
from quoteloom.sources.files import Folder

log = logging.getLogger(__name__)

HOLDOUT_FRACTION = Fraction(1, 5)
_ROC_BINS = 100_000
# Clipping the margin keeps probabilities strictly between 0 and 1, and volumes finite, for any feature values.
_MAX_MARGIN = 20


@dataclass(frozen=True)
class Forecast:
    """Holdout ``predictions`` and their evaluation metrics (``quality``)."""

    predictions: DataFrame
    quality: dict[str, float | None]


def next_day_direction(
    closes: DataFrame, sentiments: DataFrame, model_path: str
) -> Forecast:
    """Predict each symbol's probability of closing higher, using logistic regression on past returns and sentiment."""
    feature_names = features.PRICE_FEATURES + features.SENTIMENT_FEATURES
    went_up = F.col("day_return") > 0
    train_df, test_df = _split_train_test(
        features.build_daily_features(closes, sentiments),
        feature_names,
        went_up.cast("double"),
    )
    model = _fit(LogisticRegression(regParam=1e-3, family="binomial"), train_df)
    probability = 1 / (1 + F.exp(-_linear_margin(model, feature_names)))
    predictions = test_df.select(
        "company", "utc_day", went_up.alias("went_up"), probability.alias("probability")
    )
    return Forecast(
        predictions,
        _save_model_and_report(
            model, feature_names, evaluate_classifier(predictions), model_path
        ),
    )


def next_day_volume(
    closes: DataFrame, sentiments: DataFrame, model_path: str
) -> Forecast:
    """Predict each symbol's volume by regressing its log deviation from baseline on recent volume and mentions."""
    feature_names = features.VOLUME_FEATURES
    examples = features.build_daily_features(closes.where(F.col("v") > 0), sentiments)
    train_df, test_df = _split_train_test(
        examples, feature_names, F.log("v") - F.col("usual_log_volume")
    )
    model = _fit(LinearRegression(regParam=1e-3, solver="normal"), train_df)
    forecast = F.exp(F.col("usual_log_volume") + _linear_margin(model, feature_names))
    predictions = test_df.select(
        "company", "utc_day", "v", "previous_v", forecast.alias("forecast_v")
    )
    metrics_df = predictions.agg(
        F.count("*").alias("examples"),
        F.avg(F.abs(F.log(F.col("forecast_v") / F.col("v")))).alias("log_error"),
        F.avg(F.abs(F.log(F.col("previous_v") / F.col("v")))).alias(
            "log_error_of_no_change"
        ),
    )
    return Forecast(
        predictions,
        _save_model_and_report(model, feature_names, metrics_df, model_path),
    )


def evaluate_classifier(predictions: DataFrame) -> DataFrame:
    """Return one row with the example count, ROC AUC (computed from a probability histogram) and accuracy."""
    histogram = predictions.groupBy(
        F.floor(F.col("probability") * _ROC_BINS).alias("step")
    ).agg(
        F.count_if("went_up").alias("up"),
        F.count_if(~F.col("went_up")).alias("down"),
        F.count_if((F.col("probability") > 0.5) == F.col("went_up")).alias("right"),
    )
    positives = F.col("up").cast("double")
    negatives = F.col("down")
    return histogram.withColumn(
        "outranked", F.sum(negatives).over(Window.orderBy("step")) - negatives / 2
    ).agg(
        F.sum(F.col("up") + negatives).alias("examples"),
        F.try_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("area_under_roc"),
        F.try_divide(F.sum("right"), F.sum(positives + negatives)).alias("accuracy"),
    )


def _split_train_test(
    daily_features: DataFrame, feature_names: tuple[str, ...], label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split chronologically into a training set, with Spark ML's ``features`` and ``label`` columns, and a test set."""
    selected_cols = [
        "company",
        "utc_day",
        "day_return",
        "v",
        "previous_v",
        "usual_log_volume",
        *feature_names,
    ]
    examples, is_holdout = features.prepare_time_holdout(
        daily_features.where(F.col("day_return").isNotNull()).select(*selected_cols),
        HOLDOUT_FRACTION,
    )
    train_df = examples.where(~is_holdout).select(
        array_to_vector(F.array(*feature_names)), label
    )
    return train_df.toDF("features", "label"), examples.where(is_holdout)


def _fit(estimator: Estimator, train_df: DataFrame) -> Model | None:
    """Fit the estimator, or return ``None`` if the training set has fewer than two distinct labels.

    Both label checks short-circuit at the first matching row.
    """
    first_row = train_df.select("label").first()
    if first_row is None or train_df.where(F.col("label") != first_row.label).isEmpty():
        log.warning("There is nothing to learn from, so the forecasts are undecided")
        return None
    return estimator.fit(train_df)


def _linear_margin(model: Model | None, feature_names: tuple[str, ...]) -> Column:
    """Return a linear model's margin as a column expression, which avoids building a vector for each scored row.

    Weights are rounded because their last digits depend on task completion order.
    """
    if model is None:
        return F.lit(0.0)
    intercept, *weights = (
        round(float(value), 8) for value in (model.intercept, *model.coefficients)
    )
    margin = intercept + sum(
        F.col(name) * weight for name, weight in zip(feature_names, weights)
    )
    return clip(margin, -_MAX_MARGIN, _MAX_MARGIN)


def _save_model_and_report(
    model: Model | None,
    feature_names: tuple[str, ...],
    metrics_df: DataFrame,
    path: str,
) -> dict[str, float | None]:
    """Save ``model``, if any, and a report of its features and metrics under ``path``, which must not exist yet."""
    spark = metrics_df.sparkSession
    _, metrics = run_concurrently(
        spark,
        lambda: model and model.save(f"{path}/model"),
        lambda: metrics_df.first().asDict(),
    )
    Folder(spark, path).publish_text(
        "report.json", json.dumps({"features": feature_names, **metrics}, indent=2)
    )
    log.info("Saved a model to %s. On held-out days: %s", path, metrics)
    return metrics
