"""Fitted models against brute force, held-out accuracy and planted patterns."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from quoteloom.experiments import clusters, features, forecasts, pairs, walk_forward
from quoteloom.functions.times import DAY, epoch_day
from quoteloom.operators.sentiment import daily_totals
from quoteloom.plans import studies
from quoteloom.plans.inputs import Inputs
from tests import samples
from tests.compare import assert_rows, physical_plan, collect_rows, to_pandas
from tests.samples import midnight_epoch, october_date


def run_query(query, data: Inputs) -> pd.DataFrame:
    return to_pandas(query(data.spark, data.data_dir))


def history(rows) -> pd.DataFrame:
    return to_pandas(rows).sort_values(["company", "utc_day"], ignore_index=True)


def held_out(examples: pd.DataFrame) -> pd.DataFrame:
    days = sorted(set(examples.utc_day))
    return examples[examples.utc_day.isin(days[-math.ceil(len(days) / 5) :])]


def test_sentiment_regression_is_least_squares(market):
    tones = to_pandas(
        daily_totals(market.sentiments).withColumn("utc_day", F.date_add("utc_day", 1))
    )
    expected = []
    for company, days in (
        history(market.returns)
        .merge(tones, how="left")
        .fillna({"tone": 0})
        .groupby("company")
    ):
        inputs = np.c_[np.ones(len(days) - 1), days.tone[1:], days.day_return[:-1]]
        target = days.day_return[1:]
        if len(target) >= 30:
            weights, _, rank, _ = np.linalg.lstsq(inputs, target)
            fit = [*weights, np.sqrt(np.mean((inputs @ weights - target) ** 2))]
            expected.append((company, len(target), *(fit if rank == 3 else [None] * 4)))
    assert_rows(
        studies.sentiment_return_regression(market.spark, market.data_dir), expected
    )


def test_regression_without_a_unique_fit_is_null(spark, tmp_path):
    closes = [100.0, 200.0] * 20
    moods = [
        (n, "TIED", midnight_epoch(n + 1), 1.0, 10, 7 if n % 2 else 1, 0, 0.5, -0.5)
        for n in range(40)
    ]
    prices = samples.make_price_rows(
        {"TIED": closes, "UNMENTIONED": closes, "SHORT": closes[:31]}
    )
    folder = samples.write_tables(
        tmp_path, raw_daily_prices=prices, stored_sentiments=moods
    )
    expected = [
        (company, 38, None, None, None, None) for company in ("TIED", "UNMENTIONED")
    ]
    assert_rows(studies.sentiment_return_regression(spark, folder), expected)


def garch_loss(returns: np.ndarray, alpha, beta) -> tuple:
    long_variance = np.mean(returns**2)
    variance, total = long_variance, 0
    for value in returns:
        total = total + np.log(variance) + value**2 / variance
        variance = (
            long_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return total / len(returns), np.sqrt(variance)


def test_garch_is_at_least_as_good_as_the_grid(market):
    series = {
        name: days.to_numpy()
        for name, days in history(market.returns).groupby("company").day_return
    }
    grid = np.array([(a / 20, b / 20) for a in range(20) for b in range(20 - a)]).T
    fits = run_query(studies.garch_volatility, market)
    assert sorted(fits.company) == [
        name for name, returns in series.items() if len(returns) >= 30 and returns.any()
    ]
    for fit in fits.itertuples():
        returns = series[fit.company]
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.return_days, fit.long_variance) == pytest.approx(
            (len(returns), np.mean(returns**2))
        )
        assert (fit.loss, fit.next_volatility) == pytest.approx(
            garch_loss(returns, fit.alpha, fit.beta)
        )
        assert fit.loss <= garch_loss(returns, *grid)[0].min() + 1e-9


def test_clusters_are_converged_tight_and_repeatable(market):
    found = run_query(studies.symbol_clusters, market).set_index("company").sort_index()
    points = found.drop(columns="cluster_id")
    days = history(market.closes).assign(
        move=lambda rows: rows.groupby("company").c.pct_change().abs()
    )
    days = days.assign(
        price=np.log(days.c), turnover=np.log1p(days.c * days.v.fillna(0).clip(lower=0))
    )
    profiles = (
        days.groupby("company").filter(lambda rows: len(rows) > 30).groupby("company")
    )
    assert points.to_numpy() == pytest.approx(
        profiles[["price", "turnover", "move"]].mean().to_numpy()
    )

    points = points / points.std()
    means = points.groupby(found.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert list(means.index) == list(range(6))
    assert (distances.argmin(axis=1) == found.cluster_id).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.5 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    again = run_query(studies.symbol_clusters, market).set_index("company").sort_index()
    assert again.cluster_id.equals(found.cluster_id)


@pytest.mark.parametrize(
    "levels", [[1, 1, 1], [1, 1, 2, 3], [1, 2, 3, 4, 5, 10**9, *[1] * 40]]
)
def test_few_distinct_symbols_get_a_cluster_each(spark, tmp_path, levels):
    prices = samples.make_price_rows(
        {f"S{n}": [float(level)] * 31 for n, level in enumerate(levels)}
    )
    found = run_query(
        studies.symbol_clusters,
        Inputs(spark, samples.write_tables(tmp_path, raw_daily_prices=prices)),
    )
    assert len(found) == len(levels) and set(found.cluster_id) == set(
        range(len(set(levels)))
    )


def test_an_empty_cluster_is_reseeded(spark):
    points = spark.createDataFrame(
        [(float(x),) for x in (0, 1, 10, 11, 20, 21)], "x double"
    )
    cluster = clusters.refine_kmeans(points, [F.col("x")], [[0.0], [12.0], [500.0]], 3)
    members = (
        points.groupBy(cluster)
        .agg(F.sort_array(F.collect_list("x")).alias("members"))
        .select("members")
    )
    assert_rows(members, [([0.0, 1.0],), ([10.0, 11.0],), ([20.0, 21.0],)])


def test_direction_is_predicted_for_the_held_out_days(market, tmp_path):
    forecast = forecasts.next_day_direction(
        market.closes, market.sentiments, str(tmp_path)
    )
    found = history(forecast.predictions)
    expected = held_out(history(market.returns))
    assert_rows(
        found.iloc[:, :3].values.tolist(),
        zip(expected.company, expected.utc_day, expected.day_return > 0),
    )
    assert found.probability.between(0, 1, inclusive="neither").all()

    ups, downs = (
        found.probability[found.went_up == outcome].to_numpy()
        for outcome in (True, False)
    )
    area = (np.sign(ups[:, None] - downs).mean() + 1) / 2
    assert len(found) < 1000 or area >= 0.54
    assert json.loads((tmp_path / "report.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(area, abs=1e-3)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures == 7


def test_volume_forecast_beats_no_change(market, tmp_path):
    forecast = forecasts.next_day_volume(
        market.closes, market.sentiments, str(tmp_path)
    )
    days = history(market.closes.where("v > 0").select("company", "utc_day", "v"))
    expected = held_out(
        days.assign(previous_v=days.groupby("company").v.shift()).dropna()
    )
    found = history(forecast.predictions)
    assert_rows(found.iloc[:, :4].values.tolist(), expected.values.tolist())
    assert found.forecast_v.between(0, np.inf, inclusive="neither").all()

    error, naive = (
        np.log(found[name] / found.v).abs().mean()
        for name in ("forecast_v", "previous_v")
    )
    assert error <= 0.95 * naive and forecast.quality["log_error"] == pytest.approx(
        error
    )
    assert LinearRegressionModel.load(str(tmp_path / "model")).numFeatures == len(
        features.VOLUME_FEATURES
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.next_day_direction, forecasts.next_day_volume]
)
def test_forecasts_ignore_their_own_and_later_days(
    spark, awkward_dir, tmp_path, forecast
):
    data = Inputs(spark, awkward_dir)
    original = forecast(
        data.closes, data.sentiments, str(tmp_path / "original")
    ).predictions
    first_day = original.agg(F.min("utc_day")).first()[0]
    factor = F.when(F.col("utc_day") >= first_day, 3).otherwise(1)
    closes = data.closes.withColumns(
        {"c": F.col("c") * factor, "v": F.col("v") * factor}
    )
    sentiments = data.sentiments.where(
        F.col("seconds_timestamp") < epoch_day(first_day) * DAY
    )
    altered = forecast(closes, sentiments, str(tmp_path / "altered")).predictions
    on_first_day = [
        rows.where(rows.utc_day == first_day).select("company", rows[-1])
        for rows in (altered, original)
    ]
    assert_rows(*on_first_day)


def test_a_history_too_short_to_learn_from_gives_undecided_forecasts(spark, tmp_path):
    folder = samples.write_tables(
        tmp_path, raw_daily_prices=samples.make_price_rows({"AAA": [1.0, 2.0]})
    )
    assert_rows(
        studies.next_day_direction(spark, folder), [("AAA", october_date(2), True, 0.5)]
    )
    assert_rows(
        studies.next_day_volume_forecast(spark, folder),
        [("AAA", october_date(2), 1000.0, 1000.0, 1000.0)],
    )


def test_a_history_that_only_rose_gives_an_undecided_direction(spark, tmp_path):
    prices = samples.make_price_rows({"AAA": [1.0, 2.0, 3.0, 5.0, 6.0, 9.0]})
    folder = samples.write_tables(tmp_path, raw_daily_prices=prices)
    assert_rows(
        studies.next_day_direction(spark, folder), [("AAA", october_date(6), True, 0.5)]
    )


def test_walk_forward_equals_refitting_each_month(market):
    examples = history(
        features.build_daily_features(market.closes, market.sentiments)
    ).dropna(subset="day_return")
    month = examples.utc_day.map(lambda day: day.replace(day=1))
    months = sorted(set(month))
    target = examples.day_return.clip(-features.MAX_MOVE, features.MAX_MOVE)

    def predict(names, penalty: float, test_month) -> pd.Series:
        inputs = examples.loc[month < test_month, names]
        known = target[month < test_month]
        shrinkage = np.diag(np.sqrt(penalty) * np.linalg.norm(inputs, axis=0))
        weights = np.linalg.lstsq(
            np.r_[inputs, shrinkage], np.r_[known, np.zeros(len(names))]
        )[0]
        return examples.loc[month == test_month, names] @ weights

    expected = []
    for experiment, names in walk_forward.EXPERIMENTS.items():
        growth = 1.0
        for previous, current in zip(months[1:], months[2:]):
            penalty = min(
                walk_forward.PENALTIES,
                key=lambda value: (
                    (predict(list(names), value, previous) - target[month == previous])
                    ** 2
                ).sum(),
            )
            predicted = predict(list(names), penalty, current)
            weights = predicted / predicted.abs().groupby(examples.utc_day).transform(
                "sum"
            )
            month_return = (
                1 + (weights * examples.day_return).groupby(examples.utc_day).sum()
            ).prod() - 1
            growth *= 1 + month_return
            expected.append(
                (experiment, current, penalty, len(predicted), month_return, growth)
            )
    found = walk_forward.search(market.closes, market.sentiments)
    assert_rows(
        found.select(
            "experiment", "test_month", "penalty", "examples", "month_return", "growth"
        ),
        expected,
    )


def test_a_planted_reverting_pair_is_found_and_traded(spark, tmp_path):
    random = np.random.default_rng(4)
    days = 240
    formation = 180
    base = np.cumsum(random.normal(0, 0.02, days))
    spread = np.zeros(days)
    for day in range(1, days):
        spread[day] = 0.6 * spread[day - 1] + random.normal(0, 0.008)
    logs = {
        "A": base + spread,
        "B": base,
        "DRIFT": base + np.cumsum(random.normal(0.003, 0.008, days)),
    }
    logs["OTHER"] = np.cumsum(random.normal(0, 0.02, days))
    prices = samples.make_price_rows(
        {name: (50 * np.exp(values)).tolist() for name, values in logs.items()}
    )
    found = run_query(
        studies.pairs_trading_backtest,
        Inputs(spark, samples.write_tables(tmp_path, raw_daily_prices=prices)),
    )
    found = found.set_index(["company_a", "company_b"])
    assert list(found.index) == [("A", "B")]

    hedge = np.polyfit(base[:formation], logs["A"][:formation], 1)[0]
    residual = logs["A"] - hedge * base
    z = (residual - residual[:formation].mean()) / residual[:formation].std()
    held, growth, entries = 0, 1.0, 0
    for day in range(formation, days):
        position = (
            -np.sign(z[day])
            if abs(z[day]) >= 2
            else 0 if z[day] * z[day - 1] <= 0 else held
        )
        move = np.expm1(logs["A"][day] - logs["A"][day - 1]) - hedge * np.expm1(
            base[day] - base[day - 1]
        )
        growth *= 1 + held * move / (1 + hedge) - 0.0005 * abs(position - held)
        held, entries = position, entries + (position not in (0, held))
    pair = found.loc["A", "B"]
    assert (pair.hedge_ratio, pair.growth, pair.entries) == pytest.approx(
        (hedge, growth, entries)
    )
    assert (
        pair.growth > 1
        and pair.trading_days == days - formation
        and 0.5 < pair.half_life_days < 3
    )


def test_a_reverting_pair_is_found_beside_a_drifting_symbol_that_is_closer_to_both(
    spark, tmp_path
):
    random, days = np.random.default_rng(8), 240
    base = np.cumsum(random.normal(0, 0.02, days))
    spread = random.normal(0, 0.006, days)
    logs = {
        "A": base + spread,
        "B": base + np.cumsum(random.normal(0.002, 0.003, days)),
        "C": base - spread,
    }
    moves = pd.DataFrame(logs).diff().corr()
    assert moves.A.C < min(moves.A.B, moves.B.C)
    prices = samples.make_price_rows(
        {name: (50 * np.exp(values)).tolist() for name, values in logs.items()}
    )
    found = studies.pairs_trading_backtest(
        spark, samples.write_tables(tmp_path, raw_daily_prices=prices)
    )
    assert_rows(found.select("company_a", "company_b"), [("A", "C")])


def test_an_archived_listing_is_paired_with_the_stored_prices_of_its_twin(ask):
    random = np.random.default_rng(9)
    stored, unrelated = 50 * np.exp(np.cumsum(random.normal(0, 0.02, (2, 200)), axis=1))
    archive = {
        "A.FUND": (stored * random.uniform(0.99, 1.01, 200)).tolist(),
        "A": unrelated.tolist(),
    }
    found = ask(
        studies.archive_pairs_backtest,
        raw_daily_prices=samples.make_price_rows({"A": stored.tolist()}),
        imported_daily_prices=samples.make_price_rows(archive),
    )
    assert_rows(
        found.select("company_a", "company_b", "trading_days"), [("A", "A.FUND", 50)]
    )


def test_pairs_trading_over_the_archive_broadcasts_nothing_that_is_kept_per_symbol(ask):
    stored, archived = 50 * np.exp(
        np.cumsum(np.random.default_rng(10).normal(0, 0.02, (2, 60)), axis=1)
    )
    found = ask(
        studies.archive_pairs_backtest,
        raw_daily_prices=samples.make_price_rows({"A": stored.tolist()}),
        imported_daily_prices=samples.make_price_rows({"B": archived.tolist()}),
    )
    assert not re.search(r"BroadcastHashJoin \[company", physical_plan(found))


def test_the_days_of_traded_pairs_are_not_shuffled(ask):
    random = np.random.default_rng(11)
    base = 50 * np.exp(np.cumsum(random.normal(0, 0.02, 200)))
    twins = {name: (base * random.uniform(0.99, 1.01, 200)).tolist() for name in "ABC"}
    twins["B"][170], twins["C"][180:183] = 0.0, [0.0] * 3
    found = ask(
        studies.pairs_trading_backtest, raw_daily_prices=samples.make_price_rows(twins)
    )
    after_the_last_join = physical_plan(found).partition("Join")[0]
    assert "Window" in after_the_last_join and "Exchange" not in after_the_last_join
    assert_rows(
        found.select(*pairs.PAIR_KEY, "trading_days"),
        [("A", "B", 49), ("A", "C", 47), ("B", "C", 46)],
    )


def test_every_strong_pair_is_tested_for_reversion(spark, sample_dir):
    closes = Inputs(spark, sample_dir.with_name("sf0.1")).closes
    days = history(closes).assign(
        move=lambda rows: rows.groupby("company").c.pct_change()
    )
    logs = np.log(days.pivot(index="utc_day", columns="company", values="c"))
    moves = days.pivot(index="utc_day", columns="company", values="move")
    expected = []
    for (a, b), correlation in moves.corr(min_periods=30).stack().items():
        if a < b and correlation >= 0.6:
            first, second = logs[[a, b]].dropna().to_numpy().T
            spread = first - np.polyfit(second, first, 1)[0] * second
            fit = np.corrcoef(np.diff(spread), spread[:-1])[0, 1]
            expected.append((a, b, fit * math.sqrt((len(spread) - 3) / (1 - fit**2))))
    passing = [pair for pair in expected if pair[2] < pairs.REVERSION_CRITICAL_T]
    assert 5 <= len(passing) < len(expected)
    assert_rows(
        pairs.find_cointegrated_pairs(closes).select(
            "company_a", "company_b", "reversion_t"
        ),
        passing,
    )


def test_planted_hype_and_bad_data_score_highest(spark, tmp_path):
    random = np.random.default_rng(2)
    prices = []
    moods = []
    bars = []
    for company in (
        "CALM",
        "HYPED",
        "SPLIT",
        "MISFED",
        "BROKEN",
        "BUSY",
        "QUIET",
        "SPORADIC",
    ):
        close = 100.0
        for day in range(1, 61):
            odd = {"QUIET": "HYPED"}.get(company, company) if day == 40 else None
            close *= {"HYPED": 1.08, "SPLIT": 0.25}.get(odd, random.uniform(0.98, 1.02))
            reach = close * (0.06 if odd == "HYPED" else random.uniform(0.01, 0.02))
            volume = (
                1000
                * random.uniform(0.7, 1.3)
                * (20 if odd in ("HYPED", "BUSY") else 1)
            )
            opening = None if odd == "BROKEN" else close
            prices.append(
                (
                    len(prices),
                    company,
                    midnight_epoch(day),
                    close,
                    opening,
                    close - reach,
                    close + reach,
                    volume,
                )
            )
            mention = 900 if odd == "HYPED" else int(random.integers(8, 14))
            if {"QUIET": day == 40, "SPORADIC": day % 4 == 0}.get(company, True):
                moods.append(
                    (
                        len(moods),
                        company,
                        midnight_epoch(day),
                        1.0,
                        mention,
                        1,
                        1,
                        0.5,
                        -0.5,
                    )
                )
            bars.append(
                (
                    len(bars),
                    company,
                    midnight_epoch(day) + 9,
                    close * (1.5 if odd == "MISFED" else 1),
                    1.0,
                    0,
                )
            )
    folder = samples.write_tables(
        tmp_path, raw_daily_prices=prices, stored_sentiments=moods, stored_bars=bars
    )
    scored = studies.daily_anomaly_scores(spark, folder)

    assert scored.where("score >= 0").count() == len(prices)
    findings = {"HYPED": "hype", "QUIET": "hype", "BUSY": "unusual_trading"}
    findings |= dict.fromkeys(("SPLIT", "MISFED", "BROKEN"), "bad_data")
    assert_rows(
        scored.where("finding <> 'normal'").select("company", "utc_day", "finding"),
        [(company, october_date(40), finding) for company, finding in findings.items()],
    )
    assert ("normal",) not in collect_rows(
        scored.orderBy(F.desc("score")).limit(len(findings)).select("finding")
    )
