"""Indicators, market statistics and correlations from the stored daily candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import factors, indicators, market, peers
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs


def period_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily candles into weekly, monthly and quarterly candles."""
    return indicators.resample_candles(Inputs(spark, data_dir).closes)


PERIOD_CANDLES_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT company, period_kind, date_trunc(period_kind, utc_day)::DATE AS period_start,
       first(o ORDER BY utc_day) AS o, max(h) AS h, min(l) AS l, last(c ORDER BY utc_day) AS c, sum(v) AS v,
       count(*) AS trading_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period_kind FROM closes) GROUP BY ALL
"""


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moving average, Bollinger Bands and 52-week range per symbol and day."""
    return indicators.compute_bollinger_bands(Inputs(spark, data_dir).closes)


ROLLING_PRICE_BANDS_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT company, utc_day, c, if(day_index >= 20, avg(c) OVER recent, NULL) AS mean_20,
       if(day_index >= 20, list_stddev_samp(list(c) OVER recent), NULL) AS sd_20,
       mean_20 + 2 * sd_20 AS upper_band, mean_20 - 2 * sd_20 AS lower_band,
       max(c) OVER one_year AS high_52w, min(c) OVER one_year AS low_52w
FROM closes
WINDOW recent AS ({sql.DAILY_WINDOW} ROWS 19 PRECEDING), one_year AS ({sql.DAILY_WINDOW} RANGE INTERVAL 363 DAY PRECEDING)
"""


def smoothed_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and RSI per symbol and day."""
    return indicators.compute_momentum_indicators(Inputs(spark, data_dir).closes)


SMOOTHED_MOMENTUM_SQL = f"""
WITH RECURSIVE {sql.CLOSE_CTES},
walk AS (
    SELECT company, utc_day, day_index, c, c AS fast, c AS slow, 0e0 AS signal, 0e0 AS gain, 0e0 AS loss
    FROM closes WHERE day_index = 1
    UNION ALL
    SELECT k.company, k.utc_day, k.day_index, k.c,
           fast + (k.c - fast) * 2 / 13 AS next_fast, slow + (k.c - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10,
           gain + (greatest(k.c - w.c, 0) - if(k.day_index > 15, gain, 0)) / 14,
           loss + (greatest(w.c - k.c, 0) - if(k.day_index > 15, loss, 0)) / 14
    FROM walk w JOIN closes k ON k.company = w.company AND k.day_index = w.day_index + 1
)
SELECT company, utc_day, fast AS ema_12, slow AS ema_26, fast - slow AS macd, signal AS macd_signal,
       CASE WHEN day_index < 15 THEN NULL WHEN gain + loss = 0 THEN 50 ELSE 100 * gain / (gain + loss) END AS rsi_14
FROM walk
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdown(Inputs(spark, data_dir).closes)


MAX_DRAWDOWN_SQL = f"""
WITH {sql.CLOSE_CTES},
troughs AS (
    SELECT * FROM (SELECT *, max(c) OVER ({sql.DAILY_WINDOW}) AS peak, 1 - c / peak AS fall FROM closes)
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY fall DESC, utc_day) = 1
)
SELECT company, fall AS max_drawdown, min(k.utc_day) FILTER (fall > 0 AND k.c = peak) AS peak_day,
       min(t.utc_day) FILTER (fall > 0) AS trough_day,
       min(k.utc_day) FILTER (fall > 0 AND k.c >= peak AND k.utc_day > t.utc_day) AS recovery_day
FROM troughs t JOIN closes k USING (company) GROUP BY ALL
"""


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closing prices and volumes for stock splits inferred from the price history."""
    return indicators.adjust_for_splits(Inputs(spark, data_dir).closes)


SPLIT_ADJUSTED_PRICES_SQL = f"""
WITH {sql.CLOSE_CTES},
ratios AS (
    SELECT *, if(o > 0, lag(c) OVER ({sql.DAILY_WINDOW}) / o, NULL) AS q, floor(q + 0.5) AS k,
           if(k BETWEEN 2 AND 10 AND q / k BETWEEN 0.95e0 AND 1.05e0, k, 1)::INT AS split_ratio
    FROM closes
)
SELECT company, utc_day, split_ratio, coalesce(product(split_ratio) OVER later, 1) AS factor,
       c / factor AS adjusted_c, v * factor AS adjusted_v
FROM ratios WINDOW later AS ({sql.DAILY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten gainers, losers and most active symbols for each day."""
    return market.rank_top_movers(Inputs(spark, data_dir).closes)


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT utc_day, board,
       (row_number() OVER (PARTITION BY utc_day, board ORDER BY abs(score) DESC, company))::INT AS place, company, score
FROM (SELECT *, 'gainers' AS board, day_return AS score FROM closes WHERE day_return > 0
      UNION ALL SELECT *, 'losers', day_return FROM closes WHERE day_return < 0
      UNION ALL SELECT *, 'active', c * v FROM closes WHERE v > 0)
QUALIFY place <= 10
"""


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted market index with daily advance/decline counts."""
    return market.compute_breadth_index(Inputs(spark, data_dir).closes)


MARKET_BREADTH_INDEX_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT *, (sum(advancers - decliners) OVER (ORDER BY utc_day))::BIGINT AS advance_line,
       100 * product(1 + mean_return) OVER (ORDER BY utc_day) AS index_level
FROM (SELECT utc_day, count(*) FILTER (day_return > 0) AS advancers, count(*) FILTER (day_return < 0) AS decliners,
             count(*) FILTER (day_return = 0) AS unchanged, avg(day_return) AS mean_return,
             median(day_return) AS median_return
      FROM day_returns GROUP BY ALL)
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and R-squared against the market return."""
    return market.compute_betas(Inputs(spark, data_dir).closes)


MARKET_BETA_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT company, count(*) AS return_days,
       if(count(DISTINCT market_return) > 1, regr_slope(day_return, market_return), NULL) AS beta,
       avg(day_return) - beta * avg(market_return) AS alpha,
       if(beta IS NOT NULL AND count(DISTINCT day_return) > 1, corr(day_return, market_return) ** 2, NULL) AS r_squared
FROM day_returns GROUP BY company HAVING count(*) >= 30
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, historical value at risk and expected shortfall."""
    return market.compute_value_at_risk(Inputs(spark, data_dir).closes)


VALUE_AT_RISK_SQL = f"""
WITH {sql.CLOSE_CTES}
SELECT company, return_days, 0 - tail[-1] AS var_95, 0 - list_avg(tail) AS shortfall_95, annual_volatility
FROM (SELECT company, count(*) AS return_days, stddev_samp(day_return) * sqrt(252) AS annual_volatility,
             list(day_return ORDER BY day_return)[:ceil(count(*) / 20)::INT] AS tail
      FROM day_returns GROUP BY company HAVING count(*) >= 30)
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by daily return correlation."""
    return peers.find_top_peers(Inputs(spark, data_dir).returns)


CORRELATED_PEERS_SQL = f"""
WITH {sql.CORRELATION_CTES}
SELECT company, (row_number() OVER (PARTITION BY company ORDER BY correlation DESC, peer))::INT AS place, peer,
       correlation, shared_days
FROM correlations QUALIFY place <= 5
"""


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components, where edges link symbols with strongly correlated returns."""
    data = Inputs(spark, data_dir)
    return peers.assign_correlation_groups(data.returns, data.closes)


CORRELATION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.CORRELATION_CTES},
links AS MATERIALIZED (SELECT * FROM correlations WHERE correlation >= 0.6),
reach AS (
    SELECT DISTINCT company, company AS member FROM closes
    UNION SELECT r.company, l.peer FROM reach r JOIN links l ON l.company = r.member
)
SELECT company, min(member) AS group_name, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.company = r.company) AS links
FROM reach r GROUP BY company
"""


def correlation_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of the symbol correlation graph."""
    return peers.build_maximum_spanning_forest(Inputs(spark, data_dir).returns)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated pairs in markets too large for an all-pairs comparison. May miss a few pairs."""
    return peers.find_correlated_pairs(Inputs(spark, data_dir).returns)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors of daily returns and each symbol's factor loadings."""
    return factors.compute_factor_loadings(Inputs(spark, data_dir).returns)
