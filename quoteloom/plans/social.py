"""Reports on social sentiment and its relationship to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import mentions, reactions
from quoteloom.operators import sentiment
from quoteloom.plans import sql
from quoteloom.plans.inputs import Inputs


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sentiment into one mention-weighted record per symbol and day."""
    return mentions.aggregate_daily_sentiment(Inputs(spark, data_dir).sentiments)


_WEIGHTED_MEAN = "sum({x} * mention) FILTER (mention > 0) / sum(mention) FILTER (mention > 0 AND {x} NOT NULL) AS {x}"

DAILY_SENTIMENT_SQL = f"""
WITH {sql.MENTION_CTES}
SELECT company, utc_day, count(*) AS records, sum(mention)::BIGINT AS mention,
       sum(positive_mention)::BIGINT AS positive_mention, sum(negative_mention)::BIGINT AS negative_mention,
       if(sum(mention) > 0, sum(net_mention) / sum(mention), NULL) AS tone,
       {sql.format_each(("positive_score", "negative_score", "twitter_reddit_ratio"), _WEIGHTED_MEAN)}
FROM mention_rows GROUP BY ALL
"""


def platform_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's timestamps where only one platform has data or the two have opposite polarity."""
    return mentions.count_platform_disagreements(
        Inputs(spark, data_dir).latest("sentiment_responses")
    )


PLATFORM_DISAGREEMENT_SQL = f"""
WITH {sql.SENTIMENT_CTES},
times AS (
    SELECT company, at_time, string_agg(platform ORDER BY platform) AS platforms,
           min(lean) < 0 AND max(lean) > 0 AS opposed, sum(mention) FILTER (platform = 'twitter') AS twitter,
           sum(mention) FILTER (platform = 'reddit') AS reddit
    FROM (SELECT *, coalesce(positive_mention, 0) - coalesce(negative_mention, 0) AS lean
          FROM first_records JOIN well_formed USING (response_id))
    GROUP BY ALL
)
SELECT company, count(*) AS all_times, count(*) FILTER (platforms = 'reddit,twitter') AS both_times,
       count(*) FILTER (platforms = 'twitter') AS twitter_only, count(*) FILTER (platforms = 'reddit') AS reddit_only,
       count(*) FILTER (opposed) AS opposed_times, coalesce(sum(twitter), 0)::BIGINT AS twitter_mentions,
       coalesce(sum(reddit), 0)::BIGINT AS reddit_mentions
FROM times GROUP BY ALL
"""


def mention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a symbol's mention count spikes above its trailing average."""
    return mentions.detect_mention_spikes(Inputs(spark, data_dir).sentiments)


MENTION_SPIKES_SQL = f"WITH {sql.MENTION_CTES} SELECT * FROM spikes"


def trending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top ten symbols by mentions over a rolling 24-hour window."""
    return mentions.rank_trending_symbols(Inputs(spark, data_dir).sentiments)


TRENDING_SYMBOLS_SQL = f"""
WITH {sql.MENTION_CTES},
hourly AS (SELECT *, {sql.floor_to("seconds_timestamp", 3600)} AS own_hour FROM mention_rows),
totals AS (
    SELECT hour_start, company, sum(mention)::BIGINT AS mention_24h
    FROM (SELECT *, unnest(range(own_hour, own_hour + 86400, 3600)) AS hour_start FROM hourly)
    WHERE hour_start IN (SELECT own_hour FROM hourly) GROUP BY ALL HAVING sum(mention) > 0
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY mention_24h DESC, company))::INT AS place,
       company, mention_24h, mention_24h / sum(mention_24h) OVER (PARTITION BY hour_start) AS mention_share
FROM totals QUALIFY place <= 10
"""


def prices_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trading day's return with the sentiment available before that day."""
    data = Inputs(spark, data_dir)
    return reactions.join_returns_with_sentiment(data.closes, data.sentiments)


PRICES_WITH_SENTIMENT_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.MENTION_CTES}
SELECT r.company, r.utc_day, c, day_return, count(mention) AS records, coalesce(sum(mention), 0)::BIGINT AS mention,
       if(sum(mention) > 0, sum(net_mention) / sum(mention), NULL) AS tone
FROM day_returns r
LEFT JOIN mention_rows m ON m.company = r.company AND m.utc_day >= previous_day AND m.utc_day < r.utc_day
GROUP BY ALL
"""


def bars_asof_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bar to the latest completed hour of sentiment."""
    data = Inputs(spark, data_dir)
    return reactions.asof_join_sentiment(
        data["stored_bars"], sentiment.latest_sentiment_rows(data["stored_sentiments"])
    )


BARS_ASOF_SENTIMENT_SQL = f"""
WITH {sql.MENTION_CTES},
matches AS (
    SELECT b.row_id, s.seconds_timestamp AS sentiment_timestamp, mention, positive_score, negative_score
    FROM stored_bars b
    ASOF JOIN current_sentiments s ON s.company = b.company AND b.seconds_timestamp - 3600 >= s.seconds_timestamp
    WHERE b.seconds_timestamp - s.seconds_timestamp <= 86400
)
SELECT * EXCLUDE (volume, push_count) FROM stored_bars LEFT JOIN matches USING (row_id)
"""


def sentiment_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change and volume in the hour after each hourly sentiment window."""
    data = Inputs(spark, data_dir)
    return reactions.compute_price_reactions(data.sentiments, data.bars)


SENTIMENT_PRICE_REACTION_SQL = f"""
WITH {sql.MENTION_CTES}, {sql.BARS_CTE},
periods AS (
    SELECT s.company, said_at, net_mention, {sql.LAST_PRICE} AS end_price, sum(volume) AS volume
    FROM (SELECT company, seconds_timestamp AS said_at, net_mention FROM mention_rows) s
    JOIN bars b ON b.company = s.company AND seconds_timestamp >= said_at + 3600 AND seconds_timestamp < said_at + 7200
    GROUP BY ALL
),
seconds AS (SELECT company, seconds_timestamp, {sql.LAST_PRICE} AS price FROM bars GROUP BY ALL)
SELECT p.company, said_at AS seconds_timestamp, net_mention, price AS start_price, end_price,
       end_price / price AS price_ratio, volume
FROM periods p ASOF LEFT JOIN seconds s ON s.company = p.company AND said_at + 3600 > s.seconds_timestamp
"""


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead-lag correlations between sentiment and returns per symbol, at lags of up to five days."""
    data = Inputs(spark, data_dir)
    return reactions.compute_lead_lag_correlations(data.closes, data.sentiments)


SENTIMENT_LEAD_LAG_SQL = f"""
WITH {sql.CLOSE_CTES}, {sql.MENTION_CTES}
SELECT company, (r.utc_day - m.utc_day)::INT AS lag_days, count(*) AS pairs,
       if(count(DISTINCT tone) > 1 AND count(DISTINCT day_return) > 1, corr(tone, day_return), NULL) AS correlation
FROM mention_days m JOIN day_returns r USING (company)
WHERE tone IS NOT NULL AND abs(r.utc_day - m.utc_day) <= 5 GROUP BY ALL HAVING count(*) >= 10
"""
