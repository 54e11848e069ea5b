"""Parse, validate and blend the provider's social sentiment responses into one series.

Both platforms arrive in the same payload, so they are aligned by sorting that payload's records, without a
shuffle. Each response is accepted or rejected as a whole before it is exploded into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quoteloom.functions import payloads
from quoteloom.functions.numbers import (
    all_of,
    floor_to,
    zero_if_null,
    divide_if_positive,
)
from quoteloom.functions.times import (
    MINUTE,
    parse_epoch_seconds,
    sentiment_range,
    utc_day,
)
from quoteloom.operators.latest import latest_per_key
from quoteloom.runtime import evaluate_once
from quoteloom.schemas import COUNTS, DOUBLE, LONG, SCORES, SECOND_KEY, STRING, columns

PLATFORMS = ("twitter", "reddit")

# Maps each column name to the provider's JSON key.
RECORD_KEYS = {
    "mention": "mention",
    "positive_mention": "positiveMention",
    "negative_mention": "negativeMention",
    "positive_score": "positiveScore",
    "negative_score": "negativeScore",
}
_RECORD_SCHEMA = columns(
    atTime=STRING,
    **{key: LONG if name in COUNTS else DOUBLE for name, key in RECORD_KEYS.items()},
)
_RESPONSE_SCHEMA = columns(
    symbol=STRING, **dict.fromkeys(PLATFORMS, ArrayType(_RECORD_SCHEMA))
)


def is_accepted() -> Column:
    return F.col("verdict") == "ok"


def _normalize_records(platform: str) -> Column:
    """Map a platform's records to the internal field names. The first three fields form the sort key."""

    def normalize_record(record: Column, index: Column) -> Column:
        return F.struct(
            parse_epoch_seconds(record["atTime"]).alias("at_second"),
            F.lit(platform).alias("platform"),
            index.alias("list_index"),
            record["atTime"].alias("at_time"),
            *[record[key].alias(name) for name, key in RECORD_KEYS.items()],
        )

    return F.transform(f"body.{platform}", normalize_record)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse responses, adding a schema validation ``verdict`` and, if it is ``ok``, both platforms' ``records``.

    The verdict is the first that applies: ``unreadable`` (not a JSON object), ``missing_keys``, ``wrong_symbol``,
    ``bad_records`` (a platform field is not an array, or a record has no valid timestamp), or ``ok``.
    """
    parsed = payloads.with_body(responses, _RESPONSE_SCHEMA).withColumn(
        "records", F.concat(*map(_normalize_records, PLATFORMS))
    )
    symbol = F.col("body.symbol")
    records = F.col("records")
    verdict = (
        F.when(F.col("body").isNull(), "unreadable")
        .when(
            (symbol.isNull() | records.isNull())
            & payloads.has_missing_keys(_RESPONSE_SCHEMA.names),
            "missing_keys",
        )
        .when(~symbol.eqNullSafe(F.col("company")), "wrong_symbol")
        .when(
            records.isNull()
            | F.exists(records, lambda record: record["at_second"].isNull()),
            "bad_records",
        )
        .otherwise("ok")
    )
    return evaluate_once(
        parsed.withColumn("verdict", verdict),
        responses.columns,
        verdict=F.col("verdict"),
        records=F.when(is_accepted(), records),
    )


def requested_records() -> Column:
    """Filter a decoded response's ``records`` to the requested time range."""
    return F.filter(
        "records", lambda record: record["at_second"].between(*sentiment_range("ds"))
    )


def with_first_records(decoded: DataFrame) -> DataFrame:
    """Add ``firsts``: the first in-range record per timestamp and platform, with its duplicate count in ``repeats``."""
    sorted_records = F.col("_ordered")
    run_starts = F.col("_starts")

    def get_run_start(record: Column, index: Column) -> Column:
        previous = F.get(sorted_records, index - 1)
        is_duplicate = all_of(
            previous[name].eqNullSafe(record[name])
            for name in ("at_second", "platform")
        )
        return F.when(~is_duplicate, index)

    def get_first_record(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_records))
        return F.get(sorted_records, start).withField(
            "repeats", (end - start - 1).cast("long")
        )

    runs = decoded.withColumn("_ordered", F.sort_array(requested_records())).withColumn(
        "_starts", F.array_compact(F.transform(sorted_records, get_run_start))
    )
    return evaluate_once(
        runs, decoded.columns, firsts=F.transform(run_starts, get_first_record)
    )


def _align_platforms(records: Column) -> Column:
    """Full outer join the platforms on timestamp. In ``records``, reddit precedes twitter for a shared timestamp."""

    def build_pair(record: Column, index: Column) -> Column:
        def has_same_timestamp(offset: int) -> Column:
            return F.get(records, index + offset)["at_second"].eqNullSafe(
                record["at_second"]
            )

        is_reddit = record["platform"] == "reddit"
        twitter = F.when(~is_reddit, record).when(
            has_same_timestamp(1), F.get(records, index + 1)
        )
        pair = F.struct(
            record["at_time"].alias("at_time"),
            record["at_second"].alias("at_second"),
            twitter.alias("twitter"),
            F.when(is_reddit, record).alias("reddit"),
        )
        return F.when(~has_same_timestamp(-1), pair)

    return F.array_compact(F.transform(records, build_pair))


def _is_invalid_pair(time: Column) -> Column:
    twitter, reddit = time["twitter"], time["reddit"]
    totals = {name: F.try_add(twitter[name], reddit[name]) for name in RECORD_KEYS}
    is_valid = all_of(total.isNotNull() for total in totals.values()) & (
        totals["mention"] != 0
    )
    return twitter.isNotNull() & reddit.isNotNull() & ~is_valid


def judge_responses(responses: DataFrame) -> DataFrame:
    """Decode and validate responses, adding ``times``: both platforms' deduplicated records aligned by timestamp.

    This adds one possible verdict: ``bad_pair``, if the platforms share a timestamp at which a value is
    missing or the mentions sum to 0, so that no weighted average can be computed.
    """
    decoded = decode_responses(responses)
    aligned = with_first_records(decoded).withColumn(
        "times", _align_platforms(F.col("firsts"))
    )
    verdict = F.when(F.exists("times", _is_invalid_pair), "bad_pair").otherwise(
        F.col("verdict")
    )
    return evaluate_once(
        aligned, [*responses.columns, "records"], verdict=verdict, times=F.col("times")
    )


def validate_for_blending(responses: DataFrame) -> DataFrame:
    """Validate responses, keeping only the data needed for quarantine and blending."""
    return payloads.clear_valid_payloads(
        judge_responses(responses).drop("records"), ~is_accepted()
    )


def platform_records(responses: DataFrame) -> DataFrame:
    """Return the first unblended record per platform and timestamp from each well-formed response."""
    first_records = with_first_records(decode_responses(responses)).select(
        "company", F.inline("firsts")
    )
    return first_records.select(
        "company", "platform", "at_time", *RECORD_KEYS, "repeats"
    )


def explode_aligned_times(validated: DataFrame) -> DataFrame:
    """Explode well-formed responses to one row per timestamp, with nullable ``twitter`` and ``reddit`` records."""
    return validated.select("response_id", "company", "ds", F.inline("times"))


def blend_platforms(validated: DataFrame) -> DataFrame:
    """Return one blended row per timestamp for each accepted response.

    ``twitter_reddit_ratio`` is twitter's share of the mentions. Counts are summed and scores are weighted by
    that share; unmatched records pass through unchanged. ``seconds_timestamp`` is truncated to the minute.
    """
    twitter = F.col("twitter")
    reddit = F.col("reddit")

    def blend_column(name: str, blended_value: Column) -> Column:
        unmatched_value = F.when(twitter.isNull(), reddit[name]).when(
            reddit.isNull(), twitter[name]
        )
        return unmatched_value.otherwise(blended_value).alias(name)

    twitter_share = F.try_divide(
        twitter["mention"], twitter["mention"] + reddit["mention"]
    )
    ratio = (
        F.when(twitter.isNull(), 0.0)
        .when(reddit.isNull(), 1.0)
        .otherwise(twitter_share)
    )
    return explode_aligned_times(validated.where(is_accepted())).select(
        "response_id",
        "company",
        "ds",
        "at_time",
        floor_to("at_second", MINUTE).alias("seconds_timestamp"),
        ratio.alias("twitter_reddit_ratio"),
        *[blend_column(name, twitter[name] + reddit[name]) for name in COUNTS],
        *[
            blend_column(
                name, twitter[name] * twitter_share + reddit[name] * (1 - twitter_share)
            )
            for name in SCORES
        ],
    )


def latest_sentiment_rows(sentiment: DataFrame) -> DataFrame:
    """Return the last written row for each symbol and timestamp."""
    return latest_per_key(sentiment, SECOND_KEY, "row_id")


def latest_mention_counts(sentiment: DataFrame) -> DataFrame:
    """Return the latest rows, filling null counts with 0 and adding ``net_mention`` (positive minus negative)."""
    df = latest_sentiment_rows(sentiment).withColumns(
        {name: zero_if_null(name) for name in COUNTS}
    )
    return df.withColumn(
        "net_mention", F.col("positive_mention") - F.col("negative_mention")
    )


def daily_totals(mention_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by symbol and ``utc_day``: ``records``, the summed counts, and ``tone`` (net over total mentions)."""
    sums = [F.sum(name).alias(name) for name in (*COUNTS, "net_mention")]
    grouped = mention_counts.groupBy(
        "company", utc_day("seconds_timestamp").alias("utc_day")
    )
    totals = grouped.agg(F.count("*").alias("records"), *sums, *extra_aggs)
    return totals.withColumn("tone", divide_if_positive("net_mention", "mention"))
