"""Tests for sentiment reports with hand-computed results: ties, nulls, day boundaries and exact thresholds."""

from __future__ import annotations

import random
import re

from quoteloom.analytics import reactions
from quoteloom.functions.times import HOUR
from quoteloom.operators.sentiment import latest_mention_counts
from quoteloom.plans import social
from quoteloom.runtime import materialize
from tests.compare import assert_matches_sql, assert_rows, physical_plan
from tests.samples import (
    make_bar_rows,
    midnight_epoch,
    make_sentiment_rows,
    october_date,
    make_price_rows,
    make_sentiment_record,
    make_response,
    sentiment,
    write_tables,
)

DAY_START_SECONDS = midnight_epoch(20)


def test_daily_weighted_means_ignore_null_values(ask):
    rows = [
        (0, "A", DAY_START_SECONDS, 0.0, 99, 99, 0, 0.9, -0.9),
        (1, "A", DAY_START_SECONDS, 1.0, 3, 3, None, 0.5, None),
        (2, "A", DAY_START_SECONDS + HOUR, 0.0, 1, 0, 1, 0.1, -0.4),
        (3, "A", DAY_START_SECONDS - 1, 0.5, None, 2, 0, 0.7, -0.7),
    ]
    assert_rows(
        ask(social.daily_sentiment, stored_sentiments=rows),
        [
            ("A", october_date(20), 2, 4, 3, 1, 0.5, 0.4, -0.4, 0.75),
            ("A", october_date(19), 1, 0, 2, 0, None, None, None, None),
        ],
    )


def test_platform_disagreement_requires_nonzero_sentiment_on_both_platforms(ask):
    def make_record(time_of_day: str, *counts) -> dict:
        return make_sentiment_record(f"2022-10-19 {time_of_day}", *counts)

    twitter = [
        make_record("00:00:00", 5, 2, 1),
        make_record("00:00:00", 99, 0, 9),
        make_record("01:00:00", 1, 1, 1),
        make_record("23:00:01", 99, 0, 0),
    ]
    reddit = [
        make_record("00:00:00", 2, None, 1),
        make_record("01:00:00", 3, 0, 3),
        make_record("23:00:00", "4", 1, 0),
    ]
    responses = [make_response(1, "A", 20, sentiment("A", twitter, reddit))]
    result_df = ask(
        social.platform_disagreement,
        sentiment_responses=responses,
        tracked_symbols=[("A",)],
    )
    assert_rows(result_df, [("A", 3, 2, 0, 1, 1, 6, 5)])


def test_mention_spike_count_and_ratio_thresholds_are_inclusive(ask):
    sentiment_rows = make_sentiment_rows(
        *[
            (symbol, midnight_epoch(1), mention_count, 0, 0)
            for symbol, mention_count in (("AT", 140), ("UNDER", 141), ("AFTER", 999))
        ],
        *[(symbol, midnight_epoch(15), 30, 9, 3) for symbol in ("AT", "UNDER")],
        ("AFTER", midnight_epoch(16), 20, None, 5),
        ("FEW", midnight_epoch(15), 19, 0, 0),
        ("EARLY", midnight_epoch(15) - 1, 500, 0, 0),
    )
    assert_rows(
        ask(social.mention_spikes, stored_sentiments=sentiment_rows),
        [
            ("AT", october_date(15), 30, 10.0, 3.0, 0.2),
            ("AFTER", october_date(16), 20, 0.0, None, -0.25),
        ],
    )


def test_trending_symbols_use_a_window_of_24_hourly_buckets(ask):
    sentiment_rows = make_sentiment_rows(
        ("a", DAY_START_SECONDS + HOUR - 1, 3, 0, 0),
        ("B", DAY_START_SECONDS + 23 * HOUR, 3, 0, 0),
        ("C", DAY_START_SECONDS + 24 * HOUR, None, 0, 0),
    )
    assert_rows(
        ask(social.trending_symbols, stored_sentiments=sentiment_rows),
        [
            (DAY_START_SECONDS, 1, "a", 3, 1.0),
            (DAY_START_SECONDS + 23 * HOUR, 1, "B", 3, 0.5),
            (DAY_START_SECONDS + 23 * HOUR, 2, "a", 3, 0.5),
            (DAY_START_SECONDS + 24 * HOUR, 1, "B", 3, 1.0),
        ],
    )


def test_monday_price_joins_sentiment_from_friday_through_sunday(ask):
    prices = make_price_rows({"A": [4.0, None, None, 5.0, 10.0, 5.0]}, first_day=7)
    mentions_by_timestamp = {
        midnight_epoch(7) - 1: 100,
        midnight_epoch(7): 1,
        midnight_epoch(10) - 1: 3,
        midnight_epoch(10): None,
    }
    sentiment_rows = make_sentiment_rows(
        *(
            ("A", timestamp, mention_count, 1, None)
            for timestamp, mention_count in mentions_by_timestamp.items()
        )
    )
    assert_rows(
        ask(
            social.prices_with_sentiment,
            raw_daily_prices=prices,
            stored_sentiments=sentiment_rows,
        ).drop("company"),
        [
            (october_date(10), 5.0, 0.25, 2, 4, 0.5),
            (october_date(11), 10.0, 1.0, 1, 0, None),
            (october_date(12), 5.0, -0.5, 0, 0, None),
        ],
    )


def test_asof_join_matches_sentiment_from_one_hour_to_one_day_old(ask):
    offsets = [HOUR - 1, HOUR, 24 * HOUR, 24 * HOUR + 1]
    result_df = ask(
        social.bars_asof_sentiment,
        stored_bars=make_bar_rows(
            *(("A", DAY_START_SECONDS + offset, None, 1) for offset in offsets)
        ),
        stored_sentiments=make_sentiment_rows(
            ("A", DAY_START_SECONDS - 1, 7, 0, 0),
            ("A", DAY_START_SECONDS, 9, 0, 0),
            ("A", DAY_START_SECONDS, None, 0, 0),
        ),
    )
    assert_rows(
        result_df.select("row_id", "sentiment_timestamp", "mention", "positive_score"),
        [
            (0, DAY_START_SECONDS - 1, 7, 0.5),
            (1, DAY_START_SECONDS, None, 0.5),
            (2, DAY_START_SECONDS, None, 0.5),
            (3, None, None, None),
        ],
    )


def test_reaction_window_includes_start_and_excludes_end(ask):
    bars = make_bar_rows(
        ("A", DAY_START_SECONDS + HOUR, 2, 1),
        ("A", DAY_START_SECONDS + 2 * HOUR - 1, 3, 2),
        ("A", DAY_START_SECONDS + 2 * HOUR, 8, 4),
    )
    sentiment_rows = make_sentiment_rows(
        ("A", DAY_START_SECONDS, 9, 5, None),
        ("A", DAY_START_SECONDS + 1, 9, 1, 3),
        ("A", DAY_START_SECONDS - HOUR, 9, 0, 0),
    )
    assert_rows(
        ask(
            social.sentiment_price_reaction,
            stored_bars=bars,
            stored_sentiments=sentiment_rows,
        ),
        [
            ("A", DAY_START_SECONDS, 5, None, 3.0, None, 3.0),
            ("A", DAY_START_SECONDS + 1, -2, 2.0, 8.0, 4.0, 6.0),
        ],
    )


def test_reactions_shuffle_bars_once_and_scale_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    captured_dfs, session = [], spark.newSession()
    session.conf.set("spark.quoteloom.taskBars", 100)
    monkeypatch.setattr(
        reactions, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    bars = make_bar_rows(
        *(("A", DAY_START_SECONDS + second, 2, 1) for second in range(0, 3 * HOUR, 10))
    )
    sentiment_rows = make_sentiment_rows(
        ("A", DAY_START_SECONDS, 9, 5, 0), ("A", DAY_START_SECONDS + 600, 9, 1, 3)
    )
    result_df = social.sentiment_price_reaction(
        session,
        write_tables(tmp_path, stored_bars=bars, stored_sentiments=sentiment_rows),
    )
    assert "FileScan" not in physical_plan(result_df)
    [summary_df] = captured_dfs
    [shuffle] = re.findall(
        "Exchange .*", physical_plan(summary_df).partition("FileScan")[0]
    )
    assert ", 11), REPARTITION_BY_NUM" in shuffle and summary_df.count() == 6


def test_reactions_return_no_rows_for_empty_warehouse(warehouse):
    assert_rows(
        reactions.compute_price_reactions(
            latest_mention_counts(warehouse.sentiments.read()), warehouse.bars.read()
        ),
        [],
    )


def test_overlapping_unaligned_reaction_windows_match_sql(ask, tmp_path):
    rng = random.Random(0)

    def random_symbol_and_timestamp():
        return rng.choice("AAAB"), rng.randrange(-4 * HOUR, 4 * HOUR, 300) + rng.choice(
            [-1, 0, 0, 1]
        )

    bars = make_bar_rows(
        *(
            (*random_symbol_and_timestamp(), rng.randrange(50), rng.random())
            for _ in range(200)
        )
    )
    sentiment_rows = make_sentiment_rows(
        *((*random_symbol_and_timestamp(), 9, rng.randrange(9), 0) for _ in range(60))
    )
    result_df = ask(
        social.sentiment_price_reaction,
        stored_bars=bars,
        stored_sentiments=sentiment_rows,
    )
    assert_matches_sql(result_df, social.SENTIMENT_PRICE_REACTION_SQL, tmp_path)


def test_reactions_count_duplicate_bars_and_ignore_null_join_keys(ask):
    bars = [
        (0, "A", DAY_START_SECONDS - 9 * HOUR, 4.0, 1.0, 0),
        *[(1, "A", DAY_START_SECONDS + HOUR + 70, 2.0, 3.0, 0)] * 2,
        (None, "A", DAY_START_SECONDS + HOUR + 80, 9.0, 1.0, 0),
        (2, "A", DAY_START_SECONDS + HOUR + 90, None, 50.0, 0),
        (3, "B", None, 9.0, 50.0, 0),
        (4, None, DAY_START_SECONDS + HOUR + 70, 9.0, 50.0, 0),
        (5, "B", DAY_START_SECONDS + HOUR, 5.0, None, 0),
    ]
    sentiment_rows = make_sentiment_rows(
        ("A", DAY_START_SECONDS + 60, 9, 1, 0),
        ("A", None, 9, 1, 0),
        (None, DAY_START_SECONDS + 60, 9, 1, 0),
        ("B", DAY_START_SECONDS, 9, 0, 2),
    )
    assert_rows(
        ask(
            social.sentiment_price_reaction,
            stored_bars=bars,
            stored_sentiments=sentiment_rows * 2,
        ),
        [
            ("A", DAY_START_SECONDS + 60, 1, 4.0, 2.0, 0.5, 7.0),
            ("B", DAY_START_SECONDS, -2, None, 5.0, None, None),
        ],
    )


def test_lead_lag_correlation_requires_at_least_ten_pairs(ask):
    prices = make_price_rows({"A": [1.0, 2.0] * 6, "FLAT": [1.0] * 11})
    sentiment_rows = make_sentiment_rows(
        *(
            (symbol, midnight_epoch(day), 2, day % 2, 0)
            for symbol in ("A", "FLAT")
            for day in range(1, 11)
        )
    )
    assert_rows(
        ask(
            social.sentiment_lead_lag,
            raw_daily_prices=prices,
            stored_sentiments=sentiment_rows,
        ),
        [("A", 1, 10, 1.0), ("A", 2, 10, -1.0), ("FLAT", 1, 10, None)],
    )
