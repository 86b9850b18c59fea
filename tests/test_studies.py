"""Rising tickers, tickers named together and prices around mentions, on hand-worked cases."""

import datetime as dt
import itertools

import pytest

from tickerpulse.operators.studies import co_mentioned_tickers, mention_event_study, rising_tickers

UTC = dt.timezone.utc
MENTION = "id string, created_est timestamp, sentiment double, ticker string"


def at(hour, minute=0, day=4):
    return dt.datetime(2024, 11, day, hour, minute, tzinfo=UTC)


def test_rising_tickers_count_empty_hours(spark):
    rows = [("1", at(9, 5), 0.5, "a"), ("2", at(9, 6), 0.1, "b"), ("3", at(11), 0.2, "a"), ("4", at(11, 59), -0.2, "a"), ("5", at(9, 0, 5), 0.0, "b"), ("6", at(9, 0, 6), 0.4, "a"), ("7", None, 0.4, "a")]
    found = sorted((r.hour, r.ticker, r.mentions, r.share, r.prior_share, r.avg_sentiment) for r in rising_tickers(spark.createDataFrame(rows, MENTION)).collect())
    assert [(h.day, h.hour, *rest) for h, *rest in found] == [
        (4, 9, "a", 1, 0.5, 0.0, 0.5), (4, 9, "b", 1, 0.5, 0.0, 0.1),
        (4, 11, "a", 2, 1.0, 0.5, 0.0),
        (5, 9, "b", 1, 1.0, 0.25, 0.0),  # the hour a whole day earlier still counts
        (6, 9, "a", 1, 1.0, 0.0, 0.4),
    ]


def test_co_mentions_equal_brute_force(spark):
    comments = {str(k): {t for j, t in enumerate("abcde") if (k * 7 + j * k) % 3 == 0} for k in range(30)}
    rows = [(k, None, int(k) / 10, t) for k, names in comments.items() for t in names]
    expected = {}
    for a, b in itertools.combinations("abcde", 2):
        both = [int(k) / 10 for k, names in comments.items() if {a, b} <= names]
        either = sum(bool({a, b} & names) for names in comments.values())
        if both:
            expected[a, b] = (len(both), pytest.approx(len(both) / either), pytest.approx(sum(both) / len(both)))
    found = co_mentioned_tickers(spark.createDataFrame(rows, MENTION)).collect()
    assert {(r.ticker_a, r.ticker_b): (r.comments, r.overlap, r.avg_sentiment) for r in found} == expected


def test_event_study_follows_the_price(spark):
    priced = spark.createDataFrame([("1", at(15), 0.5, "a", 10.0), ("2", at(15), 0.5, "a", 10.0), ("3", at(15, 5), 0.1, "a", 20.0), ("4", at(15), 0.0, "z", 0.0)], MENTION + ", quote double")
    quotes = spark.createDataFrame([("a", at(14, 59), 8.0), ("a", at(15), 10.0), ("a", at(15, 4), 20.0), ("a", at(15, 10), 30.0)], "ticker string, datetime timestamp, quote double")
    found = {(r.ticker, r.tone, r.minutes): (r.mentions, r.avg_ratio) for r in mention_event_study(priced, quotes).collect()}
    assert found == {
        ("a", "positive", -5): (1, 0.5),
        ("a", "positive", 0): (3, 1.0),
        ("a", "positive", 5): (3, pytest.approx((2 + 2 + 1.5) / 3)),
        ("a", "positive", 10): (2, 3.0),
    }
