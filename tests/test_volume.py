"""Hourly mentions next to traded volume, on a hand-worked case."""

import datetime as dt

from tickerpulse.operators.rollups import sentiment_vs_volume

BAR = "array<struct<ticker:string,open:double,high:double,low:double,close:double,volume:bigint>>"


def at(hour, minute):
    return dt.datetime(2024, 10, 28, hour, minute, tzinfo=dt.timezone.utc)


def test_volume_counts_each_bar_once(spark):
    def bar(ticker, volume):
        return (ticker, 1.0, 1.0, 1.0, 1.0, volume)

    polls = spark.createDataFrame(
        [
            (1, at(15, 0), at(14, 1), [bar("ABCD ", 10), bar("EFGH", 7), bar(" ", 9), bar(None, 9)]),
            (2, at(16, 0), at(14, 1), [bar("ABCD", 30), bar("EFGH", None)]),  # revised, and missing
            (2, at(16, 0), at(14, 2), [bar("ABCD", 5)]),
            (2, at(16, 0), at(15, 2), [bar("ABCD", 0)]),
        ],
        f"poll_id long, polled_at timestamp, datetime timestamp, bars {BAR}",
    )
    scored = spark.createDataFrame(
        [(at(14, 59), ["abcd", "moon"], 0.5), (at(14, 0), ["abcd", "abcd"], 0.1), (at(17, 0), ["efgh"], -1.0), (None, ["abcd"], 1.0)],
        "created_est timestamp, tokens array<string>, sentiment double",
    )
    rows = sentiment_vs_volume(scored, polls).selectExpr("ticker", "hour(hour) h", "mentions", "round(avg_sentiment, 6) s", "volume").collect()
    assert {tuple(r) for r in rows} == {("abcd", 14, 2, 0.3, 35), ("efgh", 14, 0, None, 7), ("efgh", 17, 1, -1.0, 0)}
