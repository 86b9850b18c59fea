import datetime as dt

from helpers import comment, messages, quote
from tickerpulse.operators.decode import decode_quote_messages
from tickerpulse.operators.joins import asof_pick, interval_join
from tickerpulse.plans import mentions as M

STOP = ["is"]


def _run(spark, comment_times):
    comments = messages(spark, [comment(f"c{i}", t, "AAPL is up") for i, t in enumerate(comment_times)])
    quotes = messages(spark, [quote("2024-10-28 10:00:00-04:00", "aapl", 100), quote("2024-10-28 10:01:00-04:00", "aapl", 101)], topic="stocks")
    cur = M.current_comments(comments, STOP)
    q = decode_quote_messages(quotes)
    matches = M.interval_matches(cur, q).collect()
    picked = M.asof_matches(cur, q).collect()
    return matches, picked


def test_join_bounds_inclusive(spark):
    times = ["2024-10-28 09:59:59", "2024-10-28 10:00:00", "2024-10-28 10:00:59",
             "2024-10-28 10:01:00", "2024-10-28 10:02:00", "2024-10-28 10:02:01"]
    matches, picked = _run(spark, times)
    by_comment = {}
    for r in matches:
        by_comment.setdefault(r.id, []).append(r.quote)
    assert {k: sorted(v) for k, v in by_comment.items()} == {"c1": [100], "c2": [100], "c3": [100, 101], "c4": [101]}
    assert {r.id: r.quote for r in picked} == {"c1": 100, "c2": 100, "c3": 101, "c4": 101}


def test_asof_ties_take_larger_quote(spark):
    t = dt.datetime(2024, 10, 28, 14, 0)
    joined = spark.createDataFrame(
        [("c", "aapl", t, t, 1.0), ("c", "aapl", t, t, 3.0), ("c", "aapl", t, t - dt.timedelta(seconds=30), 9.0)],
        "id string, ticker string, created_est timestamp, datetime timestamp, quote double",
    )
    row = asof_pick(joined, ["id", "ticker"]).first()
    assert row.datetime == t and row.quote == 3.0


def test_bucketed_join_equals_brute_force(spark):
    # Made-up mentions and quotes at second resolution, including both bounds.
    import random

    rnd = random.Random(7)
    base = dt.datetime(2024, 10, 28, 14, 0)
    mentions = [(f"m{i}", rnd.choice("ab"), base + dt.timedelta(seconds=rnd.randrange(0, 600))) for i in range(200)]
    quotes = [(rnd.choice("ab"), base + dt.timedelta(seconds=rnd.randrange(0, 600)), float(i)) for i in range(150)]
    quotes += [("a", m[2] - dt.timedelta(seconds=60), -1.0) for m in mentions[:5] if m[1] == "a"]
    mdf = spark.createDataFrame(mentions, "id string, ticker string, created_est timestamp")
    qdf = spark.createDataFrame(quotes, "ticker string, datetime timestamp, quote double")
    got = sorted(tuple(r) for r in interval_join(mdf, qdf).select("id", "ticker", "datetime", "quote").collect())
    want = sorted(
        (mid, tk, qt, qv) for mid, tk, ct in mentions for qtk, qt, qv in quotes
        if qtk == tk and ct - dt.timedelta(seconds=60) <= qt <= ct
    )
    assert got == want


def test_unpriced_mentions_only_quoted_tickers(spark):
    comments = messages(spark, [comment("c1", "2024-10-28 10:05:00", "AAPL TSLA zzz"), comment("c2", "2024-10-28 10:00:30", "AAPL")])
    quotes = messages(spark, [quote("2024-10-28 10:00:00-04:00", "aapl", 100), quote("2024-10-28 09:00:00-04:00", "tsla", 5)], topic="stocks")
    got = sorted((r.id, r.ticker) for r in M.unpriced_mentions(comments, quotes, []).collect())
    assert got == [("c1", "aapl"), ("c1", "tsla")]


def test_dedup_keeps_one_of_its_matches(spark):
    comments = messages(spark, [comment("c1", "2024-10-28 10:00:30", "AAPL")] * 2)
    quotes = messages(spark, [quote("2024-10-28 10:00:00-04:00", "aapl", 100), quote("2024-10-28 10:00:00-04:00", "aapl", 99)], topic="stocks")
    rows = M.dedup_mentions_any_quote(comments, quotes, []).collect()
    assert len(rows) == 1 and rows[0].quote in (99.0, 100.0)


def test_salted_join_equals_unsalted_and_keeps_asof(spark):
    # Made-up mentions of one hot ticker in a single minute, with quotes around it.
    base = dt.datetime(2024, 10, 28, 14, 0)
    mentions = [(f"m{i}", "hot", base + dt.timedelta(seconds=i % 60)) for i in range(300)]
    quotes = [("hot", base - dt.timedelta(seconds=30), 1.0), ("hot", base + dt.timedelta(seconds=20), 2.0),
              ("hot", base + dt.timedelta(seconds=20), 3.0), ("cold", base, 9.0)]
    mdf = spark.createDataFrame(mentions, "id string, ticker string, created_est timestamp")
    qdf = spark.createDataFrame(quotes, "ticker string, datetime timestamp, quote double")
    plain = sorted(map(tuple, interval_join(mdf, qdf).collect()))
    salted = sorted(map(tuple, interval_join(mdf, qdf, salts=8).collect()))
    assert salted == plain and len(plain) > 300
    keys = ["id", "ticker", "created_est"]
    picked = sorted(map(tuple, asof_pick(interval_join(mdf, qdf, salts=8, keep_bucket=True), keys).collect()))
    assert picked == sorted(map(tuple, asof_pick(interval_join(mdf, qdf), keys).collect()))
