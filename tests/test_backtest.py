"""Trading on sentiment, and how comments write symbols, against hand-worked and brute-force results."""

import datetime as dt
import re

import pytest

from tickerpulse.operators.spellings import symbol_spellings
from tickerpulse.operators.studies import sentiment_backtest
from tickerpulse.plans import jobs

UTC = dt.timezone.utc


def at(day, hour, minute=0):
    return dt.datetime(2024, 11, day, hour, minute, tzinfo=UTC)


def test_backtest_trades_the_mood_on_the_next_trading_day(spark):
    quotes = [
        ("a", at(7, 15), 1.0), ("b", at(7, 15), 1.0),
        ("a", at(8, 15), 10.0), ("a", at(8, 15), 8.0), ("a", at(8, 20), 12.0), ("a", at(8, 20), 11.0),  # equal times: the greatest counts
        ("b", at(8, 15), 4.0), ("b", at(8, 16), 5.0), ("z", at(8, 15), 0.0),
        ("b", at(11, 15), 2.0), ("b", at(11, 16), 1.0),  # after a weekend
        ("c", at(12, 15), 2.0),
    ]
    priced = [
        ("a", at(7, 16), 0.5), ("a", at(7, 16), -0.2), ("b", at(7, 16), -0.1), ("z", at(7, 16), 0.9),
        ("b", at(8, 16), 0.3), ("a", at(8, 16), 0.3), ("b", at(11, 16), 0.2), ("b", at(11, 16), -0.2), ("b", None, 0.7),
    ]
    found = sentiment_backtest(
        spark.createDataFrame(priced, "ticker string, created_est timestamp, sentiment double"),
        spark.createDataFrame(quotes, "ticker string, datetime timestamp, quote double"),
    )
    assert [tuple(r) for r in found.orderBy("day").collect()] == [
        (dt.date(2024, 11, 8), 1, 1, pytest.approx((0.2 - 0.25) / 2), pytest.approx(0.975)),
        (dt.date(2024, 11, 11), 1, 0, pytest.approx(-0.5), pytest.approx(0.4875)),
        (dt.date(2024, 11, 12), 0, 0, 0.0, pytest.approx(0.4875)),
    ]


def spelled(bodies, symbols):
    """Symbols searched one by one, character by character."""

    def word(c):
        return re.fullmatch("[A-Za-z0-9_]", c) is not None

    rows = set()
    for symbol in {s.strip().lower() for s in symbols if s and s.strip()}:
        counts = {"cashtag": 0, "capitals": 0, "plain": 0}
        for body in filter(None, bodies):
            n, places = len(symbol), []
            for k in range(len(body) - n + 1):
                alike = all(x == y or (x.isascii() and x.lower() == y) for x, y in zip(body[k : k + n], symbol, strict=True))
                if alike and not word(body[k - 1 : k] if k else "") and not word(body[k + n : k + n + 1]):
                    places.append(k)
            if places:
                tagged = any(body[k - 1 : k] == "$" for k in places if k)
                loud = any(not any(c.islower() for c in body[k : k + n]) for k in places)
                counts["cashtag" if tagged else "capitals" if loud else "plain"] += 1
        rows.add((symbol, sum(counts.values()), *counts.values()))
    return rows


def test_spellings_equal_brute_force(spark):
    # Made-up comments with the symbols in all positions.
    bodies = [
        "buy $it", "IT rose", "It rose", "it's IT", "bit it_ 4it", "VXT.A up", "vxt.a $A", "a.a.A", "$a.a.a", "x$^GSPC", "^gspc^GSPC",
        "?? what?", "É é 7", "$7 77", None, "", "brk-b BRK-B brk", "it\nIT", "\\e \\E+", "+1 $+1", "IT. It", "K k",
    ]
    symbols = ["IT", " it ", "vxt.a", "A", "a.a", "^GSPC", "?", "é", "7", "BRK-B", "BRK", "\\E", "+1", "none", "", "  ", None, "k"]
    found = symbol_spellings(spark.createDataFrame([(b,) for b in bodies], "body string"), spark.createDataFrame([(s,) for s in symbols], "symbol string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == spelled(bodies, symbols)


def test_jobs_cover_every_day_and_symbol(spark, odd):
    days = jobs.market_session_quotes(spark, odd).selectExpr("to_date(from_utc_timestamp(datetime, 'America/New_York'))").distinct().count()
    traded = jobs.sentiment_backtest(spark, odd).collect()
    assert len(traded) == max(0, days - 1) and all(r.growth is not None for r in traded)
    written = jobs.slang_tickers(spark, odd).collect()
    assert len({r.symbol for r in written}) == len(written) > 0
    assert all(r.comments == r.cashtag + r.capitals + r.plain for r in written) and any(r.comments for r in written)
