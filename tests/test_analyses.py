"""Word and author analyses and the price audit against plain computations over the sample tables."""

import collections
import math
import zoneinfo

import pytest

from tickerpulse.operators import decode as D
from tickerpulse.operators.polls import unpivot_price_polls
from tickerpulse.plans import jobs as J
from tickerpulse.plans.inputs import Inputs

EASTERN = zoneinfo.ZoneInfo("America/New_York")


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _day(instant):
    return instant.replace(tzinfo=zoneinfo.ZoneInfo("UTC")).astimezone(EASTERN).date()


def _texts(spark, folder):
    """Id, Eastern day, distinct tokens and sentiment of every current comment."""
    scores = {r.id: (set((r.final or "").split()), r.sentiment) for r in J.comment_sentiment(spark, folder).collect()}
    return [(r.id, r.created_est and _day(r.created_est), *scores[r.id]) for r in J.unique_comments(spark, folder).collect()]


def test_lexicon_candidates(spark, folder):
    lexicon = Inputs(spark, folder).lexicon
    words = collections.defaultdict(lambda: [0, []])
    for _, _, tokens, sentiment in _texts(spark, folder):
        for word in tokens - set(lexicon.valence) - set(lexicon.modifiers):
            words[word][0] += 1
            if tokens & set(lexicon.valence):
                words[word][1].append(sentiment)
    found = {r.word: (r.comments, r.scored, r.avg_sentiment) for r in J.lexicon_candidates(spark, folder).collect()}
    assert found == {w: (n, len(s), pytest.approx(sum(s) / len(s)) if s else None) for w, (n, s) in words.items()}


def test_ticker_keywords(spark, folder):
    listed = {r.symbol.strip().lower() for r in Inputs(spark, folder).table("symbols").collect() if r.symbol}
    days = collections.defaultdict(list)
    for _, day, tokens, _ in _texts(spark, folder):
        if day:
            days[day].append(tokens)
    expected = {}
    for day, comments in days.items():
        holds = collections.Counter(t for tokens in comments for t in tokens)
        pairs = collections.Counter((t, w) for tokens in comments for t in tokens & listed for w in tokens - listed)
        ranked = collections.defaultdict(list)
        for (ticker, word), n in pairs.items():
            score = round(n * math.log(n / (holds[word] * holds[ticker] / len(comments))), 6)
            if score > 0:
                ranked[ticker].append((-score, word, n))
        for ticker, words in ranked.items():
            for rank, (score, word, n) in enumerate(sorted(words)[:10], 1):
                expected[day, ticker, rank] = (word, n, pytest.approx(-score, abs=2e-6))
    found = {(r.day, r.ticker, r.rank): (r.word, r.comments, r.score) for r in J.ticker_keywords(spark, folder).collect()}
    assert found and found == expected


def test_author_track_record(spark, folder):
    closes = {}
    for r in D.decode_quote_messages(Inputs(spark, folder).quote_log).collect():
        key = r.ticker, _day(r.datetime)
        closes[key] = max(closes.get(key, (r.datetime, r.quote)), (r.datetime, r.quote))
    gains = collections.defaultdict(list)
    for r in J.priced_mentions(spark, folder).collect():
        at, close = closes[r.ticker, _day(r.datetime)]
        if r.author is not None and r.sentiment and r.quote > 0 and at > r.datetime:
            gains[r.author].append(close / r.quote - 1 if r.sentiment > 0 else 1 - close / r.quote)
    found = {r.author: (r.calls, r.hits, r.avg_gain) for r in J.author_track_record(spark, folder).collect()}
    assert found and found == {a: (len(g), sum(x > 0 for x in g), pytest.approx(sum(g) / len(g), abs=1e-12)) for a, g in gains.items()}


def test_quote_topic_audit(spark, folder):
    inp, service, topic = Inputs(spark, folder), {}, {}
    for r in unpivot_price_polls(inp.table("price_polls")).collect():
        price = r.polled_at, r.poll_id, r.quote
        service[r.ticker, r.datetime] = max(service.get((r.ticker, r.datetime), price), price)
    for r in D.decode_quote_messages(inp.quote_log).collect():
        price = r.timestamp, r.partition, r.offset, r.quote
        topic[r.ticker, r.datetime] = max(topic.get((r.ticker, r.datetime), price), price)
    expected = {}
    for bar in {*service, *topic}:
        polled, sent = (prices[bar][-1] if bar in prices else None for prices in (service, topic))
        if polled != sent:
            expected[bar] = ("lost" if sent is None else "unknown" if polled is None else "differs", polled, sent)
    found = {(r.ticker, r.datetime): (r.problem, r.poll_quote, r.topic_quote) for r in J.quote_topic_audit(spark, folder).collect()}
    assert found == expected
