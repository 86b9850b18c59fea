"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickerpulse.schemas import MESSAGE
from tickerpulse.sources.words import Lexicon

UTC = dt.timezone.utc

# An invented lexicon for the hand-worked cases (not any published word list).
CASE_VALENCE = {
    "good": 2.0, "great": 3.0, "love": 3.0, "win": 2.5, "profit": 2.0,
    "bad": -2.5, "terrible": -3.0, "loss": -1.5,
}
CASE_MODIFIERS = {"extremely": "booster", "slightly": "dampener", "never": "negator", "not": "negator"}
CASE_LEXICON = Lexicon(valence=CASE_VALENCE, modifiers=CASE_MODIFIERS)


def messages(spark, values, topic="comments", keys=None, start=dt.datetime(2024, 10, 28, 14, 0, tzinfo=UTC)):
    """A message log from payloads (dicts become JSON, bytes stay as given)."""
    rows = []
    for i, v in enumerate(values):
        raw = json.dumps(v).encode() if isinstance(v, dict) else v
        key = None if keys is None else (keys[i].encode() if keys[i] is not None else None)
        rows.append((key, raw, topic, 0, i, start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, MESSAGE)


def comment(id_, created_est, body, author="u1", score=1):
    return {"id": id_, "author": author, "created_est": created_est, "score": score, "permalink": f"/c/{id_}/", "body": body}


def quote(datetime_text, ticker, price):
    parts = datetime_text[:19].replace("-", " ").replace(":", " ").split(" ")
    y, mo, d, h, mi, s = (str(int(p)) for p in parts)
    return {"datetime": datetime_text, "ticker": ticker, "quote": str(price),
            "year": y, "month": mo, "day": d, "hour": h, "minute": mi, "second": s}


def one_column(df, name):
    return [r[name] for r in df.select(F.col(name)).collect()]
