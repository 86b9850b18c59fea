"""Health of message topics: hourly traffic, broken and repeated messages, delays, and lost or wrong prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.times import MICROS_PER_SECOND

# Quantiles are actual delays whose rank is off by at most this share of the hour's delays.
RANK_ERROR = 0.001


def _hour(instant: Column) -> Column:
    """The full hour of an instant, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / 3600) * 3600)


def new_values(log: DataFrame) -> DataFrame:
    """Per topic and hour, how many distinct values were sent for the first time.

    Values are compared by their SHA-256 digests. Equal values are folded
    before the shuffle, so one that is sent over and over costs no more than
    any other.
    """
    first = log.groupBy("topic", F.unhex(F.sha2("value", 256)).alias("digest")).agg(F.min("timestamp").alias("first"))
    return first.groupBy("topic", _hour(F.col("first")).alias("hour")).agg(F.count(F.lit(1)).alias("new_values"))


def topic_health(log: DataFrame, times: DataFrame, watermark_seconds: int) -> DataFrame:
    """One row per topic and hour of arrival with at least one message.

    ``log`` holds the messages and ``times`` their arrival, ``decodable`` and
    ``event_time`` (see :func:`~tickerpulse.operators.decode.comment_times`).
    A message repeats when its value was sent before, in whatever hour, so an
    hour has as many repeats as messages beyond its new values. Delays are
    seconds from event to arrival; ``delayed`` counts those beyond the
    topic's watermark delay. The quantiles come from mergeable sketches, so no
    hour is gathered or sorted in one task.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(MICROS_PER_SECOND)
    hourly = times.select("topic", _hour(F.col("timestamp")).alias("hour"), "decodable", delay.alias("delay")).groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("decodable")).alias("malformed"),
        F.count_if(F.col("delay") > watermark_seconds).alias("delayed"),
        F.percentile_approx("delay", [0.5, 0.99], round(1 / RANK_ERROR)).alias("quantiles"),
        F.max("delay").alias("max_delay"),
    )
    return hourly.join(new_values(log), ["topic", "hour"], "left").select(
        "topic", "hour", "messages", "malformed",
        (F.col("messages") - F.coalesce("new_values", F.lit(0))).alias("repeats"),
        "delayed",
        F.get("quantiles", F.lit(0)).alias("median_delay"),
        F.get("quantiles", F.lit(1)).alias("p99_delay"),
        "max_delay",
    )


def quote_topic_audit(quotes: DataFrame, bars: DataFrame) -> DataFrame:
    """Bars on which the quote topic and the price service disagree.

    The service's price is that of its latest poll with the bar (the greatest
    one there), the topic's that of the latest message. A bar is ``lost`` if
    the topic lacks it, ``unknown`` if the service does, else it ``differs``.
    """
    final = bars.groupBy("ticker", "datetime").agg(F.max(F.struct("polled_at", "poll_id", "quote"))["quote"].alias("poll_quote"))
    sent = quotes.groupBy("ticker", "datetime").agg(F.max_by("quote", F.struct("timestamp", "partition", "offset")).alias("topic_quote"))
    both = final.join(sent, ["ticker", "datetime"], "full").where(~F.col("poll_quote").eqNullSafe(F.col("topic_quote")))
    problem = F.when(F.col("topic_quote").isNull(), "lost").when(F.col("poll_quote").isNull(), "unknown").otherwise("differs")
    return both.select("ticker", "datetime", problem.alias("problem"), "poll_quote", "topic_quote")
