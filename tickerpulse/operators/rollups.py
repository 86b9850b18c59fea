"""Mention and sentiment summaries of the priced-mention table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import strip_space
from tickerpulse.functions.times import period_start, wall_date

GRAINS = ("hour", "day", "week", "month")


def sentiment_rollup(priced: DataFrame, grains=GRAINS) -> DataFrame:
    """Mentions, distinct authors, mean sentiment and mean quote per ticker and period.

    Every row counts once in each grain. The grains are stacked into one
    aggregation, so the table is shuffled once for all four.
    """
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(F.col("created_est"), g).alias("period_start")) for g in grains])
    stacked = priced.select("ticker", "author", "sentiment", "quote", F.inline(periods))
    return stacked.groupBy("grain", "period_start", "ticker").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("author").alias("authors"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.avg("quote").alias("avg_quote"),
    )


def trending_tickers(rollup: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned tickers of each grain and period, ties by ticker."""
    w = Window.partitionBy("grain", "period_start").orderBy(F.desc("mentions"), F.asc("ticker"))
    ranked = rollup.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("grain", "period_start", "rank", "ticker", "mentions", "avg_sentiment")


def mention_counts_by_ticker(priced: DataFrame) -> DataFrame:
    """Whole-span summary per ticker."""
    return priced.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("author").alias("authors"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("created_est").alias("first_seen"),
        F.max("created_est").alias("last_seen"),
    )


def hourly_closes(quotes: DataFrame) -> DataFrame:
    """Last close of each ticker and hour (a revised bar counts at its latest revision)."""
    order = [c for c in ("timestamp", "partition", "offset") if c in quotes.columns]
    bars = quotes.groupBy("ticker", "datetime").agg(F.max_by("quote", F.struct(*order)).alias("close"))
    hours = bars.withColumn("period_start", period_start(F.col("datetime"), "hour"))
    return hours.groupBy("ticker", "period_start").agg(F.max_by("close", F.col("datetime")).alias("close"))


def mentions_vs_returns(priced: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per ticker and hour with quotes: mentions, mean sentiment, this and next hour's return.

    The return of an hour is its last close over the last close of the
    ticker's previous quoted hour, minus one. The window runs per ticker over
    one row per hour.
    """
    closes = hourly_closes(quotes)
    w = Window.partitionBy("ticker").orderBy("period_start")
    returns = closes.withColumn("hour_return", F.col("close") / F.lag("close").over(w) - 1).withColumn(
        "next_hour_return", F.lead("hour_return").over(w)
    )
    hourly = (
        priced.withColumn("period_start", period_start(F.col("created_est"), "hour"))
        .groupBy("ticker", "period_start")
        .agg(F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment"))
    )
    joined = returns.join(hourly, ["ticker", "period_start"], "left")
    return joined.select(
        "ticker", "period_start", F.coalesce("mentions", F.lit(0)).alias("mentions"), "avg_sentiment",
        "close", "hour_return", "next_hour_return",
    )


def thread_of(permalink):
    """Thread id of a permalink '/r/<forum>/comments/<thread>/<slug>/<id>/'; NULL if none."""
    thread = F.regexp_extract(permalink, r"/comments/([^/]+)/", 1)
    return F.when(thread != "", thread)


def thread_mentions(priced: DataFrame) -> DataFrame:
    """Priced mentions, distinct authors, mean sentiment and time span per thread and ticker.

    One busy discussion thread can hold a large share of all comments; the
    aggregation folds it map-side before the shuffle.
    """
    rows = priced.withColumn("thread", thread_of(F.col("permalink"))).where(F.col("thread").isNotNull())
    return rows.groupBy("thread", "ticker").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("author").alias("authors"),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("created_est").alias("first_seen"),
        F.max("created_est").alias("last_seen"),
    )


def author_activity(comments: DataFrame, priced: DataFrame) -> DataFrame:
    """Per author and Eastern day: comments, mean sentiment, priced mentions and distinct tickers.

    ``comments`` are current comment versions with ``sentiment``; comments
    without an author (deleted accounts) are left out. Heavy posters and bots
    show up as authors whose mentions dominate a day.
    """
    day = wall_date(F.col("created_est"))
    per_comment = (
        comments.where(F.col("author").isNotNull())
        .groupBy("author", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("comments"), F.avg("sentiment").alias("avg_sentiment"))
    )
    per_mention = (
        priced.where(F.col("author").isNotNull())
        .groupBy("author", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("ticker").alias("tickers"))
    )
    joined = per_comment.join(per_mention, ["author", "day"], "left")
    return joined.select(
        "author", "day", "comments",
        F.coalesce("mentions", F.lit(0)).alias("mentions"),
        F.coalesce("tickers", F.lit(0)).alias("tickers"),
        "avg_sentiment",
    )


def traded_volume(polls: DataFrame) -> DataFrame:
    """Volume per ticker and hour from the price polls.

    A bar counts once, with the volume of the latest poll that has one (the
    greatest, should that poll have several).
    """
    bars = polls.select("polled_at", "poll_id", "datetime", F.explode("bars").alias("bar"))
    volume = F.col("bar.volume")
    known = bars.select(F.lower(strip_space(F.col("bar.ticker"))).alias("ticker"), "datetime", F.when(volume.isNotNull(), F.struct("polled_at", "poll_id", volume.alias("volume"))).alias("latest"))
    final = known.where("ticker <> ''").groupBy("ticker", "datetime").agg(F.max("latest").alias("latest"))
    return final.groupBy("ticker", _hour("datetime").alias("hour")).agg(F.coalesce(F.sum("latest.volume"), F.lit(0)).alias("volume"))


def _hour(time: str) -> Column:
    """Start of the full hour that holds ``time``, whatever the session's time zone."""
    seconds = F.unix_timestamp(F.col(time))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def sentiment_vs_volume(scored: DataFrame, polls: DataFrame) -> DataFrame:
    """Mentions and mean sentiment of each ticker and hour next to its traded volume.

    ``scored`` has one row per current comment: ``created_est``, its distinct
    ``tokens`` and ``sentiment``. Hours with neither a mention nor a trade are
    left out.
    """
    volume = traded_volume(polls)
    tokens = scored.where(F.col("created_est").isNotNull()).select(_hour("created_est").alias("hour"), "sentiment", F.explode(F.array_distinct("tokens")).alias("ticker"))
    mentions = tokens.groupBy("ticker", "hour").agg(F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment"))
    mentions = mentions.join(volume.select("ticker").distinct(), "ticker", "left_semi")
    both = mentions.join(volume, ["ticker", "hour"], "full")
    rows = both.select("ticker", "hour", F.coalesce("mentions", F.lit(0)).alias("mentions"), "avg_sentiment", F.coalesce("volume", F.lit(0)).alias("volume"))
    return rows.where("mentions > 0 or volume > 0")
