"""Analyses of mentions: rising interest, tickers named together, prices around mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.times import wall_date
from tickerpulse.operators.joins import asof_pick, interval_join
from tickerpulse.operators.symbols import listed_symbols

HOUR = 3600
DAY_HOURS = 24


def symbol_tokens(scored: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(id, created_est, sentiment, ticker)``: one row per comment and listed symbol among its ``tokens``."""
    tokens = scored.select("id", "created_est", "sentiment", F.explode(F.array_distinct("tokens")).alias("ticker"))
    return tokens.join(listed_symbols(symbols).withColumnRenamed("symbol", "ticker"), "ticker", "left_semi")


def rising_tickers(mentions: DataFrame) -> DataFrame:
    """Hours in which a ticker has a larger share of all mentions than in the 24 hours before.

    Hours without mentions count among the 24. Before the first mention of
    all, the earlier share is 0.
    """
    seconds = F.unix_timestamp("created_est")
    hourly = mentions.where("created_est is not null").groupBy("ticker", (seconds - F.pmod(seconds, F.lit(HOUR))).alias("at"))
    hourly = hourly.agg(F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment"))
    before = Window.partitionBy("ticker").orderBy("at").rangeBetween(-DAY_HOURS * HOUR, -1)
    hourly = hourly.withColumn("earlier", F.coalesce(F.sum("mentions").over(before), F.lit(0)))
    totals = hourly.groupBy("at").agg(F.sum("mentions").alias("all_mentions"))
    # Each hour's total counts towards the 24 hours that follow it.
    ahead = totals.select(F.explode(F.sequence(F.col("at") + HOUR, F.col("at") + DAY_HOURS * HOUR, F.lit(HOUR))).alias("at"), "all_mentions")
    earlier = ahead.groupBy("at").agg(F.sum("all_mentions").alias("all_earlier"))
    shares = hourly.join(totals, "at").join(earlier, "at", "left").select(
        F.timestamp_seconds("at").alias("hour"), "ticker", "mentions",
        (F.col("mentions") / F.col("all_mentions")).alias("share"),
        F.coalesce(F.col("earlier") / F.col("all_earlier"), F.lit(0.0)).alias("prior_share"),
        "avg_sentiment",
    )
    return shares.where("share > prior_share")


def co_mentioned_tickers(mentions: DataFrame) -> DataFrame:
    """Pairs of tickers named by the same comments, and how far their comments overlap.

    Pairs are formed inside each comment, so comments are never joined with
    each other; the comments that name either follow from single counts.
    """
    named = mentions.groupBy("id").agg(F.array_sort(F.collect_set("ticker")).alias("tickers"), F.any_value("sentiment").alias("sentiment"))
    first = named.where(F.size("tickers") > 1).select("sentiment", "tickers", F.posexplode("tickers").alias("place", "ticker_a"))
    rest = F.slice("tickers", F.col("place") + 2, F.size("tickers"))
    pairs = first.select("ticker_a", F.explode(rest).alias("ticker_b"), "sentiment").groupBy("ticker_a", "ticker_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("comments"), F.avg("sentiment").alias("avg_sentiment"))
    single = mentions.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    counted = pairs.join(single.select(F.col("ticker").alias("ticker_a"), F.col("n").alias("n_a")), "ticker_a")
    counted = counted.join(single.select(F.col("ticker").alias("ticker_b"), F.col("n").alias("n_b")), "ticker_b")
    overlap = F.col("comments") / (F.col("n_a") + F.col("n_b") - F.col("comments"))
    return counted.select("ticker_a", "ticker_b", "comments", overlap.alias("overlap"), "avg_sentiment")


def mention_event_study(priced: DataFrame, quotes: DataFrame, reach: int = 60, step: int = 5) -> DataFrame:
    """Mean price from ``reach`` minutes before to after mentions, relative to the mention's own quote, by tone.

    Mentions of a ticker at the same second have the same prices, so they are
    counted first; one as-of join then looks up all offsets together.
    """
    tone = F.when(F.col("sentiment") > 0, "positive").when(F.col("sentiment") < 0, "negative").otherwise("neutral")
    events = priced.where("quote <> 0").groupBy("ticker", "created_est", tone.alias("tone"), F.col("quote").alias("own"))
    events = events.agg(F.count(F.lit(1)).alias("n"))
    offsets = F.sequence(F.lit(-reach), F.lit(reach), F.lit(step))
    shifted = events.withColumn("minutes", F.explode(offsets)).withColumn("at", F.col("created_est") + F.make_dt_interval(mins=F.col("minutes")))
    matched = interval_join(shifted, quotes.select("ticker", "datetime", "quote").distinct(), time_col="at", keep_bucket=True)
    found = asof_pick(matched, ["ticker", "at", "tone", "own", "minutes", "n"])
    totals = found.groupBy("ticker", "tone", "minutes").agg(
        F.sum("n").alias("mentions"), F.sum(F.col("n") * F.col("quote") / F.col("own")).alias("ratios")
    )
    return totals.select("ticker", "tone", "minutes", "mentions", (F.col("ratios") / F.col("mentions")).alias("avg_ratio"))


def author_track_record(priced: DataFrame, quotes: DataFrame) -> DataFrame:
    """How the praise and warnings of each author stood at that day's last quote.

    A call is a priced mention with a tone. Praise gains what the price rises
    from the call's own quote to the last one of its Eastern day, a warning
    what it falls. Calls made at the last quote have nothing to be measured by.
    """
    closes = quotes.groupBy("ticker", wall_date(F.col("datetime")).alias("day")).agg(F.max(F.struct("datetime", "quote")).alias("close"))
    calls = priced.where("author is not null and sentiment <> 0 and quote > 0").select(
        "author", "ticker", "datetime", "quote", F.signum("sentiment").alias("tone"), wall_date(F.col("datetime")).alias("day")
    )
    gain = F.col("tone") * (F.col("close.quote") / F.col("quote") - 1)
    hit = F.col("tone") * F.signum(F.col("close.quote") - F.col("quote")) > 0
    measured = calls.join(closes, ["ticker", "day"]).where("close.datetime > datetime").select("author", gain.alias("gain"), hit.alias("hit"))
    return measured.groupBy("author").agg(F.count(F.lit(1)).alias("calls"), F.count_if("hit").alias("hits"), F.avg("gain").alias("avg_gain"))


def sentiment_backtest(priced: DataFrame, session_quotes: DataFrame) -> DataFrame:
    """What trading on the mood of each day's mentions would have earned on the next trading day.

    Tickers with a mood above 0 are bought at the next day's first quote and
    sold at its last one; those below 0 are sold short. Every trade of a day
    has the same weight. Tickers without quotes on that day are left out.
    """
    prices = session_quotes.groupBy(wall_date(F.col("datetime")).alias("day"), "ticker").agg(
        F.min(F.struct("datetime", (-F.col("quote")).alias("minus"))).alias("first"), F.max(F.struct("datetime", "quote")).alias("last")
    )
    prices = prices.select("day", "ticker", (-F.col("first.minus")).alias("open"), F.col("last.quote").alias("close"))
    in_order = Window.orderBy("day")  # over one row per trading day
    days = prices.select("day").distinct().withColumn("before", F.lag("day").over(in_order)).where("before is not null")
    moods = priced.groupBy(wall_date(F.col("created_est")).alias("before"), "ticker").agg(F.round(F.sum("sentiment"), 4).alias("mood"))
    trades = moods.where("mood <> 0").join(F.broadcast(days), "before").join(prices.where("open > 0"), ["day", "ticker"])
    gain = F.signum("mood") * (F.col("close") / F.col("open") - 1)
    daily = trades.groupBy("day").agg(F.count_if(F.col("mood") > 0).alias("bought"), F.count_if(F.col("mood") < 0).alias("shorted"), F.avg(gain).alias("day_return"))
    filled = days.join(daily, "day", "left").select("day", "bought", "shorted", "day_return").fillna(0)
    return filled.withColumn("growth", F.product(F.col("day_return") + 1).over(in_order))
