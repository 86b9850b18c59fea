"""Analyses of the words in comments: slang the lexicon lacks, words that mark a ticker's talk."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.sources.words import Lexicon


def lexicon_candidates(scored: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every word outside the lexicon and its modifiers, with the sentiment of the comments that hold it.

    ``scored`` has the distinct ``tokens`` and the ``sentiment`` of each
    comment. Only comments with a lexicon word say anything about a word's
    tone, so the mean is taken over those.
    """
    valued, known = sorted(lexicon.valence), sorted({*lexicon.valence, *lexicon.modifiers})
    has_tone = F.exists("tokens", lambda token: token.isin(valued))
    words = scored.select(F.when(has_tone, F.col("sentiment")).alias("tone"), F.explode("tokens").alias("word"))
    return words.where(~F.col("word").isin(known)).groupBy("word").agg(
        F.count(F.lit(1)).alias("comments"), F.count("tone").alias("scored"), F.avg("tone").alias("avg_sentiment")
    )


def ticker_keywords(comments: DataFrame, symbols: DataFrame, k: int = 10) -> DataFrame:
    """Per day and ticker, the ``k`` words most tied to comments about the ticker.

    ``comments`` has ``id``, ``day`` and distinct ``tokens``; ``symbols`` the
    listed ``symbol``. A word scores by how often it stands beside the ticker,
    times the logarithm of how much more often that is than chance: with
    ``n`` comments on the day, a word in ``h`` and a ticker in ``t`` of them
    meet ``h * t / n`` times by chance.

    Tickers and words meet inside each comment, so comments are never joined
    with each other, and the counts are folded before each shuffle.
    """
    tokens = comments.select("id", "day", F.explode("tokens").alias("token"))
    marked = tokens.join(symbols.select(F.col("symbol").alias("token"), F.lit(True).alias("is_ticker")), "token", "left")
    about = F.collect_list(F.when(F.col("is_ticker"), F.col("token"))).alias("tickers")
    others = F.collect_list(F.when(F.col("is_ticker").isNull(), F.col("token"))).alias("words")
    split = marked.groupBy("id", "day").agg(about, others).where(F.size("tickers") > 0)
    pairs = split.select("day", "words", F.explode("tickers").alias("ticker")).select("day", "ticker", F.explode("words").alias("word"))
    together = pairs.groupBy("day", "ticker", "word").agg(F.count(F.lit(1)).alias("comments"))

    single = marked.groupBy("day", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = comments.groupBy("day").agg(F.count(F.lit(1)).alias("n_day"))
    counted = (
        together.join(single.select("day", F.col("token").alias("ticker"), F.col("n").alias("n_ticker")), ["day", "ticker"])
        .join(single.select("day", F.col("token").alias("word"), F.col("n").alias("n_word")), ["day", "word"])
        .join(totals, "day")
    )
    expected = F.col("n_word") * F.col("n_ticker") / F.col("n_day")
    scored = counted.withColumn("score", F.round(F.col("comments") * F.log(F.col("comments") / expected), 6)).where("score > 0")
    best = Window.partitionBy("day", "ticker").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("day", "ticker", "rank", "word", "comments", "score")
