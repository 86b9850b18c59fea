"""Priced mentions: comments, their tickers, the quote of that minute, sentiment.

The flagship job decodes both topics, keeps the current version of each
comment, cleans its text, finds every distinct token that is a quoted
ticker, attaches the latest quote from the preceding minute (inclusive
bounds, ties to the larger quote), scores the text, and upserts one row per
(comment id, ticker) into a table partitioned by the comment's Eastern date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.times import wall_date
from tickerpulse.operators.cleaning import explode_tokens, with_final
from tickerpulse.operators.decode import decode_comment_messages, decode_quote_messages
from tickerpulse.operators.joins import asof_pick, distinct_quotes, interval_join, quoted_tickers, without_quote
from tickerpulse.operators.sentiment import lexicon_sentiment
from tickerpulse.operators.versions import unique_comment_messages
from tickerpulse.schemas import CALENDAR_FIELDS, COMMENT_FIELDS, RESULT_COLUMNS
from tickerpulse.sinks.result_table import ORDER_COL
from tickerpulse.sources.words import Lexicon

TOLERANCE_SECONDS = 60


def current_comments(comment_log: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Latest version of each comment id with an event time, cleaned."""
    latest = unique_comment_messages(decode_comment_messages(comment_log)).where(F.col("created_est").isNotNull())
    return with_final(latest, stop_words)


def ticker_mentions(comments: DataFrame, quotes: DataFrame, *keep: str) -> DataFrame:
    """Distinct tokens of each comment that equal a quoted ticker.

    Tokens are filtered against the ticker set before any shuffle; the set is
    broadcast when its size allows.
    """
    tokens = explode_tokens(comments, *keep, token="ticker")
    return tokens.join(quoted_tickers(quotes), "ticker", "left_semi")


def interval_matches(
    comments: DataFrame,
    quotes: DataFrame,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    keep_bucket: bool = False,
    salts: int = 1,
) -> DataFrame:
    """Every (comment id, ticker, quote) with the quote in the mention's window.

    ``salts`` > 1 splits each (ticker, minute) join key further, for data in
    which one ticker's minute holds a large share of all mentions.
    """
    dq = distinct_quotes(quotes)
    mentions = ticker_mentions(comments, dq, "id", "created_est")
    return interval_join(mentions, dq, tolerance_seconds, keep_bucket=keep_bucket, salts=salts)


def asof_matches(
    comments: DataFrame, quotes: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS, salts: int = 1
) -> DataFrame:
    """Per (comment id, ticker), the latest quote of the window, ties to the larger quote."""
    joined = interval_matches(comments, quotes, tolerance_seconds, keep_bucket=True, salts=salts)
    return asof_pick(joined, ["id", "ticker", "created_est"], carry=CALENDAR_FIELDS)


def priced_rows(
    comments: DataFrame,
    quotes: DataFrame,
    lexicon: Lexicon,
    tolerance_seconds: int = TOLERANCE_SECONDS,
    salts: int = 1,
) -> DataFrame:
    """The priced-mention rows, with the table's partition date and merge order.

    ``comments`` are current comment versions with ``final`` and ``tokens``;
    ``quotes`` are valid quotes with calendar parts; ``salts`` as in
    :func:`interval_matches`.
    """
    picked = asof_matches(comments, quotes, tolerance_seconds, salts).drop("created_est")
    # Only comments with a priced ticker are scored.
    joined = comments.join(picked, "id", "inner").withColumn("sentiment", lexicon_sentiment(F.col("final"), lexicon))
    order = F.struct("timestamp", "partition", "offset", "datetime", "quote")
    return joined.select(
        *RESULT_COLUMNS,
        wall_date(F.col("created_est")).alias("date"),
        order.alias(ORDER_COL),
    )


def priced_mentions(comment_log: DataFrame, quote_log: DataFrame, stop_words: Iterable[str], lexicon: Lexicon) -> DataFrame:
    """The flagship rows from the two message logs (not yet stored)."""
    return priced_rows(current_comments(comment_log, stop_words), decode_quote_messages(quote_log), lexicon)


def unpriced_mentions(comment_log: DataFrame, quote_log: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Mentions of quoted tickers without a quote in their window."""
    comments = current_comments(comment_log, stop_words)
    dq = distinct_quotes(decode_quote_messages(quote_log))
    mentions = ticker_mentions(comments, dq, "id", "created_est")
    return without_quote(mentions, dq, ["id", "ticker"]).select("id", "ticker", "created_est")


def dedup_mentions_any_quote(comment_log: DataFrame, quote_log: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """De-duplication per comment version and ticker, keeping any one matching quote.

    Every decoded message with an event time takes part, not only the latest
    version. The join runs on message positions, so comment bodies never ride
    through the join shuffle; the kept quote is the greatest (datetime, quote)
    of the matches, a deterministic choice among them.
    """
    decoded = decode_comment_messages(comment_log).where(F.col("created_est").isNotNull())
    comments = with_final(decoded, stop_words)
    dq = distinct_quotes(decode_quote_messages(quote_log)).select("ticker", "datetime", "quote")
    position = ["partition", "offset"]
    mentions = ticker_mentions(comments, dq, *position, "created_est")
    per_message = asof_pick(interval_join(mentions, dq, keep_bucket=True), [*position, "ticker"])
    keys = [*COMMENT_FIELDS, "final"]
    joined = comments.select(*position, *keys).join(per_message, position)
    return asof_pick(joined, [*keys, "ticker"])
