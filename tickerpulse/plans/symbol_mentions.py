"""Comments against the symbol list: scored mentions of listed symbols, no prices.

Every decodable comment message takes part, with its six fields kept as the
sent text. A mention is a distinct cleaned token equal to a listed symbol
(trimmed and lower-cased; a symbol listed twice counts once). Rows are
de-duplicated on the comment fields, ``final`` and the symbol.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.cleaning import explode_tokens, with_final
from tickerpulse.operators.sentiment import lexicon_sentiment
from tickerpulse.operators.symbols import listed_symbols
from tickerpulse.schemas import COMMENT_FIELDS
from tickerpulse.sources.words import Lexicon

KEY = [*COMMENT_FIELDS, "final", "symbol"]
COLUMNS = [*KEY, "sentiment"]


def symbol_matches(parsed_comments: DataFrame, symbols: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Distinct (comment fields, final, symbol) rows of the decodable messages.

    Messages are de-duplicated on their six fields first (``final`` follows
    from the body), so each payload is shuffled once, with copies folded
    before the shuffle; distinct messages times distinct tokens are then
    distinct rows without a second de-duplication. A stream remembers a
    SHA-256 of the fields instead of whole comments.
    """
    messages = parsed_comments.where("decodable").select(*COMMENT_FIELDS)
    if messages.isStreaming:
        digest = F.sha2(F.to_json(F.struct(*COMMENT_FIELDS)), 256)
        messages = messages.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")
    else:
        messages = messages.dropDuplicates(COMMENT_FIELDS)
    cleaned = with_final(messages, stop_words)
    tokens = explode_tokens(cleaned, *COMMENT_FIELDS, "final", token="symbol")
    return tokens.join(listed_symbols(symbols), "symbol", "inner").select(*KEY)


def symbol_mentions(parsed_comments: DataFrame, symbols: DataFrame, stop_words: Iterable[str], lexicon: Lexicon) -> DataFrame:
    """Distinct scored symbol mentions."""
    matches = symbol_matches(parsed_comments, symbols, stop_words)
    return matches.withColumn("sentiment", lexicon_sentiment(F.col("final"), lexicon)).select(*COLUMNS)
