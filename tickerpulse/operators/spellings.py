"""How comments write the listed symbols: as cashtags, in capitals, or like any other word."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import strip_space
from tickerpulse.operators.joins import broadcast_if_small
from tickerpulse.operators.symbols import MAX_BROADCAST_SYMBOLS

#: Runs of letters, digits and ``_``, and each other character, of a text in lower case.
PART = "[a-z0-9_]+|[^a-z0-9_]"


def _first_part(symbol: Column) -> Column:
    """A part that every text with the symbol has: its first run of word characters, or else its first character."""
    run = F.regexp_extract(symbol, "[a-z0-9_]+", 0)
    return F.when(run != "", run).otherwise(F.left(symbol, F.lit(1)))


def symbol_spellings(comments: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(symbol, comments, cashtag, capitals, plain)`` for every listed symbol, also if nobody names it.

    A comment names a symbol where the symbol stands in ``body`` in any case,
    without a letter, digit or ``_`` next to it. It counts once: as cashtag if
    ``$`` precedes one of the places, else as capitals if one of them has no
    lower-case letter, else as plain. Null bodies and blank symbols are ignored.

    Comments meet only the symbols of which they have a part, so the search
    does not grow with the length of the list.
    """
    listed = symbols.select(F.lower(strip_space(F.col("symbol"))).alias("symbol")).where("symbol <> ''").distinct()
    quoted = F.regexp_replace("symbol", r"(\p{Punct})", r"\\$1")
    sought = listed.select(
        "symbol", _first_part(F.col("symbol")).alias("part"),
        # The place is looked at without being used up, so overlapping places are all found.
        F.concat(F.lit("(?i)(?<![a-z0-9_])(?=("), quoted, F.lit(")(?![a-z0-9_]))")).alias("place"),
        F.concat(F.lit(r"(?i)\$"), quoted, F.lit("(?![a-z0-9_])")).alias("tagged"),
    )
    parts = F.regexp_extract_all(F.translate("body", ascii_uppercase, ascii_lowercase), F.lit(PART), 0)
    split = comments.select("body", F.explode(F.array_distinct(parts)).alias("part"))
    near = split.join(broadcast_if_small(sought, MAX_BROADCAST_SYMBOLS), "part")
    named = near.select("symbol", "body", "tagged", F.regexp_extract_all("body", F.col("place"), 1).alias("places")).where(F.size("places") > 0)
    capitals = F.exists("places", lambda place: ~place.rlike(r"\p{Ll}"))
    form = F.when(F.regexp_like("body", F.col("tagged")), "cashtag").when(capitals, "capitals").otherwise("plain")
    forms = ["cashtag", "capitals", "plain"]
    counted = named.select("symbol", form.alias("form")).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("comments"), *(F.count_if(F.col("form") == name).alias(name) for name in forms)
    )
    return listed.join(counted, "symbol", "left").fillna(0, ["comments", *forms])
