"""Word lists: stop words, the sentiment lexicon and its modifier words.

The lists are small, fixed vocabularies. They are shipped to every task
inside the expressions that use them, like a broadcast variable. They hold
words of a language, so they do not grow with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODIFIER_KINDS = ("booster", "dampener", "negator")


def stop_words(stopwords: DataFrame) -> list[str]:
    """Lower-cased stop words of a ``stopwords(word)`` table."""
    rows = stopwords.select(F.lower("word").alias("w")).where(F.col("w").isNotNull()).distinct().collect()
    return sorted(r.w for r in rows)


@dataclass(frozen=True)
class Lexicon:
    """Valences of lexicon words and the kinds of modifier words."""

    valence: dict[str, float]
    modifiers: dict[str, str]


def lexicon(lexicon_df: DataFrame, modifiers_df: DataFrame) -> Lexicon:
    """Read ``lexicon(word, valence)`` and ``modifiers(word, kind)``.

    A modifier that is also a lexicon word acts only as a lexicon word.
    """
    lex_rows = (
        lexicon_df.select(F.lower("word").alias("w"), F.col("valence").cast("double").alias("v"))
        .where(F.col("w").isNotNull() & F.col("v").isNotNull())
        .collect()
    )
    valence = {r.w: r.v for r in lex_rows}
    mod_rows = (
        modifiers_df.select(F.lower("word").alias("w"), F.lower("kind").alias("k"))
        .where(F.col("k").isin(*MODIFIER_KINDS))
        .collect()
    )
    modifiers = {r.w: r.k for r in mod_rows if r.w not in valence}
    return Lexicon(valence=valence, modifiers=modifiers)


def stop_words_keeping_modifiers(stop: list[str], lex: Lexicon, kinds: tuple[str, ...] = ("negator",)) -> list[str]:
    """Stop words without the modifier words of ``kinds``.

    Cleaning with this list keeps words such as 'not' and 'no', so that they
    can negate the lexicon word after them instead of vanishing before scoring.
    """
    keep = {w for w, k in lex.modifiers.items() if k in kinds}
    return [w for w in stop if w not in keep]
