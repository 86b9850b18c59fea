"""Lexicon sentiment of cleaned comment text, from -1 to 1.

Each token in the lexicon starts at its valence ``v``. Of the up to three
tokens before it (distance 1, 2, 3; weights 1, 0.95, 0.9) a booster adds
``0.293 * weight * sign(v)``, a dampener subtracts it, and then every negator
among them multiplies by -0.74. The sum ``s`` over lexicon tokens is
normalised to ``s / sqrt(s*s + 15)``, rounded half away from zero to four
decimals; text without lexicon tokens scores 0. This follows the rule-based
method of Hutto and Gilbert (ICWSM 2014) on text that has already lost its
case and punctuation.

The score is one JVM expression over the token array: lexicon and modifier
words are inlined as maps, so scoring needs no join, shuffle or Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.text import split_final
from tickerpulse.sources.words import Lexicon

# Constants of the scoring rule.
BOOST = 0.293
NEGATION = -0.74
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NORMALIZATION_ALPHA = 15.0


def _map_literal(mapping: dict, value_type: str) -> Column:
    keys = sorted(mapping)
    return F.map_from_arrays(
        F.lit(keys).cast("array<string>"), F.lit([mapping[k] for k in keys]).cast(f"array<{value_type}>")
    )


def raw_score(tokens: Column, lexicon: Lexicon) -> Column:
    """Unnormalised sum ``s`` over the lexicon tokens of an ordered token array.

    One left fold over the tokens; its state carries the running sum and the
    three previous tokens, so every token is visited once. Membership tests
    use literal ``IN`` lists, which Spark evaluates as hash sets, and the
    valence map is consulted only for tokens in the lexicon.
    """
    lex_words = sorted(lexicon.valence)
    valence = _map_literal(lexicon.valence, "double")
    boosters = sorted(w for w, k in lexicon.modifiers.items() if k == "booster")
    dampeners = sorted(w for w, k in lexicon.modifiers.items() if k == "dampener")
    negators = sorted(w for w, k in lexicon.modifiers.items() if k == "negator")

    def member(token: Column, words: list[str]) -> Column:
        return F.coalesce(token.isin(*words), F.lit(False)) if words else F.lit(False)

    def token_score(token: Column, before: list[Column]) -> Column:
        v = F.element_at(valence, token)
        boost_sum = F.lit(0.0)
        negations = F.lit(0)
        for prev, weight in zip(before, DISTANCE_WEIGHTS):
            boost_sum = boost_sum + (
                F.when(member(prev, boosters), BOOST * weight).when(member(prev, dampeners), -BOOST * weight).otherwise(0.0)
            )
            negations = negations + F.when(member(prev, negators), 1).otherwise(0)
        scored = (v + F.signum(v) * boost_sum) * F.pow(F.lit(NEGATION), negations)
        return F.when(member(token, lex_words), scored).otherwise(0.0)

    def state(total: Column, p1: Column, p2: Column, p3: Column) -> Column:
        return F.struct(
            total.cast("double").alias("s"),
            p1.cast("string").alias("p1"),
            p2.cast("string").alias("p2"),
            p3.cast("string").alias("p3"),
        )

    none = F.lit(None).cast("string")
    start = state(F.lit(0.0), none, none, none)

    def step(acc: Column, token: Column) -> Column:
        before = [acc["p1"], acc["p2"], acc["p3"]]
        return state(acc["s"] + token_score(token, before), token, acc["p1"], acc["p2"])

    return F.aggregate(tokens, start, step, lambda acc: acc["s"])


def normalize(s: Column) -> Column:
    return F.round(s / F.sqrt(s * s + F.lit(NORMALIZATION_ALPHA)), 4)


def lexicon_sentiment(final: Column, lexicon: Lexicon) -> Column:
    """Sentiment of a cleaned text ``final``; empty or NULL text gives 0."""
    return F.coalesce(normalize(raw_score(split_final(final), lexicon)), F.lit(0.0))


def scorer_udf(make_scorer: Callable[[], Callable[[str], float]]) -> Callable[[Column], Column]:
    """Wrap a caller's text scorer as an Arrow-batched column function.

    ``make_scorer`` builds the scorer; it is called once per task (not per
    row), so heavy analysers are loaded once. The scorer maps a text to a
    float; NULL text is passed as ''.
    """

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = make_scorer()
        for texts in batches:
            yield texts.fillna("").map(lambda t: float(scorer(t)))

    return score
