"""Python text scorers that callers plug into :func:`sentiment.scorer_udf`.

A scorer maps one cleaned text to a float. Factories build the scorer inside
each task, so that heavy analysers load once per task and nothing large is
pickled with the function.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from tickerpulse.operators.sentiment import BOOST, DISTANCE_WEIGHTS, NEGATION, NORMALIZATION_ALPHA
from tickerpulse.sources.words import Lexicon


def lexicon_scorer_factory(lexicon: Lexicon) -> Callable[[], Callable[[str], float]]:
    """A pure-Python scorer with the same rule as the JVM lexicon expression."""
    valence = dict(lexicon.valence)
    kinds = dict(lexicon.modifiers)

    def make() -> Callable[[str], float]:
        def score(text: str) -> float:
            tokens = [t for t in (text or "").split(" ") if t]
            total = 0.0
            for i, token in enumerate(tokens):
                v = valence.get(token)
                if v is None:
                    continue
                boost, negations = 0.0, 0
                for k, weight in enumerate(DISTANCE_WEIGHTS, start=1):
                    if i - k < 0:
                        break
                    kind = kinds.get(tokens[i - k])
                    if kind == "booster":
                        boost += BOOST * weight
                    elif kind == "dampener":
                        boost -= BOOST * weight
                    elif kind == "negator":
                        negations += 1
                sign = (v > 0) - (v < 0)
                total += (v + sign * boost) * NEGATION**negations
            if total == 0.0:
                return 0.0
            x = total / math.sqrt(total * total + NORMALIZATION_ALPHA)
            return math.copysign(math.floor(abs(x) * 10_000 + 0.5) / 10_000, x)

        return score

    return make


def vader_scorer_factory() -> Callable[[], Callable[[str], float]]:
    """NLTK's VADER compound score, when NLTK and its lexicon are installed on the workers."""

    def make() -> Callable[[str], float]:
        from nltk.sentiment import SentimentIntensityAnalyzer

        analyser = SentimentIntensityAnalyzer()
        return lambda text: analyser.polarity_scores(text)["compound"]

    return make
