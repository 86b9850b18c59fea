"""Combining noisy labelling rules without labelled data.

Rules vote for (1) or against (-1) a class or abstain (0). Expectation
maximisation estimates from their agreement how often each rule is right when
it votes, and the rules' joint posterior replaces a plain majority.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 50
#: What is believed of every rule before any data: how often it votes against, abstains and votes for a member of
#: the class. Others are taken to mirror it. The belief weighs as much as BELIEF_SHARE of the rows.
BELIEF = {-1: 0.05, 0: 0.6, 1: 0.35}
BELIEF_SHARE = 0.01


class Reliability(NamedTuple):
    """Log-odds of the class before any vote, and what each vote of each rule adds."""

    start: float
    weights: list[dict[int, float]]

    def posterior(self, votes: tuple[int, ...]) -> float:
        odds = self.start + sum(weight[v] for weight, v in zip(self.weights, votes, strict=True))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def _weights(members: dict[int, float], others: dict[int, float], belief: float) -> dict[int, float]:
    """Log-ratios of the shares of each vote. A vote never speaks against its own direction."""
    all_members, all_others = sum(members.values()) + belief, sum(others.values()) + belief
    ratio = {v: math.log((members[v] + BELIEF[v] * belief) / all_members * all_others / (others[v] + BELIEF[-v] * belief)) for v in BELIEF}
    return {-1: min(0.0, ratio[-1]), 0: ratio[0], 1: max(0.0, ratio[1])}


def fit_reliability(patterns: dict[tuple[int, ...], int], rules: int) -> Reliability:
    """Expectation maximisation over the number of rows with each pattern of votes."""
    total = sum(patterns.values())
    belief = 1 + BELIEF_SHARE * total
    nothing = dict.fromkeys(BELIEF, 0.0)
    model = Reliability(0.0, [_weights(nothing, nothing, belief)] * rules)
    for _ in range(ROUNDS if total else 0):
        yes = {votes: model.posterior(votes) for votes in patterns}
        members = sum(n * yes[v] for v, n in patterns.items())
        weights = []
        for k in range(rules):
            of_members, of_others = dict(nothing), dict(nothing)
            for votes, n in patterns.items():
                of_members[votes[k]] += n * yes[votes]
                of_others[votes[k]] += n * (1 - yes[votes])
            weights.append(_weights(of_members, of_others, belief))
        model = Reliability(math.log((members + belief) / (total - members + belief)), weights)
    return model


def vote_patterns(rows: DataFrame, votes: list[Column]) -> dict[tuple[int, ...], int]:
    """Number of rows with each pattern of votes; there are at most 3 to the number of rules."""
    names = [f"v{k}" for k in range(len(votes))]
    counted = rows.select(*(v.alias(n) for v, n in zip(votes, names, strict=True))).groupBy(*names).count()
    return {tuple(r[n] for n in names): r["count"] for r in counted.collect()}


def posterior(votes: list[Column], model: Reliability) -> Column:
    """Probability of the class, given the votes of a row."""
    odds = F.lit(model.start)
    for vote, weight in zip(votes, model.weights, strict=True):
        odds = odds + F.when(vote > 0, weight[1]).when(vote < 0, weight[-1]).otherwise(weight[0])
    return 1 / (1 + F.exp(-odds))
