"""Sampling of documents so that the corpus meets target shares of tokens.

Iterative proportional fitting: the tokens of every combination of source,
language and topic are scaled until their sums meet the target shares of each
of the three. How far a combination was scaled gives the probability with which
its documents are drawn.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored, unused_name

ROUNDS = 30
#: Fitting ends when every sum is this close to its target.
TOLERANCE = 0.001
UNKNOWN = "unknown"
#: Bytes of UTF-8 that make a token, on average over languages and scripts.
TOKEN_BYTES = 4


def keyword_topic(text: Column, topics: dict[str, list[str]], other: str = "general") -> Column:
    """The first of ``topics`` of which a mark occurs in the text."""
    marked = [F.when(reduce(or_, (text.contains(mark) for mark in marks)), name) for name, marks in topics.items()]
    return F.coalesce(*marked, F.lit(other))


def tempered_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Targets ``(dimension, share)`` that draw large and small groups together: present shares to a power."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    return sums.select(dimension, (F.col("size") / (sums.agg(F.sum("size")).first()[0] or 1.0)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``cells`` with ``fitted``: their tokens scaled to meet ``targets`` in every dimension.

    A group without a target keeps its present sum. Targets that contradict
    each other are met as nearly as ROUNDS rounds bring them.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for _ in range(ROUNDS):
        worst = 0.0
        for dimension, target in targets.items():
            # Stored, so that each plan stays as small as the first.
            sums = fitted.groupBy(dimension).agg(F.sum("fitted").alias("now")).join(target, dimension, "left")
            factor = F.when((F.col("now") > 0) & F.col("share").isNotNull(), F.col("share") * total / F.col("now")).otherwise(1.0)
            factors = stored(sums.select(dimension, factor.alias("factor")), "mixing-factors")
            worst = max(worst, factors.agg(F.max(F.abs(F.col("factor") - 1))).first()[0] or 0.0)
            fitted = fitted.join(factors, dimension).select(*cells.columns, (F.col("fitted") * F.col("factor")).alias("fitted"))
        fitted = stored(fitted, "mixing")
        if worst < TOLERANCE:
            break
    return fitted


def _rate(cells: DataFrame, share: float) -> float:
    """The common factor with which probabilities of at most 1 draw ``share`` of all tokens."""
    rate = share
    for _ in range(20):
        drawn = F.sum(F.least(F.col("tokens"), rate * F.col("fitted")))
        now, total = cells.agg(drawn, F.sum("tokens")).first()
        if not now or abs(now / total - share) < TOLERANCE:
            break
        rate *= share * total / now
    return rate


def mix_sources(
    documents: DataFrame, topic: Column, share: float = 0.7, power: float = 0.7, targets: dict[str, DataFrame] | None = None,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang",
    tokens: Column | None = None,
) -> DataFrame:
    """``documents`` with ``topic``, ``tokens``, ``probability``, ``weight`` and ``sampled``.

    ``targets`` gives tables of shares by ``source``, ``lang`` and ``topic``;
    without them present shares to ``power`` are the targets. ``share`` is the
    expected part of all tokens that is drawn. A group too small for its target
    is drawn whole, and ``weight`` (otherwise 1) says how often to repeat it.

    ``tokens`` counts the tokens of a document (null: none), such as a column
    joined from :func:`tickerpulse.llm.token_counts.count_tokens`. Without it
    they are estimated from the size of the text, TOKEN_BYTES each. A null source or language is a
    group of its own, UNKNOWN. The draw depends on a document's id and text
    alone, so repeated rows share their fate and a second run draws the same.
    An existing column with a result's name is replaced.
    """
    results = ("topic", "tokens", "probability", "weight", "sampled")
    names = {k: unused_name(documents, f"{k}_group") for k in ("source", "lang", "topic")}
    groups = {names["source"]: F.col(source_col).cast("string"), names["lang"]: F.col(lang_col).cast("string"), names["topic"]: topic}
    size = F.ceil(F.octet_length(text_col) / TOKEN_BYTES) if tokens is None else tokens
    counted = documents.withColumns({k: F.coalesce(v, F.lit(UNKNOWN)) for k, v in groups.items()} | {"tokens": F.coalesce(size.cast("long"), F.lit(0))})
    counted = counted.drop(*(c for c in results if c != "tokens"))
    cells = stored(counted.groupBy(*groups).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    if targets is None:
        wanted = {k: stored(tempered_shares(cells, k, power), "mixing-targets") for k in groups}
    else:
        wanted = {names[k]: v.withColumnRenamed(k, names[k]) for k, v in targets.items()}
    fitted = rake(cells, wanted)
    scaled = F.when(F.col("tokens") > 0, _rate(fitted, share) * F.col("fitted") / F.col("tokens")).otherwise(1.0)
    odds = fitted.select(*groups, F.least(scaled, F.lit(1.0)).alias("probability"), F.greatest(scaled, F.lit(1.0)).alias("weight"))
    draw = F.pmod(F.xxhash64(F.lit("mixing"), id_col, text_col), F.lit(1 << 40)) / float(1 << 40)
    drawn = counted.join(odds, list(groups)).withColumn("sampled", draw < F.col("probability")).withColumn("topic", F.col(names["topic"]))
    return drawn.drop(*groups)
