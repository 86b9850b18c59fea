"""The ticker universe and mentions of listed symbols."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import is_word_token, strip_space, word_array
from tickerpulse.operators.joins import broadcast_if_small

MAX_BROADCAST_SYMBOLS = 1_000_000


def symbol_universe(symbols: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """Distinct lower-case symbols, their listing count, and whether a token can equal them."""
    stop_array = word_array(stop_words)
    listed = symbols.select(F.lower(strip_space(F.col("symbol"))).alias("symbol")).where(F.col("symbol").isNotNull())
    return listed.groupBy("symbol").agg(F.count(F.lit(1)).alias("listings")).withColumn(
        "matchable", is_word_token(F.col("symbol")) & ~F.array_contains(stop_array, F.col("symbol"))
    )


def listed_symbols(symbols: DataFrame) -> DataFrame:
    """Distinct trimmed lower-case symbols, broadcast when the list is small."""
    distinct = symbols.select(F.lower(strip_space(F.col("symbol"))).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
    return broadcast_if_small(distinct, MAX_BROADCAST_SYMBOLS)
