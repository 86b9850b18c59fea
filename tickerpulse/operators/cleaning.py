"""Comment cleaning: the text ``final`` and the distinct tokens of a comment."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import clean_tokens, join_tokens


def with_final(comments: DataFrame, stop_words: Iterable[str], body: str = "body") -> DataFrame:
    """Add ``final`` (cleaned text) and ``tokens`` (distinct tokens, first-seen order)."""
    cleaned = clean_tokens(F.col(body), list(stop_words))
    return comments.withColumn("_clean", cleaned).withColumn("final", join_tokens(F.col("_clean"))).withColumn(
        "tokens", F.array_distinct(F.col("_clean"))
    ).drop("_clean")


def clean_comment_text(decoded: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """One row per decoded message: its position, id and cleaned text."""
    return with_final(decoded, stop_words).select("partition", "offset", "id", "final")


def explode_tokens(comments: DataFrame, *keep: str, token: str = "token") -> DataFrame:
    """One row per comment and distinct token; a comment without tokens gives none."""
    return comments.select(*keep, F.explode("tokens").alias(token))


def comment_tokens(decoded: DataFrame, stop_words: Iterable[str]) -> DataFrame:
    """One row per decoded message and distinct token of its cleaned text."""
    return explode_tokens(with_final(decoded, stop_words), "partition", "offset", "id")
