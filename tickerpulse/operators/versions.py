"""Latest versions: redelivered and edited messages, re-fetched forum records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.times import epoch_seconds_to_instant, wall_date


def latest_by(df: DataFrame, keys: list[str], order: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    A single aggregation (``max_by`` over a struct) with map-side partial
    aggregation, so repeated keys are folded before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, "_latest.*", *extra)


def unique_comment_messages(decoded: DataFrame) -> DataFrame:
    """One current version per comment id: greatest timestamp, then partition, offset.

    ``n_messages`` counts the decoded messages of the id, repeats included.
    """
    valid = decoded.where(F.col("id").isNotNull() & (F.trim("id") != ""))
    return latest_by(valid, ["id"], ["timestamp", "partition", "offset"], count_as="n_messages")


def comment_versions(decoded: DataFrame) -> DataFrame:
    """``(id, version, date)``: when the current version of each comment arrived, and its Eastern date."""
    latest = unique_comment_messages(decoded.select("id", "timestamp", "partition", "offset", "created_est"))
    return latest.select("id", F.struct("timestamp", "partition", "offset").alias("version"), wall_date(F.col("created_est")).alias("date"))


def latest_forum_comments(forum: DataFrame) -> DataFrame:
    """Newest record per comment id; ``fetches`` = distinct fetch times of the id."""
    records = forum.select(
        "id",
        F.col("author.id").alias("author_id"),
        epoch_seconds_to_instant(F.col("created_utc")).alias("created_utc"),
        "score",
        "permalink",
        "body",
        "link_id",
        "forum",
        "received_at",
    )
    # Records equal in (id, received_at) are copies, so the newest is unique.
    return (
        records.groupBy("id")
        .agg(
            F.max_by(F.struct(*[c for c in records.columns if c != "id"]), F.col("received_at")).alias("_latest"),
            F.count_distinct("received_at").alias("fetches"),
        )
        .select("id", "_latest.*", "fetches")
    )
