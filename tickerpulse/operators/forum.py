"""Raw forum records -> comment messages, as the comment producer publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.messages import encode_object
from tickerpulse.functions.times import format_wall_time
from tickerpulse.schemas import COMMENT_FIELDS

DEFAULT_START = "2024-10-28 00:00:00"


def comment_records(forum: DataFrame, start: str = DEFAULT_START, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records with an author, created at or after ``start`` (Eastern wall text, inclusive).

    ``created_est`` is the Eastern wall time of ``created_utc`` with the
    fraction dropped; in the repeated autumn hour two instants share a text.
    ``keep`` names further columns of the records to carry along.
    """
    instant = F.timestamp_seconds(F.floor(F.col("created_utc")))
    rows = forum.where(F.col("author").isNotNull()).select(
        "id",
        F.col("author.id").alias("author"),
        format_wall_time(instant).alias("created_est"),
        "score",
        "permalink",
        "body",
        *keep,
    )
    return rows.where(F.col("created_est") >= F.lit(start))


def records_without_author(forum: DataFrame) -> DataFrame:
    """The side output: records of deleted accounts, which are not published."""
    return forum.where(F.col("author").isNull())


def comment_message_value(rows: DataFrame):
    """UTF-8 JSON of the six comment fields (NULL fields omitted)."""
    return encode_object(*COMMENT_FIELDS)
