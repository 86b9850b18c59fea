"""Ingestion: price polls -> long quotes -> landing CSV -> quote messages,
and forum records -> keyed comment messages.

The quote path keeps the producer's shape: each poll's new bars land as a
headered CSV file under a folder per date, and a file stream publishes every
new CSV row as a value-only JSON message of nine text fields, exactly once
thanks to its checkpoint (a restarted publisher reads no file twice).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.config import EASTERN
from tickerpulse.functions.messages import encode_object
from tickerpulse.functions.times import format_offset_time
from tickerpulse.operators import polls as P
from tickerpulse.operators.forum import comment_message_value, comment_records, records_without_author
from tickerpulse.schemas import CALENDAR_FIELDS, FORUM_RECORD, QUOTE_CSV, QUOTE_FIELDS
from tickerpulse.sinks.messages import publish_stream, write_landing_csv

LONG_COLUMNS = ["poll_id", "datetime", "ticker", "quote", *CALENDAR_FIELDS, "date"]


def eastern_instant(spark: SparkSession, wall: dt.datetime):
    """A Python wall-clock datetime in US/Eastern as an instant literal column."""
    text = wall.strftime("%Y-%m-%d %H:%M:%S")
    return F.try_to_timestamp(F.lit(f"{text} {EASTERN}"), F.lit("yyyy-MM-dd HH:mm:ss VV"))


DEFAULT_START = dt.datetime(2024, 10, 28, 0, 0, 0)


def new_quotes(spark: SparkSession, polls: DataFrame, per_ticker: bool = False, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Bars each poll emits under a global (default) or per-ticker mark."""
    rows = P.unpivot_price_polls(polls)
    start_col = eastern_instant(spark, start)
    emitted = P.ingest_per_ticker_mark(rows, start_col) if per_ticker else P.ingest_global_mark(rows, start_col)
    return P.with_date(emitted).select(*LONG_COLUMNS)


def quote_csv_rows(quotes: DataFrame) -> DataFrame:
    """Long quotes as the nine text cells of a landing CSV, plus folder columns."""
    return quotes.select(
        format_offset_time(F.col("datetime")).alias("datetime"),
        "ticker",
        F.col("quote").cast("string").alias("quote"),
        *[F.col(c).cast("string").alias(c) for c in CALENDAR_FIELDS],
        "date",
        "poll_id",
    )


def land_quotes(quotes: DataFrame, landing: str) -> None:
    """Write each poll's rows as headered CSV under ``landing/date=yyyyMMdd/poll_id=n/``."""
    write_landing_csv(quote_csv_rows(quotes), landing, ["date", "poll_id"])


def stream_landed_quotes(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing CSV files as a stream of nine text fields (declared schema)."""
    reader = spark.readStream.schema(QUOTE_CSV).option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing).select(*QUOTE_FIELDS)


def quote_messages(rows: DataFrame) -> DataFrame:
    """Value-only quote messages; empty cells are omitted from the JSON."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        encode_object(*QUOTE_FIELDS).cast("binary").alias("value"),
        F.lit("stocks").alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_landed_quotes(spark: SparkSession, landing: str, topic: str, checkpoint: str) -> None:
    """Publish every landing CSV row not yet published, then stop."""
    query = publish_stream(quote_messages(stream_landed_quotes(spark, landing)), topic, checkpoint)
    query.awaitTermination()


def comment_messages(rows: DataFrame) -> DataFrame:
    """Comment messages keyed by the comment id, value the UTF-8 JSON of the six fields.

    A message bears the time at which its record was fetched, so the newest
    version of a comment is the latest message with its key.
    """
    return rows.select(
        F.col("id").cast("binary").alias("key"),
        comment_message_value(rows).cast("binary").alias("value"),
        F.lit("comments").alias("topic"),
        F.spark_partition_id().alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish_comments(spark: SparkSession, forum_path: str, out: str, start: str) -> None:
    """Stream forum records into keyed comment messages (checkpointed); deleted authors go aside.

    Two bounded queries over the same record stream: the messages and the
    side output of records without an author, each with its own checkpoint.
    """
    records = spark.readStream.schema(FORUM_RECORD).parquet(forum_path)
    published = publish_stream(comment_messages(comment_records(records, start, keep=("received_at",))), f"{out}/topic", f"{out}/checkpoint/topic")
    aside = publish_stream(records_without_author(records), f"{out}/without_author", f"{out}/checkpoint/without_author")
    published.awaitTermination()
    aside.awaitTermination()
