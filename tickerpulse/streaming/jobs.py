"""Streaming jobs over message logs.

Each job reads its log with the file source (a broker source has the same
columns), keeps its progress in a checkpoint so that a restart resumes where
it stopped, and writes through a sink that is exactly-once (file sink) or
idempotent (keyed upsert in ``foreachBatch``). ``available_now`` runs process
everything present and stop; without it the query keeps running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerpulse.functions.times import wall_date
from tickerpulse.operators import decode as D
from tickerpulse.operators.cleaning import explode_tokens, with_final
from tickerpulse.operators.joins import MAX_BROADCAST_TICKERS, broadcast_if_small, interval_join
from tickerpulse.operators.sentiment import lexicon_sentiment
from tickerpulse.plans import symbol_mentions as SM
from tickerpulse.schemas import CALENDAR_FIELDS, COMMENT_TEXT, MESSAGE, RESULT_COLUMNS, STORED_RESULT
from tickerpulse.sinks.result_table import ORDER_COL, replace_dates, upsert_mentions
from tickerpulse.sources.words import Lexicon

# Where a comment message stands in its topic; later messages carry newer versions.
VERSION = ["timestamp", "partition", "offset"]


def stream_messages(
    spark: SparkSession, path: str | DataFrame, max_files_per_trigger: int | None = None, spread_to: int | None = None
) -> DataFrame:
    """A message log read as a stream; ``path`` is a folder, a file or a glob.

    A streaming DataFrame with the log's columns, such as a subscription to a
    broker topic, is taken as it is.

    ``spread_to`` redistributes each micro-batch over that many tasks, for
    logs stored as a few large files (a broker source has one partition per
    topic partition and can split them itself).
    """
    if not isinstance(path, str):
        return path.repartition(spread_to) if spread_to else path
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    stream = reader.parquet(path)
    return stream.repartition(spread_to) if spread_to else stream


@dataclass
class FileSinkRun:
    """A started stream into Parquet files, with what is needed to read its output."""

    query: StreamingQuery
    sink: str
    schema: T.StructType
    spark: SparkSession

    def awaitTermination(self, timeout: int | None = None):
        return self.query.awaitTermination(timeout) if timeout is not None else self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for a bounded run to end and read everything it wrote (empty is fine)."""
        self.query.awaitTermination()
        return self.spark.read.schema(self.schema).parquet(self.sink)


def run_to_files(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> FileSinkRun:
    """Append a stream to Parquet files (exactly once with the checkpoint)."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return FileSinkRun(writer.start(), sink, rows.schema, rows.sparkSession)


def run_to_console(rows: DataFrame, available_now: bool = True) -> StreamingQuery:
    """Print a stream in append mode, as a monitor does."""
    writer = rows.writeStream.format("console").outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quote_monitor(spark: SparkSession, log_path: str, out: str, spread_to: int | None = None) -> DataFrame:
    """Decode the quote topic from the earliest offset into nine text fields; bounded run."""
    rows = D.quote_monitor_rows(stream_messages(spark, log_path, spread_to=spread_to))
    return run_to_files(rows, f"{out}/sink", f"{out}/checkpoint").result()


# ---------------------------------------------------------------- comments x symbols


def symbol_mentions_stream(
    spark: SparkSession,
    comment_log: str,
    symbols: DataFrame,
    stop_words: Iterable[str],
    lexicon: Lexicon,
    out: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread_to: int | None = None,
) -> FileSinkRun:
    """Scored symbol mentions of the comment stream, each distinct row emitted once.

    The de-duplication state has no time bound, as in the batch job: a
    redelivered message emits nothing new, whatever the micro-batch boundaries.
    """
    parsed = D.parse_comment_log(stream_messages(spark, comment_log, max_files_per_trigger, spread_to))
    matches = SM.symbol_matches(parsed, symbols, stop_words)
    rows = matches.withColumn("sentiment", lexicon_sentiment(F.col("final"), lexicon)).select(*SM.COLUMNS)
    return run_to_files(rows, f"{out}/sink", f"{out}/checkpoint", available_now)


# ---------------------------------------------------------------- quotes


def quote_dedup_stream(
    spark: SparkSession,
    quote_log: str,
    out: str,
    delay: str = "2 hours",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    spread_to: int | None = None,
) -> FileSinkRun:
    """Valid quotes, one per ticker and minute within the watermark (whichever a micro-batch meets first)."""
    quotes = D.decode_quote_messages(stream_messages(spark, quote_log, max_files_per_trigger, spread_to))
    deduped = quotes.withWatermark("datetime", delay).dropDuplicatesWithinWatermark(["ticker", "datetime"])
    return run_to_files(deduped.drop("timestamp"), f"{out}/sink", f"{out}/checkpoint", available_now)


# ---------------------------------------------------------------- comments x quotes


def _identified_comments(log: DataFrame) -> DataFrame:
    """Decoded comment messages that name a comment."""
    return D.decode_comment_messages(log).where(F.col("id").isNotNull() & (F.trim("id") != ""))


def _comment_mentions(log: DataFrame, stop_words: Iterable[str], delay: str, tickers: DataFrame | None = None) -> DataFrame:
    """One slim row per comment message and token: the comment's text stays out of the join state."""
    comments = with_final(_identified_comments(log).where(F.col("created_est").isNotNull()), stop_words)
    # The watermark follows all comments, also those that name no ticker.
    tokens = explode_tokens(comments, "id", *VERSION, "created_est", token="ticker").withWatermark("created_est", delay)
    if tickers is not None:
        # Only tokens that can be tickers enter the join state.
        tokens = tokens.join(broadcast_if_small(tickers.select("ticker").distinct(), MAX_BROADCAST_TICKERS), "ticker", "left_semi")
    return tokens


def _quotes(spark: SparkSession, quote_log: str, delay: str, max_files: int | None, spread_to: int | None = None) -> DataFrame:
    """Valid quotes, a redelivered (ticker, datetime, quote) counted once within the watermark."""
    quotes = D.decode_quote_messages(stream_messages(spark, quote_log, max_files, spread_to))
    watermarked = quotes.select("ticker", "datetime", "quote", *CALENDAR_FIELDS).withWatermark("datetime", delay)
    return watermarked.dropDuplicatesWithinWatermark(["ticker", "datetime", "quote"])


def stored_tickers(quote_log: DataFrame, path: str) -> DataFrame:
    """All tickers that the messages of ``quote_log`` quote, written to ``path`` so that micro-batches don't look for them again."""
    tickers = D.decode_quote_messages(quote_log).select("ticker").distinct()
    tickers.write.parquet(path)
    return tickers.sparkSession.read.schema(tickers.schema).parquet(path)


def interval_join_stream(
    spark: SparkSession,
    comment_log: str,
    quote_log: str,
    stop_words: Iterable[str],
    comment_delay: str = "1 hour",
    quote_delay: str = "2 hours",
    tolerance_seconds: int = 60,
    max_files_per_trigger: int | None = None,
    tickers: DataFrame | None = None,
    spread_to: int | None = None,
    salts: int = 1,
) -> DataFrame:
    """Watermarked stream-stream interval join of mentions and quotes.

    The range condition between the two event times lets Spark drop join
    state once both watermarks have passed it. ``tickers`` (a static table
    with a ``ticker`` column, such as the symbol universe) keeps ordinary
    words out of the join state, and ``salts`` > 1 spreads the minute of a hot
    ticker over that many tasks (see :func:`interval_join`). A match names its
    comment by id and message position; it carries none of its text.
    """
    mentions = _comment_mentions(stream_messages(spark, comment_log, max_files_per_trigger, spread_to), stop_words, comment_delay, tickers)
    quotes = _quotes(spark, quote_log, quote_delay, max_files_per_trigger, spread_to)
    return interval_join(mentions, quotes, tolerance_seconds, salts=salts)


def interval_quote_join_stream(
    spark: SparkSession,
    comment_log: str,
    quote_log: str,
    stop_words: Iterable[str],
    out: str,
    tickers: DataFrame | None = None,
    spread_to: int | None = None,
) -> FileSinkRun:
    """The interval join as a bounded stream into Parquet files."""
    joined = interval_join_stream(spark, comment_log, quote_log, stop_words, tickers=tickers, spread_to=spread_to)
    rows = joined.select("id", "ticker", "created_est", "datetime", "quote")
    return run_to_files(rows, f"{out}/sink", f"{out}/checkpoint")


def _comments_seen(log: DataFrame, delay: str) -> DataFrame:
    """Every comment message once, with its text; those behind the watermark are left out, as in the join.

    A message without a readable event time counts by its arrival.
    """
    seen_at = F.coalesce("created_est", "timestamp").alias("seen_at")
    text = F.struct("author", "score", "permalink", "body").alias("text")
    seen = _identified_comments(log).select("id", *VERSION, "created_est", text, seen_at)
    return seen.withWatermark("seen_at", delay).dropDuplicatesWithinWatermark(["partition", "offset"]).drop("seen_at")


def merge_batch(batch: DataFrame, batch_id: int, table: str, stop_words: Iterable[str], lexicon: Lexicon) -> list[dt.date]:
    """Merge one micro-batch of comments seen and matches found into ``table``; returns the dates it changed.

    The texts of the comments go to ``<table>_comments``, in a folder for each
    date and micro-batch, so a repeated micro-batch replaces its own. Matches
    pick up their text there, from the dates that they need, once the join has
    found them; only priced comments are cleaned and scored. Files of dates
    that the watermark has passed are no longer read.
    """
    spark, texts = batch.sparkSession, f"{table}_comments"
    rows = batch.withColumn("version", F.struct(*VERSION)).withColumn("date", wall_date(F.col("created_est")))
    (
        rows.where("text is not null and date is not null")
        .select("id", "version", "created_est", "text", "date", F.lit(batch_id).alias("batch"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "batch").parquet(texts)
    )
    seen = rows.groupBy("id").agg(F.max(F.struct("version", "date")).alias("latest")).select("id", "latest.*")
    matches = rows.where("ticker is not null").join(seen.select("id", "version"), ["id", "version"], "left_semi")
    latest_quote = F.max(F.struct("datetime", "quote", *CALENDAR_FIELDS)).alias("price")
    prices = (
        matches.groupBy("id", "version", "date", "ticker").agg(latest_quote)
        .groupBy("id", "version", "date").agg(F.collect_list(F.struct("ticker", "price.*")).alias("prices"))
    )
    days = [day for (day,) in matches.select("date").distinct().collect()]  # one row per calendar day
    if days:
        stored = spark.read.schema(COMMENT_TEXT).option("basePath", texts).parquet(*[f"{texts}/date={day}" for day in days])
    else:
        stored = spark.createDataFrame([], COMMENT_TEXT)
    comments = stored.select("id", "version", "created_est", "text.*").join(prices, ["id", "version"])
    scored = with_final(comments, stop_words).withColumn("sentiment", lexicon_sentiment(F.col("final"), lexicon))
    order = F.struct(*[f"version.{c}" for c in VERSION], "datetime", "quote").alias(ORDER_COL)
    priced = scored.select("*", F.inline("prices")).select(*RESULT_COLUMNS, "date", order)
    return upsert_mentions(spark, priced, seen, table)


def priced_mentions_stream(
    spark: SparkSession,
    comment_log: str,
    quote_log: str,
    stop_words: Iterable[str],
    lexicon: Lexicon,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    rollup_table: str | None = None,
    tickers: DataFrame | None = None,
    spread_to: int | None = None,
    salts: int = 1,
    comment_delay: str = "1 hour",
) -> StreamingQuery:
    """The flagship as a stream: interval join, then a merge into the table per micro-batch.

    The join emits every match as soon as both sides are present; the table
    keeps, per (id, ticker), the latest quote (ties to the larger quote) of
    the comment's latest version, so the as-of pick is its merge order and a
    replayed micro-batch changes nothing. Each micro-batch also tells which
    comment versions it saw: an edit takes out the rows of the older version,
    also where it no longer names the ticker. Edits that arrive behind the
    watermark are ignored as a whole. With ``rollup_table``, the hourly
    mention counts and mean sentiment of the changed dates follow the table.
    """
    log = stream_messages(spark, comment_log, max_files_per_trigger, spread_to)
    matches = interval_join_stream(
        spark, log, quote_log, stop_words, comment_delay, max_files_per_trigger=max_files_per_trigger, tickers=tickers, salts=salts,
    )
    seen_and_matched = _comments_seen(log, comment_delay).unionByName(matches, allowMissingColumns=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # its stateful join runs once, however often the rows are read
        if not batch.isEmpty():  # else it only advanced the watermark
            changed = merge_batch(batch, batch_id, table, stop_words, lexicon)
            if rollup_table:
                refresh_hourly_rollup(batch.sparkSession, table, rollup_table, changed)
        batch.unpersist()

    writer = seen_and_matched.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_rollup(priced: DataFrame) -> DataFrame:
    """Mentions and mean sentiment per ticker in one-hour event-time windows, with the date they lie in."""
    hours = priced.groupBy("date", F.window("created_est", "1 hour").alias("window"), "ticker").agg(
        F.count(F.lit(1)).alias("mentions"), F.avg("sentiment").alias("avg_sentiment")
    )
    return hours.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "ticker", "mentions", "avg_sentiment", "date"
    )


def refresh_hourly_rollup(spark: SparkSession, table: str, rollup_table: str, dates: list[dt.date]) -> None:
    """Roll up the given dates of the stored table anew; an hour without mentions loses its row."""
    stored = spark.read.schema(STORED_RESULT).parquet(table).where(F.col("date").isin(dates))
    replace_dates(spark, hourly_rollup(stored), rollup_table, dates, ["ticker", "window_start"])
