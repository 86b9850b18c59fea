"""Wide price polls -> long quotes, and the marks that decide what is new.

A poll returns every bar of its day up to the poll, so a bar appears in
several polls. Ingestion emits a bar only when it is newer than a mark:

* global mark: one mark for all tickers. A poll emits its rows strictly after
  the mark, and the mark then becomes the newest emitted bar. The mark in
  force before a poll is therefore ``max(start, newest bar of all earlier
  polls)``, a running maximum over the poll sequence.
* per-ticker mark: the same per ticker, so a ticker whose newest bars were
  missing in one poll keeps them when the next poll fills them in.

The running maximum is taken over one row per poll (or per poll and ticker),
never over the bars themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.text import strip_space
from tickerpulse.functions.times import date_key, wall_parts
from tickerpulse.operators.joins import broadcast_if_small
from tickerpulse.operators.ordering import running_max_before

POLL_ORDER = ["polled_at", "poll_id"]
MAX_BROADCAST_POLLS = 1_000_000


def unpivot_price_polls(polls: DataFrame) -> DataFrame:
    """One row per poll row and bar element with a close price (not NULL, not NaN)."""
    bars = polls.select("poll_id", "polled_at", "datetime", F.explode("bars").alias("b"))
    close = F.col("b.close")
    rows = bars.where(close.isNotNull() & ~F.isnan(close)).select(
        "poll_id",
        "polled_at",
        "datetime",
        F.lower(strip_space(F.col("b.ticker"))).alias("ticker"),
        close.alias("quote"),
    )
    parts = wall_parts(F.col("datetime"))
    return rows.select("*", *[parts[p].alias(p) for p in ("year", "month", "day", "hour", "minute", "second")])


def latest_bar_time(rows: DataFrame) -> DataFrame:
    """Newest priced bar per poll and ticker."""
    return rows.groupBy("poll_id", "ticker").agg(F.max("datetime").alias("latest"))


def revised_bars(rows: DataFrame) -> DataFrame:
    """Bars whose close differs between polls: value count, first and last value."""
    order = F.struct(*POLL_ORDER)
    return (
        rows.groupBy("ticker", "datetime")
        .agg(
            F.count_distinct("quote").alias("n_values"),
            F.min_by("quote", order).alias("first_quote"),
            F.max_by("quote", order).alias("last_quote"),
        )
        .where(F.col("n_values") >= 2)
    )


def _mark_before(per_poll: DataFrame, partition: list[str], start) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*POLL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max("newest").over(w)
    return per_poll.withColumn("mark", F.greatest(F.coalesce(earlier, F.lit(start)), F.lit(start)))


def ingest_global_mark(rows: DataFrame, start) -> DataFrame:
    """Rows emitted under one mark for all tickers, starting at instant ``start``."""
    per_poll = rows.groupBy(*POLL_ORDER).agg(F.max("datetime").alias("newest")).withColumn("_all", F.lit(0))
    # A running maximum over the whole poll sequence, taken in range slices.
    scanned = running_max_before(per_poll, "_all", POLL_ORDER, "newest", "_earlier")
    marks = scanned.select("poll_id", F.greatest(F.coalesce("_earlier", F.lit(start)), F.lit(start)).alias("mark"))
    emitted = rows.join(broadcast_if_small(marks, MAX_BROADCAST_POLLS), "poll_id")
    return emitted.where(F.col("datetime") > F.col("mark")).drop("mark")


def ingest_per_ticker_mark(rows: DataFrame, start) -> DataFrame:
    """Rows emitted under one mark per ticker, starting at instant ``start``."""
    per_poll = rows.groupBy("ticker", *POLL_ORDER).agg(F.max("datetime").alias("newest"))
    marks = _mark_before(per_poll, ["ticker"], start).select("poll_id", "ticker", "mark")
    emitted = rows.join(marks, ["poll_id", "ticker"])
    return emitted.where(F.col("datetime") > F.col("mark")).drop("mark")


def with_date(rows: DataFrame) -> DataFrame:
    """Add ``date``, the Eastern ``yyyyMMdd`` of the bar, the landing folder name."""
    return rows.withColumn("date", date_key(F.col("datetime")))
