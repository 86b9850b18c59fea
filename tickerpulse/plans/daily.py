"""Daily runs of the whole application into one result table that lasts.

Each run publishes what has arrived since the run before, as comment and quote
messages, and brings the result table up to date. A folder holds all state:

* ``comments/`` and ``stocks/``: the published messages, by run and Eastern date;
* ``without_author/``: the records that are not published, by run;
* ``table/`` (and ``table_versions/``): the priced mentions;
* ``runs/``: one row per finished run, with the marks from which the next one goes on.

The row in ``runs/`` is written last. A run that broke off left none, so its
repetition replaces whatever it had published and merges the same rows again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.config import EASTERN
from tickerpulse.operators import polls as P
from tickerpulse.operators.cleaning import with_final
from tickerpulse.operators.decode import decode_comment_messages, decode_quote_messages
from tickerpulse.operators.forum import comment_records, records_without_author
from tickerpulse.operators.versions import comment_versions, unique_comment_messages
from tickerpulse.plans.ingest import LONG_COLUMNS, comment_messages, quote_csv_rows, quote_messages
from tickerpulse.plans.mentions import priced_rows
from tickerpulse.schemas import MESSAGE, RESULT_COLUMNS, STORED_RESULT
from tickerpulse.sinks.fs import exists
from tickerpulse.sinks.result_table import read_table, upsert_mentions
from tickerpulse.sources.words import Lexicon

RUNS = "run long, upto long, mark long"
START = dt.datetime(2024, 10, 28)


def _micros(instant: dt.datetime) -> int:
    return (instant.astimezone(dt.timezone.utc) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _arrived(rows: DataFrame, column: str, after: int | None, upto: int | None) -> DataFrame:
    """Rows that arrived after one mark and up to another (microseconds; None: no bound)."""
    at = F.col(column)
    rows = rows if after is None else rows.where(at > F.timestamp_micros(F.lit(after)))
    return rows if upto is None else rows.where(at <= F.timestamp_micros(F.lit(upto)))


def _messages(spark: SparkSession, topic: str, days: Iterable[dt.date], days_before: int = 0) -> DataFrame:
    """The published messages of some Eastern dates."""
    wanted = sorted({day - dt.timedelta(days=k) for day in days for k in range(days_before + 1)})
    dated = T.StructType([*MESSAGE.fields, T.StructField("date", T.DateType())])
    stored = spark.read.schema(dated).parquet(topic)
    return stored.where(F.col("date").isin(wanted)).select(*MESSAGE.names)


def _affected(comments: DataFrame, after: int | None, mark: int) -> DataFrame:
    """Comment messages whose prices a run can change: new ones, and those that a new bar can still serve.

    New messages arrived after ``after``; new bars are later than ``mark``, and
    a comment takes no bar later than itself. The table keeps all other rows.
    """
    return comments if after is None else comments.where(
        (F.col("timestamp") > F.timestamp_micros(F.lit(after))) | (F.col("created_est") > F.timestamp_micros(F.lit(mark)))
    )


def run_once(
    spark: SparkSession, forum: DataFrame, polls: DataFrame, state: str, stop_words: Iterable[str], lexicon: Lexicon, upto: dt.datetime | None = None, start: dt.datetime = START
) -> bool:
    """Take what has arrived up to ``upto`` (None: everything) since the last run; False when that is nothing.

    ``start`` is the Eastern wall time from which comments and bars count.
    """
    done = spark.read.schema(RUNS).parquet(f"{state}/runs").orderBy(F.desc("run")).first() if exists(spark, f"{state}/runs") else None
    run, after = (done.run + 1, done.upto) if done else (0, None)
    mark = done.mark if done else _micros(start.replace(tzinfo=ZoneInfo(EASTERN)))
    limit = None if upto is None else _micros(upto)
    records = _arrived(forum, "received_at", after, limit)
    bars = P.unpivot_price_polls(_arrived(polls, "polled_at", after, limit))
    seen = records.agg(F.max("received_at").alias("at")).unionAll(_arrived(polls, "polled_at", after, limit).agg(F.max("polled_at"))).agg(F.max(F.unix_micros("at"))).first()[0]
    if seen is None:
        return False

    comments, stocks = f"{state}/comments", f"{state}/stocks"
    fresh = comment_records(records, start.strftime("%Y-%m-%d %H:%M:%S"), keep=("received_at",))
    day = F.get_json_object(F.col("value").cast("string"), "$.created_est").substr(1, 10).cast("date")
    comment_messages(fresh).withColumn("date", day).write.mode("overwrite").partitionBy("date").parquet(f"{comments}/run={run}")
    records_without_author(records).write.mode("overwrite").parquet(f"{state}/without_author/run={run}")
    new_bars = P.with_date(P.ingest_global_mark(bars, F.timestamp_micros(F.lit(mark)))).select(*LONG_COLUMNS)
    day = F.get_json_object(F.col("value").cast("string"), "$.datetime").substr(1, 10).cast("date")
    quote_messages(quote_csv_rows(new_bars)).withColumn("date", day).write.mode("overwrite").partitionBy("date").parquet(f"{stocks}/run={run}")

    # Dates whose comments can have changed: one row per calendar day. A quote can also serve a comment just after midnight.
    landed = spark.read.schema(MESSAGE).parquet(f"{stocks}/run={run}")
    sent = F.get_json_object(landed["value"].cast("string"), "$.datetime")
    after_midnight = F.when(sent.substr(12, 8) > "23:59", F.date_add(sent.substr(1, 10).cast("date"), 1))
    days = landed.select(F.explode(F.array(sent.substr(1, 10).cast("date"), after_midnight)).alias("date"))
    days = days.union(spark.read.schema("value binary, date date").parquet(f"{comments}/run={run}").select("date")).distinct()
    days = [row.date for row in days.collect() if row.date]
    if days:
        decoded = _affected(decode_comment_messages(_messages(spark, comments, days)), after, mark)
        current = with_final(unique_comment_messages(decoded).where("created_est is not null"), stop_words)
        quotes = decode_quote_messages(_messages(spark, stocks, days, days_before=1))
        upsert_mentions(spark, priced_rows(current, quotes, lexicon), comment_versions(decoded), f"{state}/table")
    newest = bars.agg(F.max(F.unix_micros("datetime"))).first()[0]
    marks = (run, seen if limit is None else max(limit, after or limit), max(mark, newest or mark))
    spark.createDataFrame([marks], RUNS).coalesce(1).write.mode("append").parquet(f"{state}/runs")
    return True


def session_ends(first: dt.datetime, last: dt.datetime, close: dt.time = dt.time(16)) -> list[dt.datetime]:
    """The Eastern closing times of all weekdays between two instants."""
    zone = ZoneInfo(EASTERN)
    days = (first.astimezone(zone).date() + dt.timedelta(days=k) for k in range((last - first).days + 2))
    ends = (dt.datetime.combine(day, close, zone) for day in days if day.weekday() < 5)
    return [end for end in ends if first <= end < last]


def run_daily(
    spark: SparkSession, forum: DataFrame, polls: DataFrame, state: str, stop_words: Iterable[str], lexicon: Lexicon, cuts: list[dt.datetime] | None = None
) -> DataFrame:
    """Run at each of ``cuts`` (by default every weekday's close) and once for the rest; the result table."""
    if cuts is None:
        spans = forum.agg(F.min("received_at"), F.max("received_at")).union(polls.agg(F.min("polled_at"), F.max("polled_at")))
        low, high = spans.toDF("low", "high").agg(F.min(F.unix_micros("low")), F.max(F.unix_micros("high"))).first()
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        cuts = [] if low is None else session_ends(*(epoch + dt.timedelta(microseconds=x) for x in (low, high)))
    for upto in [*cuts, None]:
        run_once(spark, forum, polls, state, stop_words, lexicon, upto)
    if not exists(spark, f"{state}/table"):
        return spark.createDataFrame([], STORED_RESULT).select(*RESULT_COLUMNS)
    return read_table(spark, f"{state}/table", RESULT_COLUMNS, STORED_RESULT)
