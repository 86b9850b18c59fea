"""Interval and as-of joins of comment mentions to quotes.

A mention at time ``c`` matches every quote of its ticker with
``c - tolerance <= datetime <= c``. Spark has no range join, and an
equi-join on the ticker alone tests the range on every same-ticker pair,
which is quadratic for a popular ticker. Each mention therefore gets the time
bucket ``floor(c / tolerance)``, and each quote is offered to its own bucket
and the next one (the only buckets whose mentions it can match); the join
keys are ``(ticker, bucket)`` plus the exact range. A mention lives in one
bucket, so no pair is produced twice, a hot ticker is spread over as many
join keys as it has minutes, and all matches of a mention meet in one
partition, so the as-of pick that follows needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.times import MICROS_PER_SECOND
from tickerpulse.schemas import CALENDAR_FIELDS

# Largest ticker set that is broadcast to filter tokens before the shuffle.
MAX_BROADCAST_TICKERS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, datetime, quote), with the calendar parts of its latest message."""
    parts = [c for c in CALENDAR_FIELDS if c in quotes.columns]
    order = [c for c in ("timestamp", "partition", "offset") if c in quotes.columns]
    if not parts:
        return quotes.select("ticker", "datetime", "quote").distinct()
    latest = F.max_by(F.struct(*parts), F.struct(*order)) if order else F.max(F.struct(*parts))
    return quotes.groupBy("ticker", "datetime", "quote").agg(latest.alias("_p")).select(
        "ticker", "datetime", "quote", *[F.col(f"_p.{p}").alias(p) for p in parts]
    )


def quoted_tickers(quotes: DataFrame) -> DataFrame:
    """The distinct tickers present in a quote table, broadcast when small."""
    return broadcast_if_small(quotes.select("ticker").distinct(), MAX_BROADCAST_TICKERS)


def _bucket(ts, tolerance_seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(tolerance_seconds * MICROS_PER_SECOND))


BUCKET = "_bucket"
SALT = "_salt"


def interval_join(
    mentions: DataFrame,
    quotes: DataFrame,
    tolerance_seconds: int = 60,
    time_col: str = "created_est",
    keep_bucket: bool = False,
    salts: int = 1,
    salt_key: str = "id",
) -> DataFrame:
    """Inner join of mentions to quotes of their ticker in ``[t - tolerance, t]``.

    ``mentions`` has ``ticker`` and ``time_col``; ``quotes`` has ``ticker``,
    ``datetime`` and ``quote`` (plus any other columns, which are kept). Both
    bounds are inclusive; one mention can match several quotes. With
    ``keep_bucket`` the mention's bucket stays as ``_bucket``, so a following
    aggregation can group on it and reuse the join's partitioning.

    ``salts`` > 1 splits every (ticker, minute) key further: a mention takes
    the salt ``hash(salt_key) mod salts`` and each quote is offered to every
    salt, so a minute in which one ticker holds a large share of all
    mentions spreads over that many tasks. The salt follows the mention's
    key, so the as-of groups stay the same.
    """
    m = mentions.where(F.col(time_col).isNotNull()).withColumn(BUCKET, _bucket(F.col(time_col), tolerance_seconds))
    own = _bucket(F.col("datetime"), tolerance_seconds)
    q = quotes.withColumn(BUCKET, F.explode(F.array(own, own + 1))).withColumnRenamed("ticker", "_qticker")
    cond = (F.col("ticker") == F.col("_qticker")) & (m[BUCKET] == q[BUCKET])
    if salts > 1:
        m = m.withColumn(SALT, F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)).cast("int"))
        q = q.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        cond = cond & (m[SALT] == q[SALT])
    cond = (
        cond
        & (F.col("datetime") <= F.col(time_col))
        & (F.col("datetime") >= F.col(time_col) - F.make_dt_interval(secs=F.lit(tolerance_seconds)))
    )
    joined = m.join(q, cond, "inner").drop(q[BUCKET]).drop("_qticker")
    if salts > 1:
        joined = joined.drop(q[SALT])
        joined = joined if keep_bucket else joined.drop(SALT)
    return joined if keep_bucket else joined.drop(BUCKET)


def asof_pick(joined: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Per ``keys``, the matched quote with the greatest datetime, then greatest quote.

    When ``joined`` still has the join's ``_bucket`` (a function of the
    mention time), it joins the grouping keys: the groups stay the same and
    the join's partitioning on (ticker, bucket) already satisfies them.
    """
    carry = carry or []
    join_keys = [c for c in ("ticker", BUCKET, SALT) if c in joined.columns]
    group = [*join_keys, *[k for k in keys if k != "ticker"]] if BUCKET in join_keys and "ticker" in keys else keys
    pick = F.max(F.struct("datetime", "quote", *carry)).alias("_q")
    return joined.groupBy(*group).agg(pick).select(*keys, "_q.*")


def without_quote(
    mentions: DataFrame,
    quotes: DataFrame,
    keys: list[str],
    tolerance_seconds: int = 60,
    time_col: str = "created_est",
) -> DataFrame:
    """Mentions of quoted tickers that have no quote in their window."""
    matched = interval_join(mentions, quotes.select("ticker", "datetime", "quote"), tolerance_seconds, time_col)
    return mentions.join(matched.select(*keys).distinct(), keys, "left_anti")
