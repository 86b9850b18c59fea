"""Results do not depend on the session time zone."""

from pyspark.sql import functions as F

from tickerpulse.functions.times import period_start
from tickerpulse.operators import decode as D
from tickerpulse.operators import polls as P
from tickerpulse.plans.inputs import Inputs


def _snapshot(spark, folder):
    inp = Inputs(spark, folder)
    comments = D.decode_comment_messages(inp.comment_log).select(
        "partition", "offset", F.unix_micros("created_est").alias("t"),
        *[F.unix_micros(period_start(F.col("created_est"), g)).alias(g) for g in ("hour", "day", "week", "month")],
    )
    bars = P.unpivot_price_polls(inp.table("price_polls")).select(
        "poll_id", "ticker", F.unix_micros("datetime").alias("t"), "year", "month", "day", "hour", "minute", "second"
    )
    return sorted(map(tuple, comments.collect())), sorted(map(tuple, bars.collect()))


def test_same_results_in_another_session_zone(spark, odd):
    before = _snapshot(spark, odd)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        during = _snapshot(spark, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert during == before
