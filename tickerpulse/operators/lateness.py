"""Messages that arrived after their topic's watermark had passed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.ordering import running_max_before

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def late_messages(events: DataFrame, delays_seconds: dict[str, int]) -> DataFrame:
    """Messages whose event time is before the watermark at their arrival.

    ``events`` has ``topic``, the arrival order columns and ``event_time``
    (rows without one are ignored). The watermark of a message is the greatest
    event time of the same topic's earlier arrivals minus the topic's delay.
    """
    timed = events.where(F.col("event_time").isNotNull())
    delay = F.make_dt_interval(secs=F.lit(0))
    for topic, seconds in delays_seconds.items():
        delay = F.when(F.col("topic") == topic, F.make_dt_interval(secs=F.lit(seconds))).otherwise(delay)
    scanned = running_max_before(timed, "topic", ARRIVAL_ORDER, "event_time", "_seen")
    marked = scanned.withColumn("watermark", F.col("_seen") - delay)
    return marked.where(F.col("event_time") < F.col("watermark")).select("topic", "partition", "offset", "event_time", "watermark")
