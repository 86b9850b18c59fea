"""Hourly health of the topics against a plain computation over all messages."""

import bisect
import collections

import pytest

from tickerpulse.operators import decode as D
from tickerpulse.operators.health import topic_health
from tickerpulse.plans import jobs as J
from tickerpulse.plans.inputs import Inputs

LIMITS = {"comments": 3600, "stocks": 7200}


def _expected(spark, folder):
    inp = Inputs(spark, folder)
    broken = {(r.topic, r.partition, r.offset) for r in D.malformed_messages(inp.comment_log, inp.quote_log).collect()}
    events = {("comments", r.partition, r.offset): r.created_est for r in D.decode_comment_messages(inp.comment_log).collect()}
    events |= {("stocks", r.partition, r.offset): r.datetime for r in D.decode_quote_messages(inp.quote_log).collect()}
    hours, seen = collections.defaultdict(lambda: [0, 0, 0, []]), set()
    for r in sorted(inp.comment_log.union(inp.quote_log).collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        place = (r.topic, r.partition, r.offset)
        hour = hours[r.topic, r.timestamp.replace(minute=0, second=0, microsecond=0)]
        hour[0] += 1
        hour[1] += place in broken
        hour[2] += (r.topic, bytes(r.value)) in seen
        seen.add((r.topic, bytes(r.value)))
        if events.get(place):
            hour[3].append((r.timestamp - events[place]).total_seconds())
    return hours


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_health_equals_a_plain_count(spark, data_root, tables):
    hours = _expected(spark, f"{data_root}/{tables}")
    found = J.topic_health(spark, f"{data_root}/{tables}").collect()
    assert {(r.topic, r.hour) for r in found} == set(hours) and len(found) == len(hours)
    for r in found:
        messages, malformed, repeats, delays = hours[r.topic, r.hour]
        assert (r.messages, r.malformed, r.repeats) == (messages, malformed, repeats)
        assert r.delayed == sum(d > LIMITS[r.topic] for d in delays)
        assert r.max_delay == (max(delays) if delays else None)
        delays.sort()
        for share, quantile in ((0.5, r.median_delay), (0.99, r.p99_delay)):
            if not delays:
                assert quantile is None
                continue
            low, high = bisect.bisect_left(delays, quantile) + 1, bisect.bisect_right(delays, quantile)
            assert low <= high  # a delay of that hour
            target, slack = share * len(delays), 0.01 * len(delays) + 1
            assert low - slack <= target <= high + slack


def test_quantile_ranks_hold_over_merged_sketches(spark):
    times = spark.range(0, 200_000, 1, 64).selectExpr(
        "'t' topic", "timestamp_seconds(1730124000) timestamp", "id % 10 > 0 decodable",
        "timestamp_seconds(1730124000 - pmod(id * 7919, 200000) / 100) event_time",
    )
    log = spark.createDataFrame([], "topic string, value binary, timestamp timestamp")
    (row,) = topic_health(log, times, 1000).collect()
    assert (row.malformed, row.delayed, row.max_delay) == (20_000, 99_999, 1999.99)
    assert row.median_delay == pytest.approx(1000, abs=2.1) and row.p99_delay == pytest.approx(1980, abs=2.1)
