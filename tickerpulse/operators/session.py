"""The regular trading session: weekdays, open to close, Eastern wall time."""

from __future__ import annotations

from pyspark.sql import Column

from tickerpulse.config import EASTERN
from pyspark.sql import functions as F

from tickerpulse.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, is_weekday, wall_micros


def _seconds(hhmm: str) -> int:
    parts = [int(p) for p in hhmm.split(":")]
    while len(parts) < 3:
        parts.append(0)
    return parts[0] * 3600 + parts[1] * 60 + parts[2]


def in_session(ts: Column, open_time: str = "09:30", close_time: str = "16:00", zone: str = EASTERN) -> Column:
    """True on weekdays with open <= wall time of day <= close, both inclusive."""
    of_day = F.pmod(wall_micros(ts, zone), F.lit(MICROS_PER_DAY))
    return (
        is_weekday(ts, zone)
        & (of_day >= _seconds(open_time) * MICROS_PER_SECOND)
        & (of_day <= _seconds(close_time) * MICROS_PER_SECOND)
    )
