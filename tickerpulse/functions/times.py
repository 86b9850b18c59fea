"""Event-time helpers that do not depend on the session time zone.

Comment times travel as US/Eastern wall-clock text without an offset, quote
times as wall-clock text with an offset. Instants are compared in UTC; wall
time is used only for calendar parts, periods and the trading session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.config import EASTERN

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"
OFFSET_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def parse_wall_time(text: Column, zone: str = EASTERN) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as wall time in ``zone`` -> instant.

    In a repeated autumn hour the earlier (daylight-time) instant is taken.
    Anything else, including empty text, gives NULL.
    """
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(F.concat(text, F.lit(f" {zone}")), F.lit(WALL_FORMAT + " VV"))
    return F.when(strict, parsed)


def parse_offset_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss+hh:mm' -> instant; anything else gives NULL."""
    strict = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$")
    return F.when(strict, F.try_to_timestamp(text, F.lit(OFFSET_FORMAT)))


def wall_micros(ts: Column, zone: str = EASTERN) -> Column:
    """Microseconds of the wall-clock reading of an instant in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def wall_date(ts: Column, zone: str = EASTERN) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.date_from_unix_date(F.floor(wall_micros(ts, zone) / MICROS_PER_DAY).cast("int"))


def wall_parts(ts: Column, zone: str = EASTERN) -> dict[str, Column]:
    """Year, month, day, hour, minute and second of an instant in ``zone``."""
    micros = wall_micros(ts, zone)
    day = wall_date(ts, zone)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "hour": F.floor(of_day / MICROS_PER_HOUR).cast("int"),
        "minute": F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / (60 * MICROS_PER_SECOND)).cast("int"),
        "second": F.floor(F.pmod(of_day, F.lit(60 * MICROS_PER_SECOND)) / MICROS_PER_SECOND).cast("int"),
    }


def is_weekday(ts: Column, zone: str = EASTERN) -> Column:
    """True Monday to Friday in ``zone``."""
    return F.weekday(wall_date(ts, zone)) < 5


def format_wall_time(ts: Column, zone: str = EASTERN) -> Column:
    """Instant -> 'yyyy-MM-dd HH:mm:ss' wall time in ``zone``, fraction dropped."""
    parts = wall_parts(ts, zone)
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d",
        parts["year"], parts["month"], parts["day"], parts["hour"], parts["minute"], parts["second"],
    )


def date_key(ts: Column, zone: str = EASTERN) -> Column:
    """'yyyyMMdd' of the wall-clock date in ``zone``."""
    return F.date_format(wall_date(ts, zone), "yyyyMMdd")


def midnight(day: Column, zone: str = EASTERN) -> Column:
    """The instant at which a calendar ``day`` begins in ``zone``."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY), zone)


def period_start(ts: Column, grain: str, zone: str = EASTERN) -> Column:
    """Instant where the ``zone`` calendar hour/day/week/month holding ``ts`` begins.

    Weeks begin on Monday. Hours are whole clock hours; US zones keep whole-hour
    offsets, so the hour is the UTC hour of the instant, and the repeated autumn
    hour stays two distinct periods.
    """
    if grain == "hour":
        return F.timestamp_micros(F.floor(F.unix_micros(ts) / MICROS_PER_HOUR) * MICROS_PER_HOUR)
    day = wall_date(ts, zone)
    if grain == "day":
        return midnight(day, zone)
    if grain == "week":
        return midnight(F.date_sub(day, F.weekday(day)), zone)
    if grain == "month":
        return midnight(F.trunc(day, "month"), zone)
    raise ValueError(f"unknown grain {grain!r}")


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds (fractional) -> instant with microsecond precision."""
    return F.timestamp_micros(F.round(seconds * MICROS_PER_SECOND).cast("long"))


def format_offset_time(ts: Column, zone: str = EASTERN) -> Column:
    """Instant -> 'yyyy-MM-dd HH:mm:ss+hh:mm', the wall time in ``zone`` and its offset."""
    offset_minutes = ((wall_micros(ts, zone) - F.unix_micros(ts)) / (60 * MICROS_PER_SECOND)).cast("int")
    sign = F.when(offset_minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(offset_minutes)
    return F.concat(
        format_wall_time(ts, zone),
        sign,
        F.format_string("%02d:%02d", (magnitude / 60).cast("int"), F.pmod(magnitude, F.lit(60))),
    )
