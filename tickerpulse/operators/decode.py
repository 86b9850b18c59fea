"""Decoding of the comment and quote topics, with quarantines.

Every message is parsed once against a declared payload schema whose fields
are all text. Messages whose value is no UTF-8 JSON object go to the
malformed quarantine; decodable messages that cannot be used go to the
invalid quarantines with the first check they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.messages import decode_object, finite_number, integer_text, is_json_object
from tickerpulse.functions.text import strip_space
from tickerpulse.functions.times import parse_offset_time, parse_wall_time
from tickerpulse.schemas import CALENDAR_FIELDS, COMMENT_FIELDS, COMMENT_PAYLOAD, QUOTE_FIELDS, QUOTE_PAYLOAD

MESSAGE_POSITION = ["topic", "partition", "offset", "timestamp"]


def _parsed(log: DataFrame, schema, fields: list[str]) -> DataFrame:
    # Parse once into a struct column; the fields are then read from it. The
    # parse sits in a one-element generator: filters on its result cannot be
    # pushed below a generator, so they do not parse the JSON a second time.
    parsed = F.explode(decode_object(F.col("value"), schema))
    with_payload = log.select(*MESSAGE_POSITION, "key", "value", parsed.alias("_payload"))
    return with_payload.select(
        *MESSAGE_POSITION,
        F.col("key").cast("string").alias("key"),
        is_json_object(F.col("value"), F.col("_payload")).alias("decodable"),
        *[F.col("_payload")[f].alias(f) for f in fields],
    )


def parse_comment_log(log: DataFrame) -> DataFrame:
    """Every comment message with its six payload fields as sent text."""
    return _parsed(log, COMMENT_PAYLOAD, COMMENT_FIELDS)


def parse_quote_log(log: DataFrame) -> DataFrame:
    """Every quote message with its nine payload fields as sent text."""
    return _parsed(log, QUOTE_PAYLOAD, QUOTE_FIELDS)


def malformed_messages(*logs: DataFrame) -> DataFrame:
    """Messages of any topic whose value is no UTF-8 text holding one JSON object."""
    out = None
    for log in logs:
        payload = F.explode(decode_object(F.col("value"), COMMENT_PAYLOAD))
        parsed = log.select("topic", "partition", "offset", "key", "value", payload.alias("_p"))
        bad = parsed.where(~is_json_object(F.col("value"), F.col("_p"))).select(
            "topic", "partition", "offset", F.col("key").cast("string").alias("key")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def typed_comment_fields(parsed: DataFrame) -> list[Column]:
    return [
        F.col("id"),
        F.col("author"),
        parse_wall_time(F.col("created_est")).alias("created_est"),
        integer_text(F.col("score")).alias("score"),
        F.col("permalink"),
        F.col("body"),
    ]


def decode_comment_messages(log: DataFrame, keep_text: bool = False) -> DataFrame:
    """Decodable comment messages as typed payload rows, repeats included.

    ``created_est`` is Eastern wall time read as an instant; ``score`` is an
    integer when sent as an integer number or integer text. With
    ``keep_text`` the sent text of every field is kept as ``<field>_text``.
    """
    parsed = parse_comment_log(log).where("decodable")
    extra = [F.col(f).alias(f"{f}_text") for f in COMMENT_FIELDS] if keep_text else []
    return parsed.select("partition", "offset", "timestamp", *typed_comment_fields(parsed), *extra)


def invalid_comments(log: DataFrame) -> DataFrame:
    """Decodable comment messages that cannot enter the mention jobs.

    ``problem`` is the first failing check of: id, created_est, author, body.
    """
    decoded = decode_comment_messages(log)
    problem = (
        F.when(F.col("id").isNull() | (F.trim("id") == ""), "id")
        .when(F.col("created_est").isNull(), "created_est")
        .when(F.col("author").isNull(), "author")
        .when(F.col("body").isNull(), "body")
    )
    return decoded.select("partition", "offset", "id", problem.alias("problem")).where(F.col("problem").isNotNull())


def _quote_checks(parsed: DataFrame) -> DataFrame:
    ticker = F.lower(strip_space(F.col("ticker")))
    return parsed.select(
        "partition",
        "offset",
        "timestamp",
        ticker.alias("ticker"),
        parse_offset_time(F.col("datetime")).alias("datetime"),
        finite_number(F.col("quote")).alias("quote"),
        *[integer_text(F.col(f)).alias(f) for f in CALENDAR_FIELDS],
    )


def decode_quote_messages(log: DataFrame) -> DataFrame:
    """Valid quote messages: instant, lower-case ticker, finite price, calendar parts."""
    checked = _quote_checks(parse_quote_log(log).where("decodable"))
    return checked.where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("datetime").isNotNull() & F.col("quote").isNotNull()
    )


def invalid_quotes(log: DataFrame) -> DataFrame:
    """Decodable quote messages without a usable ticker, time or price."""
    checked = _quote_checks(parse_quote_log(log).where("decodable"))
    problem = (
        F.when(F.col("ticker").isNull() | (F.col("ticker") == ""), "ticker")
        .when(F.col("datetime").isNull(), "datetime")
        .when(F.col("quote").isNull(), "quote")
    )
    return checked.select("partition", "offset", "ticker", problem.alias("problem")).where(F.col("problem").isNotNull())


def quote_monitor_rows(log: DataFrame) -> DataFrame:
    """Every quote message as its nine text fields; undecodable values give NULLs."""
    parsed = parse_quote_log(log)
    return parsed.select(*[F.when(F.col("decodable"), F.col(f)).alias(f) for f in QUOTE_FIELDS])


def comment_quarantine(log: DataFrame) -> DataFrame:
    """Every comment message that cannot enter the mention jobs, from one parse.

    ``problem`` is 'malformed' for values that are no JSON object, else the
    first failing check of :func:`invalid_comments`.
    """
    parsed = parse_comment_log(log)
    typed = parsed.select("topic", "partition", "offset", "key", "decodable", *typed_comment_fields(parsed))
    problem = (
        F.when(~F.col("decodable"), "malformed")
        .when(F.col("id").isNull() | (F.trim("id") == ""), "id")
        .when(F.col("created_est").isNull(), "created_est")
        .when(F.col("author").isNull(), "author")
        .when(F.col("body").isNull(), "body")
    )
    return typed.select("topic", "partition", "offset", "key", "id", problem.alias("problem")).where(F.col("problem").isNotNull())


def _quote_problem() -> Column:
    """The first check that a parsed quote message fails; NULL for a valid quote."""
    ticker = F.lower(strip_space(F.col("ticker")))
    return (
        F.when(~F.col("decodable"), "malformed")
        .when(ticker.isNull() | (ticker == ""), "ticker")
        .when(parse_offset_time(F.col("datetime")).isNull(), "datetime")
        .when(finite_number(F.col("quote")).isNull(), "quote")
    )


def quote_quarantine(log: DataFrame) -> DataFrame:
    """Every quote message that is no valid quote, from one parse ('malformed' or the failed check)."""
    parsed = parse_quote_log(log)
    ticker, problem = F.lower(strip_space(F.col("ticker"))), _quote_problem()
    return parsed.select("topic", "partition", "offset", "key", ticker.alias("ticker"), problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def comment_times(log: DataFrame) -> DataFrame:
    """Arrival of every comment message, whether it is decodable, and its event time if it has one."""
    event_time = F.when(F.col("decodable"), parse_wall_time(F.col("created_est")))
    return parse_comment_log(log).select("topic", "timestamp", "decodable", event_time.alias("event_time"))


def quote_times(log: DataFrame) -> DataFrame:
    """Arrival of every quote message, whether it is decodable, and the event time of valid quotes."""
    event_time = F.when(_quote_problem().isNull(), parse_offset_time(F.col("datetime")))
    return parse_quote_log(log).select("topic", "timestamp", "decodable", event_time.alias("event_time"))
