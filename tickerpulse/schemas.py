"""Declared schemas of the messages, payloads and result table."""

from pyspark.sql import types as T

# A message as a log consumer sees it (the columns of a broker source).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

COMMENT_FIELDS = ["id", "author", "created_est", "score", "permalink", "body"]
QUOTE_FIELDS = ["datetime", "ticker", "quote", "year", "month", "day", "hour", "minute", "second"]
CALENDAR_FIELDS = ["year", "month", "day", "hour", "minute", "second"]

# Payloads are read as text: every field a string, as the producers send them.
COMMENT_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in COMMENT_FIELDS])
QUOTE_PAYLOAD = T.StructType([T.StructField(f, T.StringType()) for f in QUOTE_FIELDS])

# Raw forum records as the forum API returns them.
FORUM_RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "author",
            T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]),
        ),
        T.StructField("created_utc", T.DoubleType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("forum", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# The scored, priced mention table.
RESULT_COLUMNS = [
    "id", "author", "created_est", "score", "permalink", "body", "final",
    "datetime", "ticker", "quote",
    "year", "month", "day", "hour", "minute", "second",
    "sentiment",
]

RESULT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("created_est", T.TimestampType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("permalink", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("final", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quote", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
        T.StructField("sentiment", T.DoubleType()),
    ]
)

# The result table as stored: the result columns and the comment-date partition.
STORED_RESULT = T.StructType(list(RESULT.fields) + [T.StructField("date", T.DateType())])

# Comment texts that the priced stream keeps beside its table until their quotes arrive.
COMMENT_TEXT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("version", T.StructType([MESSAGE["timestamp"], MESSAGE["partition"], MESSAGE["offset"]])),
        T.StructField("created_est", T.TimestampType()),
        T.StructField("text", T.StructType([RESULT["author"], RESULT["score"], RESULT["permalink"], RESULT["body"]])),
    ]
)

# The hourly rollup table maintained by the priced stream.
HOURLY_ROLLUP = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("avg_sentiment", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# Landing CSV columns of quote ingestion, all text.
QUOTE_CSV = QUOTE_PAYLOAD
