"""Message logs: the ``comments`` and ``stocks`` topics.

A log has the columns a broker source gives a consumer: ``key``, ``value``
(UTF-8 JSON bytes), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. Offline, a log is a Parquet table or folder with those
columns; with a broker connector on the class path the same jobs can read
``format("kafka")`` directly (see :func:`subscribe`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.schemas import MESSAGE


# A scan with at most this many partitions is small enough to re-spread cheaply.
SMALL_SCAN_PARTITIONS = 4


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a tiny scan (one or a few row groups) over the session's cores.

    Decoding and cleaning are CPU-bound per row; a log stored as a single row
    group would otherwise run on one core. Any large input has many
    partitions and is returned unchanged, so no big input is reshuffled.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    n = df.rdd.getNumPartitions()
    return df.repartition(target) if n <= SMALL_SCAN_PARTITIONS and n < target else df


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a message log stored as Parquet, spread over the session's cores."""
    return spread(spark.read.schema(MESSAGE).parquet(path))


def subscribe(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream one broker topic from the earliest offset (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
