"""Publishing rows as messages and writing landing files and quarantines.

A published message has the log columns (``key``, ``value`` as UTF-8 JSON
bytes, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). Offline, a topic is a folder of Parquet files; with a
broker connector, :func:`publish_stream` can target ``format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def publish_stream(messages: DataFrame, path: str, checkpoint: str, trigger_available_now: bool = True) -> StreamingQuery:
    """Stream messages into an offline topic folder with a checkpoint (exactly once)."""
    writer = messages.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write a quarantine beside a job's main output; return it read back (empty is fine)."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_landing_csv(rows: DataFrame, path: str, folder_cols: list[str]) -> None:
    """Headered CSV landing files, one folder per value of ``folder_cols``.

    The rows of a folder are brought together first, so that it gets few
    files; a very large folder is split over several tasks.
    """
    rows.hint("rebalance", *folder_cols).write.mode("append").option("header", True).partitionBy(*folder_cols).csv(path)
