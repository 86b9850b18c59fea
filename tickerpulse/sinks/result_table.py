"""The keyed, date-partitioned result table and its upsert.

Parquet has no MERGE, so an upsert rewrites only the date partitions that the
new rows touch: the new rows are united with the stored rows of those
partitions, one row per key is kept by a total order (so a retried or
replayed batch changes nothing), the merged rows are staged, and the staged
partitions replace the stored ones with a dynamic partition overwrite. The
partition column must be a function of the key. The swap of a partition is
not atomic for concurrent readers.

The layout keeps hot tickers from forming huge files: rows are rebalanced on
(date, ticker), so adaptive execution splits a popular ticker's day over
several tasks (and files) and merges small groups, in one pass over the data;
files are sorted by ticker then datetime for range reads, and
``maxRecordsPerFile`` caps every file.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.sinks.fs import delete_own, exists

ORDER_COL = "_order"


def keep_latest(rows: DataFrame, key: list[str], order_col: str = ORDER_COL) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``."""
    payload = [c for c in rows.columns if c not in key]
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("_row"))
        .select(*key, "_row.*")
        .select(*rows.columns)
    )


def laid_out(rows: DataFrame, partition_col: str, cluster_cols: list[str]) -> DataFrame:
    """Rebalance on (partition, first cluster column) and sort within partitions."""
    balanced = rows.hint("rebalance", partition_col, cluster_cols[0])
    return balanced.sortWithinPartitions(partition_col, *cluster_cols)


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    key: list[str],
    partition_col: str,
    cluster_cols: list[str],
    order_col: str = ORDER_COL,
    max_records_per_file: int = 1_000_000,
    unique_keys: bool = False,
) -> None:
    """Merge ``rows`` into the table at ``path``, keyed by ``key``.

    ``rows`` carries ``partition_col`` and ``order_col``; for each key the row
    with the greatest order wins, among new and stored rows alike.
    ``unique_keys`` tells that ``rows`` holds each key once, which saves the
    merge when the table is new.
    """
    if not exists(spark, path):
        # A new table: nothing to merge with, so no staging is needed.
        fresh = rows if unique_keys else keep_latest(rows, key, order_col)
        (
            laid_out(fresh, partition_col, cluster_cols)
            .write.mode("overwrite")
            .option("maxRecordsPerFile", max_records_per_file)
            .partitionBy(partition_col)
            .parquet(path)
        )
        return
    stored = spark.read.schema(rows.schema).parquet(path)
    touched = rows.select(partition_col).distinct()
    merged = rows.unionByName(stored.join(touched, partition_col, "left_semi").select(*rows.columns))
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    try:
        _replace_partitions(spark, keep_latest(merged, key, order_col), path, staging, partition_col, cluster_cols, max_records_per_file)
    finally:
        delete_own(spark, staging)


def _replace_partitions(
    spark: SparkSession, merged: DataFrame, path: str, staging: str, partition_col: str, cluster_cols: list[str], max_records_per_file: int
) -> DataFrame:
    """Stage ``merged`` and let its partitions replace the stored ones; returns the staged rows."""
    (
        laid_out(merged, partition_col, cluster_cols)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(staging)
    )
    staged = spark.read.schema(merged.schema).parquet(staging)
    (
        staged.sortWithinPartitions(partition_col, *cluster_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path)
    )
    return staged


def _dates(rows: DataFrame) -> list[dt.date]:
    return [date for (date,) in rows.select("date").distinct().collect()]  # one row per calendar day


def _empty_dates(rows: DataFrame, path: str, dates: Iterable[dt.date]) -> None:
    """Empty partitions that lost their last row: no new partition takes their place."""
    for date in dates:
        rows.where("false").drop("date").coalesce(1).write.mode("overwrite").parquet(f"{path}/date={date}")


def replace_dates(spark: SparkSession, rows: DataFrame, path: str, dates: list[dt.date], cluster_cols: list[str]) -> None:
    """Let ``rows`` take the place of all that the table at ``path`` holds for ``dates``."""
    (
        laid_out(rows, "date", cluster_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    _empty_dates(rows, path, set(dates) - set(_dates(rows)))


def upsert_mentions(spark: SparkSession, rows: DataFrame, seen: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> list[dt.date]:
    """Merge priced mentions into the table at ``path``, which follows the newest version of each comment.

    ``rows`` holds each (id, ticker) once. ``seen`` has ``(id, version, date)``
    of all comments that ``rows`` was made from, also of those without a
    mention. A newer version takes out all rows of the older one, on whatever
    date they lie; rows of a version older than one seen before are ignored.
    So replaying any part of the messages leaves the table as it is.

    The versions are kept beside the table, in ``<path>_versions``, to which
    each run adds those that are new. They are added after the rows, so a run
    that broke off can be repeated. Returns the dates whose rows were replaced.
    """
    log, key, cluster_cols = f"{path}_versions", ["id", "ticker"], ["ticker", "datetime", "id"]
    if not exists(spark, path):
        seen.write.mode("overwrite").parquet(log)
        upsert(spark, rows, path, key, "date", cluster_cols, max_records_per_file=max_records_per_file, unique_keys=True)
        return _dates(spark.read.schema(rows.schema).parquet(path))
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    try:
        known = spark.read.schema(seen.schema).parquet(log).groupBy("id").agg(F.max(F.struct("version", "date")).alias("known"))
        seen.join(known, "id", "left").write.parquet(f"{staging}/seen")
        compared = spark.read.parquet(f"{staging}/seen")
        newer = compared.where("known is null or version > known.version")
        current = compared.where("known is null or version >= known.version")
        touched = current.select("date").union(newer.select("known.date")).where("date is not null").distinct()

        stored = spark.read.schema(rows.schema).parquet(path).join(F.broadcast(touched), "date", "left_semi").select(*rows.columns)
        outdated = newer.where("known is not null").select("id")
        merged = rows.join(current.select("id"), "id", "left_semi").select(*rows.columns).unionByName(
            stored.join(outdated, "id", "left_anti").select(*rows.columns)
        )
        before = _dates(stored)
        staged = _replace_partitions(
            spark, keep_latest(merged, key), path, f"{staging}/rows", "date", cluster_cols, max_records_per_file
        )
        after = _dates(staged)
        _empty_dates(staged, path, set(before) - set(after))
        newer.select("id", "version", "date").write.mode("append").parquet(log)
        return sorted({*before, *after})
    finally:
        delete_own(spark, staging)


def read_table(spark: SparkSession, path: str, columns: list[str], schema: T.StructType | None = None) -> DataFrame:
    """The stored rows with the public columns only.

    With ``schema`` (the stored schema) an empty table reads as no rows
    instead of failing schema inference.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).select(*columns)


RESULT_DDL = """
CREATE TABLE IF NOT EXISTS {name} (
    id STRING, author STRING, created_est TIMESTAMP, score INT, permalink STRING, body STRING,
    final STRING, datetime TIMESTAMP, ticker STRING, quote DOUBLE,
    year INT, month INT, day INT, hour INT, minute INT, second INT, sentiment DOUBLE,
    date DATE, _order STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT, datetime: TIMESTAMP, quote: DOUBLE>
) USING parquet PARTITIONED BY (date) LOCATION '{path}'
"""


def create_result_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the typed, date-partitioned result table over ``path`` in the catalog.

    Dates already stored are listed; call it again to list dates added since.
    """
    spark.sql(RESULT_DDL.format(name=name, path=path))
    if exists(spark, path):
        spark.catalog.recoverPartitions(name)


def drop_result_table(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry of the result table (the files stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
