"""Parquet tables of a data folder, read by name.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):
``comment_log``, ``quote_log``, ``forum_comments``, ``price_polls``,
``symbols``, ``lexicon``, ``modifiers`` and ``stopwords``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a data folder."""
    return spark.read.parquet(table_path(folder, name))