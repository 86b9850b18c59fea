"""The ticker universe as a vendor file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_symbol_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered symbol CSV; columns come from the header and stay text."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
