"""Intermediate tables in the cluster's shared folder, and column names for them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerpulse.config import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    The returned DataFrame starts from files that every executor can read, so
    a lost executor never makes earlier stages run again. The folder lives as
    long as the cluster keeps ``spark.checkpoint.dir``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_``, ``name__``, ... that ``df`` has no column of."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
