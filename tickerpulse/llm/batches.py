"""Rows handed to Python in parts of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Every running task holds a batch several times: outside the JVM's heap and in Python.
BATCH_BYTES = 1 << 20


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` with batches of about BATCH_BYTES, or one row.

    Spark's own limits let a batch of texts grow to 64 MB. The size of batches
    is a setting of the session, so it also holds for what runs there later.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return rows.mapInArrow(function, schema)
