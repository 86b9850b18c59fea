"""Order statistics over a whole table without one-task windows.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Instead the rows are range-partitioned on the order key into balanced
slices; each slice numbers or scans its own rows, and a small table with one
row per slice carries the totals of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.config import shared_dir

SLICE = "_slice"


def sliced(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows tagged with the range slice that holds them; slices follow ``order``.

    The tagged rows are checkpointed, so every later use sees the same slices.
    """
    shared_dir(df.sparkSession)  # the checkpoint goes to the shared folder
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def global_ordinal(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Add 1-based positions in ``order``; ``order`` must be a total order."""
    tagged = sliced(df, order)
    counts = tagged.groupBy(SLICE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per slice: the number of rows in all earlier slices.
    offsets = counts.select(SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(SLICE).orderBy(*order)
    numbered = tagged.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), SLICE)
        .withColumn(name, (F.col("_before") + F.col("_rn")).cast("long"))
        .drop(SLICE, "_rn", "_before")
    )


def running_max_before(df: DataFrame, group: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the greatest ``value`` of the rows of the same ``group`` strictly before each row.

    NULL values are ignored; the first row of a group gets NULL.
    """
    tagged = sliced(df, [group, *order])
    per_slice = tagged.groupBy(group, SLICE).agg(F.max(value).alias("_slice_max"))
    before = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per (group, slice): the greatest value of earlier slices of the group.
    carried = per_slice.select(group, SLICE, F.max("_slice_max").over(before).alias("_carry"))
    within = Window.partitionBy(group, SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = tagged.withColumn("_local", F.max(value).over(within))
    return (
        scanned.join(F.broadcast(carried), [group, SLICE])
        .withColumn(name, F.greatest("_carry", "_local"))
        .drop(SLICE, "_carry", "_local")
    )
