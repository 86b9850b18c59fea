"""A small filter that spares wide rows without a partner the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import unused_name

#: Bits in one bitmap of ``bitmap_construct_agg``.
BITS = 32_768
#: Most bitmaps of a filter: 8 MB, which every task can hold.
MAX_BITMAPS = 2_048
#: Bits for each wanted key, as long as there are bitmaps left.
SPARE = 16


def with_likely(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, name: str) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where ``wanted`` lacks the key.

    Every wanted key sets the bit that it hashes to. Keys that share a bit with
    a wanted one come out true as well, about one in SPARE, and more when the
    bitmaps are full, so a join has to follow. Both keys need the same type;
    null counts as a key. ``wanted`` is read twice and should be stored.
    """
    maps = min(MAX_BITMAPS, wanted.count() * SPARE // BITS + 1)

    def bit(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(maps * BITS))

    part, bits, at = (unused_name(rows, x) for x in ("bitmap_part", "bitmap_bits", "bitmap_at"))
    marked = wanted.select(bit(wanted_key).alias(at))
    bitmaps = marked.groupBy(F.floor(F.col(at) / BITS).alias(part)).agg(F.bitmap_construct_agg(F.col(at) % BITS).alias(bits))
    placed = rows.withColumn(at, bit(key))
    joined = placed.join(F.broadcast(bitmaps), F.floor(F.col(at) / BITS) == F.col(part), "left")
    byte = F.conv(F.hex(F.substring(F.col(bits), F.floor(F.col(at) % BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (F.col(at) % 8).cast("int")) == 1
    return joined.withColumn(name, F.coalesce(is_set, F.lit(False))).drop(part, bits, at)


def likely(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str | None = None) -> DataFrame:
    """The rows whose key ``wanted`` has, and a few others (see :func:`with_likely`)."""
    name = unused_name(rows, "likely")
    return with_likely(rows, F.col(key), wanted, F.col(wanted_key or key), name).where(F.col(name)).drop(name)
