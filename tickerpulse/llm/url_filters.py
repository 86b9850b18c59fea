"""URL allow and block rules by a sorted sweep over reversed host names.

A rule holds for its host and all subdomains. Written with its labels
reversed, a host is a prefix of each of its subdomains, so every rule covers an
interval of the sorted hosts, and intervals nest or are apart. One pass over
hosts and rules in order keeps the active rules on a stack.
"""

from __future__ import annotations

import bisect
import string
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hosts drawn for each slice to place its bounds.
DRAWN = 50
_ACTIVE = "array<struct<host:string,path:string,verdict:string>>"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; the empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit(".")))


def _active_rules(hosts: DataFrame, rules: DataFrame, slices: int) -> DataFrame:
    """``(host, active)``: for each host under any rule all rules that hold there, outermost first."""
    keyed = hosts.withColumn("key", _reversed_host(F.col("host")))
    drawn = sorted(r["key"] for r in keyed.orderBy(F.xxhash64("host")).limit(DRAWN * slices).select("key").collect())
    cuts = sorted({drawn[len(drawn) * k // slices] for k in range(1, slices)}) if drawn else []

    @F.pandas_udf("int")
    def slice_of(key: pd.Series) -> pd.Series:
        return key.map(lambda x: bisect.bisect_right(cuts, x)).astype("int32")

    marks = rules.withColumn("key", _reversed_host(F.col("host")))
    first, final = slice_of("key"), slice_of(F.concat("key", F.lit("\U0010ffff")))
    spread = marks.withColumn("first", first).withColumn("final", final).withColumn("slice", F.explode(F.sequence("first", "final")))
    events = spread.select("slice", "key", "host", "path", "verdict").unionByName(keyed.withColumn("slice", slice_of("key")), allowMissingColumns=True)
    ordered = events.repartitionById(slices, "slice").sortWithinPartitions("key", F.col("verdict").isNull())

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, dict]] = []
        for batch in batches:
            found, active = [], []
            for key, host, path, verdict in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if verdict is not None:
                    stack.append((key, {"host": host, "path": path, "verdict": verdict}))
                elif stack:
                    found.append(host)
                    active.append([rule for _, rule in stack])
            kind = pa.list_(pa.struct([(name, pa.string()) for name in ("host", "path", "verdict")]))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(active, kind)], ["host", "active"])

    return ordered.select("key", "host", "path", "verdict").mapInArrow(sweep, f"host string, active {_ACTIVE}")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every URL.

    ``rules(host, path, verdict)`` hold for a host and its subdomains where the
    URL's path starts with the rule's; of several the longest wins, then the
    one with the longer host. Without a rule ``rule`` is null and the verdict is
    ``otherwise``. Null, empty and repeated URLs are judged like any other, and
    rules with a null are ignored.

    Hosts are swept once each, however many pages they have. Their order is cut
    into slices of about equally many hosts, and a rule goes to every slice
    that its interval touches.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).cast("long").alias(id_col), host.alias("host"), path.alias("path"))
    slices = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    active = _active_rules(judged.select("host").distinct(), rules.dropna(), slices)
    fitting = F.filter("active", lambda rule: F.startswith("path", rule["path"]))
    ranked = F.transform(fitting, lambda rule: F.struct(F.length(rule["host"]) + F.length(rule["path"]), F.length(rule["host"]), F.concat(rule["host"], rule["path"]).alias("rule"), rule["verdict"].alias("verdict")))
    best = judged.join(active, "host", "left").withColumn("best", F.array_max(ranked))
    return best.select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
