"""Join of documents whose word shingles overlap, by vertical partitioning of the shingle order.

All shingles are put in one global order, rare ones first, and the order is cut
into fragments. The overlap of two documents is the sum of their overlaps in
each fragment, so fragments are counted apart, and a document that is compared
with thousands of others is spread over as many tasks as there are fragments.

Two facts keep most documents out of the comparison without losing a link:

* A document misses few shingles of a similar one, so most of any part of its
  shingles must occur in some other document. That is counted over a fixed part
  of the shingles first, and documents with too much of their own drop out.
* Similar documents share one of their first shingles in the global order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.llm.components import connected_components
from tickerpulse.llm.filters import likely
from tickerpulse.llm.near_duplicates import parity, shingle_sets
from tickerpulse.llm.storage import stored
from tickerpulse.llm.words import text_slices

FRAGMENTS = 8
#: Part of all shingles, by hash, in which documents with too much of their own are found.
PROBED = 3 / 8
#: Probed shingles that a task compares among themselves before they are shuffled.
BLOCK = 1_000_000
#: 64-bit words of the bitmap of a set.
MARKS = 16
_DIGEST = 16


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=_DIGEST).digest()


def _described(documents: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document its id, number of shingles, a name of the set, and the probed shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bound = np.uint64(PROBED * 2**64)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sets = list(shingle_sets(texts, width))
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([s[: np.searchsorted(s, bound)].view(np.int64) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "node", "probed"])

    columns = [F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")]
    return documents.select(*columns).mapInArrow(describe, "id long, n long, node binary, probed array<long>")


def _shared_parts(described: DataFrame) -> DataFrame:
    """``(code, shared)``: how many probed shingles of each set also occur in another set, summed over its copies.

    A task first compares the sets that it reads. Shingles shared there are
    counted on the spot and shuffled for two of their sets only, as witnesses
    for other tasks, so a shingle that a third of all documents hold makes few
    rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            codes, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(lists.offsets.to_numpy())
            held.append((np.repeat(codes, lengths), lists.flatten().to_numpy()))
            size += len(held[-1][0])
            if size >= BLOCK:
                yield block(held)
                held, size = [], 0
        if size:
            yield block(held)

    def block(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        code, item = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((code, item))
        code, item = code[order], item[order]
        first = np.flatnonzero(np.diff(item, prepend=item[0] - 1))
        last = np.append(first[1:], len(item)) - 1
        met = code[first] != code[last]
        here = np.repeat(met, last - first + 1)
        owners, counts = np.unique(code[here], return_counts=True)
        alone, witness = ~here, np.concatenate([first[met], last[met]])
        # A count needs no partner: it travels under its own code.
        columns = [
            np.concatenate([item[alone], item[witness], owners]),
            np.concatenate([code[alone], code[witness], owners]),
            np.concatenate([np.full(alone.sum(), -1), np.zeros(len(witness), np.int64), counts]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "code", "known"])

    sets = described.where("node is not null").select(F.xxhash64("node").alias("code"), "probed")
    rows = sets.mapInArrow(compare, "item long, code long, known long")
    same = Window.partitionBy("item")
    elsewhere = F.min("code").over(same) < F.max("code").over(same)
    counted = rows.select("code", F.when(F.col("known") >= 0, F.col("known")).otherwise(elsewhere.cast("long")).alias("known"))
    return counted.groupBy("code").agg(F.sum("known").alias("shared"))


def _misses(n: Column, percent: int) -> Column:
    """How many shingles of a set of ``n`` a similar set can lack: the overlap is ``percent`` of the larger one at least."""
    return n - F.ceil(n * percent / 100)


def _compared_sets(documents: DataFrame, id_col: str, text_col: str, wanted: DataFrame, width: int) -> DataFrame:
    """``(no, n, items, parity)``: all shingles of every wanted set, and a bitmap in which each flips a bit."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(2)):
                sets = list(shingle_sets(texts, width))
                names = batch.column(1).slice(at, len(texts))
                same = [_digest(s) == x.as_py() for s, x in zip(sets, names, strict=True)]  # an id can name several texts
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([parity(s, MARKS) for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["no", "n", "items", "parity"]).filter(pa.array(same))

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts = likely(texts, "id", wanted, "least")
    chosen = texts.join(wanted, texts["id"].eqNullSafe(wanted["least"])).select("no", "node", "text")
    return chosen.mapInArrow(gather, "no long, n long, items array<long>, parity array<long>").dropDuplicates(["no"])


def _in_order(sets: DataFrame) -> DataFrame:
    """``(no, n, items)``: the shingles that other sets have too, in the global order, with their frequencies."""
    items = sets.select("no", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    listed = items.join(common, "item").groupBy("no").agg(F.sort_array(F.collect_list(F.struct("df", "item"))).alias("items"))
    return listed.join(sets.select("no", "n"), "no")


def _fragments(sets: DataFrame) -> Column:
    """The items of each set, cut at the same places of the global order."""
    weights = sets.select(F.explode("items.df").alias("df"))
    shares = [2 * k / FRAGMENTS for k in range(1, FRAGMENTS // 2)]
    cuts = weights.agg(F.percentile_approx("df", shares, 10_000)).first()[0] or []
    cuts = sorted(set(cuts))

    def part(low: int | None, high: int | None, odd: int) -> Column:
        # Items of equal frequency are told apart by their hash, so that one large group of near copies is cut as well.
        inside = F.filter(
            "items", lambda x: (F.lit(low is None) | (x["df"] > low)) & (F.lit(high is None) | (x["df"] <= high)) & (F.pmod(x["item"], F.lit(2)) == odd)
        )
        return F.transform(inside, lambda x: x["item"])

    return F.array(*(part(low, high, odd) for low, high in zip([None, *cuts], [*cuts, None], strict=True) for odd in (0, 1)))


def _overlapping(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b, n_a, n_b)`` that overlap enough, summed over the fragments."""
    left = fragments.select(F.col("no").alias("a"), "fragment", F.col("items").alias("items_a"))
    right = fragments.select(F.col("no").alias("b"), "fragment", F.col("items").alias("items_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "n_a", "n_b", F.size(F.array_intersect("items_a", "items_b")).alias("common"))
    total = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _can_overlap(percent: int) -> Column:
    """Whether x and y, which meet under their first common item, have enough items from there on."""
    rest = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    return (100 + percent) * rest >= percent * (F.col("x.n") + F.col("y.n"))


def _links(sets: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Components ``(no, root)`` of the sets that share a first item with another.

    Sets that share one of their first items meet under that item. There they
    are compared with one set, then with another drawn by hash; only what is
    still apart afterwards is compared pairwise, so a group of near copies
    costs no more than its size. Bitmaps rule out most of those pairs: they
    never differ in more bits than the sets differ in items.
    """
    fragments = stored(sets.select("no", F.posexplode(_fragments(sets)).alias("fragment", "items")).where(F.size("items") > 0), "fragments")
    # Items that no other set has come first in the order; they are not listed.
    own = F.col("n") - F.size("items")
    first = F.slice("items.item", F.lit(1), (_misses(F.col("n"), percent) + 1 - own).cast("int"))
    heads = sets.where(_misses(F.col("n"), percent) >= own).select("no", "n", own.alias("own"), F.posexplode(first).alias("place", "key"))
    heads = heads.withColumn("place", F.col("place") + F.col("own")).drop("own")
    shared = heads.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = stored(heads.join(shared, "key"), "first-items")
    roots = members.select("no").distinct().withColumn("root", F.col("no"))
    # The words of a bitmap are columns of their own, which keeps the condition short enough to be compiled.
    marks = marks.select("no", *(F.col("parity")[k].alias(f"mark{k}") for k in range(MARKS)))
    differing = reduce(add, (F.bit_count(F.col(f"x.mark{k}").bitwiseXOR(F.col(f"y.mark{k}"))) for k in range(MARKS)))
    for step in ("least", "drawn", "all"):
        placed = members.join(roots, "no")
        if step != "least":
            apart = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
            placed = stored(placed.join(apart, "key"), "apart")
            if placed.isEmpty():
                break
        if step == "all":
            placed = against = placed.join(marks, "no")
            chosen = (F.col("x.root") < F.col("y.root")) & ((100 + percent) * differing <= (100 - percent) * (F.col("x.n") + F.col("y.n")))
        else:
            order = F.col("no") if step == "least" else F.xxhash64("key", "no")
            against = placed.groupBy("key").agg(F.min_by(F.struct("no", "n", "place", "root"), order).alias("one")).select("key", "one.*")
            chosen = F.col("x.root") != F.col("y.root")
        pairs = placed.alias("x").join(against.alias("y"), (F.col("x.key") == F.col("y.key")) & chosen & _can_overlap(percent))
        pairs = pairs.select(F.col("x.no").alias("a"), F.col("y.no").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()
        found = _overlapping(pairs, fragments, percent)
        # One link between two components will do, however many of their sets are similar.
        ends = found.join(roots.select(F.col("no").alias("a"), F.col("root").alias("root_a")), "a")
        ends = ends.join(roots.select(F.col("no").alias("b"), F.col("root").alias("root_b")), "b")
        links = stored(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), "similar-pairs")
        joined = connected_components(links).select(F.col("node").alias("root"), F.col("root").alias("least"))
        roots = stored(roots.join(joined, "root", "left").select("no", F.coalesce("least", "root").alias("root")), "components")
    return roots


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id)``.

    Documents are linked when 100 * |common| >= ``percent`` * |union| of their
    sets of ``width``-word shingles (A-Z lower-cased; a shorter text is one
    shingle). No link is missed. ``component_id`` is the smallest id that
    links reach, the document's own included.

    A null or blank text has no shingles and is linked with nothing. Rows that
    repeat an id are documents of their own with the same id. A null id never
    names a component that has another id. Other columns are ignored; an empty
    table gives none.
    """
    described = stored(_described(documents, id_col, text_col, width), "described")
    named = described.where("node is not null")
    nodes = stored(
        named.groupBy("node").agg(F.min("id").alias("least"), F.any_value("n").alias("n"), F.any_value(F.size("probed")).alias("probed"), F.count(F.lit(1)).alias("copies")),
        "distinct-sets",
    )
    needed = F.col("probed") - _misses(F.col("n"), percent)
    parts = _shared_parts(described)
    counted = nodes.withColumn("code", F.xxhash64("node")).join(parts, "code", "left")
    comparable = counted.where(F.coalesce("shared", F.lit(0)) >= needed * F.col("copies"))
    wanted = stored(comparable.select(F.monotonically_increasing_id().alias("no"), "least", "node"), "comparable")
    sets = stored(_compared_sets(documents, id_col, text_col, wanted, width), "compared-sets")
    joined = _links(stored(_in_order(sets), "ordered-sets"), sets.select("no", "parity"), percent)
    placed = joined.join(wanted, "no").select("node", "root", "least")
    least = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    components = stored(placed.join(least, "root").select("node", "component_id"), "linked")
    ids = nodes.join(components, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    return described.join(ids, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
