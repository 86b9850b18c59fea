"""Near-duplicate documents by banded MinHash, odd sketches and an exact check.

Two documents are linked when their sets of word shingles overlap enough
(Jaccard similarity). Each distinct set gets MinHash samples; equal bands of
samples name the candidates. The samples are also folded into an odd sketch, a
bitmap in which every sample flips one bit: the bits in which two sketches
differ count the samples that differ, so candidates far below the threshold
drop out by a few XORs. A larger bitmap of the whole set settles most of the
rest before full sets are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.batches import map_batches
from tickerpulse.llm.components import connected_components
from tickerpulse.llm.filters import likely
from tickerpulse.llm.storage import stored
from tickerpulse.llm.words import mix, powers, split_words, text_slices

ROWS = 6
SKETCH_WORDS = 8
#: 64-bit words of the parity bitmap of a whole set.
PARITY_WORDS = 32
MISS = 1e-6
_ORDER = 0xD1342543DE82EF95


def band_count(percent: int) -> int:
    """Bands needed for a pair right at the threshold to be missed less than once in a million."""
    return max(4, math.ceil(math.log(MISS) / math.log1p(-min(0.999, (percent / 100) ** ROWS))))


def sketch_limit(percent: int) -> int:
    """Most bits in which the sketches of a pair at the threshold differ, five deviations up."""
    samples, bits, s = ROWS * band_count(percent), 64 * SKETCH_WORDS, percent / 100
    flips = 2 * (samples * (1 - s) + 5 * math.sqrt(samples * s * (1 - s)))
    return math.ceil(bits / 2 * (1 - (1 - 2 / bits) ** flips) + 3 * math.sqrt(bits) / 2)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles, A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    words = split_words(texts, lower=True)
    weight = powers(_ORDER, width + 1)
    n = len(words.hash)
    total = np.zeros(max(0, n - width + 1), np.uint64)
    for j in range(width):
        total += words.hash[j : j + len(total)] * weight[j]
    total = mix(total)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= width:
            yield np.unique(total[a : b - width + 1])
        elif b > a:
            whole = (words.hash[a:b] * weight[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([whole]))
        else:
            yield total[:0]


def minhash(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The smallest value of the set under each of ``samples`` hash functions."""
    seeds = mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(_ORDER))
    flip, factor = (seeds >> np.uint64(32)).astype(np.uint32)[:, None], (seeds.astype(np.uint32) | np.uint32(1))[:, None]
    low = np.full(samples, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(low, ((short[at : at + 4096] ^ flip) * factor).min(axis=1), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of (position, sample) pairs that hash to each bit."""
    return parity(mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))), SKETCH_WORDS)


def parity(items: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """A bitmap in which every item flips the bit that it hashes to."""
    odd = np.bincount((items.view(np.uint64) % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(documents: DataFrame, id_col: str, text_col: str, percent: int, width: int) -> DataFrame:
    """Per document its id, set size, a 128-bit name of the set, band keys and sketch."""
    bands = band_count(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = powers(_ORDER, ROWS)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sizes, names, keys, sketches = [], [], [], []
                for shingles in shingle_sets(texts, width):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        names.append(None), keys.append(None), sketches.append(None)
                        continue
                    names.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    low = minhash(shingles, bands * ROWS)
                    rows = (mix(low.astype(np.uint64)).reshape(bands, ROWS) * weight).sum(axis=1, dtype=np.uint64)
                    keys.append(mix(rows + np.arange(bands, dtype=np.uint64)).view(np.int64))
                    sketches.append(odd_sketch(low))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)).cast(pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(names, pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array(sketches, pa.list_(pa.int64())),
                    ],
                    ["id", "n", "node", "bands", "sketch"],
                )

    schema = "id long, n long, node binary, bands array<long>, sketch array<long>"
    return map_batches(documents.select(id_col, text_col), sign, schema)


def _full_sets(documents: DataFrame, id_col: str, text_col: str, wanted: DataFrame, width: int) -> DataFrame:
    """``(node, items, parity)``: the whole shingle set of every wanted ``(id, node)``, and its parity bitmap."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                sets = [s.view(np.int64) for s in shingle_sets(texts, width)]
                names = batch.column(0).slice(at, len(texts))
                same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() == x.as_py() for s, x in zip(sets, names, strict=True)]
                yield pa.RecordBatch.from_arrays([names, pa.array(sets, pa.list_(pa.int64())), pa.array(list(map(parity, sets)), pa.list_(pa.int64()))], ["node", "items", "parity"]).filter(pa.array(same))

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = likely(texts, "id", wanted).join(wanted, "id").select("node", "text")
    return map_batches(found, gather, "node binary, items array<long>, parity array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b")).alias("common")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", common, (F.size("items_a") + F.size("items_b")).alias("total"))
    return both.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _differing_bits(name: str, words: int) -> Column:
    return reduce(add, (F.bit_count(F.col(f"x.{name}")[i].bitwiseXOR(F.col(f"y.{name}")[i])) for i in range(words)))


def _alike(percent: int) -> Column:
    """Whether two members x and y can reach the threshold, by set size and bitmaps.

    Each item that only one of two sets has flips one bit, so the whole sets'
    bitmaps never differ in more bits than the sets differ in items.
    """
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    sketches = _differing_bits("sketch", SKETCH_WORDS) <= sketch_limit(percent)
    return sizes & sketches & ((100 + percent) * _differing_bits("parity", PARITY_WORDS) <= (100 - percent) * (F.col("x.n") + F.col("y.n")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: ``(doc_id, n_shingles, component_id, kept)``.

    Documents are linked when 100 * |common| >= ``percent`` * |union| of their
    sets of ``width``-word shingles; ``component_id`` is the smallest id that
    links reach, and the document with that id is kept.

    * Documents with equal sets are one node; only nodes are compared.
    * In each bucket of equal bands all nodes are first compared with one node,
      then those still apart with another that the bucket draws by hash. Only
      buckets that still hold several components compare members pairwise, and
      only across components, so groups of copies cost no more than their size.

    A null or blank text has no shingles and is linked with nothing. Rows that
    repeat an id are kept or not together. A null id never names a component
    that has another id. Other columns are ignored; an empty table gives none.
    """
    signed = stored(_signatures(documents, id_col, text_col, percent, width), "signatures")
    named = signed.where("node is not null")
    nodes = stored(named.groupBy("node").agg(F.min("id").alias("id"), *(F.any_value(c).alias(c) for c in ("n", "bands", "sketch"))), "nodes")
    entries = nodes.select("node", F.explode("bands").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("key")
    members = stored(entries.join(shared, "key"), "buckets")
    wanted = members.select("node").distinct()
    traits = stored(nodes.join(wanted, "node").drop("bands"), "traits")
    sets = stored(_full_sets(documents, id_col, text_col, traits.select("id", "node"), width).dropDuplicates(["node"]), "sets")
    marks = stored(traits.drop("id").join(sets.select("node", "parity"), "node"), "marks")
    described = members.join(marks, "node")
    alike = _alike(percent)
    links, roots = None, traits.select("node", F.col("node").alias("root"))
    for step in ("first", "drawn", "all"):
        placed = described.join(roots, "node")
        if step != "first":
            split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
            placed = stored(placed.join(split, "key"), "split")
            if placed.isEmpty():
                break
        if step == "all":
            against = placed
            apart = F.col("x.root") < F.col("y.root")
        else:
            order = F.col("node") if step == "first" else F.xxhash64("key", "node")
            chosen = placed.groupBy("key").agg(F.min_by("node", order).alias("node"))
            against = chosen.join(marks, "node").join(roots, "node")
            apart = F.col("x.root") != F.col("y.root")
        pairs = placed.alias("x").join(against.alias("y"), (F.col("x.key") == F.col("y.key")) & apart & alike)
        found = _confirmed(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), sets, percent)
        links = found if links is None else links.union(found)
        links = stored(links, "found")
        joined = stored(connected_components(links), "components")
        roots = traits.select("node").join(joined, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    least = roots.join(traits.select("node", "id"), "node").groupBy("root").agg(F.min("id").alias("component_id"))
    linked = roots.join(least, "root").select("node", "component_id")
    ids = stored(nodes.select("node", "id").join(linked, "node", "left").select("node", F.coalesce("component_id", "id").alias("component_id")), "ids")
    return (
        signed.join(ids, "node", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
