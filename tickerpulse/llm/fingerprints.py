"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest piece not seen before. Texts
that would compress well together share phrases, so the overlap of their
phrase sets, estimated by the smallest hashes of each set, tells how alike
they are without any choice of words or shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.near_duplicates import minhash
from tickerpulse.llm.words import mix, powers

SAMPLES = 64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def phrase_ends(text: str) -> list[int]:
    """Ends of the phrases that ``text`` is parsed into; the last one may repeat an earlier phrase."""
    seen, ends, start = set(), [], 0
    for end in range(1, len(text) + 1):
        phrase = text[start:end]
        if phrase not in seen:
            seen.add(phrase)
            ends.append(end)
            start = end
    if start < len(text):
        ends.append(len(text))
    return ends


def fingerprint(text: str) -> np.ndarray:
    """SAMPLES 16-bit minimum hashes of the phrase set of ``text``; zeros for an empty text."""
    if not text:
        return np.zeros(SAMPLES, np.uint16)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    stop = np.array(phrase_ends(text))
    start = np.concatenate([[0], stop[:-1]])
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * powers(_BASE, len(points)), out=sums[1:])
    phrases = mix((sums[stop] - sums[start]) * powers(_INVERSE, len(points))[start])
    return (mix(minhash(phrases, SAMPLES).astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two fingerprints have in common, 0 to 1."""
    return float((a == b).mean())


def fingerprint_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", slices: int | None = None) -> DataFrame:
    """Fingerprint every text, and the text with its last third taken over from the next document.

    Documents follow one another by descending id, and the first follows the
    last. Returns ``(doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next)``, the last two being the
    likeness of the text to its edited form and to the next document.

    Ids are cut into ``slices`` ranges of about equal size, one for each task,
    and the first document of a range is also given to the range before it, so
    the texts are shuffled once and a task holds two of them. A null text
    counts as empty. Null ids come last; rows that repeat an id follow one
    another by their text. An empty table gives no rows.
    """
    spark = documents.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last = np.iinfo(np.int64).max
    number = F.col(id_col).cast("long")
    rows = documents.select(number.alias("id"), F.coalesce(-number, F.lit(last)).alias("place"), F.coalesce(text_col, F.lit("")).alias("text"))
    shares = [k / slices for k in range(1, slices)] or [0.5]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("place", shares, 100 * slices)).first()[0] or [], np.int64))[: slices - 1]

    @F.pandas_udf("int")
    def slice_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place))

    placed = rows.withColumn("slice", slice_of("place"))
    # One row for each slice: its first document is needed again after the slice before it.
    firsts = sorted(placed.groupBy("slice").agg(F.min("place")).collect())
    again = spark.createDataFrame([(place, firsts[k - 1][0]) for k, (_, place) in enumerate(firsts)], "place long, again int")
    own, guest = F.struct("slice", F.lit(False).alias("guest")), F.struct(F.col("again").alias("slice"), F.lit(True).alias("guest"))
    targets = F.when(F.col("again").isNull(), F.array(own)).otherwise(F.array(own, guest))
    dealt = placed.join(F.broadcast(again), "place", "left").select("id", "place", "text", F.inline(targets))
    ordered = dealt.repartitionById(slices, "slice").sortWithinPartitions("guest", "place", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc_id, text, is_guest in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = fingerprint(text)
                if before:
                    out.append(_edited(*before, text, own))
                before = None if is_guest else (doc_id, text, own)
                if is_guest:
                    break
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)
            if out and before is None:
                return

    schema = pa.schema(
        [(id_col, pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string())]
        + [("near_edited", pa.float64()), ("near_next", pa.float64())]
    )
    return ordered.select("id", "text", "guest").mapInArrow(
        compare, f"`{id_col}` long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def _edited(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> tuple:
    """One result row for ``text``, which ``following`` comes after."""
    third = len(text) // 3
    edited = text[: len(text) - third] + following[:third]
    changed = own if edited == text else fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return doc_id, len(text), digest, own.astype(">u2").tobytes().hex(), changed.astype(">u2").tobytes().hex(), likeness(own, changed), likeness(own, next_own)
