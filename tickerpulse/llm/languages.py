"""Language identification by rank-order n-gram profiles.

A language is described by its most frequent n-grams in order. A document is
given the language whose order its own n-grams follow most closely: the
out-of-place distance adds up how far each n-gram stands from its place in the
profile, and n-grams that the profile lacks count as farthest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.llm.batches import map_batches
from tickerpulse.llm.words import text_slices, utf8

PROFILE_SIZE = 400
#: Expected number of documents read for the profile of each language.
TRAINING_DOCUMENTS = 5000
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint8)  # all but letters and the bytes of other scripts are spaces
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _grams(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text the codes of its 1- to 3-byte grams, letters in lower case, words set apart by one space."""
    raw, at = utf8(texts)
    data = _FOLD[raw]
    capital = np.zeros(len(data), bool)  # second bytes of À to Þ
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    data = data + np.uint8(32) * capital
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    at = np.concatenate([[0], np.cumsum(keep)])[at]
    one = data[keep].astype(np.uint32)
    two = one[:-1] | one[1:] << np.uint32(8)
    three = two[:-1] | one[2:] << np.uint32(16)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        yield np.concatenate([one[a:b], two[a : max(a, b - 1)], three[a : max(a, b - 2)]])


def _most_frequent(codes: np.ndarray, n: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` most frequent codes (None: all) in order, ties by code, and their counts; a lone space says nothing."""
    found, counts = np.unique(codes[codes != 32], return_counts=True)
    order = np.argsort(-counts, kind="stable")[:n]
    return found[order], counts[order]


def _has_letter(texts: pa.Array) -> np.ndarray:
    raw, at = utf8(texts)
    fold = _FOLD[raw]
    latin = np.concatenate([[0], np.cumsum((fold > 96) & (fold < 123))])[at]
    out = np.diff(latin) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in texts[int(i)].as_py())
    return out


def language_profiles(labelled: DataFrame, text_col: str, lang_col: str, per_language: int = TRAINING_DOCUMENTS) -> dict[str, list[int]]:
    """The PROFILE_SIZE most frequent n-grams of each language, in order.

    About ``per_language`` documents of each language are read, drawn by a hash
    of their text; of a language with fewer documents all are read.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count(F.lit(1))).alias("share"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                by_lang: dict[str, list[np.ndarray]] = {}
                for lang, codes in zip(batch.column(0).slice(at, len(texts)).to_pylist(), _grams(texts), strict=True):
                    by_lang.setdefault(lang, []).append(codes)
                for lang, codes in by_lang.items():
                    found, counts = _most_frequent(np.concatenate(codes), None)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])

    counted = map_batches(labelled.join(F.broadcast(share), "lang").where(drawn).select("lang", "text"), count, "lang string, gram long, n long")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("place", place).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():  # PROFILE_SIZE rows for each language
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify_languages(documents: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    ``score`` is 1 for the profile's own order and 0 when no n-gram is shared.
    A text that is null or has no letter gets UNKNOWN and 0, as does every text
    when there are no profiles. Ties go to the language that sorts first.
    """
    langs = sorted(profiles)
    codes = np.unique(np.array([c for lang in langs for c in profiles[lang]], np.uint32))
    ranks = np.full((len(codes) + 1, max(1, len(langs))), -1, np.int32)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(codes, np.array(profiles[lang], np.uint32)), k] = np.arange(len(profiles[lang]))

    def judge(texts: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for letters, grams in zip(_has_letter(texts), _grams(texts), strict=True):
            top = _most_frequent(grams, PROFILE_SIZE)[0]
            if not letters or not langs or not len(top):
                names.append(UNKNOWN), scores.append(0.0)
                continue
            spot = np.searchsorted(codes, top)
            spot[codes[np.minimum(spot, len(codes) - 1)] != top] = len(codes)
            place = ranks[spot]
            off = np.where(place < 0, PROFILE_SIZE, np.abs(place - np.arange(len(top), dtype=np.int32)[:, None])).sum(axis=0)
            best = int(off.argmin())
            names.append(langs[best]), scores.append(1.0 - float(off[best]) / (PROFILE_SIZE * len(top)))
        return names, scores

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(text_col)):
                names, scores = judge(texts)
                kept = batch.slice(at, len(texts)).columns
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"])

    rest = documents.drop("lang_pred", "score")
    columns = rest.columns
    return map_batches(rest, predict, T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
