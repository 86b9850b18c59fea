"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

Cuts fall between units (a word of letters, or any other single character). A
cut is drawn as a rank among the unit boundaries, so the offset of a boundary
has to be found from its rank. A learned index answers that: straight segments
with a bounded error predict the offset, and the stored error of each boundary
corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.words import text_slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest distance of a boundary from its segment; errors fit one byte.
MAX_ERROR = 126
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class RankIndex(NamedTuple):
    """Offsets by rank: segments that begin at ``rank`` with ``offset`` and ``slope``, and every rank's error."""

    rank: np.ndarray
    offset: np.ndarray
    slope: np.ndarray
    error: np.ndarray

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.rank, ranks, "right") - 1
        return self._predicted(segment, ranks) + self.error[ranks]

    def _predicted(self, segment: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return self.offset[segment] + np.rint(self.slope[segment] * (ranks - self.rank[segment])).astype(np.int64)


def fit_ranks(offsets: np.ndarray) -> RankIndex:
    """Fit segments to ascending ``offsets``, each as long as one slope stays within MAX_ERROR of all its offsets."""
    ranks, slopes, at, n = [], [], 0, len(offsets)
    while at < n:
        low, high, end, size = 0.0, np.inf, at + 1, 256
        while end < n:
            stop = min(n, end + size)
            steps, rise = np.arange(end - at, stop - at), offsets[end:stop] - offsets[at]
            lows = np.maximum(np.maximum.accumulate((rise - MAX_ERROR) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + MAX_ERROR) / steps), high)
            fits = int(np.searchsorted(lows > highs, True))  # once the range of slopes is empty it stays so
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if end < stop:
                break
            size *= 2
        ranks.append(at)
        slopes.append((low + high) / 2 if end > at + 1 else 0.0)
        at = end
    rank = np.array(ranks, np.int64)
    index = RankIndex(rank, offsets[rank], np.array(slopes), np.zeros(0, np.int8))
    every = np.arange(n)
    segment = np.repeat(np.arange(len(rank)), np.diff(rank, append=n))
    return index._replace(error=(offsets - index._predicted(segment, every)).astype(np.int8))


def unit_starts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets at which the units of UTF-8 texts begin, and how many characters begin before each byte."""
    character = (data & 0xC0) != 0x80
    letter = _LETTER[data]
    goes_on = np.zeros(len(data), bool)
    goes_on[1:] = letter[1:] & letter[:-1]
    goes_on[at[:-1][at[:-1] < len(data)]] = False
    return np.flatnonzero(character & ~goes_on), np.concatenate([[0], np.cumsum(character)])


def fill_in_middle(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90, suffix_first: int = 20
) -> DataFrame:
    """One row per document: ``(doc_id, n_units, form, prefix_chars, middle_chars, output)``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of
    those as suffix, prefix, middle (form ``spm``) and the others as prefix,
    suffix, middle (``psm``), each part behind its marker. Both cuts are drawn
    evenly from the unit boundaries. All draws are hashes of ``seed`` and the
    id, so a repeated run or task gives the same result.

    Documents not drawn, empty ones and those that contain a marker stay as
    they are (form ``plain``, lengths null). A null text is an empty one; all
    null ids draw alike; rows that repeat an id draw alike. Other columns are ignored.
    """
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(named, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                yield _arranged(batch.slice(at, len(texts)), texts)

    def _arranged(batch: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        first, second, drawn, order = (batch.column(2 + k).to_numpy() for k in range(4))
        data, ends = utf8(texts)
        starts, characters = unit_starts(data, ends)
        index = fit_ranks(np.append(starts, len(data)))
        unit = np.searchsorted(starts, ends)
        n = np.diff(unit)
        cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0) + unit[:-1]
        low, high = index.offsets(cuts[0]), index.offsets(cuts[1])
        raw, forms, outputs = data.tobytes(), [], []
        for k, (a, b, c, d) in enumerate(zip(ends[:-1].tolist(), low.tolist(), high.tolist(), ends[1:].tolist(), strict=True)):
            text = raw[a:d]
            if not text or drawn[k] % 100 >= percent or any(m in text for m in markers):
                forms.append("plain")
                outputs.append(text)
                continue
            prefix, middle, suffix = markers[0] + raw[a:b], markers[2] + raw[b:c], markers[1] + raw[c:d]
            forms.append("spm" if order[k] % 100 < suffix_first else "psm")
            outputs.append((suffix + prefix if forms[-1] == "spm" else prefix + suffix) + middle)
        plain = np.array(forms) == "plain"
        columns = [
            batch.column(0),
            pa.array(n.astype(np.int64)),
            pa.array(forms, pa.string()),
            pa.array(characters[low] - characters[ends[:-1]], pa.int64(), mask=plain),
            pa.array(characters[high] - characters[low], pa.int64(), mask=plain),
            pa.array(outputs, pa.binary()).view(pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, NAMES)

    NAMES = [id_col, "n_units", "form", "prefix_chars", "middle_chars", "output"]
    schema = f"`{id_col}` long, n_units long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select(F.col(id_col).cast("long"), F.col(text_col), *draws).mapInArrow(arrange, schema)


def restored_text(output: Column, form: Column) -> Column:
    """The text from which :func:`fill_in_middle` made ``output``."""
    def part(marker: str, until: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(marker), F.lit(2)), F.lit(until), F.lit(1))

    prefix = F.when(form == "psm", part(PREFIX, SUFFIX)).otherwise(part(PREFIX, MIDDLE))
    suffix = F.when(form == "psm", part(SUFFIX, MIDDLE)).otherwise(part(SUFFIX, PREFIX))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, F.split_part(output, F.lit(MIDDLE), F.lit(2)), suffix))
