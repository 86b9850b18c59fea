"""Stretches of a text that repeat the same words over and over, such as looped generations or page furniture.

Short periods are found by comparing the words with themselves a few places
on. For longer ones there is one scale per power of two: of each window of
word blocks, the block with the smallest hash is marked. Inside a repeating
stretch the marked blocks repeat too, one period apart, so pairs of equal
marked blocks name the places and periods to look at. Each is then extended
word by word as far as it goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.words import mix, text_slices, utf8

#: Periods up to this are searched directly.
SHORT = 8
#: A run repeats its period so many times at least, and has so many words.
MIN_REPEATS, MIN_WORDS = 4, 6
_FACTOR = np.uint64(0xD1342543DE82EF95)


def _slide(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over every window of ``width`` values, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[: len(values) - step], values[step:])
        done += step
    return values


def _equal_blocks(blocks: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of marked blocks that recur, and how far on; ``blocks`` has the hash of every ``scale`` words in a row."""
    window = scale // 2
    if len(blocks) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = _slide(blocks, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    marked = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), window, np.maximum) == blocks)
    marked = marked[np.argsort(blocks[marked], kind="stable")]
    lag = np.diff(marked)
    found = (blocks[marked[1:]] == blocks[marked[:-1]]) & (lag > window) & (lag <= scale)
    return marked[:-1][found], lag[found]


def _extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``lag`` places on."""
    low = high = at
    size = 64
    while low > 0:
        start = max(0, low - size)
        differ = np.flatnonzero(words[start:low] != words[start + lag : low + lag])
        if len(differ):
            low = start + int(differ[-1]) + 1
            break
        low, size = start, 4 * size
    size = 64
    while high + lag < len(words):
        stop = min(len(words) - lag, high + size)
        differ = np.flatnonzero(words[high:stop] != words[high + lag : stop + lag])
        if len(differ):
            high += int(differ[0])
            break
        high, size = stop, 4 * size
    return low, high


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of numbered words, as rows (start, length, period) in this order.

    ``longest`` bounds the length of a run where it is known to be less than
    the whole sequence, as for documents in a row with a mark between them.
    """
    longest = len(words) if longest is None else longest
    rows = [np.zeros((0, 3), np.int64)]
    for lag in range(1, min(SHORT, longest // MIN_REPEATS) + 1):
        same = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, stop = edges[::2], edges[1::2]
        rows.append(np.column_stack([start, stop - start + lag, np.full(len(start), lag)]))
    blocks, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while MIN_REPEATS * (scale + 1) <= longest:  # the next scale's shortest period is scale + 1
        blocks = mix(blocks[:-scale] * _FACTOR + blocks[scale:])
        scale *= 2
        if scale <= SHORT:
            continue
        place, lag = _equal_blocks(blocks, scale)
        order = np.lexsort((place, lag))
        found, until = [], (0, -1)
        for at, q in zip(place[order].tolist(), lag[order].tolist(), strict=True):
            if (q, at) > until:  # else it lies in the stretch found last
                low, high = _extended(words, at, q)
                until = (q, high)
                found.append((low, high - low + q, q))
        if found:
            rows.append(np.array(found, np.int64))
    runs = np.concatenate(rows)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * runs[:, 2])]
    # A run is also found at multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all documents as numbers in a row, a mark of its own after each document, and where each begins."""
    codes: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in documents], np.int64)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    numbers = np.empty(first[-1], np.int64)
    for k, words in enumerate(documents):
        numbers[first[k] : first[k + 1] - 1] = [codes.setdefault(word, len(codes)) for word in words]
    numbers[first[1:] - 1] = len(codes) + np.arange(len(documents))
    return numbers, first


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``(doc_id, n_words, runs, collapsed)``.

    A run is a stretch of words with smallest period q, of at least
    MIN_REPEATS periods and MIN_WORDS words, that goes on neither way.
    ``runs`` lists ``(start, length, period)`` by start, then period, with
    words numbered from 0. ``collapsed`` is the text with only the first
    period of each run, its words parted by single spaces.

    Words are parted by white space. A null, empty or blank text has no words,
    no runs and an empty ``collapsed``. Other columns are ignored; rows that
    repeat an id are documents of their own.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                data, ends = utf8(texts)
                raw, ends = data.tobytes(), ends.tolist()
                split = [raw[a:b].split() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                numbers, first = _numbered(split)
                sizes = np.diff(first) - 1
                runs = find_runs(numbers, int(sizes.max()))
                owner = np.searchsorted(first, runs[:, 0], "right") - 1
                again = np.zeros(len(numbers) + 1, np.int64)  # how many runs repeat a word
                np.add.at(again, runs[:, 0] + runs[:, 2], 1)
                np.add.at(again, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(again) == 0
                changed = set(owner.tolist())
                texts_out = [
                    b" ".join(compress(words, kept[first[k] : first[k + 1]].tolist()) if k in changed else words) for k, words in enumerate(split)
                ]
                fields = [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
                listed = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
                places = np.searchsorted(owner, np.arange(len(split) + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(at, len(split)),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(places), listed),
                    pa.array(texts_out, pa.binary()).view(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "n_words", "runs", "collapsed"])

    schema = f"`{id_col}` long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(search, schema)
