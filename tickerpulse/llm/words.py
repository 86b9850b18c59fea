"""Vectorised word splitting and hashing of Arrow text columns.

A word is a run of bytes other than space and the control characters tab to
carriage return. All words of a slice of documents are found and hashed with a
few NumPy passes over the UTF-8 buffer, without making Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text worked on at once; tables and temporary arrays grow with it.
SLICE_BYTES = 250_000
#: From this many bytes on, different words could be built to have equal sums.
LONG_WORD = 512
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of some documents; document d has words first[d] to first[d + 1]."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.stop[i]].tobytes().decode("utf-8", "replace")


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:  # tables for one very long text are not kept
            _powers[base] = known
    return known[:n]


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about SLICE_BYTES (or one text), with their first row.

    A null text becomes an empty one.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield at, texts.slice(at, end - at)
        at = end


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts."""
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to Latin letters (A-Z, a-z, À-ÿ)."""
    out = ((data | 0x20) >= 97) & ((data | 0x20) <= 122)
    accented = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    out[:-1] |= accented
    out[1:] |= accented
    return out


def split_words(texts: pa.Array, lower: bool = False, marks: bool = False) -> Words:
    """All words of ``texts``.

    ``lower`` folds A-Z to a-z first. ``marks`` makes a full stop or comma
    between a Latin letter and the end of a word a word of its own.
    """
    data, at = utf8(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    word = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    opens = word.copy()
    opens[1:] &= ~word[:-1] | edge[1:-1]
    closes = word.copy()
    closes[:-1] &= ~word[1:] | edge[1:-1]
    if marks and n > 1:
        at_end = np.flatnonzero(closes[1:] & ~opens[1:] & ((data[1:] == 46) | (data[1:] == 44)) & letters(data)[:-1]) + 1
        opens[at_end] = closes[at_end - 1] = True
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=sums[1:])
    hashed = mix((sums[stop] - sums[start]) * powers(_INVERSE, n + 1)[start])
    for i in np.flatnonzero(stop - start >= LONG_WORD):
        hashed[i] = int.from_bytes(hashlib.blake2b(data[start[i] : stop[i]], digest_size=8).digest(), "little")
    return Words(data, start, stop, hashed, np.searchsorted(start, at))
