"""Packing of tokenized documents into fixed-length training sequences.

Minimum bin slack: every sequence starts with the longest waiting piece, and a
subset-sum over the lengths that wait picks the pieces that fill the rest
closest to capacity. A bit set holds all sums reachable so far (one shift and
one OR per length), and walking back through it gives how many pieces of each
length to take.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.batches import map_batches
from tickerpulse.llm.tokenizing import worker_encoder
from tickerpulse.llm.words import text_slices

#: Tokens that wait in a task before they are packed: 16 MB of ids.
WINDOW_TOKENS = 4_000_000


def fill(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, of ``counts`` pieces by length; ``lengths`` are in order."""
    reach, steps = 1, []
    mask = (2 << room) - 1
    for at in range(bisect_right(lengths, room) - 1, -1, -1):
        length = lengths[at]
        left, k = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces at once reach every number of them
            k = min(k, left)
            steps.append((length, k, reach))
            reach |= (reach << (length * k)) & mask
            left, k = left - k, 2 * k
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += k
            total -= length * k
    return taken


class Packer:
    """Packs the pieces of one task; a piece is (document, start, length)."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.waiting: dict[int, list[tuple]] = defaultdict(list)

    def add(self, document, tokens: int) -> Iterator[list[tuple]]:
        """Sequences that a document fills alone; what is left of it waits."""
        full = tokens - tokens % self.capacity
        for start in range(0, full, self.capacity):
            yield [(document, start, self.capacity)]
        if tokens > full:
            self.waiting[tokens - full].append((document, full, tokens - full))

    def sequences(self, last: bool) -> Iterator[list[tuple]]:
        """Full sequences of the waiting pieces. ``last``: leave none waiting.

        Pieces that no exact fill takes wait for later documents. In the end
        they follow one another; a cut closes each sequence, and the rest is
        cut at powers of two, which need no padding.
        """
        counts = {length: len(pieces) for length, pieces in self.waiting.items() if pieces}
        lengths, rest = sorted(counts), []
        while lengths:
            longest = lengths[-1]
            counts[longest] -= 1
            taken = fill(lengths, counts, self.capacity - longest)
            counts[longest] += 1
            taken[longest] += 1
            exact = sum(k * n for k, n in taken.items()) == self.capacity
            times = min(counts[k] // n for k, n in taken.items()) if exact else 1
            for _ in range(times):
                pieces = [self.waiting[k].pop() for k, n in taken.items() for _ in range(n)]
                if exact:
                    yield pieces
                else:
                    rest += pieces
            for k, n in taken.items():
                counts[k] -= n * times
                if not counts[k]:
                    del lengths[bisect_left(lengths, k)]
        self.waiting.clear()
        if last:
            yield from self._cut(rest)
        else:
            for piece in rest:
                self.waiting[piece[2]].append(piece)

    def _cut(self, pieces: list[tuple]) -> Iterator[list[tuple]]:
        left = sum(p[2] for p in pieces)
        pieces = pieces[::-1]
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1)) if left < self.capacity else self.capacity
            left, sequence = left - size, []
            while size:
                document, start, length = pieces.pop()
                if length > size:
                    pieces.append((document, start + size, length - size))
                    length = size
                sequence.append((document, start, length))
                size -= length
            yield sequence


def pack_documents(
    documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 2
) -> DataFrame:
    """Pieces of all documents placed into sequences of ``capacity`` tokens.

    Returns ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``:
    the piece's first token in its document, its ids (unsigned little-endian
    32-bit integers), the document's number of tokens and the piece's place.
    A document is its text's ids followed by ``end_id``; a null or blank text
    is ``end_id`` alone. Rows that repeat an id are documents of their own.

    Each task packs what it reads, with at most WINDOW_TOKENS and one document
    in memory, so nothing is shuffled. Sequences are full, but for the last of
    a task, whose lengths are powers of two. ``capacity`` is a power of two.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = worker_encoder(tokenizer_json), Packer(capacity)
        held: dict[int, tuple] = {}  # number of a document in this task: its id and tokens
        sequence, number, waiting = TaskContext.get().partitionId() << 40, 0, 0

        def rows(sequences: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(7)]
            for pieces in sequences:
                offset = 0
                for document, start, length in pieces:
                    doc_id, ids = held[document]
                    row = (doc_id, start, length, ids[start : start + length].tobytes(), len(ids), sequence, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
                if len(columns[0]) >= 250:  # 4 MB of ids at the default capacity
                    yield batch_of(columns)
                    columns = [[] for _ in range(7)]
            if columns[0]:
                yield batch_of(columns)

        def batch_of(columns: list[list]) -> pa.RecordBatch:
            kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], NAMES)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for at, texts in text_slices(batch.column(1)):
                flat, ends = encoder.encode(texts)
                for k in range(len(texts)):
                    ids = np.append(flat[ends[k] : ends[k + 1]], np.uint32(end_id)).astype("<u4")
                    held[number] = (doc_ids[at + k], ids)
                    yield from rows(packer.add(number, len(ids)))
                    number, waiting = number + 1, waiting + len(ids)
                if waiting >= WINDOW_TOKENS:
                    yield from rows(packer.sequences(last=False))
                    held = {p[0]: held[p[0]] for pieces in packer.waiting.values() for p in pieces}
                    waiting = sum(len(ids) for _, ids in held.values())
        yield from rows(packer.sequences(last=True))

    NAMES = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"`{id_col}` long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return map_batches(documents.select(F.col(id_col).cast("long"), text_col), pack, schema)
