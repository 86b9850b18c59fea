"""Token counts under a unigram vocabulary, scored once per shared word prefix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.words import split_words, text_slices

WORD_START = "▁"
CACHED_WORDS = 1_000_000


def ranked_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for pieces listed from the most to the least frequent."""
    total = sum(1 / (rank + 2.7) for rank in range(len(pieces)))
    scores: dict[str, float] = {}
    for rank, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log((rank + 2.7) * total))
    return scores


class Vocabulary:
    """Scored pieces, and every ending of a piece, which tells when no longer piece can match."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.endings = {piece[k:] for piece in scores for k in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10.0


class PrefixTrie:
    """Most probable segmentations of words, with one forward step per distinct prefix.

    A node is one prefix. It holds the best score of any segmentation of that
    prefix and the number of tokens in it, so words that begin alike share the
    work on what they have in common. A character that no piece covers counts
    as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.terminal: dict[int, int] = {}

    def _step(self, word: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best score and token count of ``word[:end]``; ``path`` has the nodes of all shorter prefixes."""
        scores, endings = self.vocabulary.scores, self.vocabulary.endings
        score, tokens = self.best[path[end - 1]]
        top = (score + self.vocabulary.unknown, tokens + len(word[end - 1].encode("utf-8", "replace")))
        for begin in range(end - 1, -1, -1):
            piece = word[begin:end]
            if piece not in endings:
                break
            if piece in scores:
                score, tokens = self.best[path[begin]]
                if (score := score + scores[piece]) > top[0]:
                    top = (score, tokens + 1)
        return top

    def insert(self, word: str) -> int:
        """Add ``word`` and return its number of tokens."""
        path = [0]
        for end, char in enumerate(word, 1):
            child = self.children[path[-1]].get(char)
            if child is None:
                child = self.children[path[-1]][char] = len(self.best)
                self.best.append(self._step(word, end, path))
                self.children.append({})
            path.append(child)
        return self.terminal.setdefault(path[-1], self.best[path[-1]][1])


def count_tokens(documents: DataFrame, scores: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every whole text.

    Words are white-space separated and begin with the word-start mark; each
    counts the tokens of its most probable segmentation. Only words that a task
    has not met among its last CACHED_WORDS enter a trie, which lives for one
    slice of documents. A null or blank text has 0 words and tokens; repeated
    rows give repeated results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, int] = {}
        vocabulary = Vocabulary(scores)
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                words = split_words(texts)
                distinct, where, back = np.unique(words.hash, return_index=True, return_inverse=True)
                if len(known) > CACHED_WORDS:
                    known.clear()
                trie = PrefixTrie(vocabulary)
                keys = distinct.tolist()
                for h, i in zip(keys, where.tolist(), strict=True):
                    if h not in known:
                        known[h] = trie.insert(WORD_START + words.text(i))
                tokens = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[back]
                sums = np.concatenate([[0], np.cumsum(tokens)])[words.first]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(np.diff(words.first)), pa.array(np.diff(sums))], [id_col, "n_words", "n_tokens"])

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(count, f"`{id_col}` long, n_words long, n_tokens long")
