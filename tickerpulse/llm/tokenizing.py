"""Fast exact encoding of whole texts with a tokenizer that drops white space.

Such a tokenizer encodes each white-space separated word on its own, so every
distinct word is encoded once and texts are put together from the words' ids.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tickerpulse.llm.words import Words, letters, split_words, utf8

CACHED_WORDS = 250_000
#: Words encoded as one text.
_BATCH = 100


class WordEncoder:
    """Encodes slices of texts; remembers the ids of up to CACHED_WORDS words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.at = np.zeros(CACHED_WORDS + 1, np.int64)

    def _add(self, hashes: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of new words; ``ids`` has them in a row."""
        n = len(self.slot)
        ends = self.at[n] + np.cumsum(sizes)
        if n + len(sizes) >= len(self.at):
            self.at = np.concatenate([self.at, np.zeros(n + len(sizes), np.int64)])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.at[n]], np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[self.at[n] : ends[-1]] = ids
        self.at[n + 1 : n + 1 + len(sizes)] = ends
        self.slot.update(zip(hashes, range(n, n + len(sizes)), strict=True))

    def _learn(self, words: Words, new: np.ndarray) -> None:
        """Encode the words numbered ``new``. Those of Latin letters go together as one text and are told apart by word ends."""
        other = np.concatenate([[0], np.cumsum(~letters(words.data))])
        plain = other[words.stop[new]] == other[words.start[new]]
        raw, together = words.data.tobytes(), new[plain]
        if len(together):
            each = [raw[a:b] for a, b in zip(words.start[together].tolist(), words.stop[together].tolist(), strict=True)]
            texts = [b" ".join(each[at : at + _BATCH]).decode() for at in range(0, len(each), _BATCH)]
            # One text a call: a task keeps to its own core.
            encoded = (self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids for text in texts)
            ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
            self._add(words.hash[together].tolist(), ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        alone = new[~plain]
        if len(alone):
            ids = [self.tokenizer.encode_batch_fast([words.text(i)], add_special_tokens=False)[0].ids for i in alone]
            self._add(words.hash[alone].tolist(), np.array([i for x in ids for i in x], np.uint32), np.array([len(x) for x in ids]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the n + 1 offsets of the texts."""
        # Letter case matters to special tokens alone, which begin with "<".
        words = split_words(texts, lower=not (utf8(texts)[0] == ord("<")).any(), marks=True)
        distinct, where, back = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.slot) + len(distinct) > CACHED_WORDS and self.slot:
            self._forget()
        keys = distinct.tolist()
        slots = np.fromiter(map(self.slot.get, keys, repeat(-1)), np.int64, len(keys))
        new = slots < 0
        if new.any():
            self._learn(words, where[new])
            slots[new] = [self.slot[h] for h in distinct[new].tolist()]
        slots = slots[back]
        begin, size = self.at[slots], self.at[slots + 1] - self.at[slots]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return flat, ends[words.first]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The one encoder of a worker process: tasks that follow each other share its memory and the words that it knows."""
    return WordEncoder(tokenizer_json)
