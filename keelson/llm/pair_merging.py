"""Byte-pair merging of many words at once.

The symbols of all words lie in one array, word behind word. In every step each
word merges its pair of the lowest rank, wherever the word has it, so a batch
takes as many steps as its slowest word, not as many as it has words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from keelson.llm.vocabulary import Vocabulary, load_vocabulary

NONE = np.iinfo(np.int32).max


class PairMerges:
    """The merges of a vocabulary, looked up by arrays of neighbouring symbols."""

    def __init__(self, vocabulary: Vocabulary):
        pairs = np.array(vocabulary.merges, dtype=np.int64).reshape(-1, 3)
        self.width = int(pairs.max(initial=255)) + 1
        keys = pairs[:, 0] * self.width + pairs[:, 1]
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.merged = pairs[:, 2].astype(np.int32)
        self.of_byte = np.array([vocabulary.ranks[bytes([b])] for b in range(256)], dtype=np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NONE`` where it is never merged."""
        wanted = left.astype(np.int64) * self.width + right
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.ranks[place], NONE)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in ``data``, word behind word, and how many each has.

        ``lengths`` are the words' numbers of bytes, 1 at least.
        """
        symbols, counts = self.of_byte[data], lengths.astype(np.int64)
        closing = np.zeros(len(symbols), dtype=bool)
        closing[np.cumsum(counts) - 1] = True
        place = np.arange(len(symbols))
        ranks = np.full(len(symbols), NONE, dtype=np.int32)
        inner = np.flatnonzero(~closing)
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])

        ids = np.full(len(symbols), -1, dtype=np.int32)
        words = np.arange(len(counts))
        sizes = counts.copy()
        while len(words):
            lowest = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            open_words = lowest < NONE
            if not open_words.all():
                still = np.repeat(open_words, sizes)
                ids[place[~still]] = symbols[~still]
                counts[words[~open_words]] = sizes[~open_words]
                symbols, closing, place, ranks = symbols[still], closing[still], place[still], ranks[still]
                words, sizes, lowest = words[open_words], sizes[open_words], lowest[open_words]
                if not len(words):
                    break
            found = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            heads = np.flatnonzero(np.diff(found, prepend=-2) != 1)
            run = np.repeat(found[heads], np.diff(heads, append=len(found)))
            found = found[(found - run) % 2 == 0]
            symbols[found] = self.merged[ranks[found]]
            closing[found] = closing[found + 1]
            kept = np.ones(len(symbols), dtype=bool)
            kept[found + 1] = False
            ends = np.concatenate([[0], np.cumsum(kept)])
            bounds = np.cumsum(sizes)
            sizes = np.diff(ends[bounds], prepend=0)
            symbols, closing, place, ranks = symbols[kept], closing[kept], place[kept], ranks[kept]
            merged = ends[found]
            touched = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[touched] = NONE
            touched = touched[~closing[touched]]
            ranks[touched] = self.rank(symbols[touched], symbols[touched + 1])
        return ids[ids >= 0], counts


@lru_cache(maxsize=2)
def load_merges(path: str) -> PairMerges:
    """Read once in each Python worker."""
    return PairMerges(load_vocabulary(path))
