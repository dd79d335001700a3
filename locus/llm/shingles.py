"""Sets of word shingles of whole texts, in one order that all texts share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from locus.llm.words import SPACES, mix, range_codes, split_words

SHINGLE = 5


class SharedOrder:
    """An order of shingles in which those that many texts have come late.

    Shingles of common words meet by chance, so their place follows from the counts of
    their words. Last come shingles that many documents were seen to share, such as
    those of repeated passages. The counts are estimates from common words and shingles
    alone: any order gives the same links, a good one compares fewer sets.
    """

    def __init__(self, words: dict[int, int], shingles: dict[int, int]):
        self.levels = np.zeros(1 << 20, dtype=np.uint8)
        for code, count in words.items():
            place = (code & (2**64 - 1)) >> 44
            self.levels[place] = max(self.levels[place], count.bit_length())
        codes = np.array(sorted(shingles), dtype=np.uint64)
        self.codes, self.sizes = codes, np.array([min(63, shingles[int(c)].bit_length()) for c in codes], dtype=np.uint64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[codes >> np.uint64(43)] = True

    def place(self, codes: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Codes whose numeric order is the shared order, for shingles words[starts:ends]."""
        total = np.concatenate([[0], np.cumsum(self.levels[words >> np.uint64(44)], dtype=np.int64)])
        level = np.minimum(63, (total[ends] - total[starts]) // 2).astype(np.uint64)
        out = level << np.uint64(57) | codes >> np.uint64(6)
        at = np.flatnonzero(self.maybe[codes >> np.uint64(43)])
        if len(at) and len(self.codes):
            place = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
            same = self.codes[place] == codes[at]
            at, place = at[same], place[same]
            out[at] = np.uint64(1 << 63) | self.sizes[place] << np.uint64(57) | codes[at] >> np.uint64(6)
        return out


@dataclass
class ShingleSets:
    """Sorted distinct shingles; `first[i]:first[i + 1]` are those of text i."""

    codes: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def names(self) -> np.ndarray:
        """A hash of each whole set."""
        return range_codes(mix(self.codes), self.first[:-1], self.first[1:])


def shingle_sets(data: np.ndarray, text_at: np.ndarray, order: SharedOrder | None = None) -> ShingleSets:
    """Sets of SHINGLE consecutive words, A-Z folded; a shorter text has its whole sequence as the only one."""
    words = split_words(data, text_at, SPACES, lower=True)
    counts = words.counts
    own = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(own)])
    starts = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], own)
    lengths = np.repeat(np.minimum(counts, SHINGLE), own)
    codes = range_codes(words.codes, starts, starts + lengths) >> np.uint64(1)
    if order is not None:
        codes = order.place(codes, words.codes, starts, starts + lengths)
    for i in np.flatnonzero(own > 1):
        codes[first[i] : first[i + 1]].sort()
    new = np.ones(len(codes), dtype=bool)
    new[1:] = codes[1:] != codes[:-1]
    new[first[:-1][own > 0]] = True
    return ShingleSets(codes[new], np.concatenate([[0], np.cumsum(new)])[first])
