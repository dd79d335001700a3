"""A compressed full-text index (FM-index) over sequences of small letters.

The index keeps the Burrows-Wheeler transform of its text in a wavelet tree, one
bit vector a level, packed into 64-bit words with a running count before each.
Searching goes backward: each step narrows, for a whole array of patterns at
once, the range of suffixes that start with the part of the pattern read so far.

Suffixes are sorted by their first DEPTH letters, which is enough for patterns up
to that length.
"""

from __future__ import annotations

import numpy as np

#: Letters are 0 to 15; 0 ends a sequence and is never searched for.
LEVELS = 4
DEPTH = 32


class BitVector:
    """Bits with a fast count of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype=np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones
        self.zeros = len(bits) - int(ones.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletTree:
    """Counts of a letter before a position, from one bit vector for each bit of the letters."""

    def __init__(self, letters: np.ndarray):
        self.levels: list[BitVector] = []
        for level in reversed(range(LEVELS)):
            bits = (letters >> level) & 1
            self.levels.append(BitVector(bits))
            letters = np.concatenate([letters[bits == 0], letters[bits == 1]])
        # where the letters of each value start on the lowest level
        self.start = np.zeros(1 << LEVELS, dtype=np.int64)
        for letter in range(1 << LEVELS):
            self.start[letter] = self._down(np.array([letter]), np.array([0]))[0]

    def _down(self, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, vector in zip(reversed(range(LEVELS)), self.levels, strict=True):
            ones = vector.rank(at)
            at = np.where((letters >> level) & 1, vector.zeros + ones, at - ones)
        return at

    def rank(self, letters: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._down(letters, at) - self.start[letters]


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of `text` in the order of the DEPTH letters that start there."""
    padded = np.concatenate([text, np.zeros(DEPTH, dtype=text.dtype)]).astype(np.uint64)
    n = len(text)
    packed, width = padded, 1
    while width < 16:
        packed = (packed[: len(packed) - width] << np.uint64(4 * width)) | packed[width:]
        width *= 2
    head = packed[:n]
    order = np.argsort(head)
    ranks = np.zeros(n + 16, dtype=np.uint64)
    ranks[order] = np.cumsum(np.concatenate([[0], head[order][1:] != head[order][:-1]])).astype(np.uint64) + np.uint64(1)
    return np.argsort((ranks[:n] << np.uint64(32)) | ranks[16 : 16 + n], kind="stable")


class FmIndex:
    def __init__(self, text: np.ndarray):
        """`text` holds letters from 1 to 15 and a 0 after each sequence."""
        self.suffixes = sort_suffixes(text)
        self.tree = WaveletTree(text[self.suffixes - 1])
        counts = np.bincount(text, minlength=1 << LEVELS)
        self.first = np.cumsum(counts) - counts

    def matches(self, text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics against a threshold, for streamed letters.

        For each position in `ends`, the pattern is the `length` letters of `text`
        up to and without it. Returns the range of suffixes that start with it. A
        search stops as soon as one suffix or none is left.
        """
        low, high = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.suffixes), dtype=np.int64)
        open_ = np.arange(len(ends))
        for step in range(1, length + 1):
            letters = text[ends[open_] - step].astype(np.int64)
            lo = self.first[letters] + self.tree.rank(letters, low[open_])
            hi = self.first[letters] + self.tree.rank(letters, high[open_])
            low[open_], high[open_] = lo, hi
            open_ = open_[hi - lo > 1]
        return low, high
