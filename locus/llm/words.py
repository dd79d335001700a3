"""Words and word sequences of whole Arrow text columns, found with array operations.

A batch of texts is one byte buffer. Words are runs of bytes of one class, so
their bounds come from comparing neighbouring bytes, and their hashes from one
running sum over the buffer. Nothing here loops over words or characters.

UTF-8 keeps ASCII bytes for ASCII characters alone, so splitting at ASCII bytes
splits at characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII byte but digits and letters.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED_CODES = np.concatenate([_BYTE_CODES[:65], _BYTE_CODES[97:123], _BYTE_CODES[91:]])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_PLACE_CODES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word; distinct values stay distinct."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, kept for the usual buffer size."""
    size = max(n + 1, SLICE_BYTES)
    kept = next(iter(_powers), 0)
    if kept < size:
        _powers.clear()
        both = []
        for base in (_STEP, _STEP_INVERSE):
            p = np.full(size, base, dtype=np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        _powers[size] = (both[0], both[1])
    return next(iter(_powers.values()))


@dataclass
class Words:
    """The words of some texts, in order. `first[i]:first[i + 1]` are the words of text i."""

    data: np.ndarray
    text_at: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    codes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (from row, to row, bytes, text bounds), of about `most` bytes each."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    buffers = texts.buffers()
    at = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield row, to, data[at[row] : at[to]], at[row : to + 1] - at[row]
        row = to


def split_words(data: np.ndarray, text_at: np.ndarray, separators: bytes, lower: bool = False) -> Words:
    """Words are the longest runs of bytes outside `separators`; `lower` folds A-Z before hashing."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    codes = _FOLDED_CODES if lower else _BYTE_CODES
    word = inside[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    if len(data):
        bounds = text_at[(text_at > 0) & (text_at < len(data))]
        starts[bounds] = word[bounds]
        ends[bounds - 1] = word[bounds - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, text_at, begin, end, np.searchsorted(begin, text_at), range_codes(codes[data], begin, end))


def opening_codes(words: Words, size: int) -> np.ndarray:
    """A hash of the first `size` bytes of each word, A-Z folded; shorter words count whole."""
    return range_codes(_FOLDED_CODES[words.data], words.begin, np.minimum(words.end, words.begin + size))


def range_codes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each values[begin:end]: equal runs of values get equal hashes, wherever they stand."""
    up, down = _steps(len(values))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each `length` consecutive word hashes. Sequences that cross texts are included."""
    n = max(0, len(codes) - length + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        total += codes[i : i + n] * _PLACE_CODES[i]
    return mix(total)


def runs_to_positions(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for counts[0] values, then the same for the next run."""
    at = np.cumsum(counts) - counts
    return np.repeat(begin - at, counts) + np.arange(int(counts.sum()))
