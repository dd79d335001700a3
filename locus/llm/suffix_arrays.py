"""Suffix arrays and common prefixes of byte strings, with array operations.

The array is built by induced sorting: suffixes are classed by whether they are smaller than
the next one (S) or larger (L); the S suffixes after an L are few, and the order of all others
follows from theirs, bucket by bucket. Each bucket is a few array operations, so a string costs
time in proportion to its length.
"""

from __future__ import annotations

import numpy as np

#: Largest alphabet whose buckets are walked one by one; strings over more letters are sorted by doubling.
MOST_LETTERS = 1024


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """S suffixes. Among equal letters the next different one decides; the last suffix is larger than the empty one."""
    differs = np.append(np.flatnonzero(s[1:] != s[:-1]), len(s) - 1)
    rises = np.append(s[1:] > s[:-1], False)
    return np.repeat(rises[differs], np.diff(differs, prepend=-1))


def _induce(s: np.ndarray, small: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the ordered S suffixes that follow an L."""
    n = len(s)
    size = np.bincount(s)
    end = np.cumsum(size)
    start = end - size
    letters = np.flatnonzero(size)
    order = np.full(n, -1, dtype=np.int64)
    given = first[np.argsort(s[first], kind="stable")]
    given_at = np.searchsorted(s[given], np.arange(len(size) + 1))

    def place(found: np.ndarray, pointer: np.ndarray, step: int) -> None:
        """Put suffixes into their buckets in turn, from the pointer on (step 1) or back from it (step -1)."""
        letter = s[found]
        if len(found) > 1:
            by_letter = np.argsort(letter, kind="stable")
            found, letter = found[by_letter], letter[by_letter]
            new = np.flatnonzero(np.append(True, letter[1:] != letter[:-1]))
            counts = np.diff(np.append(new, len(found)))
            rank = np.arange(len(found)) - np.repeat(new, counts)
            order[pointer[letter] + step * rank] = found
            pointer[letter[new]] += step * counts
        else:
            order[pointer[letter]] = found
            pointer[letter] += step

    head = start.copy()
    place(np.array([n - 1]), head, 1)
    for c in letters:
        at = start[c]
        while at < head[c]:
            before = order[at : head[c]] - 1
            at = head[c]
            before = before[before >= 0]
            before = before[~small[before]]
            if len(before):
                place(before, head, 1)
        before = given[given_at[c] : given_at[c + 1]] - 1
        before = before[before >= 0]
        if len(before):
            place(before, head, 1)
    tail = end - 1
    for c in letters[::-1]:
        at = end[c] - 1
        while at > tail[c]:
            before = order[tail[c] + 1 : at + 1][::-1] - 1
            at = tail[c]
            before = before[before >= 0]
            before = before[small[before]]
            if len(before):
                place(before, tail, -1)
        before = order[start[c] : head[c]][::-1] - 1
        before = before[before >= 0]
        before = before[small[before]]
        if len(before):
            place(before, tail, -1)
    return order


def _double(s: np.ndarray) -> np.ndarray:
    """All suffixes in order, by comparing prefixes of 1, 2, 4, ... letters; suffixes that are alone are left out."""
    rank = np.append(s.astype(np.int64) + 1, 0)
    order = np.empty(len(s), dtype=np.int64)
    slots = left = np.arange(len(s))
    key, length = rank[:-1], 1
    while len(left):
        inner = np.argsort(key)
        left, key = left[inner], key[inner]
        order[slots] = left
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        counts = np.diff(np.append(heads, len(left)))
        rank[left] = np.repeat(slots[heads], counts) + 1
        again = np.repeat(counts > 1, counts)
        slots, left = slots[again], left[again]
        key = (rank[left] << 32) | rank[np.minimum(left + length, len(s))]
        length *= 2
    return order


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of `s` (integers from 0) in order; a suffix comes before those it begins."""
    if len(s) < 2:
        return np.arange(len(s))
    if s.max() >= MOST_LETTERS:
        return _double(s)
    small = _smaller_than_next(s)
    first = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(first):
        return _induce(s, small, first)
    order = _induce(s, small, first)
    is_first = np.zeros(len(s), dtype=bool)
    is_first[first] = True
    parts = order[is_first[order]]
    length = np.zeros(len(s), dtype=np.int64)
    length[first] = np.diff(np.append(first, len(s) - 1)) + 1
    same = length[parts[1:]] == length[parts[:-1]]
    same &= (parts[1:] != first[-1]) & (parts[:-1] != first[-1])
    open_ = np.flatnonzero(same)
    at = 0
    while len(open_):
        equal = s[parts[open_] + at] == s[parts[open_ + 1] + at]
        same[open_[~equal]] = False
        at += 1
        open_ = open_[equal & (length[parts[open_]] > at)]
    name = np.zeros(len(s), dtype=np.int64)
    name[parts] = np.cumsum(np.append(0, ~same))
    names = name[first]
    ordered = parts if same.sum() == 0 else first[suffix_array(names)]
    return _induce(s, small, ordered)


def common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of the bytes `s`, by place: the suffix before it in `order` (-1: none), and how far both agree.

    If the letters before both suffixes agree, the length is one less than at the place before;
    only the others are compared, eight letters at a time.
    """
    n = len(s)
    previous = np.full(n, -1, dtype=np.int64)
    previous[order[1:]] = order[:-1]
    follows = np.zeros(n, dtype=bool)
    follows[1:] = (previous[1:] > 0) & (s[:-1] == s[previous[1:] - 1]) & (previous[1:] >= 0)
    own = np.flatnonzero(~follows & (previous >= 0))
    padded = np.append(s, np.zeros(8, np.uint8))
    eight = np.ndarray(n + 1, dtype=np.uint64, buffer=padded, strides=(1,))
    length = np.zeros(n, dtype=np.int64)
    for step, letters in ((8, eight), (1, padded)):
        left = own
        while len(left):
            a, b = left + length[left], previous[left] + length[left]
            left = left[(np.maximum(a, b) + step <= n) & (letters[np.minimum(a, n)] == letters[np.minimum(b, n)])]
            length[left] += step
    start = np.where(follows, 0, np.arange(n))
    start = np.maximum.accumulate(start)
    return previous, length[start] - (np.arange(n) - start)
