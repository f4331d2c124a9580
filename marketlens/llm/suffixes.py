"""Suffix arrays of byte strings by induced sorting, in numpy.

A suffix is smaller (S) or larger (L) than the one after it.  The leftmost
smaller positions split the string into short substrings.  Once the suffixes
at those positions are sorted, one pass upwards over the first bytes puts the
larger suffixes in order and one pass downwards the smaller ones.  A pass
handles all suffixes with one first byte together.
"""

from __future__ import annotations

import numpy as np

from marketlens.llm.windows import WindowHashes, scattered

ALPHABET = 256


def smaller_suffixes(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one counts as smaller."""
    step = np.append(s[1:].astype(np.int16) - s[:-1], 1)
    # Equal neighbours have the type of the next position that differs.
    at = np.where(step != 0, np.arange(len(s)), len(s))
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


class _Buckets:
    """Suffixes by first byte, each bucket growing from one end."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray]] = [[] for _ in range(ALPHABET)]

    def add(self, s: np.ndarray, suffixes: np.ndarray) -> None:
        """Append ``suffixes`` to their buckets in the given order."""
        if not len(suffixes):
            return
        byte = s[suffixes]
        order = np.argsort(byte, kind="stable")
        suffixes, byte = suffixes[order], byte[order]
        cuts = np.flatnonzero(byte[1:] != byte[:-1]) + 1
        for part in np.split(suffixes, cuts):
            self.parts[s[part[0]]].append(part)

    def take(self, byte: int) -> np.ndarray:
        parts, self.parts[byte] = self.parts[byte], []
        return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def induced_order(s: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes, sorted as far as ``seeds`` (the leftmost smaller ones) are."""
    seeded, larger, found = _Buckets(), _Buckets(), []
    seeded.add(s, seeds)
    for byte in range(ALPHABET):
        bucket = []
        # Suffixes of a bucket may put others into the same one.
        while len(new := larger.take(byte)):
            bucket.append(new)
            before = new[new > 0] - 1
            larger.add(s, before[~smaller[before]])
        found.append(np.concatenate(bucket) if bucket else new)
        seed = seeded.take(byte)
        before = seed[seed > 0] - 1
        larger.add(s, before[~smaller[before]])
    below, order = _Buckets(), []
    for byte in range(ALPHABET - 1, 0, -1):
        # First the smaller suffixes, which may put others into the same bucket, then the larger ones.
        while len(new := below.take(byte)):
            order.append(new)
            before = new[new > 0] - 1
            below.add(s, before[smaller[before]])
        new = found[byte][::-1]
        order.append(new)
        before = new[new > 0] - 1
        below.add(s, before[smaller[before]])
    return np.concatenate([*order, [len(s) - 1]])[::-1]


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For each place of a sorted list, the place where its group starts; ``new`` marks the starts."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Starts of the sorted suffixes of ``s``, unsigned bytes of which only the last one is 0."""
    smaller = smaller_suffixes(s)
    seeds = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = induced_order(s, smaller, seeds)
    # That sorted the substrings from one seed to the next; equal ones get one name.
    number = np.full(len(s), -1, dtype=np.int64)
    number[seeds] = np.arange(len(seeds))
    order = number[order]
    order = order[order >= 0]
    ends = np.append(seeds[1:] + 1, len(s))
    hashes = WindowHashes(scattered(s + np.uint64(1))).between(seeds, ends)[order]
    # The rank of a seed is the place where the seeds that are equal so far start.
    rank = np.empty(len(seeds), dtype=np.int64)
    rank[order] = _group_starts(np.append(True, hashes[1:] != hashes[:-1])[: len(seeds)])
    # Longer and longer rows of substrings are compared by pairs of ranks, until no seed has an equal.
    reach, open_seeds = 1, np.arange(len(seeds))
    while True:
        open_seeds = open_seeds[np.bincount(rank, minlength=len(seeds))[rank[open_seeds]] > 1]
        if not len(open_seeds):
            break
        follower = open_seeds + reach
        pair = rank[open_seeds] * (len(seeds) + 1)
        pair[follower < len(seeds)] += rank[follower[follower < len(seeds)]] + 1
        sort = np.argsort(pair)
        open_seeds, pair = open_seeds[sort], pair[sort]
        old = rank[open_seeds]
        place = old + np.arange(len(old)) - _group_starts(np.append(True, old[1:] != old[:-1]))
        rank[open_seeds] = place[_group_starts(np.append(True, pair[1:] != pair[:-1]))]
        reach *= 2
    order = np.argsort(rank)
    return induced_order(s, smaller, seeds[order])


def common_prefixes(s: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order: the suffix sorted before it (or -1) and their common prefix.

    Where both are preceded by the same byte, the value follows from the
    suffix one place earlier; only the others are compared, eight bytes at a
    time.
    """
    before = np.full(len(s), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    follows = np.append(False, (before[1:] > 0) & (s[before[1:] - 1] == s[:-1]) & (before[:-1] >= 0))
    at = np.flatnonzero(~follows & (before >= 0))
    other, common = before[at], np.zeros(len(s), dtype=np.int64)
    padded = np.append(s, np.zeros(8, dtype=np.uint8))
    words = np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(s) + 1,), (1,))
    begin, left = at, len(s) - np.maximum(at, other)
    while len(begin):
        differ = words[begin + (common[at])] ^ words[other + common[at]]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & -differ) - np.uint64(1)) // 8)
        common[at] = np.minimum(common[at] + same, left)
        on = (same == 8) & (common[at] < left)
        at, begin, other, left = at[on], begin[on], other[on], left[on]
    start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(s))))
    return before, np.maximum(common[start] - (np.arange(len(s)) - start), 0)
