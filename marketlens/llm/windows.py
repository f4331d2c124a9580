"""Where windows of a fixed length are repeated in a corpus, without sending every window.

A document is a row of symbols (words or bytes) given as numbers.  Every
window of ``width`` symbols has a core: the smallest hash among the shorter
windows inside it.  Equal windows have equal cores, so windows can be counted
core by core.  Neighbouring windows mostly share their core, and such a run of
windows travels as one row with one hash of all its symbols.  Runs that are
equal as a whole are settled by counting those rows; only runs that share their
core with a different run have to be looked at window by window.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Low bits of a core's hash that hold its place instead.
PLACE = np.uint64((1 << 24) - 1)
# An odd number has an inverse modulo 2**64, so hashes of windows can be taken out of running sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def scattered(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WindowHashes:
    """Rabin-Karp hashes of any windows of ``symbols``, modulo 2**64."""

    def __init__(self, symbols: np.ndarray) -> None:
        size = 1 << max(12, len(symbols).bit_length())
        self.back = _powers(INVERSE, size)
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _powers(BASE, size)[: len(symbols)], dtype=np.uint64, out=self.sums[1:])

    def of_width(self, width: int) -> np.ndarray:
        """Hash of the window that starts at each place."""
        starts = len(self.sums) - width
        return scattered((self.sums[width:] - self.sums[:starts]) * self.back[:starts])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each window start..end."""
        return scattered((self.sums[end] - self.sums[start]) * self.back[start])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if reach < width else values


def core_runs(symbols: np.ndarray, width: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one core: (core, hash of all symbols, first window, windows, whether it may repeat itself).

    Texts shorter than a window have none.  Equal windows have their leftmost
    core at the same place, so two windows of a run can only be equal if that
    place moves within the run, as it does in text that repeats itself.
    """
    if len(symbols) < width:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.uint64, np.int64, np.int64, bool))
    hashes = WindowHashes(symbols)
    # The place in the low bits makes the leftmost of equal cores the smallest.
    inner = hashes.of_width(core)
    inner = (inner & ~PLACE) | (np.arange(len(inner), dtype=np.uint64) & PLACE)
    placed = window_minimum(inner, width - core + 1)
    cores = placed | PLACE
    first = np.flatnonzero(np.append(True, cores[1:] != cores[:-1]))
    last = np.append(first[1:], len(cores))
    return cores[first], hashes.between(first, last + width - 1), first, last - first, placed[first] != placed[last - 1]


def covered(starts: np.ndarray, counts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols lie in a window that starts at starts..starts+counts-1."""
    steps = np.zeros(size + 1, dtype=np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + counts + width - 1, -1)
    return np.cumsum(steps[:-1]) > 0
