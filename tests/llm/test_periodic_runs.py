"""Periodic runs against a brute-force search, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm import periodic_runs


def _brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every (start, length, period): the longest stretches per period, without those of a smaller period."""
    found, n = [], len(words)
    for period in range(1, n // 3 + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if length >= max(24, 3 * period):
                inside = words[at : at + length]
                if not any(inside[q:] == inside[:-q] for q in range(1, period)):
                    found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_runs_equal_brute_force(letters):
    for seed in range(60):
        rnd = random.Random(seed)
        words = []
        while len(words) < rnd.randint(0, 260):
            part = [rnd.randrange(letters) for _ in range(rnd.randint(1, 50))]
            words += (part * rnd.randint(1, 12))[: rnd.randint(1, 150)]
        assert [tuple(r) for r in periodic_runs.periodic_runs(np.array(words, dtype=np.int64)).tolist()] == _brute_force(words)


def test_digests_of_odd_texts(spark):
    texts = [None, "", " \n", "one two", "a " * 23, "a " * 24, "é b\x0bc\n" * 9 + "end", "x y " * 12 + "z " * 40 + "x y " * 15, "long words " * 50_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, "a b " * 20, 7)], "doc_id long, text string, runs int")
    got = {r.doc_id: tuple(r) for r in periodic_runs.run_digests(docs).collect()}
    assert len(got) == len(texts) + 1
    for name, text in [*enumerate(texts), (None, "a b " * 20)]:
        words = (text or "").encode().split()
        runs = _brute_force(words) if len(words) < 1000 else [(0, len(words), 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        digest = lambda b: hashlib.sha256(b).hexdigest()
        assert got[name] == (
            name, len(runs), *best, best[1] * 1000 // best[2] if runs else None,
            digest("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()), digest(b" ".join(w for i, w in enumerate(words) if i not in dropped)))


def test_no_documents(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
