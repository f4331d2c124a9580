"""Text quality by gradient-boosted trees over document statistics.

The statistics describe a whole text in a few numbers: its length, the kinds
of characters, how words and lines repeat.  Trees are grown on histograms of
the statistics of labelled documents, a bounded sample that fits on one
machine, and then kept as plain arrays, so a batch of documents walks down all
of them with a few numpy operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import free_unused

# Labelled documents that a model learns from at most.
SAMPLE_DOCUMENTS = 20_000
THRESHOLD = 0.3
FOLDS = 5
BINS, DEPTH, TREES, RATE, MIN_WEIGHT = 64, 4, 80, 0.2, 3.0

CHARACTER_KINDS = [
    string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", ".,;:", "!?", "|", "#$%&*+=~^@<>_", "\"'()[]{}/\\-"]
DELETED = [kind.encode() for kind in CHARACTER_KINDS]


def statistics(text: str | None) -> list[float]:
    """The numbers that describe a text; all zero where there are no words."""
    raw, words = (text or "").encode(), (text or "").split()
    if not words:
        return [0.0] * (len(DELETED) + 12)
    n, size = len(words), len(raw)
    lines = [line for line in text.split("\n") if line]
    kinds = [(size - len(raw.translate(None, kind))) / size for kind in DELETED]
    distinct = set(words)
    return [
        float(n), len(text) / n, size / len(text), max(map(len, words)) / len(text), len(distinct) / n ** 0.9,
        sum(map(eq, words, words[1:])) / n, sum(map(str.isupper, words)) / n, sum(map(str.istitle, words)) / n,
        sum(map(str.isalpha, words)) / n, float(len(lines)), len(set(lines)) / len(lines), n / len(lines), *kinds]


@dataclass
class TreeArrays:
    """Complete binary trees, one row each: node k's children are 2k + 1 and 2k + 2."""

    feature: np.ndarray
    above: np.ndarray
    leaf: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > above[node])
            margin += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-margin))


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> TreeArrays:
    """Boosted trees for the log loss; with labels of one kind or none, only the smoothed share of ones."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, start = 2**DEPTH - 1, float(np.log(share / (1 - share)))
    kept = [np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1))]
    if len(set(labels.tolist())) < 2:
        return TreeArrays(*kept, start)
    n, width = rows.shape
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    cell = binned + np.arange(width) * BINS
    limits = np.full((width, BINS), np.inf)
    for f, e in enumerate(edges):
        limits[f, : len(e)] = e
    margin, trees = np.full(n, start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-margin))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, above = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * BINS + cell).ravel()
            sums = [np.bincount(at, weights=np.repeat(v, width), minlength=many * width * BINS).reshape(many, width, BINS) for v in (slope, weight)]
            (gl, hl), (g, h) = [s.cumsum(axis=2) for s in sums], [s.sum(axis=2, keepdims=True) for s in sums]
            gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            gain[(hl < MIN_WEIGHT) | (h - hl < MIN_WEIGHT) | np.isinf(limits)] = 0
            best = gain.reshape(many, -1).argmax(axis=1)
            split = gain.reshape(many, -1).max(axis=1) > 1e-6
            feature[first : first + many] = best // BINS
            above[first : first + many] = np.where(split, limits.ravel()[best], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > above[node])
        end = node - inner
        leaf = RATE * np.bincount(end, slope, inner + 1) / (np.bincount(end, weight, inner + 1) + 1)
        margin += leaf[end]
        trees.append((feature, above, leaf))
    return TreeArrays(*(np.stack(x) for x in zip(*trees)), start)


def fold(doc_id: Column) -> Column:
    """Fold of a document, 0 to 4; fold 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TreeArrays:
    """A model of ``labels`` (doc_id, quality) from the texts of ``docs``.

    At most ``sample`` labelled documents outside fold 0 are used, chosen by a
    hash of their ids.  Null ids, texts and labels are left out.
    """
    usable = labels.filter((fold(F.col("doc_id")) != 0) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    @F.arrow_udf("array<double>")
    def numbers(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    known = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = known.select("doc_id", "quality", numbers("text").alias("numbers")).toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    rows = np.array(found["numbers"].to_pylist(), dtype=np.float64).reshape(len(found), len(statistics(None)))
    return grow_trees(rows, found["quality"].to_numpy().astype(np.float64))


def quality_score(text: Column, model: TreeArrays) -> Column:
    """Probability that a text has label 1; a null text is scored as an empty one."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        free_unused()
        rows = np.array([statistics(t) for t in texts.to_pylist()], dtype=np.float64)
        return pa.array(model.score(rows) if len(rows) else [], pa.float64())

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every row of ``docs``: doc_id, held_out, score and predicted (1 if good enough).

    ``held_out`` marks fold 0, whose labels the model has not seen.  Null and
    repeated doc_ids stay as they are (a null one counts as held out).  Other
    columns are ignored.
    """
    scored = docs.select("doc_id", quality_score(F.col("text"), learn_quality(docs, labels)).alias("score"))
    return scored.select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that the model rejects; all columns are kept as they are."""
    return docs.filter(quality_score(F.col("text"), learn_quality(docs, labels)) >= THRESHOLD)
