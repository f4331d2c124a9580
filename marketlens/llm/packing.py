"""Packing tokenised documents into training sequences of one length.

A document is cut into full windows and a rest.  Rests are packed by best-fit
decreasing: the longest first, each into the open window with the least room
that still holds it.  That plan depends only on how many pieces there are of
each length, so it is made for counts of equal pieces at once: its size is
bounded by the window length and doesn't grow with the corpus.  Each piece
then finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark import TaskContext

from marketlens.llm.tokens import ENCODING, encoder
from marketlens.llm.workers import batches_of, free_unused
from marketlens.session import materialize

WINDOW_TOKENS = 2048
END_ID = 1
# Pieces a worker sends at once.
SENT_PIECES = 512
# Documents a worker receives at once.
READ_DOCUMENTS = 1000

PIECES = ("doc_id long, start long, length int, doc_tokens long, ids binary, ids_crc32 long, part int, nth long")
PLAN = "length int, low long, high long, per_window long, first_window long, used long"


class OpenWindows:
    """Ranges of equally filled windows by remaining room, under a segment tree that finds the tightest."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _mark(self, room: int) -> None:
        at = room + self.leaves
        self.any[at] = bool(self.ranges[room])
        while at > 1:
            at //= 2
            self.any[at] = self.any[2 * at] or self.any[2 * at + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """(room, first window, windows) with the least room of at least ``length``, or None."""
        at = length + self.leaves
        while not self.any[at]:
            # Up to the first subtree on the right.
            while at & 1:
                at //= 2
            if at == 0:
                return None
            at += 1
            if at & (at - 1) == 0:
                return None
        while at < self.leaves:
            at = 2 * at if self.any[2 * at] else 2 * at + 1
        room = at - self.leaves
        found = self.ranges[room].pop()
        self._mark(room)
        return room, *found


def best_fit_decreasing(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each row (length, low, high, per_window, first_window, used) places the
    pieces of that length with ranks low..high-1: ``per_window`` in each window
    from ``first_window`` on, after ``used`` tokens.
    """
    opened, plan, n_windows = OpenWindows(window), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            found = opened.take_tightest(length)
            if not found:
                needed = -(-left // (window // length))
                found = window, n_windows, needed
                n_windows += needed
            room, first, windows = found
            each = min(room // length, left)
            filled = min(windows, left // each)
            plan.append((length, rank, rank + filled * each, each, first, window - room))
            opened.add(room, first + filled, windows - filled)
            opened.add(room - each * length, first, filled)
            rank, left = rank + filled * each, left - filled * each
    return plan


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    model, end, part = encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes(), TaskContext.get().partitionId()
    seen = np.zeros(window + 1, dtype=np.int64)
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    names = [f.split()[0] for f in PIECES.split(", ")]

    def pieces() -> Iterator[tuple]:
        for batch in batches:
            free_unused(ENCODING)
            for name, text in zip(*batch.columns):
                ids = model.encode(text.as_py() or "") + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    length = len(piece) // 4
                    yield name.as_py(), at // 4, length, len(ids) // 4, piece, zlib.crc32(piece), part, int(seen[length])
                    seen[length] += 1

    # Few pieces at a time, so a worker holds neither a whole batch nor a whole document twice.
    for rows in batched(pieces(), SENT_PIECES):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack every text of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit) and their
    checksum ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence.  Each document ends with ``end_id``; a null text is empty.
    Null and repeated doc_ids stay as they are.  Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_cut, tokenizer=tokenizer, window=window, end_id=end_id), PIECES)
    with batches_of(spark, READ_DOCUMENTS):
        pieces = materialize(pieces, "pieces")
    # Ranks go on from one written partition to the next.
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = counted.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    # At most one count for each length up to the window.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(best_fit_decreasing(counts, window), PLAN).withColumnRenamed("length", "planned")
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("planned")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    step = F.col("rank") - F.col("low")
    return placed.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "doc_tokens",
        (F.col("first_window") + F.floor(step / F.col("per_window"))).cast("long").alias("sequence_id"),
        (F.col("used") + step % F.col("per_window") * F.col("length")).cast("long").alias("offset"))
