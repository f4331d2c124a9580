"""Removing byte strings of a fixed length that stand anywhere else in a corpus.

Equal strings share their core (see ``windows``), so the corpus is divided by
cores into shards that can be searched on their own.  Each shard is one string
with a suffix array; where a suffix and the one sorted before it have a common
prefix of the full length, both start a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.repeats import KEY_TYPES, counted_windows, keyed, window_runs, with_repeats, with_text
from marketlens.llm.suffixes import common_prefixes, suffix_array
from marketlens.llm.windows import BASE, covered, scattered

WINDOW_BYTES = 200
CORE_BYTES = 100
# Bytes that are sorted together in a task.
SHARD_BYTES = 4 << 20
# A core with more different surroundings than this isn't gathered in one
# shard; its windows are counted one by one instead.
SHARD_RIVALS = 5_000
BYTE_HASHES = scattered(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_symbols(text: bytes) -> np.ndarray:
    """A 64-bit hash of every byte."""
    return BYTE_HASHES[np.frombuffer(text, dtype=np.uint8)]


def repeated_starts(parts: list[bytes], width: int) -> list[np.ndarray]:
    """Places in each of ``parts`` where a string of ``width`` bytes starts that also starts elsewhere in them."""
    # UTF-8 has no byte above 0xF4, so there is room for a separator and an end below all bytes.
    joined = np.frombuffer(b"\xff".join(parts) + b"\xfe", dtype=np.uint8) + np.uint8(2)
    before, common = common_prefixes(joined, suffix_array(joined))
    hit = common >= width
    found = hit.copy()
    found[before[hit]] = True
    ends = np.cumsum([len(p) + 1 for p in parts])
    full = [np.flatnonzero(found[e - len(p) - 1 : e - min(len(p) + 1, width)]) for p, e in zip(parts, ends)]
    return full


def _cut_out(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each run of windows, with its core."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for k, (text, runs) in enumerate(zip(texts, batch.column("runs").to_pylist())):
            row = pa.array(np.full(len(runs), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(row), batch.column("mark").take(row), pa.array([r["core"] for r in runs]),
                 pa.array([r["first"] for r in runs], pa.int32()),
                 pa.array([text[r["first"] : r["first"] + r["count"] + width - 1] for r in runs], pa.binary())],
                ["row", "mark", "core", "first", "part"])


def _search_shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of runs that arrive sorted by core; a shard ends between two cores."""
    held: list[pa.RecordBatch] = []

    def search(table: pa.Table) -> pa.RecordBatch:
        starts = repeated_starts(table["part"].to_pylist(), width)
        row = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
        first = np.concatenate(starts) + table["first"].to_numpy()[row]
        # Neighbouring windows of one run go back as one row.
        new = np.append(True, (np.diff(first) != 1) | (np.diff(row) != 0))[: len(first)]
        at = np.flatnonzero(new)
        part = table.select(["row", "mark"]).take(pa.array(row[at])).combine_chunks()
        count = np.diff(np.append(at, len(first)))
        columns = [c.combine_chunks() for c in part.columns]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(first[at].astype(np.int32)), pa.array(count.astype(np.int32))], ["row", "mark", "first", "count"])

    def shards(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
        """Search whole cores, up to SHARD_BYTES at once; keep the rest unless it is the last."""
        core = table["core"].to_numpy()
        cuts = np.flatnonzero(core[1:] != core[:-1]) + 1
        size = np.cumsum([len(p) for p in table["part"].to_pylist()])
        start = 0
        while start < len(core) and (last or size[-1] - (size[start - 1] if start else 0) > SHARD_BYTES):
            goal = np.searchsorted(size, (size[start - 1] if start else 0) + SHARD_BYTES)
            later = cuts[(cuts > start) & (cuts >= goal)]
            if not len(later) and not last:
                break
            end = int(later[0]) if len(later) else len(core)
            yield search(table.slice(start, end - start))
            start = end
        held[:] = table.slice(start).to_batches()

    waiting = 0
    for batch in batches:
        held.append(batch)
        waiting += batch.nbytes
        if waiting > SHARD_BYTES:
            yield from shards(pa.Table.from_batches(held), False)
            waiting = 0
    if held:
        yield from shards(pa.Table.from_batches(held), True)


def remove_repeated_bytes(docs: DataFrame, width: int = WINDOW_BYTES, core: int = CORE_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) without any byte of a ``width``-byte string that also starts elsewhere.

    Returns doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches),
    ``kept`` (the other bytes of the UTF-8 text; a character may be cut) and
    ``kept_sha256``.  Strings are judged on the given texts, whatever is
    removed around them, and all copies go.  A null text is empty.  Null and
    repeated doc_ids are rows of their own.  Other columns are ignored.
    """
    texts = keyed(docs)
    repeated, looked_at = window_runs(texts, byte_symbols, width, core)
    usual = looked_at.filter(F.col("rivals") <= SHARD_RIVALS).select("row", "mark", "core", "first", "count")
    parts = with_text(usual, texts).mapInArrow(partial(_cut_out, width=width), f"{KEY_TYPES}, core long, first int, part binary")
    searched = parts.repartition("core").sortWithinPartitions("core").mapInArrow(
        partial(_search_shards, width=width), f"{KEY_TYPES}, first int, count int")
    crowded = looked_at.filter(F.col("rivals") > SHARD_RIVALS)
    found = repeated.unionByName(searched)
    if not crowded.isEmpty():
        found = found.unionByName(counted_windows(crowded, texts, byte_symbols, width))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def removed(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        rows = []
        for text, runs in zip(texts.cast(pa.binary()).to_pylist(), repeats.to_pylist()):
            kept, spans = text, 0
            if runs:
                first, count = np.array([(r["first"], r["count"]) for r in runs]).T
                gone = covered(first, count, width, len(text))
                kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), len(text) - len(kept), spans, kept))
        columns = zip(*rows) if rows else [[], [], [], []]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_bytes", "n_removed", "n_spans", "kept"])

    return with_repeats(texts, found).select("doc_id", removed("text", "repeats").alias("r")).select(
        "doc_id", "r.n_bytes", "r.n_removed", "r.n_spans", "r.kept", F.sha2(F.col("r.kept"), 256).alias("kept_sha256"))
