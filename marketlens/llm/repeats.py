"""Finding repeated windows across a corpus: the joins that repeated words and repeated bytes share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.windows import WindowHashes, core_runs
from marketlens.session import materialize

Symbols = Callable[[bytes], np.ndarray]
# A row is known by two hashes of its doc_id and text, 128 bits together, so that
# neither repeated nor missing ids mix.
KEY = ["row", "mark"]
KEY_TYPES = "row long, mark long"


def keyed(docs: DataFrame) -> DataFrame:
    """(doc_id, row, mark, text) of every row; a null text is empty."""
    text, doc_id = F.coalesce(F.col("text"), F.lit("")), F.col("doc_id").cast("long")
    # The literal in front gives the second hash another seed.
    return docs.select(
        doc_id.alias("doc_id"), F.xxhash64(text, doc_id).alias("row"), F.xxhash64(F.lit(1), text, doc_id).alias("mark"), text.alias("text"))


def _runs(batches: Iterator[pa.RecordBatch], symbols: Symbols, width: int, core: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [core_runs(symbols(t), width, core) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
        if not found:
            continue
        cores, spans, first, count, own = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(rows), batch.column("mark").take(rows), pa.array(cores.view(np.int64)),
             pa.array(spans.view(np.int64)), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(own)],
            ["row", "mark", "core", "span", "first", "count", "own"])


def window_runs(texts: DataFrame, symbols: Symbols, width: int, core: int) -> tuple[DataFrame, DataFrame]:
    """Runs of windows that are repeated as a whole, and runs that have to be looked at.

    Both have (row, mark, first, count).  A run is looked at if a different
    one has the same core or if it may repeat itself; of equal runs only one
    is, with the number of different runs of its core in ``rivals``.
    """
    runs = materialize(texts.mapInArrow(
        partial(_runs, symbols=symbols, width=width, core=core),
        f"{KEY_TYPES}, core long, span long, first int, count int, own boolean"), "runs")
    shared = runs.groupBy("core").agg(F.count("*").alias("n"), F.max("own").alias("own")).filter("n > 1 or own").select("core")
    runs = materialize(runs.join(shared, "core", "left_semi"), "shared-runs")
    spans = runs.groupBy("core", "span").agg(F.count("*").alias("n"), F.max("own").alias("own"), F.min(F.struct(*KEY, "first", "count")).alias("one"))
    rivals = spans.groupBy("core").agg(F.count("*").alias("rivals"), F.max("own").alias("own")).filter("rivals > 1 or own").drop("own")
    repeated = runs.join(spans.filter("n > 1").select("core", "span"), ["core", "span"], "left_semi").select(*KEY, "first", "count")
    open_runs = spans.join(rivals, "core").select("one.*", "core", "rivals")
    return repeated, materialize(open_runs, "open-runs")


def with_text(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """(row, mark, text, runs): the texts that have ``runs``, with all of them."""
    fields = [c for c in runs.columns if c not in KEY]
    listed = runs.groupBy(*KEY).agg(F.collect_list(F.struct(*fields)).alias("runs"))
    return texts.join(listed, KEY).select(*KEY, "text", "runs")


def _hashes(batches: Iterator[pa.RecordBatch], symbols: Symbols, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for k, (text, runs) in enumerate(zip(texts, batch.column("runs").to_pylist())):
            at = np.unique(np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in runs]))
            hashes = WindowHashes(symbols(text)).of_width(width)[at]
            row = pa.array(np.full(len(at), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(row), batch.column("mark").take(row), pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32))],
                ["row", "mark", "hash", "first"])


def counted_windows(runs: DataFrame, texts: DataFrame, symbols: Symbols, width: int) -> DataFrame:
    """Windows of ``runs`` that another window equals, counted one by one: (row, mark, first, count)."""
    windows = with_text(runs.select(*KEY, "first", "count"), texts).mapInArrow(
        partial(_hashes, symbols=symbols, width=width), f"{KEY_TYPES}, hash long, first int")
    windows = materialize(windows, "windows")
    repeated = windows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    return windows.join(repeated, "hash", "left_semi").select(*KEY, "first", F.lit(1).alias("count"))


def with_repeats(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Every text with the list ``repeats`` of its repeated windows (first, count), null if it has none."""
    listed = found.groupBy(*KEY).agg(F.collect_list(F.struct("first", "count")).alias("repeats"))
    return texts.join(listed, KEY, "left").select("doc_id", "text", "repeats")
