"""Near-duplicate embeddings: an exact range join in metric space.

Vectors are scaled to length 1, where a cosine of at least c means a distance
of at most sqrt(2 - 2c).  Pivots taken from the vectors divide them into
cells, each vector going to its nearest pivot.  By the triangle inequality a
vector can only have neighbours in another cell if the plane between the two
pivots is within that distance; it is copied to those cells alone.  Then every
cell finds all neighbours of its own vectors without looking at another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import LocalGroups, connected_components
from marketlens.session import materialize

MIN_COSINE = 0.95
# Vectors that a cell owns on average; pivots are as many as that needs.
CELL_VECTORS = 16384
# Vectors compared at once in a cell: bounds the memory of the product matrix.
BLOCK = 256
# More than the rounding error of a distance taken from a cosine.
SLACK = 1e-7


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow of large components."""
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _to_cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, reach: float) -> Iterator[pa.RecordBatch]:
    """A row for the cell that owns each vector and for each other cell within ``reach``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            near = unit_rows(_matrix(part.column(1), pivots.shape[1])) @ pivots.T
            home = near.argmax(axis=1)
            gap = near[np.arange(len(near)), home][:, None] - near
            between = np.sqrt(np.maximum(2 - 2 * pivots[home] @ pivots.T, 0))
            row, cell = np.nonzero(gap <= (reach + SLACK) * between + SLACK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell), pa.array(home[row] != cell), *(c.take(pa.array(row)) for c in part.columns)],
                ["cell", "guest", *part.schema.names])


def _in_cells(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Neighbours of the vectors that a cell owns, per owner: (node, n_near, first neighbour).

    A cell's own rows come first and are kept; the others stream past them.
    """
    cell, own, ids, count, low, copies = None, None, None, None, None, None

    def done() -> Iterator[pa.RecordBatch]:
        if own is not None:
            links = np.concatenate(low) if low else np.zeros((0, 2), np.int64)
            single = pa.array(np.concatenate([ids, links[:, 0]]))
            yield pa.RecordBatch.from_arrays(
                [single, pa.array(np.concatenate([count, np.zeros(len(links), np.int64)])),
                 pa.array(np.concatenate([ids, links[:, 1]]))], ["node", "n_near", "other"])

    for batch in batches:
        cells = batch.column(0).to_numpy()
        for c in np.unique(cells):
            rows = batch.filter(pa.array(cells == c))
            guest = rows.column(1).to_numpy(zero_copy_only=False)
            names = rows.column(2).to_numpy()
            units = unit_rows(_matrix(rows.column(3), len(rows.column(3)[0])))
            times = rows.column(4).to_numpy()
            if c != cell:
                yield from done()
                cell, own, ids, copies = c, units[:0], names[:0], times[:0]
                count, low = np.zeros(0, np.int64), []
            new = ~guest
            first = len(own)
            own, ids = np.concatenate([own, units[new]]), np.concatenate([ids, names[new]])
            copies = np.concatenate([copies, times[new]])
            count = np.concatenate([count, np.zeros(new.sum(), np.int64)])

            def compare(a: int, b: int, others: np.ndarray, names: np.ndarray, times: np.ndarray) -> None:
                """Owners a..b against ``others``: adds to their counts and keeps links that join groups."""
                for s in range(a, b, BLOCK):
                    e = min(b, s + BLOCK)
                    i, j = np.nonzero(own[s:e] @ others.T >= min_cosine)
                    count[s:e] += np.bincount(i, weights=times[j], minlength=e - s).astype(np.int64)
                    groups = LocalGroups(e - s + len(others))
                    groups.join(i, j + e - s)
                    every = np.concatenate([ids[s:e], names])
                    moved = groups.label != np.arange(len(every))
                    pairs = np.stack([every[moved], every[groups.label[moved]]], axis=1)
                    low.append(pairs[pairs[:, 0] != pairs[:, 1]])

            if new.any():
                compare(0, first, units[new], names[new], times[new])
                compare(first, len(own), own, ids, copies)
            if guest.any():
                compare(0, len(own), units[guest], names[guest], times[guest])
    yield from done()


def near_vector_components(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Links and group of every row of ``vectors`` (vec_id, embedding).

    Returns vec_id, ``n_links`` (other rows with a cosine of at least
    ``min_cosine``), ``component_id`` (smallest vec_id reachable over links)
    and ``kept`` (whether it is its group's smallest).  A vector that is null,
    empty or zero, or has null or non-finite components, links with nothing;
    so do vectors of different lengths with each other.  Equal vectors are
    compared once.  Repeated vec_ids count as rows of their own.  Other
    columns are ignored.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"))
    # -0.0 and 0.0 are one number: adding 0.0 makes equal vectors equal values.
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    distinct = rows.filter("vector is not null").groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = materialize(distinct.select(F.monotonically_increasing_id().alias("node"), "vector", "copies", "first"), "vectors")
    found = None
    for row in nodes.groupBy(F.size("vector").alias("width")).count().collect():
        same = nodes.filter(F.size("vector") == row.width)
        n_pivots = -(-row["count"] // cell_vectors)
        chosen = same.orderBy(F.xxhash64("vector"), "vector").limit(n_pivots).select("vector").collect()
        pivots = unit_rows(np.array([r.vector for r in chosen]))
        near = same.select("node", "vector", "copies").mapInArrow(
            partial(_to_cells, pivots=pivots, reach=math.sqrt(2 - 2 * min_cosine)),
            "cell long, guest boolean, node long, vector array<double>, copies long")
        near = near.repartition("cell").sortWithinPartitions("cell", "guest").mapInArrow(
            partial(_in_cells, min_cosine=min_cosine), "node long, n_near long, other long")
        found = near if found is None else found.unionByName(near)
    if found is None:
        found = nodes.select("node", F.lit(0).cast("long").alias("n_near"), F.col("node").alias("other"))
    found = materialize(found, "near-vectors")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    near = nodes.join(found.groupBy("node").agg(F.sum("n_near").alias("n_near")), "node").join(groups, "node", "left")
    near = near.withColumn("component", F.coalesce("component", "node")).select("vector", "first", "n_near", "component")
    lowest = near.groupBy("component").agg(F.min("first").alias("component_id"))
    known = near.join(lowest, "component").select("vector", "n_near", "component_id")
    joined = rows.join(known, "vector", "left").select(
        "vec_id", F.coalesce(F.col("n_near") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_near").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).cast("long").alias("component_id"))
    return joined.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
