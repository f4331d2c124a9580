"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns a vector of length 1, and the signed axis nearest to it is its bucket.
Near vectors mostly share a bucket or lie in neighbouring ones, so a query looks
into the buckets of its nearest axes, in several independent tables.  What it
finds there is ranked by its exact distance.

How many buckets a query looks into isn't fixed: a bounded sample of queries is
compared with all vectors first, and the probes are as many as that sample needs
to find its neighbours.  Vectors are hashed by direction, so buckets help where
lengths are alike, as those of one model's embeddings are; otherwise more probes
make up for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.near_vectors import unit_rows
from marketlens.session import materialize

NEIGHBOURS = 10
TABLES = 3
ROTATIONS = 3
# Share of its neighbours that the sample of queries must find, and its size.
RECALL = 0.96
SAMPLE_QUERIES = 64
# Vectors that one cell holds on average; crowded buckets are divided into several cells.
CELL_VECTORS = 4096
# Queries compared with a cell at once.
BLOCK = 256


def rotated(units: np.ndarray, table: int) -> np.ndarray:
    """Rows turned by the pseudo-rotation of ``table``, padded to a power of two."""
    n, width = units.shape
    size = 1 << (width - 1).bit_length()
    found = np.zeros((n, size))
    found[:, :width] = units
    for signs in np.random.default_rng([table, size]).choice([-1.0, 1.0], size=(ROTATIONS, size)):
        found *= signs
        step = 1
        while step < size:
            pairs = found.reshape(n, -1, 2, step)
            found = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            step *= 2
    return found


def near_axes(vectors: np.ndarray, table: int) -> np.ndarray:
    """All signed axes for each row, the nearest first."""
    found = rotated(unit_rows(vectors), table)
    return np.argsort(-np.concatenate([found, -found], axis=1), axis=1, kind="stable")


def nearest_axis(vectors: np.ndarray, table: int) -> np.ndarray:
    """The first of :func:`near_axes` for each row."""
    found = rotated(unit_rows(vectors), table)
    return np.concatenate([found, -found], axis=1).argmax(axis=1)


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """(components, ids, vectors) for each number of components in a batch of ids and vectors."""
    widths = batch.column(1).value_lengths().to_numpy()
    for width in np.unique(widths):
        same = batch.filter(pa.array(widths == width))
        yield int(width), same.column(0), same.column(1).flatten().to_numpy().reshape(-1, width)


def _rows(place: np.ndarray, ids: pa.Array, vectors: np.ndarray, width: int) -> pa.RecordBatch:
    ends = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * width)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(ids), width, dtype=np.int32)), pa.array(place.astype(np.int64)), ids,
         pa.ListArray.from_arrays(ends, pa.array(vectors.ravel()))], ["width", "bucket", "id", "vector"])


def _into_buckets(batches: Iterator[pa.RecordBatch], tables: int) -> Iterator[pa.RecordBatch]:
    """Each vector once in its bucket of every table."""
    for batch in batches:
        for width, ids, vectors in _by_width(batch):
            for table in range(tables):
                yield _rows(nearest_axis(vectors, table) * tables + table, ids, vectors, width)


def _into_probes(batches: Iterator[pa.RecordBatch], tables: int, probes: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Each query once for every bucket it looks into; all of them where ``probes`` doesn't know its width."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            for width, ids, vectors in _by_width(batch.slice(start, BLOCK)):
                for table in range(tables):
                    axes = near_axes(vectors, table)[:, : probes.get(width)]
                    row = np.repeat(np.arange(len(vectors)), axes.shape[1])
                    yield _rows(axes.ravel() * tables + table, ids.take(pa.array(row)), vectors[row], width)


def nearest_rows(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the ``k`` nearest ``vectors`` of each query; of equally near ones the smallest ids.

    Distances are exact in double precision; a matrix product only rules out
    what is farther by more than its own rounding.
    """
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        size = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)[None, :]
        rough = size - 2 * queries @ vectors.T
        slack = 1e-12 * size
        least = np.partition(rough + slack, min(k, len(vectors)) - 1, axis=1)[:, min(k, len(vectors)) - 1]
        # What overflows is never ruled out.
        query, row = np.nonzero(~(rough - slack > least[:, None]))
    exact = np.concatenate([np.linalg.norm(vectors[row[a : a + 65536]] - queries[query[a : a + 65536]], axis=1) for a in range(0, len(row), 65536)])
    order = np.lexsort((ids[row], exact, query))
    query, row, exact = query[order], row[order], exact[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], row[kept], exact[kept]


def _in_cells(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Nearest vectors of every query in each cell; a cell's vectors come first and are kept, queries stream past them."""
    cell, ids, vectors = None, None, None
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            part, width = batch.slice(start, end - start), int(keys[start][0])
            asks = part.column(3).to_numpy(zero_copy_only=False)
            names, rows = part.column(4).to_numpy(), part.column(5).flatten().to_numpy().reshape(-1, width)
            if (now := tuple(keys[start])) != cell:
                cell, ids, vectors = now, names[:0], rows[:0]
            ids, vectors = np.concatenate([ids, names[~asks]]), np.concatenate([vectors, rows[~asks]])
            queries, names = rows[asks], names[asks]
            for at in range(0, len(queries) if len(ids) else 0, BLOCK):
                query, row, away = nearest_rows(queries[at : at + BLOCK], ids, vectors, k)
                yield pa.RecordBatch.from_arrays([pa.array(names[at : at + BLOCK][query]), pa.array(ids[row]), pa.array(away)], ["node", "vec_id", "score"])


def _against_sample(batches: Iterator[pa.RecordBatch], sample: dict[int, np.ndarray], k: int) -> Iterator[pa.RecordBatch]:
    """Nearest vectors of every sampled query in each batch, with their own vectors."""
    for batch in batches:
        for width, ids, vectors in _by_width(batch):
            query, row, away = nearest_rows(sample[width], ids.to_numpy(), vectors, k)
            found = _rows(query, ids.take(pa.array(row)), vectors[row], width)
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(away)], ["width", "query", "id", "vector", "score"])


def _first(rows: DataFrame, by: list[str], order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows of each group, with their ``rank`` from 1."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= n)


def needed_probes(indexed: DataFrame, queries: DataFrame, kind: str, k: int, tables: int, recall: float, sample: int) -> dict[int, int]:
    """Buckets a query must look into per table, by number of components, so that ``recall`` of the sample's neighbours are found."""
    probes = {}
    chosen = _first(queries.withColumn("width", F.size("vector")), ["width"], [F.xxhash64("node"), "node"], sample).select("width", "vector").collect()
    by_width: dict[int, list] = {}
    for row in chosen:
        by_width.setdefault(row.width, []).append(row.vector)
    asked = {width: np.array(rows, dtype=np.float64) for width, rows in by_width.items()}
    same = indexed.filter(F.size("vector").isin(list(asked))).select("id", "vector")
    met = same.mapInArrow(partial(_against_sample, sample=asked, k=k), f"width int, query long, id long, vector {kind}, score double")
    nearest = _first(met, ["width", "query"], ["score", "id"], k).collect()
    for width, vectors in asked.items():
        found = [r for r in nearest if r.width == width]
        pairs, near = np.array([r.query for r in found]), np.array([r.vector for r in found], dtype=np.float64)
        # Place of each neighbour's bucket among the query's, in its best table.
        place = np.min([(near_axes(vectors, t)[pairs] == nearest_axis(near, t)[:, None]).argmax(axis=1) for t in range(tables)], axis=0)
        probes[width] = int(np.quantile(place, recall, method="higher")) + 1
    return probes


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, tables: int = TABLES, recall: float = RECALL,
    sample: int = SAMPLE_QUERIES, cell_vectors: int = CELL_VECTORS,
) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``vectors`` (vec_id, embedding) for which ``is_query`` holds.

    Returns query_id, ``rank`` from 1, vec_id and ``score``, the Euclidean
    distance in double precision; of equally near rows the smaller vec_id comes
    first.  A query with fewer than ``k`` finds is compared with all vectors, so
    it only has fewer rows where there are fewer vectors.  Null, empty and zero
    vectors and those with null or non-finite components take no part, and
    vectors are only compared with those of as many components.  vec_ids must be
    unique; rows without one are left out.  Other columns are ignored.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector"), is_query.alias("asks"))
    # Of equal vectors only the first can be among anyone's nearest, and they ask once together.
    indexed = materialize(_first(rows, ["vector"], ["id"], k + 1).select("id", "vector"), "indexed")
    asked = rows.filter("asks").select("id", "vector")
    nodes = asked.groupBy("vector").agg(F.min("id").alias("node"))
    queries = materialize(asked.join(nodes, "vector").select("id", "node", "vector"), "queries")
    nodes = queries.filter("id = node").select("node", "vector")
    placed = f"width int, bucket long, id long, vector {kind}"

    def search(nodes: DataFrame, tables: int, probes: dict[int, int]) -> DataFrame:
        held = materialize(indexed.mapInArrow(partial(_into_buckets, tables=tables), placed), "buckets")
        # One row per bucket: as many as tables times axes.
        cells = held.groupBy("width", "bucket").agg(F.ceil(F.count("*") / cell_vectors).cast("int").alias("cells"))
        own = held.join(F.broadcast(cells), ["width", "bucket"]).select(
            "width", "bucket", F.pmod(F.xxhash64("id"), "cells").cast("int").alias("cell"), F.lit(False).alias("asks"), "id", "vector")
        looking = nodes.mapInArrow(partial(_into_probes, tables=tables, probes=probes), placed)
        guests = looking.join(F.broadcast(cells), ["width", "bucket"]).select(
            "width", "bucket", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.lit(True).alias("asks"), "id", "vector")
        met = own.unionByName(guests).repartition("width", "bucket", "cell").sortWithinPartitions("width", "bucket", "cell", "asks")
        found = met.mapInArrow(partial(_in_cells, k=k + 1), "node long, vec_id long, score double")
        return materialize(_first(found.distinct(), ["node"], ["score", "vec_id"], k + 1).drop("rank"), "found")

    probes = needed_probes(indexed, nodes, kind, k, tables, recall, sample)
    found = search(nodes, tables, probes)
    # Those that found too few look into all buckets of one table, which hold every vector.
    few = nodes.join(found.groupBy("node").count().filter(F.col("count") > k), "node", "left_anti")
    if not few.isEmpty():
        found = found.join(few, "node", "left_anti").unionByName(search(few, 1, {}))
    named = queries.select(F.col("id").alias("query_id"), "node").join(found, "node").filter("query_id != vec_id")
    return _first(named, ["query_id"], ["score", "vec_id"], k).select("query_id", "rank", "vec_id", "score")
