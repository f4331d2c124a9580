"""Clusters of embeddings around centroids, in exact integers.

Every round sends the centroids to all tasks as a vantage-point tree.  A vector
walks down the tree best first: the subtree that can hold the nearest centroid
comes first, and subtrees that can't hold one as near as the best are left out.
Tasks send back one sum per centroid, so neither vectors nor assignments ever
reach the driver.  With integers, sums and distances are exact: the result
doesn't depend on how the vectors are spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.near_vectors import BLOCK
from marketlens.session import materialize

CLUSTERS = 40
ROUNDS = 5
SCALE = 256
# Centroids that share a leaf of the tree.
LEAF = 4
# Scaled components below this bound have squared distances that fit 64 bits.
LARGEST = 1 << 27


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer ``vectors`` to one ``point``."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


class VantageTree:
    """Centroids by distance to vantage points; node k of the tree has the next free numbers as children."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        # (vantage point, inner child, its largest distance, outer child, its smallest distance) or (centroids of a leaf,)
        self.nodes: list[tuple] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append((members,))
        if len(members) > LEAF:
            # The centroid farthest from the first divides the others best.
            vantage = members[squared_distances(self.centroids[members], self.centroids[members[0]]).argmax()]
            others = members[members != vantage]
            away = np.sqrt(squared_distances(self.centroids[others], self.centroids[vantage]))
            order = np.argsort(away, kind="stable")
            inner, outer = np.array_split(order, 2)
            self.nodes[number] = (
                vantage, self._grow(np.sort(others[inner])), away[inner[-1]], self._grow(np.sort(others[outer])), away[outer[0]])
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) of the nearest centroid of each vector; of equally near ones the smallest number."""
        n, every = len(vectors), np.arange(len(vectors))
        best, who = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        # Least distance that a centroid below each open node can have.
        least = np.full((n, len(self.nodes)), np.inf)
        least[:, 0] = 0

        def meet(rows: np.ndarray, centroid: int) -> np.ndarray:
            found = squared_distances(vectors[rows], self.centroids[centroid])
            nearer = (found < best[rows]) | ((found == best[rows]) & (centroid < who[rows]))
            best[rows[nearer]], who[rows[nearer]] = found[nearer], centroid
            return found

        while True:
            node = least.argmin(axis=1)
            bound = least[every, node]
            # Equal bounds stay in: a centroid as near with a smaller number wins.
            going = np.flatnonzero(bound <= np.sqrt(best.astype(np.float64)))
            if not len(going):
                return who, best
            for k in np.unique(node[going]):
                rows = going[node[going] == k]
                least[rows, k] = np.inf
                if len(self.nodes[k]) == 1:
                    for centroid in self.nodes[k][0]:
                        meet(rows, centroid)
                    continue
                vantage, inner, largest, outer, smallest = self.nodes[k]
                away = np.sqrt(meet(rows, vantage))
                # Roots are rounded; the slack keeps bounds on the safe side.
                slack = 1e-9 * (away + smallest + 1)
                least[rows, inner] = np.maximum(bound[rows], away - largest - slack)
                least[rows, outer] = np.maximum(bound[rows], smallest - away - slack)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column(1).flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _sums(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    """Vectors nearest to each centroid and their sum, once per task."""
    k, width = tree.centroids.shape
    count, sums = np.zeros(k, dtype=np.int64), np.zeros((k, width), dtype=np.int64)
    for _, vectors in _blocks(batches, width):
        who, _ = tree.nearest(vectors)
        count += np.bincount(who, minlength=k)
        np.add.at(sums, who, vectors)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(k, dtype=np.int32)), pa.array(count), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def _assign(batches: Iterator[pa.RecordBatch], tree: VantageTree) -> Iterator[pa.RecordBatch]:
    for part, vectors in _blocks(batches, tree.centroids.shape[1]):
        who, best = tree.nearest(vectors)
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(who, pa.int32()), pa.array(best)], ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, width: int, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2
) -> DataFrame:
    """k-means over ``vectors`` (vec_id, embedding) with ``width`` components, in steps of 1/``scale``.

    Centroids start as the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``.  In each round every vector goes to its nearest centroid
    (of equally near ones the one with the smallest number), and the centroid
    becomes the floor of its vectors' mean; one without vectors stays.

    Returns vec_id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all), and the final
    ``centroid``.  Vectors are left out that are null, have another number of
    components, null or non-finite ones, or scaled ones of 2**27 or more, whose
    distances don't fit 64 bits.  Fewer vectors than ``clusters`` make fewer
    clusters.  Repeated vec_ids count as rows of their own.  Other columns are
    ignored.
    """
    spark = vectors.sparkSession
    scaled = lambda x: F.floor(x.cast("double") * scale)
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    points = vectors.filter((F.size("embedding") == width) & fits).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: scaled(x).cast("int")).alias("point"))
    points = materialize(points, "points")
    mark = F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256)
    first = points.orderBy(mark, "point").limit(clusters).select("point").collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")), F.col("point").cast("array<long>").alias("centroid"))
    centroids = np.array([r.point for r in first], dtype=np.int64)
    for _ in range(rounds):
        found = points.mapInArrow(partial(_sums, tree=VantageTree(centroids)), "cluster int, n long, sums array<long>")
        totals = found.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i].cast("decimal(20,0)")) for i in range(width))).alias("sums"))
        # One row per centroid.
        for row in totals.filter("n > 0").collect():
            centroids[row.cluster] = [int(s) // row.n for s in row.sums]
    assigned = materialize(points.mapInArrow(partial(_assign, tree=VantageTree(centroids)), "vec_id long, cluster int, distance long"), "assigned")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    known = spark.createDataFrame(
        [(r.cluster, r.cluster_inertia, sum(x.cluster_inertia for x in inertia), centroids[r.cluster].tolist()) for r in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
