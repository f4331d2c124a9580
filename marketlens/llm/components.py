"""Connected groups: inside one task with numpy, and across a cluster with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


class LocalGroups:
    """Groups of the positions 0..n-1; ``label`` is the smallest position of each one's group."""

    def __init__(self, n: int) -> None:
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Put ``a[k]`` and ``b[k]`` into one group, for every k."""
        while True:
            la, lb = self.label[a], self.label[b]
            apart = la != lb
            if not apart.any():
                return
            a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
            np.minimum.at(self.label, np.maximum(la, lb), np.minimum(la, lb))
            while (nearer := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = nearer


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; rows with a null or with
    a = b are ignored.  Returns (node, component), one row per node that has
    a link.  Every round points each node at a smaller one of its
    neighbourhood, first among larger and then among smaller neighbours, so
    the rounds grow with the logarithm of the longest chain.  A hub is
    aggregated before it is joined and adaptive execution splits its rows.
    Each round is written to the shared folder, so neither lineage nor a lost
    executor repeats earlier ones.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        lowest = edges.groupBy(F.col("root").alias("hub")).agg(F.lit(None).cast("long").alias("low")).unionByName(
            edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
        ).groupBy("hub").agg(F.min("low").alias("low"))
        # Larger neighbours of a node move to the smallest node it knows.
        edges = edges.join(lowest, edges.root == lowest.hub).select(
            "node", F.coalesce("low", "root").alias("root")).distinct()
        # The smaller neighbours of a node meet at the smallest of them.
        lowest = edges.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("low"))
        met = edges.join(lowest, edges.node == lowest.hub)
        pairs = F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))
        edges = met.select(F.explode(pairs).alias("e")).select("e.*").filter("node != root").distinct()
        edges = materialize(edges, "links")
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots).withColumnRenamed("root", "component")
