"""Domain-free feature scaling, exact quantile buckets and k-means.

Global statistics are one-row aggregates broadcast to every row (a proven
size bound of one row), never collected into driver-side loops over data.
"""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

log = logging.getLogger("marketlens.scaling")


def minmax_scale(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Adds ``out = (x - min) / (max - min)`` for each ``x -> out`` in ``cols``.

    A zero range divides by 1, which gives 0.
    """
    stats = df.agg(
        *[F.min(x).alias(f"_min_{x}") for x in cols], *[F.max(x).alias(f"_max_{x}") for x in cols]
    )
    joined = df.crossJoin(F.broadcast(stats))
    for x, out in cols.items():
        lo, hi = F.col(f"_min_{x}"), F.col(f"_max_{x}")
        rng = F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)
        joined = joined.withColumn(out, (F.col(x) - lo) / rng)
    return joined.drop(*[f"_min_{x}" for x in cols], *[f"_max_{x}" for x in cols])


def zscore_scale(df: DataFrame, cols: dict[str, str], by: str | None = None) -> DataFrame:
    """Adds ``out = (x - mean) / s`` for each ``x -> out``; ``s`` is the sample
    standard deviation, replaced by 1 when null or 0.

    With ``by``, a column of few values such as a month, each value is scaled on its own.
    """
    stats = df.groupBy(*([by] if by else [])).agg(
        *[F.avg(F.col(x).cast("double")).alias(f"_mu_{x}") for x in cols],
        *[F.stddev_samp(F.col(x).cast("double")).alias(f"_sd_{x}") for x in cols],
    )
    joined = df.join(F.broadcast(stats), by) if by else df.crossJoin(F.broadcast(stats))
    for x, out in cols.items():
        sd = F.col(f"_sd_{x}")
        s = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
        joined = joined.withColumn(out, (F.col(x).cast("double") - F.col(f"_mu_{x}")) / s)
    return joined.drop(*[f"_mu_{x}" for x in cols], *[f"_sd_{x}" for x in cols])


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """Zero-based bucket of zero-based ``rank`` among ``total`` rows split into ``n``.

    With ``total = n*q + r`` the first ``r`` buckets hold ``q + 1`` rows and the
    rest ``q``, exactly like ``ntile(n) - 1``.
    """
    q = F.floor(total / F.lit(n))
    r = total - q * F.lit(n)
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(r + F.floor((rank - big) / q)).cast("long")


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``_rank``: the zero-based position of each row in a total ``order``.

    Distributed, with no single-partition window: rows are range-partitioned
    and sorted by ``order`` (hot values are split by the later sort keys),
    written once to the shared folder so the sampled range bounds
    cannot change between passes, counted per partition, and offset by the
    running total of earlier partitions.  Only the per-partition counts (one
    row per partition) are broadcast.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sorted_df = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    fixed = materialize(sorted_df, "ranked")
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    ranked = fixed.join(F.broadcast(offsets), "_pid").withColumn(
        "_rank", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first")
    )
    return ranked.drop("_pid", "_mid", "_first", "_before")


def quantile_bucket(
    df: DataFrame, order: list[Column], n: int, out: str = "bucket", min_rows: int = 0
) -> DataFrame:
    """Exact equal-sized buckets 0..n-1 by a total ``order``, like ``ntile(n) - 1``.

    The row count comes from the written ranked rows (a cheap read), so the
    input plan runs once; fewer than ``min_rows`` rows raise ``ValueError``.
    """
    ranked = global_rank(df, order)
    total = ranked.count()
    if total < min_rows:
        raise ValueError(f"need at least {min_rows} rows to split into {n} buckets, got {total}")
    return ranked.withColumn(out, ntile_of_rank(F.col("_rank"), F.lit(total), n)).drop("_rank")


def _nearest_col(point: list[str], prefix: str, k: int) -> Column:
    """Index of the nearest of ``k`` centroids held in columns ``{prefix}{j}_{d}``;
    ties go to the lowest index."""
    def dist(j: int) -> Column:
        acc = None
        for d, p in enumerate(point):
            diff = F.col(p) - F.col(f"{prefix}{j}_{d}")
            acc = diff * diff if acc is None else acc + diff * diff
        return acc

    best_d, best = dist(0), F.lit(0)
    for j in range(1, k):
        dj = dist(j)
        closer = dj < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dj).otherwise(best_d)
    return best.cast("long")


def kmeans_from_partition(
    points: DataFrame,
    features: list[str],
    k: int,
    initial: str,
    out: str = "cluster",
) -> DataFrame:
    """Lloyd's k-means started from an existing partition ``initial`` (0..k-1).

    Each round is one aggregate pass over the points: it assigns every point
    to the nearest current centroid, sums the new clusters, and counts the
    points whose assignment differs from the previous round's.  The k
    current and previous centroids travel as one broadcast row (k x d
    numbers, a fixed bound), so every round runs the same plan on new data
    and no round adds lineage.  The loop stops at a fixed point: no point
    moves, the centroids are the means of their clusters and every point is
    nearest to its own centroid.  No round can raise the total within-cluster
    squared distance, so the result is never worse than the starting
    partition.  A cluster that empties is re-seeded with the point farthest
    from its centroid, which lowers the total further; where every point lies
    on its centroid, there are fewer different points than clusters and the
    cluster stays empty.
    """
    spark = points.sparkSession
    dims = len(features)
    fixed = materialize(points, "kmeans-points")
    # What every round reads; a lost executor reads its part from the files again.
    seen = fixed.select(*features, initial).persist()
    cols = [f"_c{j}_{d}" for j in range(k) for d in range(dims)] + [f"_p{j}_{d}" for j in range(k) for d in range(dims)]
    cent_schema = ", ".join(f"{c} double" for c in cols)
    assign, prev = _nearest_col(features, "_c", k), _nearest_col(features, "_p", k)

    def sums(assignment: Column, previous: Column, cents: DataFrame | None):
        frame = seen if cents is None else seen.crossJoin(F.broadcast(cents))
        # Assign once per point in a projection; the aggregates then read plain columns.
        frame = frame.select(*features, assignment.alias("_a"), previous.alias("_b"))
        aggs = [F.count_if(F.col("_b") != F.col("_a")).alias("_moved")]
        for j in range(k):
            hit = F.col("_a") == F.lit(j)
            aggs.append(F.count_if(hit).alias(f"_n{j}"))
            aggs += [F.sum(F.when(hit, F.col(f))).alias(f"_s{j}_{d}") for d, f in enumerate(features)]
        row = frame.agg(*aggs).first()
        sizes = [int(row[f"_n{j}"]) for j in range(k)]
        means = [[float(row[f"_s{j}_{d}"]) / sizes[j] if sizes[j] else 0.0 for d in range(dims)] for j in range(k)]
        return int(row["_moved"]), means, sizes

    start = F.col(initial).cast("long")
    _, cents, sizes = sums(start, start, None)
    prev_cents = cents
    for rnd in itertools.count():
        empty = [j for j in range(k) if sizes[j] == 0]
        for j in list(empty):
            live = [i for i in range(k) if sizes[i] and i not in empty]
            row = spark.createDataFrame([tuple(v for c in cents for v in c) + tuple(v for c in cents for v in c)], cent_schema)
            own = F.lit(None).cast("double")
            for i in live:
                dist = None
                for d, f in enumerate(features):
                    diff = F.col(f) - F.col(f"_c{i}_{d}")
                    dist = diff * diff if dist is None else dist + diff * diff
                own = F.when(assign == F.lit(i), dist).otherwise(own)
            seed = fixed.crossJoin(F.broadcast(row)).select(*features, own.alias("_own")).orderBy(
                F.col("_own").desc_nulls_last(), *features).first()
            if not seed or not seed["_own"]:
                # Not a number is farther from every point than any centroid.
                cents[j] = [float("nan")] * dims
                empty.remove(j)
                continue
            cents[j] = [float(seed[f]) for f in features]
            sizes[j] = 1
        row = spark.createDataFrame(
            [tuple(v for c in cents for v in c) + tuple(v for c in prev_cents for v in c)], cent_schema
        )
        # The first round compares with the starting partition itself.
        moved, new_cents, sizes = sums(assign, start if rnd == 0 else prev, row)
        log.info("k-means round %d: %d points moved", rnd + 1, moved)
        if moved == 0 and not empty:
            seen.unpersist()
            return fixed.crossJoin(F.broadcast(row)).withColumn(out, assign).drop(*cols)
        prev_cents, cents = cents, new_cents
