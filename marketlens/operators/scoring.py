"""Seller scoring and buyer RFM segmentation.

Reference dates are one-row aggregates broadcast to every row.  Each score
input is computed in one conditional aggregate per seller or buyer, so the
fact table is scanned once and a hot seller or buyer is combined map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.scaling import kmeans_from_partition, minmax_scale, quantile_bucket, zscore_scale

COMPLETED = "COMPLETED"
LOOKBACK_DAYS = 90
# Weights of the composite seller score, in the order they are added.
SELLER_WEIGHTS = [("gmv_score", 0.4), ("completion_score", 0.3), ("rating_score", 0.2), ("growth_score", 0.1)]
GROWTH_FLOOR, GROWTH_CEILING = -1.0, 5.0


def _as_of_filter(tx: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    if as_of is None:
        return tx
    return tx.filter(F.col("order_date").isNull() | (F.col("order_date") <= F.lit(str(as_of)).cast("date")))


def reference_dates(tx: DataFrame) -> DataFrame:
    """One row: latest dated order ``ref_date``, ``cutoff`` (90 days before,
    inclusive), current month start and the previous month's bounds.

    Empty when ``tx`` has no dated row.
    """
    ref = tx.agg(F.max("order_date").alias("ref_date")).filter(F.col("ref_date").isNotNull())
    month = F.trunc(F.col("ref_date"), "month")
    return ref.select(
        "ref_date",
        F.date_sub(F.col("ref_date"), LOOKBACK_DAYS).alias("cutoff"),
        month.alias("month_start"),
        F.add_months(month, -1).alias("prev_month_start"),
        F.date_sub(month, 1).alias("prev_month_end"),
    )


def _completed() -> Column:
    return F.col("status") == F.lit(COMPLETED)


def _seller_aggregates(tx: DataFrame, ref: DataFrame) -> DataFrame:
    d = F.col("order_date")
    amount = F.col("total_amount")
    joined = tx.crossJoin(F.broadcast(ref))
    return joined.groupBy("seller_id").agg(
        F.sum(F.when(_completed() & (d >= F.col("cutoff")), amount)).alias("gmv_90d"),
        F.count_if(_completed()).alias("completed_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.sum(F.when(_completed() & (d >= F.col("month_start")) & (d <= F.col("ref_date")), amount)).alias("cur"),
        F.sum(
            F.when(_completed() & d.between(F.col("prev_month_start"), F.col("prev_month_end")), amount)
        ).alias("prev"),
    )


def _growth(cur: Column, prev: Column) -> Column:
    raw = F.when((cur > 0) & (prev > 0), ((cur - prev) / prev).cast("double")).otherwise(F.lit(0.0))
    return F.least(F.greatest(raw, F.lit(GROWTH_FLOOR)), F.lit(GROWTH_CEILING))


def seller_growth(tx: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Completed GMV of the latest month against the month before, per seller.

    Growth is 0 unless both months have sales, then clamped to [-1, 5].
    """
    tx = _as_of_filter(tx, as_of)
    ref = reference_dates(tx)
    d = F.col("order_date")
    in_months = _completed() & d.between(F.col("prev_month_start"), F.col("ref_date")) & F.col("seller_id").isNotNull()
    rows = tx.crossJoin(F.broadcast(ref)).filter(in_months)
    agg = rows.groupBy("seller_id").agg(
        F.sum(F.when(d >= F.col("month_start"), F.col("total_amount"))).alias("cur"),
        F.sum(F.when(d <= F.col("prev_month_end"), F.col("total_amount"))).alias("prev"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    return agg.select(
        "seller_id",
        F.coalesce(F.col("cur"), zero).cast("decimal(22,2)").alias("gmv_current_month"),
        F.coalesce(F.col("prev"), zero).cast("decimal(22,2)").alias("gmv_prev_month"),
        _growth(F.col("cur"), F.col("prev")).alias("growth_rate"),
    )


def seller_features(tx: DataFrame, sellers: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per seller: 90-day completed GMV, completion rate, rating and growth.

    Every seller row appears; a seller without sales gets zeros.  No rows
    when ``tx`` has no dated order.
    """
    tx = _as_of_filter(tx, as_of)
    ref = reference_dates(tx)
    agg = _seller_aggregates(tx, ref)
    base = sellers.select("seller_id", "seller_name", "tier", "rating").crossJoin(F.broadcast(ref.select("ref_date")))
    joined = base.join(agg, "seller_id", "left")
    return joined.select(
        "seller_id",
        "seller_name",
        "tier",
        F.coalesce(F.col("gmv_90d").cast("double"), F.lit(0.0)).alias("total_gmv"),
        F.when(F.col("all_rows") > 0, F.col("completed_rows").cast("double") / F.col("all_rows"))
        .otherwise(F.lit(0.0))
        .alias("completion_rate"),
        F.col("rating").cast("double").alias("rating"),
        _growth(F.col("cur"), F.col("prev")).alias("growth_rate"),
    )


def threshold_label(score: Column, bands: list[tuple[str, float]], default: str) -> Column:
    """The first band whose lower bound ``score`` reaches, else ``default``."""
    expr = F.lit(default)
    for label, lower in reversed(bands):
        expr = F.when(score >= F.lit(lower), F.lit(label)).otherwise(expr)
    return expr


def weighted_score(weights: list[tuple[str, float]]) -> Column:
    """Weighted sum of score columns, added in the given order."""
    acc = None
    for col, w in weights:
        term = F.lit(w) * F.col(col)
        acc = term if acc is None else acc + term
    return acc


def seller_scores(features: DataFrame) -> DataFrame:
    """Min-max scaled, weighted seller score with its band label."""
    scaled = minmax_scale(
        features,
        {
            "total_gmv": "gmv_score",
            "completion_rate": "completion_score",
            "rating": "rating_score",
            "growth_rate": "growth_score",
        },
    ).withColumn("_composite", weighted_score(SELLER_WEIGHTS))
    return scaled.select(
        "seller_id",
        "seller_name",
        "tier",
        F.round("_composite", 4).alias("composite_score"),
        F.round("gmv_score", 4).alias("gmv_score"),
        F.round("completion_score", 4).alias("completion_score"),
        F.round("rating_score", 4).alias("rating_score"),
        F.round("growth_score", 4).alias("growth_score"),
        threshold_label(F.col("_composite"), schemas.SELLER_BANDS, schemas.SELLER_DEFAULT_BAND).alias("segment_label"),
    )


def _rfm_exact(tx: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per buyer: recency, frequency and the exact decimal ``_monetary``."""
    tx = _as_of_filter(tx, as_of)
    completed = tx.filter(_completed())
    ref = reference_dates(completed).select("ref_date", "cutoff")
    d = F.col("order_date")
    recent = d >= F.col("cutoff")
    rows = completed.filter(F.col("buyer_id").isNotNull() & d.isNotNull()).crossJoin(F.broadcast(ref))
    agg = rows.groupBy("buyer_id").agg(
        F.max(d).alias("_last"),
        F.first("ref_date").alias("_ref"),
        F.count_if(recent).alias("frequency"),
        F.coalesce(F.sum(F.when(recent, F.col("total_amount"))), F.lit(0).cast("decimal(22,2)")).alias("_monetary"),
    )
    return agg.select(
        F.col("buyer_id").alias("user_id"),
        F.datediff(F.col("_ref"), F.col("_last")).cast("long").alias("recency_days"),
        F.col("frequency").cast("long"),
        F.col("_monetary").cast("decimal(22,2)"),
    )


def rfm_features(tx: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Per buyer with a completed dated order: recency, 90-day frequency and spend."""
    return _rfm_exact(tx, as_of).select(
        "user_id", "recency_days", "frequency", F.col("_monetary").cast("double").alias("monetary")
    )


def rfm_scores(features: DataFrame, by: str | None = None) -> DataFrame:
    """Standardised recency, frequency and monetary and ``rfm_score = -r + f + m``.

    Extra columns of ``features`` are kept.  With ``by``, buyers are compared
    within each of its few values.
    """
    scaled = zscore_scale(
        features, {"recency_days": "r_scaled", "frequency": "f_scaled", "monetary": "m_scaled"}, by
    )
    return scaled.withColumn("rfm_score", -F.col("r_scaled") + F.col("f_scaled") + F.col("m_scaled"))


def segment_name(cluster: Column, labels: list[str]) -> Column:
    expr = F.lit(None).cast("string")
    for i, label in reversed(list(enumerate(labels))):
        expr = F.when(cluster == i, F.lit(label)).otherwise(expr)
    return expr


class TooFewBuyers(ValueError):
    """Raised when segmentation gets fewer buyers than segments."""


def _rfm_quartiles(scored: DataFrame, out: str) -> DataFrame:
    k = len(schemas.BUYER_SEGMENT_LABELS)
    try:
        return quantile_bucket(scored, [F.col("rfm_score").desc(), F.col("user_id").asc()], k, out=out, min_rows=k)
    except ValueError as err:
        raise TooFewBuyers(f"segmentation needs at least {k} buyers: {err}") from err


def user_segments(tx: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Buyers split into four equal-sized RFM groups, best first.

    Ordered by ``rfm_score`` descending, ties by ``user_id``; the exact
    distributed quantile split of :func:`quantile_bucket` replaces a global
    single-partition ``ntile``.  Fails with fewer than four buyers.
    """
    scored = rfm_scores(rfm_features(tx, as_of))
    bucketed = _rfm_quartiles(scored, "cluster_id")
    return bucketed.select(
        "user_id",
        "recency_days",
        "frequency",
        F.round("monetary", 2).alias("monetary"),
        F.col("cluster_id").cast("long"),
        segment_name(F.col("cluster_id"), schemas.BUYER_SEGMENT_LABELS).alias("segment_label"),
    )


def buyer_kmeans_segments(tx: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Four k-means clusters on standardised RFM values, labelled best first.

    Lloyd's algorithm starts from the equal-sized RFM quartiles, so its total
    within-cluster distance never exceeds theirs.  Clusters are numbered by
    the mean ``rfm_score`` of their members, highest first.
    """
    k = len(schemas.BUYER_SEGMENT_LABELS)
    start = _rfm_quartiles(rfm_scores(rfm_features(tx, as_of)), "_start")
    points = start.select("user_id", "r_scaled", "f_scaled", "m_scaled", "rfm_score", "_start")
    clustered = kmeans_from_partition(points, ["r_scaled", "f_scaled", "m_scaled"], k, "_start", out="_cluster")
    order = clustered.groupBy("_cluster").agg(F.avg("rfm_score").alias("_mean"))
    # At most k rows: numbering them in one partition is bounded work.
    numbered = order.select(
        "_cluster",
        (F.row_number().over(Window.orderBy(F.col("_mean").desc(), F.col("_cluster").asc())) - 1).alias("cluster_id"),
    )
    return clustered.join(F.broadcast(numbered), "_cluster").select(
        "user_id",
        F.col("cluster_id").cast("long"),
        segment_name(F.col("cluster_id"), schemas.BUYER_SEGMENT_LABELS).alias("segment_label"),
    )


def recommend(df: DataFrame, by: str, key: str, segment: str | None = None, limit: int = 20, cap: int = 100) -> DataFrame:
    """Top rows by ``by`` (ties by ``key``), optionally within one segment label.

    The requested limit is capped at ``cap``.
    """
    n = max(0, min(int(limit), cap))
    rows = df if segment is None else df.filter(F.col("segment_label") == F.lit(segment))
    return rows.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc()).limit(n)


def recommend_sellers(scores: DataFrame, segment: str | None = None, limit: int = 20) -> DataFrame:
    """Best sellers by composite score."""
    return recommend(scores, "composite_score", "seller_id", segment, limit)


def recommend_users(segments: DataFrame, segment: str | None = None, limit: int = 20) -> DataFrame:
    """Highest-spending buyers."""
    return recommend(segments, "monetary", "user_id", segment, limit)


def segment_summary(df: DataFrame, measure: str, out: str) -> DataFrame:
    """Rows and mean ``measure`` per ``segment_label``, best mean first."""
    return (
        df.groupBy("segment_label")
        .agg(F.count(F.lit(1)).cast("long").alias("count"), F.avg(measure).alias(out))
        .orderBy(F.col(out).desc_nulls_last(), F.col("segment_label").asc_nulls_last())
    )


def seller_segment_summary(scores: DataFrame) -> DataFrame:
    return segment_summary(scores, "composite_score", "avg_score")


def user_segment_summary(segments: DataFrame) -> DataFrame:
    return segment_summary(segments, "monetary", "avg_monetary")


def segment_distribution(df: DataFrame) -> DataFrame:
    """Rows per segment label, sorted by label."""
    return df.groupBy("segment_label").count().orderBy("segment_label")


def tier_performance(scores: DataFrame, seller_view: DataFrame) -> DataFrame:
    """Per seller tier: sellers, completed revenue and orders, mean score and the band mix.

    Shows whether the tier a seller holds tracks how it performs.
    """
    sales = seller_view.select("seller_id", "total_transactions", "total_revenue")
    joined = scores.select("seller_id", "tier", "composite_score", "segment_label").join(sales, "seller_id", "left")
    bands = [label for label, _ in schemas.SELLER_BANDS] + [schemas.SELLER_DEFAULT_BAND]
    return joined.groupBy("tier").agg(
        F.count(F.lit(1)).cast("long").alias("sellers"),
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(32,2)").alias("completed_revenue"),
        F.coalesce(F.sum("total_transactions"), F.lit(0)).cast("long").alias("completed_orders"),
        F.avg("composite_score").alias("avg_composite_score"),
        *[F.count_if(F.col("segment_label") == F.lit(b)).cast("long").alias(f"{b.lower()}_sellers") for b in bands],
    ).orderBy(F.col("completed_revenue").desc(), F.col("tier").asc_nulls_last())
