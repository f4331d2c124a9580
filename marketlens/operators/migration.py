"""How buyers move between segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.scaling import global_rank, ntile_of_rank
from marketlens.operators.scoring import LOOKBACK_DAYS, rfm_scores, segment_name

SEGMENTS = "user_id string, recency_days long, frequency long, monetary decimal(22,2), segment_label string, month date"


def monthly_features(tx: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every buyer at the end of each month with a completed order.

    All months come from one pass: a day's orders count in the few months whose
    last 90 days hold it, and the last order is carried on to later months.
    """
    completed = tx.filter("status = 'COMPLETED' and order_date is not null")
    # One row per month of the calendar.
    months = F.broadcast(completed.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.max("order_date").alias("ref_date")))
    daily = completed.filter("buyer_id is not null").groupBy(F.col("buyer_id").alias("user_id"), "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spent"))
    own = F.trunc("order_date", "month")
    reached = F.explode(F.sequence(own, F.trunc(F.date_add("order_date", LOOKBACK_DAYS), "month"), F.expr("interval 1 month")))
    recent = daily.withColumn("month", reached).join(months, "month").filter(F.datediff("ref_date", "order_date") <= LOOKBACK_DAYS)
    starts = daily.groupBy("user_id").agg(F.min(own).alias("start"))
    present = starts.join(months, F.col("month") >= F.col("start")).select("user_id", "month", "ref_date")
    folded = recent.unionByName(present, allowMissingColumns=True).groupBy("user_id", "month", "ref_date").agg(
        F.max("order_date").alias("last"), F.coalesce(F.sum("orders"), F.lit(0)).alias("frequency"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(22,2)").alias("monetary"))
    last = F.max("last").over(Window.partitionBy("user_id").orderBy("month"))
    return folded.select("month", "user_id", F.datediff("ref_date", last).cast("long").alias("recency_days"), "frequency", "monetary")


def monthly_segments(tx: DataFrame) -> DataFrame:
    """The segment of every buyer in each month, as segmenting at the end of that month gives it.

    Months with fewer buyers than segments are left out.
    """
    k = len(schemas.BUYER_SEGMENT_LABELS)
    ranked = global_rank(rfm_scores(monthly_features(tx), by="month"), [F.col("month"), F.col("rfm_score").desc(), F.col("user_id")])
    sizes = ranked.groupBy("month").agg(F.min("_rank").alias("first"), F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= k)
    group = ntile_of_rank(F.col("_rank") - F.col("first"), F.col("buyers"), k)
    return ranked.join(F.broadcast(sizes), "month").select(
        "user_id", "recency_days", "frequency", "monetary", segment_name(group, schemas.BUYER_SEGMENT_LABELS).alias("segment_label"), "month")


def segment_migration(segments: DataFrame) -> DataFrame:
    """Buyers and their spend per month, segment and segment of the month before; null for new buyers."""
    before = F.lag("segment_label").over(Window.partitionBy("user_id").orderBy("month"))
    return segments.withColumn("from_segment", before).groupBy("month", "from_segment", F.col("segment_label").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("monetary").cast("double").alias("monetary"))
