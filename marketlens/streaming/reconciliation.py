"""Hourly totals of the live metric store beside those of the cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.streaming.decode import utc_date_text, utc_hour_text


def live_batch_reconciliation(board: DataFrame, tx: DataFrame) -> DataFrame:
    """GMV and orders per hour on both sides, and how far they are apart, to find lost or double-counted records.

    ``board`` has one row per live hour.  Sales of every status count in the hour
    they were created, from the first to the last live hour; an hour that one
    side lacks counts 0 there.
    """
    hour = ["metric_date", "metric_hour"]
    live = board.select(*hour, F.col("gmv").alias("live_gmv"), F.col("order_count").alias("live_orders"))
    covered = live.agg(F.min(F.struct(*hour)).alias("first"), F.max(F.struct(*hour)).alias("last"))
    sales = tx.filter("created_at is not null").groupBy(
        utc_date_text(F.col("created_at")).alias("metric_date"), utc_hour_text(F.col("created_at")).alias("metric_hour")
    ).agg(F.sum("total_amount").cast("decimal(22,2)").alias("batch_gmv"), F.count(F.lit(1)).alias("batch_orders"))
    # One row: the live range.
    sales = sales.join(F.broadcast(covered), F.struct(*hour).between(F.col("first"), F.col("last"))).drop("first", "last")
    both = live.join(sales, hour, "full").fillna(0, ["batch_orders"])
    money = lambda name, kind: F.coalesce(F.col(name), F.lit(0)).cast(kind)
    both = both.select(
        *hour, money("live_gmv", "decimal(18,2)").alias("live_gmv"), money("batch_gmv", "decimal(22,2)").alias("batch_gmv"),
        money("live_orders", "decimal(18,2)").alias("live_orders"), F.col("batch_orders").cast("long").alias("batch_orders"))
    return both.select(
        *hour, "live_gmv", "batch_gmv", (F.col("live_gmv") - F.col("batch_gmv")).cast("decimal(23,2)").alias("gmv_difference"),
        "live_orders", "batch_orders", (F.col("live_orders") - F.col("batch_orders")).cast("decimal(23,2)").alias("order_difference"))
