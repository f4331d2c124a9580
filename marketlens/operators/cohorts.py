"""Monthly cohorts of buyers, followed from their first completed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio_pct_half_up


def buyer_cohort_retention(tx: DataFrame) -> DataFrame:
    """Per cohort and month since its start: how many buyers ordered again, their orders and what they spent.

    A buyer's cohort is the month of their first completed order.  Orders
    without a date or a buyer are left out.  Sales are folded to one row per
    buyer and month first, so a busy buyer costs no more than others.
    """
    orders = tx.filter((F.col("status") == "COMPLETED") & F.col("order_date").isNotNull() & F.col("buyer_id").isNotNull())
    months = orders.groupBy("buyer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("gmv"))
    followed = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("buyer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = followed.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("orders").cast("long").alias("orders"), F.sum("gmv").cast("decimal(22,2)").alias("gmv"))
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_buyers", "orders", "gmv",
        ratio_pct_half_up(F.col("active_buyers"), F.col("cohort_size")).alias("retention_pct"))
