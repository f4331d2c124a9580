"""The history of re-listed sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators import cleaning


def seller_listings(raw: DataFrame) -> DataFrame:
    """Valid, dated listings of the raw seller feed: one per seller and join date, the one that cleaning prefers.

    A listing holds from ``valid_from`` until the day before the seller's next
    one; ``valid_to`` is null for the latest.
    """
    rules = cleaning.SELLER_RULES
    dated = cleaning.valid_rows(cleaning.normalize(raw, rules), rules).filter("join_date is not null")
    listed = cleaning.dedup_by_key(dated, [rules.key, "join_date"], rules.tie_breakers())
    following = F.lead("join_date").over(Window.partitionBy("seller_id").orderBy("join_date"))
    return listed.select("seller_id", F.col("join_date").alias("valid_from"), F.date_sub(following, 1).alias("valid_to"), "tier")


def seller_tier_history(raw_sellers: DataFrame, tx: DataFrame) -> DataFrame:
    """Completed orders and revenue of each listing, by order date.

    Sales without a date or before the seller's first listing count nowhere.
    They are added up per seller and day first, so a busy seller sends as many
    rows to the join as there are days.
    """
    daily = tx.filter("status = 'COMPLETED' and order_date is not null").groupBy(F.col("seller_id").alias("sold_by"), "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    within = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    sold = seller_listings(raw_sellers).join(daily, (F.col("seller_id") == F.col("sold_by")) & within, "left")
    return sold.groupBy("seller_id", "valid_from", "valid_to", "tier").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
