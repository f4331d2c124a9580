"""Products that the same buyers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def products_bought_together(tx: DataFrame, min_buyers: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` buyers both bought, at any time.

    ``lift`` says how many times more buyers have both than if products were
    bought independently.  Repeated purchases change nothing.

    A buyer of very many products, such as a reseller, would list far too many
    pairs.  But the ``min_buyers - 1`` buyers with the most products can't make a
    pair on their own: pairs are listed from everyone else's products, and
    whether those few have both is looked up afterwards.
    """
    if min_buyers < 1:
        raise ValueError(f"min_buyers must be at least 1, got {min_buyers}")
    sold = tx.filter("status = 'COMPLETED' and buyer_id is not null and product_id is not null")
    bought = materialize(sold.select("buyer_id", "product_id").distinct(), "purchases")
    everyone = bought.agg(F.count_distinct("buyer_id").alias("everyone"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= min_buyers)
    likely = materialize(bought.join(buyers, "product_id"), "likely-purchases")
    busiest = likely.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "buyer_id").limit(min_buyers - 1).select("buyer_id")

    others = likely.join(F.broadcast(busiest), "buyer_id", "left_anti")
    a, b = (others.select("buyer_id", F.col("product_id").alias(f"product_{x}"), F.col("buyers").alias(f"buyers_{x}")) for x in "ab")
    pairs = a.join(b, "buyer_id").filter("product_a < product_b").groupBy("product_a", "product_b", "buyers_a", "buyers_b").agg(F.count(F.lit(1)).alias("n"))
    # At most min_buyers - 1 names per product.
    named = likely.join(F.broadcast(busiest), "buyer_id", "left_semi").groupBy("product_id").agg(F.collect_list("buyer_id").alias("by"))
    for x in "ab":
        pairs = pairs.join(named.select(F.col("product_id").alias(f"product_{x}"), F.col("by").alias(f"by_{x}")), f"product_{x}", "left")
    both = F.col("n") + F.coalesce(F.size(F.array_intersect("by_a", "by_b")), F.lit(0))
    found = pairs.withColumn("buyers_both", both.cast("long")).filter(F.col("buyers_both") >= min_buyers)
    lift = F.col("buyers_both").cast("double") * F.col("everyone") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return found.crossJoin(F.broadcast(everyone)).select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift"))
