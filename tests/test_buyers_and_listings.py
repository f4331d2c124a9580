"""Segments by month, products bought together and seller listings on rows whose answers are known."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import baskets, listings, migration, scoring
from marketlens.plans import jobs


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_each_month_is_segmented_as_if_it_were_the_last(spark, request, folder):
    tx = jobs.cleaned(spark, request.getfixturevalue(folder), "transactions").cache()
    got: dict[dt.date, dict] = {}
    for r in migration.monthly_segments(tx).collect():
        got.setdefault(r.month, {})[r.user_id] = (r.recency_days, r.frequency, float(r.monetary), r.segment_label)
    ends = [r.month for r in tx.filter("status = 'COMPLETED' and order_date is not null").select(F.trunc("order_date", "month").alias("month")).distinct().collect()]
    assert got
    for month in ends:
        known = tx.filter(F.col("order_date") <= F.last_day(F.lit(month)))
        try:
            expected = {r.user_id: (r.recency_days, r.frequency, r.monetary, r.segment_label) for r in scoring.user_segments(known).collect()}
        except scoring.TooFewBuyers:
            expected = None
        assert got.get(month) == expected


def test_migration_follows_every_buyer(spark, odd_dir):
    rows = jobs.buyer_segment_migration(spark, odd_dir).collect()
    months = sorted({r.month for r in rows})
    into = lambda m: {s: sum(r.buyers for r in rows if r.month == m and r.to_segment == s) for s in {r.to_segment for r in rows}}
    out_of = lambda m: {s: sum(r.buyers for r in rows if r.month == m and r.from_segment == s) for s in {r.to_segment for r in rows}}
    assert len(months) > 1 and all(into(a) == out_of(b) for a, b in zip(months, months[1:]))
    assert into(months[-1]) == {r.segment_label: r["count"] for r in scoring.segment_distribution(jobs.user_segments(spark, odd_dir)).collect()}


def test_a_reseller_of_everything_counts_like_any_buyer(spark):
    rows = [("reseller", f"p{n}") for n in range(3000)] + [("other", f"p{n}") for n in range(5)] + [("third", "p1"), ("third", "p3"), ("third", "p3")]
    tx = spark.createDataFrame([(*r, "COMPLETED") for r in rows], "buyer_id string, product_id string, status string")
    assert [tuple(r) for r in baskets.products_bought_together(tx, 3).collect()] == [("p1", "p3", 3, 3, 3, 1.0)]
    assert baskets.products_bought_together(tx, 2).count() == 10
    assert baskets.products_bought_together(tx.filter("buyer_id != 'reseller'"), 1).count() == 10
    assert baskets.products_bought_together(tx.limit(0), 3).count() == 0


def test_sales_go_to_the_listing_of_their_day(spark):
    seller = lambda tier, joined, name="n": ("s", name, tier, "P", joined, "1", "4.5", "yes")
    raw = spark.createDataFrame(
        [seller("gold", "2026-02-01"), seller("silver", "2026-01-01"), seller("silver", "2026-02-01", "m"), seller("gold", None), seller("none", "2026-03-01")],
        ", ".join(f"{c} string" for c in ("seller_id", "seller_name", "tier", "province", "join_date", "total_products", "rating", "is_official")))
    days = ["2025-12-31", "2026-01-01", "2026-01-31", "2026-02-01", None]
    tx = spark.createDataFrame([("s", d, "COMPLETED", 2) for d in days] + [("s", "2026-01-05", "PENDING", 2)], "seller_id string, day string, status string, amount int").select(
        "seller_id", F.col("day").cast("date").alias("order_date"), "status", F.col("amount").cast("decimal(12,2)").alias("total_amount"))
    got = sorted((str(r.valid_from), str(r.valid_to), r.tier, r.orders, int(r.revenue)) for r in listings.seller_tier_history(raw, tx).collect())
    assert got == [("2026-01-01", "2026-01-31", "SILVER", 2, 4), ("2026-02-01", "None", "SILVER", 1, 2)]
