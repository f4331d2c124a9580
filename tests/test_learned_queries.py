"""Forecasts and recommendations: what they return, what they may know, and how good they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast, tastes
from marketlens.plans import jobs


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return jobs.cleaned(spark, data_dir, "transactions").cache()


def _flat_error(rows: list, sold: dict, start: dt.date) -> float:
    """Backtest error of each category's mean day over the 28 days before ``start``."""
    before = [start - dt.timedelta(days=n) for n in range(1, 29)]
    mean = {c: sum(sold.get((c, d), 0.0) for d in before) / 28 for c in {r.category for r in rows}}
    return sum(abs(mean[r.category] - float(r.actual_gmv)) for r in rows if r.actual_gmv is not None)


def test_forecast_keeps_up_with_a_flat_one(sales):
    rows = forecast.category_gmv_forecast(sales).collect()
    sold = {(r.category, r.order_date): float(r.n) for r in sales.filter("status = 'COMPLETED'").groupBy("category", "order_date").agg(F.sum("total_amount").alias("n")).collect()}
    last = max(d for _, d in sold if d)
    start = last - dt.timedelta(days=27)
    days = {start + dt.timedelta(days=n) for n in range(56)}
    assert {(r.category, r.forecast_date) for r in rows} == {(c, d) for c, when in sold if when for d in days} and len(rows) == len({c for c, d in sold if d}) * 56
    assert all(r.forecast_gmv >= 0 for r in rows)
    assert all((r.actual_gmv is None) == (r.forecast_date > last) and float(r.actual_gmv or 0) == pytest.approx(sold.get((r.category, r.forecast_date), 0.0)) for r in rows)
    assert sum(abs(r.forecast_gmv - float(r.actual_gmv)) for r in rows if r.actual_gmv is not None) <= 1.1 * _flat_error(rows, sold, start)


def test_backtest_knows_nothing_of_its_own_days(sales):
    last = sales.filter("status = 'COMPLETED'").agg(F.max("order_date")).first()[0]
    start = last - dt.timedelta(days=27)
    changed = sales.withColumn("total_amount", F.when(F.col("order_date") >= F.lit(start), F.col("total_amount") * 9).otherwise(F.col("total_amount")).cast("decimal(18,2)"))
    tested = lambda tx: {(r.category, r.forecast_date): r.forecast_gmv for r in forecast.category_gmv_forecast(tx).collect() if r.forecast_date <= last}
    assert tested(changed) == pytest.approx(tested(sales))
    assert forecast.category_gmv_forecast(sales.limit(0)).count() == 0


def test_recommended_sellers_are_new_and_hit_as_often_as_the_most_bought(spark, data_dir, sales):
    purchases = tastes.split_purchases(sales, jobs.cleaned(spark, data_dir, "sellers"))
    found = tastes.buyer_seller_recommendations(purchases.learned)
    rows, known = found.collect(), {(r.user_id, r.seller_id) for r in purchases.learned.collect()}
    assert len({(r.user_id, r.seller_id) for r in rows} - known) == len(rows)
    of: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        of.setdefault(r.user_id, []).append(r)
    assert set(of) == {u for u, _ in known}
    assert all([r["rank"] for r in own] == list(range(1, 11)) and [r.score for r in own] == sorted((r.score for r in own), reverse=True) for own in of.values())
    usual = tastes.hit_share(tastes.most_bought_sellers(purchases.learned), purchases.held_out)
    assert usual > 0 and tastes.hit_share(found, purchases.held_out) >= 0.9 * usual


def test_buyers_of_two_tastes_get_their_own_sellers(spark):
    # Half of the buyers buy from sellers a0..a29 only, half from b0..b29.
    rows = [(f"{side}{u}", f"{side}{(u * 7 + n * n) % 30:02}", dt.date(2026, 1, 1 + n)) for side in "ab" for u in range(150) for n in range(6)]
    pairs = spark.createDataFrame(rows, "user_id string, seller_id string, met date").dropDuplicates(["user_id", "seller_id"])
    got = tastes.buyer_seller_recommendations(pairs).collect()
    assert len(got) == 3000 and sum(r.user_id[0] == r.seller_id[0] for r in got) > 2900


def test_few_sellers_and_none(spark):
    pairs = spark.createDataFrame([("u", "s", None), ("u", "t", None), ("v", "t", None)], "user_id string, seller_id string, met date")
    assert [tuple(r)[:3] for r in tastes.buyer_seller_recommendations(pairs).collect()] == [("v", 1, "s")]
    assert tastes.buyer_seller_recommendations(pairs.limit(0)).count() == 0
