"""Predictions of repeat orders: who gets one, what they may know, and how good they are."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketlens.operators import repeats
from marketlens.plans import jobs


def _by_hand(rows: list) -> dict[str, float]:
    """Both quality figures and their baselines, by comparing all pairs."""
    yes, no = ([r for r in rows if r.ordered is x] for x in (True, False))
    share = len(yes) / len(rows)
    rank = lambda by: sum((by(a) > by(b)) + (by(a) == by(b)) / 2 for a in yes for b in no) / (len(yes) * len(no))
    return {"ranking": rank(lambda r: r.probability), "ranking_by_orders": rank(lambda r: r.orders),
            "error": sum((r.probability - r.ordered) ** 2 for r in rows) / len(rows), "usual_error": share * (1 - share)}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_predictions_keep_up_with_their_baselines(spark, request, folder):
    tx = jobs.cleaned(spark, request.getfixturevalue(folder), "transactions").cache()
    found = repeats.buyer_repeat_prediction(tx).cache()
    sold = {(r.buyer_id, r.order_date) for r in tx.filter("status = 'COMPLETED'").collect() if r.buyer_id is not None and r.order_date}
    last = max(d for _, d in sold)
    start, rows = last - dt.timedelta(days=30), found.collect()
    again = {u for u, d in sold if d > start}
    assert {(r.as_of, r.user_id, r.ordered) for r in rows} == {(start, u, u in again) for u, d in sold if d <= start} | {(last, u, None) for u, _ in sold}
    assert len(rows) == len({(r.as_of, r.user_id) for r in rows}) and all(0 <= r.probability <= 1 for r in rows)
    quality = repeats.prediction_quality(found)
    assert quality == pytest.approx(_by_hand([r for r in rows if r.as_of == start]))
    print(folder, quality)
    assert quality["ranking"] >= 0.95 * quality["ranking_by_orders"] and quality["error"] <= 1.05 * quality["usual_error"]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "buyer_id string, day int").select("buyer_id", F.date_add(F.lit("2026-01-01").cast("date"), F.col("day")).alias("order_date"), F.lit("COMPLETED").alias("status"))


def test_regular_buyers_stand_out_and_later_days_tell_the_backtest_nothing(spark):
    rows = [(f"weekly{n}", day + n % 7) for n in range(40) for day in range(0, 119, 7)] + [(f"once{n}", n) for n in range(100)]
    found = repeats.buyer_repeat_prediction(_orders(spark, rows)).collect()
    assert all((r.probability > 0.8) == r.user_id.startswith("weekly") for r in found)
    fewer = repeats.buyer_repeat_prediction(_orders(spark, [r for r in rows if r[1] <= 88 or r == rows[0] or r[1] == max(d for _, d in rows)])).collect()
    tested = lambda rows: {r.user_id: r.probability for r in rows if r.as_of == min(x.as_of for x in rows)}
    assert tested(found) == pytest.approx(tested(fewer))


def test_predictions_work_in_a_session_that_observed_metrics(spark):
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = [(f"often{n}", day) for n in range(20) for day in range(n % 7, 119, 7)] + [(f"once{n}", n) for n in range(100)]
    found = repeats.buyer_repeat_prediction(_orders(spark, rows)).collect()
    assert {r.user_id for r in found if r.ordered is None} == {u for u, _ in rows}
    assert all((r.probability > 0.8) == r.user_id.startswith("often") for r in found)


def test_short_histories_and_none(spark):
    assert [(r.user_id, r.probability, r.ordered) for r in repeats.buyer_repeat_prediction(_orders(spark, [("u", 3), ("u", 3)])).collect()] == [("u", 0.5, None)]
    nothing = repeats.buyer_repeat_prediction(_orders(spark, []))
    assert nothing.count() == 0 and repeats.prediction_quality(nothing) is None
