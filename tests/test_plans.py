"""Plans that must not send rows more often than needed."""

from __future__ import annotations

import pytest

from marketlens.operators import reports, tastes
from marketlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [jobs.category_performance, jobs.view_category_performance])
def test_categories_are_counted_without_repeating_rows(spark, odd_dir, report):
    assert "Expand" not in _plan(report(spark, odd_dir))


def test_published_categories_equal_the_report(spark, odd_dir):
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(jobs.view_category_performance(spark, odd_dir)) == rows(reports.view_category_performance(jobs.cleaned(spark, odd_dir, "transactions")))


def test_stream_payloads_are_parsed_once_a_record(spark, data_dir):
    plan = jobs.late_stream_events(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("parsejson") == 1 and plan.count("unbase64") == 1


def test_recommendations_send_no_row_for_every_place_a_buyer_looks_at(spark):
    learned = spark.createDataFrame([("u", "a"), ("u", "b"), ("v", "b"), ("w", "c")], "user_id string, seller_id string")
    found = tastes.most_bought_sellers(learned, 2)
    assert "LeftAnti" not in _plan(found) and "Window" not in _plan(found)
    assert sorted((r.user_id, r.rank, r.seller_id) for r in found.collect()) == [("u", 1, "c"), ("v", 1, "a"), ("v", 2, "c"), ("w", 1, "b"), ("w", 2, "a")]
