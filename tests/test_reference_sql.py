"""Each query with reference SQL returns exactly the rows its SQL states.

The SQL files (DuckDB dialect) spell out what a query returns over the raw
tables; the Spark job must agree row for row, on the sf0.01 tables and on
the small tables with odd rows.
"""

from __future__ import annotations

import pytest

from marketlens.plans import batch, jobs
from marketlens.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

PARAMS = {
    "daily_gmv": {"start_date": "2026-01-01", "end_date": "2026-06-30"},
    "sales_by_seller": {"start_date": "2026-04-01", "end_date": "2026-06-30"},
    "funnel_stage_counts": {"date": "2026-06-27", "platform": "ALL"},
    "sales_by_dimension": {"start_date": "2026-01-01", "end_date": "2026-06-30", "group_by": "province"},
    "metric_expiry": {"now": "2026-06-23T12:00:00Z"},
    "recommend_sellers": {"segment": None, "limit": 20},
    "recommend_users": {"segment": "LOYAL", "limit": 20},
    "user_funnel": {"date": "2026-06-27", "platform": "ALL"},
    "realtime_metrics": {"date": "2026-06-24", "hour": "10"},
}
ORDERED = {"daily_gmv", "category_performance", "province_share", "session_funnel", "funnel_stage_counts",
           "top_sellers", "sales_by_seller", "sales_by_dimension", "user_segment_summary",
           "recommend_sellers", "seller_segment_summary", "recommend_users",
           "seller_tier_performance", "dead_letter_summary"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_matches_reference_sql(spark, data_dir, odd_dir, name, folder):
    d = data_dir if folder == "sf0.01" else odd_dir
    job = getattr(jobs, name) if hasattr(jobs, name) else getattr(batch, name)
    result = job(spark, d, **PARAMS.get(name, {}))
    actual = [tuple(r) for r in result.collect()]
    expected = duckdb_rows(d, oracle_queries()[name])
    assert_same_rows(actual, expected, name)
    if name in ORDERED:
        from tests.compare import norm

        assert [tuple(norm(v) for v in r) for r in actual] == [tuple(norm(v) for v in r) for r in expected]
