"""Stream metrics, the metric store and the writing jobs, checked against plain Python or round trips."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans import batch, jobs
from tests.compare import assert_same_rows, duckdb_rows
from tests.test_brute_force import _decode, _rows

FOLDERS = ["sf0.01", "odd"]


def _dir(request, folder):
    return request.getfixturevalue("data_dir" if folder == "sf0.01" else "odd_dir")


def _events(d):
    recs = {r["sequence_number"]: r for r in _rows(f"{d}/stream_records.parquet")}
    out = []
    for r in recs.values():
        ev, _ = _decode(r)
        if ev is not None:
            out.append(dict(zip(["sequence_number", "arrival_ts", "event_type", "user_id", "amount", "event_ts",
                                 "event_date", "event_hour"], ev)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_hourly_metrics_match_python(spark, request, folder):
    d = _dir(request, folder)
    events = _events(d)
    gmv, orders, activity, users, late = {}, {}, {}, {}, {}
    for e in events:
        h = (e["event_date"], e["event_hour"])
        activity[h] = activity.get(h, 0) + 1
        users.setdefault(h, set()).add(e["user_id"])
        if e["event_type"] == "PURCHASE":
            gmv[h] = gmv.get(h, Decimal(0)) + e["amount"]
            orders[h] = orders.get(h, 0) + 1
        delay = int((e["arrival_ts"] - e["event_ts"]).total_seconds())
        if delay > 3600:
            n, m = late.get(h, (0, None))
            late[h] = (n + 1, delay if m is None else max(m, delay))
    assert_same_rows([tuple(r) for r in jobs.hourly_purchase_metrics(spark, d).collect()],
                     [(*h, gmv[h], orders[h]) for h in gmv], "hourly_purchase_metrics")
    assert_same_rows([tuple(r) for r in jobs.hourly_activity(spark, d).collect()],
                     [(*h, n) for h, n in activity.items()], "hourly_activity")
    assert_same_rows([tuple(r) for r in jobs.hourly_unique_users_exact(spark, d).collect()],
                     [(*h, len(u)) for h, u in users.items()], "hourly_unique_users_exact")
    assert_same_rows([tuple(r) for r in jobs.late_stream_events(spark, d).collect()],
                     [(*h, n, m) for h, (n, m) in late.items()], "late_stream_events")


def _expected_store(d):
    items = {}
    for r in _rows(f"{d}/metric_items.parquet"):
        items[(r["pk"], r["sk"])] = r["value"]
    totals = {}
    for e in _events(d):
        pk = f"METRIC#{e['event_date']}#{e['event_hour']}"
        totals[(pk, "ACTIVE_USERS")] = totals.get((pk, "ACTIVE_USERS"), 0) + 1
        if e["event_type"] == "PURCHASE":
            totals[(pk, "GMV")] = totals.get((pk, "GMV"), Decimal(0)) + e["amount"]
            totals[(pk, "ORDER_COUNT")] = totals.get((pk, "ORDER_COUNT"), 0) + 1
    store = dict(items)
    for k, v in totals.items():
        store[k] = store.get(k, Decimal(0)) + Decimal(v)
    return store


def test_metric_store_serving_matches_python(spark, odd_dir):
    expected = _expected_store(odd_dir)
    got = jobs.stream_hourly_metrics(spark, odd_dir).collect()
    assert_same_rows([(r["pk"], r["sk"], r["value"]) for r in got], [(*k, v) for k, v in expected.items()], "store")
    for r in got:
        assert r["ttl"] > 0 and r["last_updated"] is not None
    rt = jobs.realtime_metrics(spark, odd_dir, date="2026-06-24", hour="10").first()
    pk = "METRIC#2026-06-24#10"
    assert (rt["gmv"], rt["order_count"], rt["active_users"]) == tuple(
        int(expected.get((pk, sk), 0)) for sk in ("GMV", "ORDER_COUNT", "ACTIVE_USERS"))
    board = {(r["metric_date"], r["metric_hour"]): (r["gmv"], r["order_count"], r["active_users"])
             for r in jobs.hourly_metrics_board(spark, odd_dir).collect()}
    pks = {k[0] for k in expected}
    assert len(board) == len(pks)
    for p in pks:
        _, day, hour = p.split("#")
        assert board[(day, hour)] == tuple(expected.get((p, sk), Decimal("0.00")) for sk in ("GMV", "ORDER_COUNT", "ACTIVE_USERS"))


def test_warehouse_staging_load(spark, odd_dir):
    status = {r["table_name"]: (r["status"], r["rows_loaded"]) for r in jobs.warehouse_staging_load(spark, odd_dir).collect()}
    tx = jobs.cleaned(spark, odd_dir, "transactions")
    has_null = tx.filter(F.col("order_date").isNull() | F.col("transaction_id").isNull()).count() > 0
    assert status["transactions"] == (("FAILED", 0) if has_null else ("FINISHED", tx.count()))
    assert status["shipments"] == ("FINISHED", jobs.cleaned(spark, odd_dir, "shipments").count())
    assert status["sellers"] == ("FINISHED", jobs.cleaned(spark, odd_dir, "sellers").count())
    assert spark.table("staging.sellers").count() == status["sellers"][1]
    again = {r["table_name"]: r for r in jobs.warehouse_staging_load(spark, odd_dir, mode="append").collect()}
    assert again["sellers"]["rows_loaded"] == status["sellers"][1]


def test_staging_load_goes_on_after_an_unreadable_table(spark, odd_dir, caplog):
    from marketlens.plans.warehouse import Warehouse
    from marketlens.session import run_dir

    frames = {"shipments": spark.range(3), "sellers": jobs.cleaned(spark, odd_dir, "sellers")}
    status = {r["table_name"]: r["status"] for r in Warehouse(spark, run_dir(spark, "unreadable")).staging_load(frames).collect()}
    assert status == {"shipments": "FAILED", "sellers": "FINISHED"}
    assert "staging load of shipments failed" in caplog.text


def test_score_tables_publish_counts(spark, data_dir):
    got = {r["tbl"]: r["cnt"] for r in jobs.score_tables_publish(spark, data_dir).collect()}
    assert got == {"seller_scores": jobs.seller_features(spark, data_dir).count(),
                   "user_segments": jobs.rfm_features(spark, data_dir).count()}
    assert spark.table("analytics.seller_scores").count() == got["seller_scores"]


def test_raw_feed_catalog_registers_queryable_tables(spark, odd_dir):
    listing = jobs.raw_feed_catalog(spark, odd_dir).collect()
    tables = {r["table_name"]: r["row_count"] for r in listing}
    for name, n in tables.items():
        assert spark.table(f"raw.{name}").count() == n
        assert n == duckdb_rows(odd_dir, f"SELECT count(*) FROM {name}")[0][0]
    assert {r["column_name"] for r in listing if r["table_name"] == "raw_transactions"} >= {"transaction_id", "status"}


def test_nightly_batch_run_counts_and_resume(spark, odd_dir, caplog):
    from marketlens.session import run_dir

    caplog.set_level("INFO", "marketlens")
    root = run_dir(spark, "nightly-test")
    first = {r["table_name"]: r["row_count"] for r in batch.nightly_batch_run(spark, odd_dir, root).collect()}
    assert first["transactions"] == jobs.cleaned(spark, odd_dir, "transactions").count()
    assert first["sellers"] == jobs.cleaned(spark, odd_dir, "sellers").count()
    assert first["user_segments"] == jobs.rfm_features(spark, odd_dir).count()
    assert first["daily_summary"] == jobs.daily_summary_refresh(spark, odd_dir).count()
    assert "seller_scores: " in caplog.text and "user_segments: " in caplog.text
    # A rerun of the same run resumes: every step is complete, nothing is duplicated.
    again = {r["table_name"]: r["row_count"] for r in batch.nightly_batch_run(spark, odd_dir, root).collect()}
    assert again == first


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_feed_outputs_match_sql(spark, request, folder):
    from marketlens.sql import read_sql

    d = _dir(request, folder)
    for feed, sql_name, date_col in (("transactions", "cleaned_transactions", "order_date"),
                                     ("shipments", "cleaned_shipments", "pickup_date"),
                                     ("sellers", "cleaned_sellers", "join_date")):
        job = getattr(jobs, f"clean_{feed}_feed")
        out = job(spark, d).drop("etl_timestamp")
        assert out.filter(F.col("data_source") != "batch_upload").count() == 0
        got = [tuple(r) for r in out.drop("data_source").collect()]
        sql = (f"SELECT *, year({date_col}), month({date_col}), day({date_col}) FROM ("
               f"{read_sql(sql_name).split(chr(10), 2)[2]})")
        assert_same_rows(got, duckdb_rows(d, sql), feed)
