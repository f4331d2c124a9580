"""Small worked cases: every input row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import cleaning, funnels, reports, scoring
from marketlens.streaming import decode, metrics, store

TX_COLS = schemas.TRANSACTION_COLUMNS


def _tx(spark, rows):
    full = []
    for tid, date, seller, buyer, province, amount, status in rows:
        full.append((tid, date, seller, buyer, "p1", "FOOD", province, "1", amount, amount, "COD", status,
                     f"{date}T10:00:00"))
    raw = spark.createDataFrame(full, schemas.RAW_TRANSACTIONS)
    return cleaning.typed_columns(cleaning.clean_transactions(raw), cleaning.TRANSACTION_RULES)


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales: three sellers, four buyers, six orders.
    tx = _tx(spark, [
        ("t1", "2024-03-15", "s1", "b1", "BANTEN", "300", "COMPLETED"),
        ("t2", "2024-02-10", "s1", "b2", "BANTEN", "100", "COMPLETED"),
        ("t3", "2024-02-20", "s2", "b3", "JAWA BARAT", "200", "COMPLETED"),
        ("t4", "2024-03-20", "s2", "b3", "BANTEN", "50", "CANCELLED"),
        ("t5", "2023-11-01", "s2", "b4", "JAWA BARAT", "80", "COMPLETED"),
        ("t6", "2024-03-01", "s2", "b1", "JAWA BARAT", "70", "PENDING"),
    ])
    sellers_raw = spark.createDataFrame([
        ("s1", "Seller One", "GOLD", "BANTEN", "2023-01-01", "10", "5.00", "true"),
        ("s2", "Seller Two", "SILVER", "BANTEN", "2023-01-01", "10", "3.00", "false"),
        ("s3", "Seller Three", "BRONZE", "BANTEN", "2023-01-01", "10", "1.00", "no"),
    ], schemas.RAW_SELLERS)
    sellers = cleaning.typed_columns(cleaning.clean_sellers(sellers_raw), cleaning.SELLER_RULES)
    sh_raw = spark.createDataFrame([
        ("h1", "t1", "JNE", "BANTEN", "BANTEN", "1.0", "10", "2024-03-16", "2024-03-18", "2024-03-18", "DELIVERED"),
        ("h2", "t1", "JNE", "BANTEN", "BANTEN", "1.0", "15", "2024-03-16", "2024-03-18", "2024-03-19", "DELIVERED"),
    ], schemas.RAW_SHIPMENTS)
    sh = cleaning.typed_columns(cleaning.clean_shipments(sh_raw), cleaning.SHIPMENT_RULES)
    return tx, sellers, sh


def test_province_share_totals_under_100(sales):
    tx, _, _ = sales
    got = {r["province"]: r["gmv_percentage"] for r in reports.province_share(tx).collect()}
    assert got == {"BANTEN": 50.0, "JAWA BARAT": 35.0}


def test_daily_summary_counts_each_shipment(sales):
    tx, _, sh = sales
    row = reports.daily_summary(tx, sh).filter(F.col("order_date") == dt.date(2024, 3, 15)).first()
    assert row["order_count"] == 1
    assert row["gmv"] == Decimal("600.00")
    assert row["avg_delivery_days"] == 2.5
    assert row["total_shipping_cost"] == Decimal("25.00")


def test_seller_scores(sales):
    tx, sellers, _ = sales
    feats = {r["seller_id"]: r for r in scoring.seller_features(tx, sellers).collect()}
    assert [feats[s]["growth_rate"] for s in ("s1", "s2", "s3")] == [2.0, 0.0, 0.0]
    scores = {r["seller_id"]: (r["composite_score"], r["segment_label"]) for r in scoring.seller_scores(scoring.seller_features(tx, sellers)).collect()}
    assert scores["s1"] == (1.0, "TOP")
    assert scores["s2"][1] == "STABLE" and abs(scores["s2"][0] - 0.45) < 1e-9
    assert scores["s3"] == (0.0, "AT_RISK")


def test_user_segments(sales):
    tx, _, _ = sales
    rows = {r["user_id"]: (r["recency_days"], r["frequency"], r["monetary"], r["segment_label"])
            for r in scoring.user_segments(tx).collect()}
    assert rows == {
        "b1": (0, 1, 300.0, "CHAMPION"),
        "b3": (24, 1, 200.0, "LOYAL"),
        "b2": (34, 1, 100.0, "AT_RISK"),
        "b4": (135, 0, 0.0, "DORMANT"),
    }


def test_segmentation_needs_four_buyers(spark):
    tx = _tx(spark, [("t1", "2024-03-15", "s1", "b1", "X", "10", "COMPLETED")])
    with pytest.raises(scoring.TooFewBuyers):
        scoring.user_segments(tx)


@pytest.fixture(scope="module")
def clicks(spark):
    # Made-up clickstream of two users on one day.
    rows = [
        ("e1", "u1", "PAGE_VIEW", "2024-06-15T10:00:00", "WEB", "x1", "p", 5.0),
        ("e2", "u1", "PAGE_VIEW", "2024-06-15T10:05:00", "WEB", "x2", "p", 0.0),
        ("e3", "u1", "ADD_TO_CART", "2024-06-15T10:10:00", "WEB", "x2", "p", 0.0),
        ("e4", "u2", "PURCHASE", "2024-06-15T10:20:00", "WEB", "x3", "p", 100.75),
    ]
    return spark.createDataFrame(rows, schemas.USER_EVENTS)


def test_session_funnel(clicks):
    r = funnels.session_funnel(clicks).first()
    assert (r["page_views"], r["add_to_cart"], r["checkouts"], r["purchases"]) == (2, 1, 0, 1)
    assert (r["view_to_cart_pct"], r["cart_to_checkout_pct"], r["checkout_to_purchase_pct"], r["overall_conversion_pct"]) == (50.0, 0.0, None, 50.0)


def test_user_funnel(clicks):
    r = funnels.user_funnel(funnels.funnel_stage_counts(clicks, "2024-06-15")).first()
    assert (r["page_views"], r["add_to_cart"], r["checkouts"], r["purchases"]) == (1, 1, 0, 1)
    assert (r["view_to_cart_pct"], r["cart_to_checkout_pct"], r["checkout_to_purchase_pct"], r["overall_conversion_pct"]) == (100.0, 0.0, 0.0, 100.0)


def test_user_funnel_rates_round_half_up(spark):
    counts = spark.createDataFrame(
        [("PAGE_VIEW", 5000, 1), ("ADD_TO_CART", 1200, 1), ("CHECKOUT", 400, 1), ("PURCHASE", 150, 1)],
        "event_type string, users long, events long",
    )
    r = funnels.user_funnel(counts).first()
    assert (r["view_to_cart_pct"], r["cart_to_checkout_pct"], r["checkout_to_purchase_pct"], r["overall_conversion_pct"]) == (24.0, 33.33, 37.5, 3.0)
    half = spark.createDataFrame([("PAGE_VIEW", 8, 1), ("ADD_TO_CART", 1, 1)], "event_type string, users long, events long")
    assert funnels.user_funnel(half).first()["view_to_cart_pct"] == 12.5
    third = spark.createDataFrame([("PAGE_VIEW", 800, 1), ("ADD_TO_CART", 25, 1)], "event_type string, users long, events long")
    assert funnels.user_funnel(third).first()["view_to_cart_pct"] == 3.13


def _records(spark, payloads):
    import base64
    import json

    rows = []
    for i, p in enumerate(payloads):
        data = p if isinstance(p, str) else base64.b64encode(json.dumps(p).encode()).decode()
        rows.append((f"{i:05d}", "k", dt.datetime(2024, 6, 15, 12, 0, 0), data))
    return spark.createDataFrame(rows, schemas.STREAM_RECORDS)


def test_stream_hour_metrics(spark):
    # Made-up stream payloads.
    recs = _records(spark, [
        {"event_type": "PAGE_VIEW", "event_timestamp": "2024-06-15T10:00:00", "amount": 5, "user_id": "u1"},
        {"event_type": "PAGE_VIEW", "event_timestamp": "2024-06-15T10:05:00", "amount": 0, "user_id": "u1"},
        {"event_type": "ADD_TO_CART", "event_timestamp": "2024-06-15T10:10:00", "amount": 0, "user_id": "u1"},
        {"event_type": "PURCHASE", "event_timestamp": "2024-06-15T10:20:00", "amount": "100.75", "user_id": "u2"},
        {"event_type": "PAGE_VIEW", "event_timestamp": "2024-06-15T23:30:00+07:00", "amount": None},
    ])
    events = decode.decode_stream_events(recs)
    p = metrics.hourly_purchase_metrics(events).first()
    assert (p["event_hour"], p["gmv"], p["order_count"]) == ("10", Decimal("100.75"), 1)
    act = {r["event_hour"]: r["active_users"] for r in metrics.hourly_activity(events).collect()}
    assert act == {"10": 4, "23": 1}
    store_rows = spark.createDataFrame(
        [("METRIC#2024-06-15#10", "GMV", Decimal("100.75"), dt.datetime(2024, 6, 15), 0)], schemas.METRIC_ITEMS
    )
    assert store.realtime_metrics(store_rows, "2024-06-15", "10").first()["gmv"] == 100


def test_dead_letter_reasons(spark):
    import base64

    # Made-up broken payloads, one per reason.
    recs = _records(spark, [
        "!!not base64!!",
        base64.b64encode(b"\xff\xfe\x00garbage").decode(),
        base64.b64encode(b"event=PURCHASE").decode(),
        base64.b64encode(b'{"event_type": "PAGE_VIEW"} trailing').decode(),
        base64.b64encode(b'{"event_timestamp": "yesterday"}').decode(),
        base64.b64encode(b'{"amount": "abc"}').decode(),
        base64.b64encode(b'{"amount": null, "event_timestamp": null}').decode(),
    ])
    reasons = [r["reason"] for r in decode.stream_dead_letters(recs).orderBy("sequence_number").collect()]
    assert reasons == ["not_base64", "not_utf8", "not_json", "not_json", "bad_timestamp", "bad_amount"]
    ok = decode.decode_stream_events(recs).first()
    assert (ok["event_type"], ok["user_id"], ok["amount"], ok["event_ts"]) == (
        "UNKNOWN", "unknown", Decimal("0.00"), dt.datetime(2024, 6, 15, 12, 0, 0))


def test_dirty_cleaning_values(spark):
    # Made-up dirty seller and transaction rows.
    sellers = spark.createDataFrame([
        ("a", "A", "gold", "x", "2024-01-01", "1", "0.995", " YES "),
        ("b", "B", "GOLD", "x", "2024-01-01", "1", "5.004", "1"),
        ("c", "C", "GOLD", "x", "2024-01-01", "1", "0.99", "y"),
        ("d", "D", "GOLD", "x", "2024-01-01", "1", "10.00", None),
        ("e", "E", "DIAMOND", "x", "2024-01-01", "1", "4.00", "true"),
    ], schemas.RAW_SELLERS)
    got = {r["seller_id"]: (r["rating"], r["is_official"]) for r in cleaning.clean_sellers(sellers).collect()}
    assert got == {"a": (Decimal("1.00"), True), "b": (Decimal("5.00"), True)}
    tx = spark.createDataFrame([
        ("t1", "2024-02-30", "s", "b", "p", "food", "x", "3.7", "1", " 10 ", "COD", " completed ", "2024-01-01 10:00:00"),
        ("t2", "2024-1-5", "s", "b", "p", "FOOD", "x", "1", "1", "0.004", "COD", "COMPLETED", "2024-01-01T10:00:00"),
        ("t3", "2024-01-05", "s", "b", "p", "FOOD", "x", "1", "1", "5", "COD", "COMPLETED\t", "2024-01-01T10:00:00"),
        ("t4", "2024-01-05", "s", "b", "p", "FOOD", "x", "1", "1", "abc", "COD", "COMPLETED", "2024-01-01T10:00:00"),
        ("t4", "2024-01-06", "s", "b", "p", "FOOD", "x", "1", "1", "7", "COD", "COMPLETED", "2024-01-01T09:00:00"),
    ], schemas.RAW_TRANSACTIONS)
    rows = {r["transaction_id"]: r for r in cleaning.clean_transactions(tx).collect()}
    assert set(rows) == {"t1", "t4"}
    assert rows["t1"]["order_date"] is None and rows["t1"]["quantity"] is None
    assert rows["t1"]["status"] == "COMPLETED" and rows["t1"]["category"] == "FOOD"
    assert rows["t1"]["_year"] is None
    assert rows["t4"]["total_amount"] == Decimal("7.00")
