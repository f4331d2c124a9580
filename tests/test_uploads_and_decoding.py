"""Uploads as CSV, strict decoding, and small cases worked out by hand."""

from __future__ import annotations

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import is_iso8601
from marketlens.operators import reports
from marketlens.operators.scaling import kmeans_from_partition
from marketlens.sources.catalog import register_raw_tables
from marketlens.sources.feeds import read_feed
from marketlens.streaming import decode

NAMES = [f.name for f in schemas.RAW_SELLERS.fields]


def test_catalog_reads_odd_values_at_the_end_of_a_csv(spark, tmp_path):
    path = tmp_path / "late.csv"
    path.write_text("id,quantity\n" + "".join(f"{i},{i % 9}\n" for i in range(20_000)) + "x,twelve\ny,3.5\n")
    register_raw_tables(spark, {"late_values": str(path)}, str(tmp_path))
    found = spark.sql("SELECT quantity FROM raw.late_values WHERE id IN ('x', 'y')").collect()
    assert sorted(r[0] for r in found) == ["3.5", "twelve"]


def test_csv_folder_with_reordered_and_further_columns(spark, tmp_path):
    folder = tmp_path / "sellers"
    folder.mkdir()
    header = [*reversed(NAMES), "note"]
    for k in range(2):
        (folder / f"part{k}.csv").write_text(",".join(header) + "\n" + ",".join(f"{n}{k}" for n in header) + "\n")
    got = sorted(tuple(r) for r in read_feed(spark, str(folder), schemas.RAW_SELLERS).collect())
    assert got == [tuple(f"{n}{k}" for n in NAMES) for k in range(2)]


# Payloads made up for the test, some of them broken on purpose.
PAYLOADS = [
    ('{"event_type":"PURCHASE","amount":5,"user_id":"a\tb"}', None),
    ('{"amount":1}{"amount":2}', None),
    ('{"amount":1} x }', None),
    ("{'amount':1}", None),
    ('{"amount":1,"amount":2}', None),
    ('[{"amount":1}]', None),
    ('{"event_type":"PURCHASE","amount":1234567890123456.78}', Decimal("1234567890123456.78")),
    ('{"event_type":"PURCHASE","amount":"12.5"}', Decimal("12.50")),
    (' {"event_type":null} ', Decimal("0.00")),
]


def test_payloads_decode_exactly_or_become_dead_letters(spark):
    now = dt.datetime(2026, 6, 24, 10)
    rows = [(str(k), "p", now, base64.b64encode(text.encode()).decode()) for k, (text, _) in enumerate(PAYLOADS)]
    rows.append((str(len(rows)), "p", now, base64.b64encode(b'{"amount":1}').decode() + "\n"))
    records = spark.createDataFrame(rows, schemas.STREAM_RECORDS)
    decoded = {int(r.sequence_number): r.amount for r in decode.decode_stream_events(records).collect()}
    assert decoded == {k: amount for k, (_, amount) in enumerate(PAYLOADS) if amount is not None}
    dead = {int(r.sequence_number) for r in decode.stream_dead_letters(records).collect()}
    assert dead == set(range(len(rows))) - set(decoded)


def test_timestamp_with_a_trailing_newline_is_not_iso(spark):
    df = spark.createDataFrame([("2026-06-24",), ("2026-06-24\n",), ("2026-06-24T10:00:00Z\n",)], "t string")
    assert [r[0] for r in df.select(is_iso8601(F.col("t"))).collect()] == [True, False, False]


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_kmeans_with_fewer_points_than_clusters(spark, distinct):
    points = spark.createDataFrame([(i, float(i % distinct), i % 4) for i in range(12)], "id long, x double, start int")
    got = kmeans_from_partition(points, ["x"], 4, "start").select("id", "x", "cluster").collect()
    assert sorted(r.id for r in got) == list(range(12))
    assert len({(r.x, r.cluster) for r in got}) == len({r.cluster for r in got}) == distinct


def test_sales_with_shipments_by_hand(spark):
    day = dt.date(2026, 5, 1)
    tx = spark.createDataFrame(
        [("t1", day, "COMPLETED", 10.0), ("t2", day, "PENDING", 20.0)], "transaction_id string, order_date date, status string, total_amount double")
    sh = spark.createDataFrame(
        [("s1", "t1", "X", day, None, 1.0, "PICKED_UP"), ("s2", "t1", "Y", day, day, 2.0, "DELIVERED"), ("s3", "t9", "X", day, None, 1.0, "PICKED_UP")],
        "shipment_id string, transaction_id string, courier string, pickup_date date, actual_arrival date, shipping_cost double, status string")
    got = {(r.transaction_id, r.shipment_id, r.courier, r.shipment_status) for r in reports.sales_with_shipments(tx, sh).collect()}
    assert got == {("t1", "s1", "X", "PICKED_UP"), ("t1", "s2", "Y", "DELIVERED"), ("t2", None, None, None)}


def test_courier_performance_by_hand(spark):
    d = lambda n: dt.date(2026, 5, n)
    sh = spark.createDataFrame(
        [("X", "P", "DELIVERED", d(1), d(3), d(5), Decimal("1.50")), ("X", "P", "RETURNED", d(1), d(9), d(3), Decimal("2.50")),
         ("X", "P", "PICKED_UP", d(1), d(2), None, Decimal("1.00"))],
        "courier string, dest_province string, status string, pickup_date date, estimated_arrival date, actual_arrival date, shipping_cost decimal(12,2)")
    assert [tuple(r) for r in reports.courier_delivery_performance(sh).collect()] == [("X", "P", 3, 1, 1, 3.0, 1, Decimal("5.00"))]


def test_orders_are_counted_without_copying_rows(spark):
    tx = spark.createDataFrame([], schemas.TRANSACTIONS)
    plan = reports.province_share(tx)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


def test_repeated_fields_and_numbers_as_user_ids(spark):
    # Payloads made up for the test.
    payloads = ['{"user_id": "a", "user_id": "b"}', '{"user_id": 1.0}', '{"user_id": 1}', '{"user_id": "1.0"}']
    rows = [(str(n), "k", dt.datetime(2026, 6, 25), base64.b64encode(p.encode()).decode()) for n, p in enumerate(payloads)]
    split = decode.split_records(spark.createDataFrame(rows, schemas.STREAM_RECORDS))
    assert [(r.reason, r.user_id) for r in split.orderBy("sequence_number").collect()] == [("not_json", "unknown"), (None, "1"), (None, "1"), (None, "1.0")]
