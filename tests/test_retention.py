"""Live metrics expire for good, for any micro-batches and after a restart."""

from __future__ import annotations

import calendar

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import jobs
from marketlens.streaming import retention, store
from tests.test_brute_force import _decode, _rows
from tests.test_carts import _record

DAY = 24 * 3600


def _expected(d: str) -> dict:
    """Final items by replaying all writes in order of time."""
    seconds = lambda ts: calendar.timegm(ts.utctimetuple())
    records = {r["sequence_number"]: r for r in _rows(f"{d}/stream_records.parquet")}.values()
    writes = {(r["pk"], r["sk"]): [(r["ttl"] - 2 * DAY, r["value"])] for r in _rows(f"{d}/metric_items.parquet")}
    for r in records:
        event, _ = _decode(r)
        if event is not None:
            _, at, kind, _, amount, _, date, hour = event
            for sk, value in [("ACTIVE_USERS", 1)] + ([("GMV", amount), ("ORDER_COUNT", 1)] if kind == "PURCHASE" else []):
                writes.setdefault((f"METRIC#{date}#{hour}", sk), []).append((seconds(at), value))
    items, clock = {}, max(seconds(r["arrival_ts"]) for r in records)
    for key, of in writes.items():
        total, last = 0, None
        for at, value in sorted(of):
            total, last = (value if last is None or at - last >= 2 * DAY else total + value), at
        if last + 2 * DAY > clock:
            items[key] = (total, last + 2 * DAY)
    return items


def _items(df) -> dict:
    rows = df.collect()
    found = {(r.pk, r.sk): (r.value, r.ttl) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_live_items_equal_a_replay(spark, request, folder):
    d = request.getfixturevalue(folder)
    expected = _expected(d)
    assert expected and _items(jobs.live_metrics_retention(spark, d)) == expected


def test_small_batches_and_a_restart_give_the_same_items(spark, odd_dir, tmp_path):
    records = jobs.stream_records(spark, odd_dir).repartitionByRange(4, "arrival_ts").withColumn("part", F.spark_partition_id()).cache()
    for part in range(4):
        # A new object each time: the stream was stopped in between.
        records.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/arrived")
        live = retention.LiveMetrics(spark, f"{tmp_path}/store", jobs.metric_items(spark, odd_dir))
        live.start(store.event_stream(spark, f"{tmp_path}/arrived/", max_files_per_trigger=1), f"{tmp_path}/checkpoint").awaitTermination()
    assert _items(live.items()) == _expected(odd_dir)


def _batch(spark, *events):
    """Made-up purchases of 5 in the first hour of a day, arriving so many seconds after 2026-06-25."""
    rows = [(*_record(n, "PURCHASE", 0)[:2], _record(n, "PURCHASE", 0)[3], at) for n, at in events]
    return spark.createDataFrame(rows, "sequence_number string, partition_key string, data string, at long").select(
        "sequence_number", "partition_key", F.timestamp_seconds(F.col("at") + 1782345600).alias("arrival_ts"), "data")


def test_expired_items_leave_storage_and_start_anew(spark, tmp_path):
    old = spark.createDataFrame([("METRIC#2026-06-01#00", "GMV", 7, None, 1782345600)], "pk string, sk string, value int, last_updated timestamp, ttl long")
    live = retention.LiveMetrics(spark, str(tmp_path), old.withColumn("value", F.col("value").cast("decimal(18,2)")))
    gmv = lambda: {k[0][7:17]: int(v[0]) for k, v in _items(live.items()).items() if k[1] == "GMV"}
    assert gmv() == {"2026-06-01": 7}
    live(_batch(spark, (1, 0), (2, 2 * DAY - 1)), 0)
    assert gmv() == {"2026-06-24": 10}
    live(_batch(spark, (3, 4 * DAY - 1)), 1)
    assert gmv() == {"2026-06-24": 5}
    live(_batch(spark, (3, 4 * DAY - 1)), 1)  # the same batch again, after a failure
    assert gmv() == {"2026-06-24": 5}
    before = live.items()
    live(_batch(spark, (4, 7 * DAY)).withColumn("data", F.lit("?")), 2)  # only tells the time
    assert gmv() == {} and before.count() == 3  # whoever read the version before still can
    live.remove_superseded()
    assert [p.name for p in (tmp_path / "items").iterdir()] == ["version=2"]
    assert spark.read.parquet(f"{tmp_path}/items").count() == 0


def test_without_records_all_items_stay(spark, odd_dir, tmp_path):
    spark.createDataFrame([], schemas.STREAM_RECORDS).write.parquet(f"{tmp_path}/stream_records.parquet")
    jobs.metric_items(spark, odd_dir).write.parquet(f"{tmp_path}/metric_items.parquet")
    assert jobs.live_metrics_retention(spark, str(tmp_path)).count() == jobs.metric_items(spark, odd_dir).select("pk", "sk").distinct().count()
