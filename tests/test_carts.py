"""Abandoned carts are the same for any micro-batches and after a restart."""

from __future__ import annotations

import base64
import datetime as dt
import json
import shutil

from marketlens import schemas
from marketlens.plans import jobs
from marketlens.streaming import carts, store
from tests.compare import as_bag


def _record(number: int, kind: str, seconds: int, user: str | None = "u") -> tuple:
    """One record, made up for the test, of an event so many seconds after midnight."""
    at = dt.datetime(2026, 6, 24) + dt.timedelta(seconds=seconds)
    payload = {"event_type": kind, "event_timestamp": at.isoformat() + "Z", "amount": 5, "user_id": user}
    return str(number), "k", dt.datetime(2026, 6, 25), base64.b64encode(json.dumps({k: v for k, v in payload.items() if v}).encode()).decode()


def test_purchases_on_the_edges_of_the_hour(spark, tmp_path):
    hour = 3600
    rows = [
        _record(1, "ADD_TO_CART", 10), _record(2, "PURCHASE", 10 + hour),  # just in time
        _record(3, "ADD_TO_CART", 3 * hour), _record(4, "PURCHASE", 4 * hour + 1),  # a second late
        _record(5, "ADD_TO_CART", 6 * hour, "v"), _record(6, "PURCHASE", 6 * hour - 1, "v"),  # bought before
        _record(7, "ADD_TO_CART", 8 * hour, "w"), _record(8, "PURCHASE", 8 * hour, "w"),  # at once
        _record(9, "ADD_TO_CART", 8 * hour, None), _record(10, "PAGE_VIEW", 10 * hour, None),
        _record(11, "ADD_TO_CART", 9 * hour, "x"), _record(12, "ADD_TO_CART", 9 * hour + 1, "x"),  # the last hour isn't over
        _record(11, "ADD_TO_CART", 9 * hour, "x"),
    ]
    spark.createDataFrame(rows, schemas.STREAM_RECORDS).write.parquet(f"{tmp_path}/stream_records.parquet")
    assert sorted(int(r.sequence_number) for r in jobs.abandoned_carts(spark, str(tmp_path)).collect()) == [3, 5, 11]


def test_single_files_and_a_restart_give_the_same_carts(spark, odd_dir, tmp_path):
    expected = as_bag(jobs.abandoned_carts(spark, odd_dir).collect())
    jobs.stream_records(spark, odd_dir).repartition(6).write.parquet(f"{tmp_path}/all")
    files = sorted((tmp_path / "all").glob("*.parquet"))
    (tmp_path / "arrived").mkdir()
    for some in (files[:2], files[2:]):
        for f in some:
            shutil.copy(f, tmp_path / "arrived")
        source = store.event_stream(spark, f"{tmp_path}/arrived/", max_files_per_trigger=1)
        carts.start_cart_stream(source, f"{tmp_path}/store", f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list((tmp_path / "store/carts").iterdir())) == 7
    assert expected and as_bag(carts.abandoned_carts(spark, f"{tmp_path}/store").collect()) == expected
