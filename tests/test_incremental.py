"""Uploads merged into the lake day by day, CSV values, and reports that read a few days of the lake."""

from __future__ import annotations

import csv

import pytest

from marketlens import schemas
from marketlens.operators import cleaning, reports
from marketlens.plans import incremental, jobs, lake
from marketlens.sources.feeds import csv_scan
from tests.compare import as_bag


def _row(order: str, date: str, status: str = "COMPLETED", created: str = "2026-01-05T10:00:00", amount: str = "10.00", **more: str | None) -> dict:
    return {"transaction_id": order, "order_date": date, "seller_id": "S1", "buyer_id": "B1", "product_id": "P1", "category": "FOOD", "province": "BALI",
            "quantity": "1", "unit_price": amount, "total_amount": amount, "payment_method": "COD", "status": status, "created_at": created} | more


def _upload(folder, rows: list[dict], columns: list[str] | None = None) -> str:
    folder.mkdir()
    with open(folder / "part.csv", "w", newline="") as f:
        out = csv.DictWriter(f, columns or list(rows[0]), extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)
    return str(folder)


def _files(path, day: str) -> set:
    year, month, number = map(int, day.split("-"))
    return {(f.name, f.stat().st_mtime_ns) for f in (path / f"_year={year}" / f"_month={month}" / f"_day={number}").glob("*.parquet")}


BATCHES = [
    [_row("a", "2026-01-01"), _row("b", "2026-01-02"), _row("c", "2026-01-03"), _row("x", "2026-01-03", status="LOST"), _row("n", "")],
    # b moves to another day and leaves its own empty, c's copy is older, d is new, n gets a date.
    [_row("b", "2026-01-04", created="2026-01-09 08:00:00"), _row("c", "2026-01-07", created="2026-01-01T00:00:00"),
     _row("d", "2026-01-04"), _row("n", "2026-01-04", created="2026-01-09T00:00:00")],
]


@pytest.fixture()
def loaded(spark, tmp_path):
    shipments = spark.createDataFrame([("s1", "b", "2026-01-05")], "shipment_id string, transaction_id string, pickup_date string")
    shipments = spark.createDataFrame([], schemas.SHIPMENTS).unionByName(
        shipments.withColumn("pickup_date", shipments.pickup_date.cast("date")), allowMissingColumns=True)
    paths = [_upload(tmp_path / "one", BATCHES[0]), _upload(tmp_path / "two", BATCHES[1], schemas.RAW_TRANSACTIONS.names[::-1])]
    store = incremental.load_batches(spark, [("one", paths[0])], shipments, str(tmp_path / "lake"))
    kept = _files(tmp_path / "lake/transactions", "2026-01-03"), _files(tmp_path / "lake/daily_summary", "2026-01-01")
    assert all(kept) and store.load("two", paths[1], shipments)
    assert kept == (_files(tmp_path / "lake/transactions", "2026-01-03"), _files(tmp_path / "lake/daily_summary", "2026-01-01"))
    return store, shipments, paths


def test_merged_batches_equal_one_cleaning(spark, loaded):
    store, shipments, _ = loaded
    whole = cleaning.clean_transactions(spark.createDataFrame(BATCHES[0] + BATCHES[1], schemas.RAW_TRANSACTIONS))
    assert as_bag(store.transactions().drop("etl_timestamp").collect()) == as_bag(whole.drop("etl_timestamp").collect())
    assert as_bag(store.summary().collect()) == as_bag(reports.daily_summary(whole, shipments).collect())
    # Days of the second batch: the 2nd, the 4th, and the orders without a date.
    assert {tuple(r)[:6] for r in store.ledger().collect()} == {("one", 5, 1, 4, 0, 4), ("two", 4, 0, 1, 2, 3)}


def test_loading_again_changes_nothing(spark, loaded):
    store, shipments, paths = loaded
    before = as_bag(store.transactions().collect()), as_bag(store.summary().collect())
    assert not store.load("two", paths[1], shipments)
    # Under a new name the same rows are read, and none of them is better than the lake's.
    assert store.load("two again", paths[1], shipments)
    assert (as_bag(store.transactions().collect()), as_bag(store.summary().collect())) == before
    assert {tuple(r)[1:6] for r in store.ledger().filter("batch = 'two again'").collect()} == {(4, 0, 0, 0, 0)}


def test_a_load_that_stopped_half_way_is_completed(spark, loaded):
    store, shipments, paths = loaded
    expected = as_bag(store.transactions().drop("etl_timestamp").collect())
    # As if the new day had been written and the old one of the same order had not.
    stale = cleaning.clean_transactions(spark.createDataFrame([_row("b", "2026-01-02")], schemas.RAW_TRANSACTIONS))
    stale.write.mode("append").partitionBy(*schemas.PARTITION_COLUMNS).parquet(store.transactions_path)
    assert store.transactions().filter("transaction_id = 'b'").count() == 2
    store.load("repeated", paths[1], shipments)
    assert as_bag(store.transactions().drop("etl_timestamp").collect()) == expected


def test_many_batches_share_one_summary_and_only_repeated_ids_are_compared(spark, tmp_path, monkeypatch):
    summaries, compared = [], []
    summary, merged = reports.daily_summary, incremental.TransactionLake._merged

    def counted(store, new, repeated):
        compared.append(repeated.count())
        return merged(store, new, repeated)

    monkeypatch.setattr(reports, "daily_summary", lambda *a: summaries.append(a) or summary(*a))
    monkeypatch.setattr(incremental.TransactionLake, "_merged", counted)
    shipments = spark.createDataFrame([], schemas.SHIPMENTS)
    batches = [(str(i), _upload(tmp_path / str(i), rows)) for i, rows in enumerate(BATCHES)]
    store = incremental.load_batches(spark, batches, shipments, str(tmp_path / "lake"))
    # b, c and n come again in the second batch.
    assert (len(summaries), compared) == (1, [0, 3])
    assert as_bag(store.summary().collect()) == as_bag(summary(store.transactions(), shipments).collect())


def test_a_summary_that_was_not_reached_follows_with_the_next_load(spark, loaded, tmp_path):
    store, shipments, paths = loaded
    assert store.merge("late", _upload(tmp_path / "late", [_row("e", "2026-01-01")]))
    assert not store.load("two", paths[1], shipments)
    assert as_bag(store.summary().collect()) == as_bag(reports.daily_summary(store.transactions(), shipments).collect())


def test_a_day_that_grows_often_keeps_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_FILES", 1)
    store = incremental.TransactionLake(spark, str(tmp_path / "lake"))
    for i in range(4):
        store.merge(str(i), _upload(tmp_path / str(i), [_row(f"{i}{j}", "2026-01-01") for j in range(3)]))
        assert len(_files(tmp_path / "lake/transactions", "2026-01-01")) <= 2
    assert store.transactions().count() == 12


def test_csv_values_arrive_as_written(spark, tmp_path):
    names = ['Toko "Maju", Jaya', "back\\slash\\", '"', 'ends with \\"', " padded ", "a,b", ""]
    rows = [_row(str(i), "2026-01-01", category=n) for i, n in enumerate(names)]
    path = _upload(tmp_path / "quoted", rows)
    # Python writes nothing for an empty text; quoted, it is one.
    with open(tmp_path / "quoted" / "part.csv", "a") as f:
        f.write('"8","2026-01-01",,,,"",,,,,,,\n')
    got = {r.transaction_id: r.category for r in csv_scan(spark, path, schemas.RAW_TRANSACTIONS).collect()}
    assert got == {**{str(i): n or None for i, n in enumerate(names)}, "8": ""}
    path = _upload(tmp_path / "lines", [_row("1", "2026-01-01", category="two\nlines")])
    assert [r.category for r in csv_scan(spark, path, schemas.RAW_TRANSACTIONS, multiline=True).collect()] == ["two\nlines"]


def test_reports_read_only_the_days_they_cover(spark, odd_dir, tmp_path):
    for feed in ("transactions", "shipments"):
        lake.clean_feed_to_lake(spark, f"{odd_dir}/raw_{feed}.parquet", cleaning.FEEDS[feed], str(tmp_path / feed))
    days = {"start_date": "2026-03-30", "end_date": "2026-04-02"}
    read = {f"_year=2026/_month={m}/_day={d}" for m, d in ((3, 30), (3, 31), (4, 1), (4, 2))}
    others = [f for f in (tmp_path / "transactions").rglob("*.parquet") if not any(f"{day}/" in str(f) for day in read)]
    assert others
    for f in others:
        f.write_bytes(b"made unreadable for this test")
        (f.parent / f".{f.name}.crc").unlink()
    for job in (jobs.daily_gmv, jobs.sales_by_seller, jobs.sales_by_dimension):
        assert as_bag(job(spark, odd_dir, lake_dir=str(tmp_path), **days).collect()) == as_bag(job(spark, odd_dir, **days).collect())
