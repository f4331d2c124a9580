"""Tables stored in buckets are joined without a shuffle, and each bucket is one file."""

from __future__ import annotations

from marketlens import schemas
from marketlens.operators import reports
from marketlens.plans import jobs
from marketlens.plans.warehouse import Warehouse


def test_orders_meet_their_parcels_without_a_shuffle(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=5)
    stored = [wh.store_clustered(f"{feed}_tested", jobs.cleaned(spark, odd_dir, feed), "transaction_id") for feed in ("transactions", "shipments")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Small tables would be sent whole instead.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reports.seller_fulfilment(*stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and "Exchange" not in plan[plan.index("SortMergeJoin"):]
    assert len(list((tmp_path / "lake.db/transactions_tested").glob("*.parquet"))) == 5


def test_staging_writes_one_file_per_bucket(spark, odd_dir, tmp_path):
    wh = Warehouse(spark, str(tmp_path), buckets=3)
    for table in ("transactions", "shipments", "sellers"):
        spark.sql(f"DROP TABLE IF EXISTS staging.{table}")
    shipments = jobs.cleaned(spark, odd_dir, "shipments").repartition(7)
    (row,) = wh.staging_load({"shipments": shipments}).collect()
    assert row.status == "FINISHED" and row.rows_loaded == spark.table("staging.shipments").count()
    assert spark.table("staging.shipments").columns == schemas.SHIPMENTS.names
    assert len(list((tmp_path / "staging.db/shipments").glob("*.parquet"))) == 3
    for table in ("transactions", "shipments", "sellers"):
        spark.sql(f"DROP TABLE staging.{table}")
