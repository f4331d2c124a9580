"""Carts that no purchase follows, kept up to date from the event stream.

A purchase can arrive long after its cart, so nothing is settled while the
stream runs.  Each micro-batch only writes down what it saw, in folders of its
own that a repeated batch overwrites:

``carts``
    The cart events.
``purchases``
    The first and last purchase of each user in each hour.
``clock``
    The latest event time.

A cart's window of one hour reaches over two hours of the clock: it holds a
purchase if the last one of the first hour comes after the cart, or the first one
of the next hour before the window ends.  So carts are matched by user and hour,
never with each purchase, and copies of a record change nothing.  The result is
the same for any size of micro-batches and after any restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.streaming.decode import DEFAULT_USER, decode_records

WINDOW_SECONDS = 3600
TABLES = {
    "carts": "sequence_number string, user_id string, event_ts timestamp, amount decimal(18,2)",
    "purchases": "user_id string, hour long, first timestamp, last timestamp",
    "clock": "latest timestamp",
}


def _hour(ts: str):
    return F.floor(F.unix_micros(ts) / (WINDOW_SECONDS * 1_000_000))


class CartWriter:
    """``foreachBatch`` body: decode one micro-batch and write its carts, purchases and latest event time."""

    def __init__(self, store_dir: str):
        self.store_dir = store_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        events = decode_records(batch).persist()
        known = events.filter(F.col("user_id") != DEFAULT_USER)
        found = {
            "carts": known.filter("event_type = 'ADD_TO_CART'").select("sequence_number", "user_id", "event_ts", "amount"),
            "purchases": known.filter("event_type = 'PURCHASE'").groupBy("user_id", _hour("event_ts").alias("hour")).agg(
                F.min("event_ts").alias("first"), F.max("event_ts").alias("last")),
            "clock": events.agg(F.max("event_ts").alias("latest")),
        }
        try:
            for name, rows in found.items():
                rows.write.mode("overwrite").parquet(f"{self.store_dir}/{name}/batch_id={batch_id}")
        finally:
            events.unpersist()


def start_cart_stream(records: DataFrame, store_dir: str, checkpoint_dir: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the query that keeps the cart store; without ``processing_time`` it ends once it is caught up."""
    for name, schema in TABLES.items():
        records.sparkSession.createDataFrame([], schema).write.mode("overwrite").parquet(f"{store_dir.rstrip('/')}/{name}/batch_id=-1")
    writer = records.writeStream.foreachBatch(CartWriter(store_dir)).option("checkpointLocation", checkpoint_dir)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def abandoned_carts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Carts whose user bought nothing from the cart until an hour later, where that hour is over.

    Time is the latest event time of the stream.  Carts of unknown users are left out.
    """
    carts, purchases, clock = (spark.read.schema(schema).parquet(f"{store_dir.rstrip('/')}/{name}") for name, schema in TABLES.items())
    hourly = purchases.groupBy("user_id", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    until = F.timestamp_micros(F.unix_micros("event_ts") + WINDOW_SECONDS * 1_000_000)
    # One row: the time of the stream.
    over = carts.dropDuplicates(["sequence_number"]).withColumn("until", until).withColumn("hour", _hour("event_ts")).join(
        F.broadcast(clock.agg(F.max("latest").alias("latest"))), F.col("until") <= F.col("latest"))
    same, following = hourly.select("user_id", "hour", "last"), hourly.select("user_id", (F.col("hour") - 1).alias("hour"), "first")
    matched = over.join(same, ["user_id", "hour"], "left").join(following, ["user_id", "hour"], "left")
    bought = F.coalesce(F.col("last") >= F.col("event_ts"), F.lit(False)) | F.coalesce(F.col("first") <= F.col("until"), F.lit(False))
    return matched.filter(~bought).select("sequence_number", "user_id", "event_ts", "amount")
