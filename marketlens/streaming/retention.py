"""Live hourly metrics that leave storage once nobody wrote to them for 48 hours.

An item's writes form stretches: two writes less than 48 hours apart belong to
one stretch, and a later one starts the item anew.  The store holds each stretch
with its first write, last write and total.  Stretches can be merged in any
order, so the totals don't depend on how records are divided into micro-batches.

Every micro-batch writes a whole new version of the store: the version before
merged with the batch, without the stretches that no record can reach any more.

``items/version=N``
    The stretches after micro-batch ``N``; ``-1`` is what the store started with.
``current/version=N``
    One row with the latest arrival so far.  It is written last and as one
    file, so readers never see an unfinished version.

A repeated micro-batch starts from the version before it and overwrites its own
earlier attempt, so a stop and restart neither loses nor double-counts records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.streaming.decode import split_records
from marketlens.streaming.metrics import PURCHASE
from marketlens.streaming.store import TTL_SECONDS, metric_pk, unique_records

STRETCHES = "pk string, sk string, first long, last long, value decimal(18,2)"
# How far records may reach the stream out of order; expired items stay that much longer.
LATE_SECONDS = 3600
# Earlier versions left for readers that are still at work on them.
KEPT_VERSIONS = 2


def event_writes(events: DataFrame) -> DataFrame:
    """Stretches of writes by decoded ``events``, each at its arrival.

    Writes to an item within one span of 48 hours on the calendar always belong
    together, so each task adds up its own events and few rows are shuffled.
    """
    at, purchase = F.unix_seconds("arrival_ts"), F.col("event_type") == PURCHASE
    bought = F.when(purchase, at)
    sums = events.groupBy("event_date", "event_hour", F.floor(at / TTL_SECONDS).alias("span")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("events"),
        F.min(bought).alias("first_bought"), F.max(bought).alias("last_bought"), F.count(bought).alias("orders"),
        F.sum(F.when(purchase, F.col("amount"))).alias("gmv"))

    def item(sk: str, first: str, last: str, value: str):
        return F.struct(F.lit(sk).alias("sk"), F.col(first).alias("first"), F.col(last).alias("last"), F.col(value).cast("decimal(18,2)").alias("value"))

    items = F.array(item(schemas.METRIC_ACTIVE_USERS, "first", "last", "events"), item(schemas.METRIC_GMV, "first_bought", "last_bought", "gmv"),
                    item(schemas.METRIC_ORDER_COUNT, "first_bought", "last_bought", "orders"))
    return sums.select(metric_pk(F.col("event_date"), F.col("event_hour")).alias("pk"), F.inline(items)).filter("first is not null")


def merged(stretches: DataFrame) -> DataFrame:
    """``stretches`` of each item joined where less than 48 hours lie between them."""
    by_time = Window.partitionBy("pk", "sk").orderBy("first", "last")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    numbered = stretches.withColumn("new", F.coalesce(F.col("first") - before >= TTL_SECONDS, F.lit(True)).cast("int"))
    return numbered.withColumn("stretch", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))).groupBy("pk", "sk", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("value").cast("decimal(18,2)").alias("value")).drop("stretch")


class LiveMetrics:
    """The metric store below ``store_dir``, written by one stream at a time.

    ``earlier_items`` (pk, sk, value, ttl) fill a store that doesn't exist yet.
    """

    def __init__(self, spark: SparkSession, store_dir: str, earlier_items: DataFrame | None = None, late_seconds: int = LATE_SECONDS):
        self.spark, self.store_dir, self.late_seconds = spark, store_dir.rstrip("/"), late_seconds
        self._written: list[int] = []
        files, current = self._at("current")
        if not files.exists(current):
            items = earlier_items if earlier_items is not None else spark.createDataFrame([], schemas.METRIC_ITEMS)
            written = F.col("ttl") - TTL_SECONDS
            self._write(-1, items.dropDuplicates(["pk", "sk"]).select("pk", "sk", written.alias("first"), written.alias("last"), "value"), None)

    def _at(self, name: str):
        """The file system of the store, and the path of ``name`` in it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.store_dir}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _write(self, version: int, stretches: DataFrame, clock: int | None) -> None:
        stretches.write.mode("overwrite").parquet(f"{self.store_dir}/items/version={version}")
        latest = stretches.sparkSession.createDataFrame([(clock,)], "clock long").coalesce(1)
        latest.write.mode("overwrite").parquet(f"{self.store_dir}/current/version={version}")
        self._written = [v for v in self._written if v != version] + [version]

    def _read(self, spark: SparkSession, before: int | None = None) -> tuple[DataFrame, int | None]:
        """The stretches of the latest version (``before`` a micro-batch) and the latest arrival then."""
        # Old versions may go while this reads; the latest never does.
        known = spark.read.schema("clock long, version long").option("ignoreMissingFiles", True).parquet(f"{self.store_dir}/current")
        last = known.filter(F.lit(True) if before is None else F.col("version") < before).orderBy(F.col("version").desc()).first()
        return spark.read.schema(STRETCHES).parquet(f"{self.store_dir}/items/version={last.version}"), last.clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` body: write the version that includes ``batch``."""
        stored, clock = self._read(batch.sparkSession, before=batch_id)
        records = split_records(batch).persist()
        try:
            arrived = records.agg(F.max(F.unix_seconds("arrival_ts"))).first()[0]
            clock = max((x for x in (clock, arrived) if x is not None), default=None)
            found = merged(stored.unionByName(event_writes(records.filter("reason is null"))))
            if clock is not None:
                found = found.filter(F.col("last") + TTL_SECONDS > clock - self.late_seconds)
            self._write(batch_id, found, clock)
        finally:
            records.unpersist()
        self.remove_superseded(KEPT_VERSIONS)

    def remove_superseded(self, keep: int = 0) -> None:
        """Delete all but the latest version and ``keep`` before it, of those that this object wrote.

        What an earlier run left behind isn't read any more, and is left to the storage's own rules.
        """
        done = self._written[: -1 - keep]
        for version in done:
            for name in ("current", "items"):
                files, path = self._at(f"{name}/version={version}")
                files.delete(path, True)
        self._written = self._written[len(done):]

    def start(self, records: DataFrame, checkpoint_dir: str, processing_time: str | None = None, dedup_within: str | None = None) -> StreamingQuery:
        """Start the query that keeps the store; without ``processing_time`` it ends once it is caught up."""
        writer = unique_records(records, dedup_within).writeStream.foreachBatch(self).option("checkpointLocation", checkpoint_dir)
        return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()

    def items(self) -> DataFrame:
        """Items that are live at the latest arrival: pk, sk, ``value`` and ``ttl``, 48 hours after the last write."""
        stretches, clock = self._read(self.spark)
        last = stretches.groupBy("pk", "sk").agg(F.max_by("value", "last").alias("value"), (F.max("last") + TTL_SECONDS).alias("ttl"))
        return last if clock is None else last.filter(F.col("ttl") > clock)
