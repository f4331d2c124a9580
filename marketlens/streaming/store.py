"""The live hourly metric store, kept by a Structured Streaming query.

Layout of a store folder:

``deltas/batch_id=N``
    Hourly metric increments of micro-batch ``N`` in long form
    (``pk = METRIC#yyyy-MM-dd#HH``, ``sk`` in GMV, ORDER_COUNT, ACTIVE_USERS),
    with the batch's write time.
``dead_letters/batch_id=N``
    Records of micro-batch ``N`` that could not be decoded, with the reason.
``snapshots/upto=N``
    Every ``snapshot_every`` batches, the delta totals of batches up to
    ``N``, so a reader sums one snapshot and the deltas after it instead of
    every delta ever written.

Each micro-batch overwrites only its own ``batch_id`` folders, so a batch
replayed after a failure replaces its earlier attempt instead of adding to
it; together with the checkpointed source offsets and deduplication state,
a stop and restart neither loses nor double-counts records.  The store's
items are the earlier items plus the sum of all deltas, the last write time
and a 48-hour ``ttl`` after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.streaming.decode import split_records

TTL_SECONDS = 48 * 3600
DELTA_SCHEMA = "pk string, sk string, value decimal(18,2), written_at timestamp"
DEAD_LETTER_SCHEMA = "sequence_number string, arrival_ts timestamp, data string, reason string"
SNAPSHOT_EVERY = 100


def metric_pk(event_date, event_hour):
    """``METRIC#<yyyy-MM-dd>#<HH>``."""
    return F.concat(F.lit("METRIC#"), event_date, F.lit("#"), event_hour)


def _as_glob(path: str) -> str:
    """The same path as a one-match glob, so a single file works as a stream source too."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Micro-batch source of encoded stream records: Parquet files under ``path``
    (a folder, read in arrival order) or a single Parquet file.

    A micro-batch takes all files that have arrived, or at most
    ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(schemas.STREAM_RECORDS)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path if path.endswith("/") else _as_glob(path))


def hourly_deltas(events: DataFrame, written_at: dt.datetime) -> DataFrame:
    """Hourly GMV, ORDER_COUNT and ACTIVE_USERS increments of decoded events, in long form.

    GMV and ORDER_COUNT rows exist only for hours with a purchase.
    """
    purchase = F.col("event_type") == F.lit("PURCHASE")
    hourly = events.groupBy("event_date", "event_hour").agg(
        F.sum(F.when(purchase, F.col("amount"))).alias("gmv"),
        F.count_if(purchase).alias("orders"),
        F.count(F.lit(1)).alias("events"),
    )
    pk = metric_pk(F.col("event_date"), F.col("event_hour"))
    items = F.array(
        F.struct(F.lit(schemas.METRIC_GMV).alias("sk"), F.col("gmv").cast("decimal(18,2)").alias("value"), (F.col("orders") > 0).alias("keep")),
        F.struct(F.lit(schemas.METRIC_ORDER_COUNT).alias("sk"), F.col("orders").cast("decimal(18,2)").alias("value"), (F.col("orders") > 0).alias("keep")),
        F.struct(F.lit(schemas.METRIC_ACTIVE_USERS).alias("sk"), F.col("events").cast("decimal(18,2)").alias("value"), F.lit(True).alias("keep")),
    )
    long = hourly.select(pk.alias("pk"), F.explode(items).alias("item")).filter(F.col("item.keep"))
    return long.select(
        "pk", F.col("item.sk").alias("sk"), F.col("item.value").alias("value"), F.lit(written_at).cast("timestamp").alias("written_at")
    )


class MetricStoreWriter:
    """``foreachBatch`` body: decode one micro-batch, write its deltas and dead letters,
    and every ``snapshot_every`` batches a snapshot of the delta totals."""

    def __init__(self, store_dir: str, snapshot_every: int = SNAPSHOT_EVERY):
        self.store_dir = store_dir.rstrip("/")
        self.snapshot_every = snapshot_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        written_at = dt.datetime.now(dt.timezone.utc)
        split = split_records(batch).persist()
        try:
            dead = split.filter(F.col("reason").isNotNull()).select("sequence_number", "arrival_ts", "data", "reason")
            dead.write.mode("overwrite").parquet(f"{self.store_dir}/dead_letters/batch_id={batch_id}")
            events = split.filter(F.col("reason").isNull())
            deltas = hourly_deltas(events, written_at)
            deltas.write.mode("overwrite").parquet(f"{self.store_dir}/deltas/batch_id={batch_id}")
        finally:
            split.unpersist()
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            totals = delta_totals(batch.sparkSession, self.store_dir, upto=batch_id)
            totals.write.mode("overwrite").parquet(f"{self.store_dir}/snapshots/upto={batch_id}")


def init_store(spark: SparkSession, store_dir: str) -> None:
    """Creates the empty delta and dead-letter tables of a new store."""
    base = store_dir.rstrip("/")
    spark.createDataFrame([], DELTA_SCHEMA).write.mode("overwrite").parquet(f"{base}/deltas/batch_id=-1")
    spark.createDataFrame([], DEAD_LETTER_SCHEMA).write.mode("overwrite").parquet(f"{base}/dead_letters/batch_id=-1")
    spark.createDataFrame([], DELTA_SCHEMA).write.mode("overwrite").parquet(f"{base}/snapshots/upto=-1")


def unique_records(records: DataFrame, dedup_within: str | None = None) -> DataFrame:
    """One record per ``sequence_number``, kept in streaming state.

    By default the state is exact (every sequence number seen is kept).  With
    ``dedup_within`` (e.g. ``"2 hours"``) the state is bounded by a watermark
    on ``arrival_ts``: replays must arrive within that span of the original.
    """
    if dedup_within:
        return records.withWatermark("arrival_ts", dedup_within).dropDuplicatesWithinWatermark(["sequence_number"])
    return records.dropDuplicates(["sequence_number"])


def start_metric_stream(
    records: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    dedup_within: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Starts the streaming query that keeps the hourly metric store, over :func:`unique_records`."""
    spark = records.sparkSession
    init_store(spark, store_dir)
    writer = unique_records(records, dedup_within).writeStream.foreachBatch(MetricStoreWriter(store_dir, snapshot_every)).option(
        "checkpointLocation", checkpoint_dir
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_deltas(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(DELTA_SCHEMA + ", batch_id long").parquet(f"{store_dir.rstrip('/')}/deltas")


def read_dead_letters(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(DEAD_LETTER_SCHEMA + ", batch_id long").parquet(f"{store_dir.rstrip('/')}/dead_letters")


def delta_totals(spark: SparkSession, store_dir: str, upto: int | None = None) -> DataFrame:
    """Per (pk, sk): the summed deltas and last write time of all batches (or those up to ``upto``).

    Starts from the latest snapshot at or below ``upto`` and adds only the
    deltas written after it; both reads prune by their partition column.
    """
    base = store_dir.rstrip("/")
    snaps = spark.read.schema(DELTA_SCHEMA + ", upto long").parquet(f"{base}/snapshots")
    if upto is not None:
        snaps = snaps.filter(F.col("upto") <= upto)
    latest = snaps.select("upto").distinct().agg(F.max("upto")).first()[0]
    latest = -1 if latest is None else int(latest)
    deltas = read_deltas(spark, store_dir).filter(F.col("batch_id") > latest)
    if upto is not None:
        deltas = deltas.filter(F.col("batch_id") <= upto)
    parts = snaps.filter(F.col("upto") == latest).drop("upto").unionByName(deltas.drop("batch_id"))
    return parts.groupBy("pk", "sk").agg(
        F.sum("value").cast("decimal(18,2)").alias("value"), F.max("written_at").alias("written_at")
    )


def metric_store(spark: SparkSession, store_dir: str, earlier_items: DataFrame | None = None) -> DataFrame:
    """Current items of the store: earlier items plus every delta, with write time and ttl."""
    totals = delta_totals(spark, store_dir).select(
        "pk", "sk", F.col("value").alias("_delta"), F.col("written_at").alias("_written")
    )
    if earlier_items is None:
        earlier_items = spark.createDataFrame([], schemas.METRIC_ITEMS)
    base = earlier_items.dropDuplicates(["pk", "sk"]).select(
        "pk", "sk", F.col("value").alias("_base"), F.col("last_updated").alias("_base_updated"), F.col("ttl").alias("_base_ttl")
    )
    both = base.join(totals, ["pk", "sk"], "full_outer")
    return both.select(
        "pk",
        "sk",
        (F.coalesce(F.col("_base"), F.lit(0)) + F.coalesce(F.col("_delta"), F.lit(0))).cast("decimal(18,2)").alias("value"),
        F.coalesce(F.col("_written"), F.col("_base_updated")).cast("timestamp").alias("last_updated"),
        F.when(F.col("_written").isNotNull(), F.unix_seconds(F.col("_written")) + F.lit(TTL_SECONDS))
        .otherwise(F.col("_base_ttl"))
        .cast("long")
        .alias("ttl"),
    )


def metric_expiry(items: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Items still unexpired at ``now``: ``ttl`` (epoch seconds) after ``now``."""
    now_ts = F.lit(now).try_cast("timestamp") if isinstance(now, str) else F.lit(now).cast("timestamp")
    live = items.filter(F.col("ttl") > F.unix_seconds(now_ts)).select("pk", "sk", "value", "ttl")
    return live.dropDuplicates(["pk", "sk"])


def realtime_metrics(store: DataFrame, date: str | None = None, hour: str | None = None) -> DataFrame:
    """One hour's GMV, order count and activity as whole numbers (truncated), missing as 0.

    ``date`` and ``hour`` default to the current UTC date and hour.
    """
    now = dt.datetime.now(dt.timezone.utc)
    day = date if date is not None else now.strftime("%Y-%m-%d")
    hh = hour if hour is not None else now.strftime("%H")
    item = store.filter(F.col("pk") == F.lit(f"METRIC#{day}#{hh}"))

    def metric(name: str):
        return F.coalesce(F.max(F.when(F.col("sk") == F.lit(name), F.col("value"))).cast("long"), F.lit(0)).cast("long")

    return item.agg(
        metric(schemas.METRIC_GMV).alias("gmv"),
        metric(schemas.METRIC_ORDER_COUNT).alias("order_count"),
        metric(schemas.METRIC_ACTIVE_USERS).alias("active_users"),
    ).select(F.lit(day).alias("date"), F.lit(hh).alias("hour"), "gmv", "order_count", "active_users")


def hourly_metrics_board(store: DataFrame) -> DataFrame:
    """Every hour in the store as one row with GMV, order count and activity side by side."""
    zero = F.lit(0).cast("decimal(18,2)")

    def metric(name: str):
        return F.coalesce(F.max(F.when(F.col("sk") == F.lit(name), F.col("value"))), zero).cast("decimal(18,2)")

    parts = F.split(F.col("pk"), "#")
    return store.groupBy("pk").agg(
        metric(schemas.METRIC_GMV).alias("gmv"),
        metric(schemas.METRIC_ORDER_COUNT).alias("order_count"),
        metric(schemas.METRIC_ACTIVE_USERS).alias("active_users"),
    ).select(
        parts.getItem(1).alias("metric_date"), parts.getItem(2).alias("metric_hour"), "gmv", "order_count", "active_users"
    )
