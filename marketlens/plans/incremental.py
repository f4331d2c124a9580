"""Loading new uploads into the cleaned lake, rewriting only the days they change.

A batch is a folder of uploaded CSV files.  It is cleaned like a whole feed and
merged: of a new row and the lake's row with the same transaction id, the one
stays that cleaning both together would keep.  Days with an added, replacing or
replaced row are written anew, in the lake and in the stored daily summary; the
files of all other days stay as they are.  A ledger lists the loaded batches.

Most ids come once.  Hashes of the ids show which may come again, and only rows
with those are compared with each other; all others go straight to their days.

Days are noted before they change and until their summary follows, and a batch
enters the ledger after its days.  A load that stopped half-way is repeated as a
whole and comes to the same result, whichever of its days were already written.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections import Counter

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens import schemas
from marketlens.operators import cleaning, reports
from marketlens.session import materialize
from marketlens.sources.feeds import csv_scan

log = logging.getLogger("marketlens.incremental")

LEDGER = "batch string, rows_read bigint, rejected bigint, inserted bigint, updated bigint, days_rewritten bigint, loaded_at timestamp"
PARTITIONS = StructType([f for f in schemas.CLEAN_TRANSACTIONS.fields if f.name in schemas.PARTITION_COLUMNS])
SUMMARY_LOG = "day bigint, at bigint, refreshed boolean"
# Up to so many hashes of repeated ids, 8 bytes each, are sent to every task.
MOST_SENT = 2_000_000
# Each load may add a file to a day; with more than so many, the day's rows are shuffled into few files.
MOST_FILES = 4
SUMMARY = StructType([*schemas.DAILY_SUMMARY.fields, *PARTITIONS.fields])


def day_number() -> Column:
    """The day folder of a row as yyyymmdd; 0 for rows without a date.  Filters on it prune folders."""
    return F.coalesce(F.col("_year") * 10000 + F.col("_month") * 100 + F.col("_day"), F.lit(0))


def _days(rows: DataFrame) -> set[int]:
    return {r.day for r in rows.select(day_number().alias("day")).distinct().collect()}


def _id_hash() -> Column:
    return F.xxhash64("transaction_id").alias("id_hash")


def _folder(path: str, day: int) -> str:
    parts = (day // 10000, day // 100 % 100, day % 100) if day else ["__HIVE_DEFAULT_PARTITION__"] * 3
    return "/".join([path, *(f"{name}={value}" for name, value in zip(schemas.PARTITION_COLUMNS, parts))])


class TransactionLake:
    """Cleaned transactions, their daily summary and the ledger of loaded batches below one folder.

    One load runs at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.transactions_path, self.summary_path, self.ledger_path, self.log_path = (
            f"{root.rstrip('/')}/{x}" for x in ("transactions", "daily_summary", "ledger", "summary_log"))
        for path, schema in ((self.transactions_path, schemas.CLEAN_TRANSACTIONS), (self.summary_path, SUMMARY)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*schemas.PARTITION_COLUMNS).parquet(path)
        for path, columns in ((self.ledger_path, LEDGER), (self.log_path, SUMMARY_LOG)):
            spark.createDataFrame([], columns).write.mode("ignore").parquet(path)

    def transactions(self) -> DataFrame:
        """The cleaned transactions, one row per id."""
        return self.spark.read.schema(schemas.CLEAN_TRANSACTIONS).parquet(self.transactions_path)

    def summary(self) -> DataFrame:
        """The stored daily summary."""
        return self.spark.read.schema(SUMMARY).parquet(self.summary_path).drop(*schemas.PARTITION_COLUMNS)

    def ledger(self) -> DataFrame:
        """One row per loaded batch with its counts."""
        return self.spark.read.schema(LEDGER).parquet(self.ledger_path)

    def _rewrite_days(self, rows: DataFrame, path: str, emptied: set[int], settled: DataFrame | None = None) -> None:
        """Replace the day folders of ``rows`` and ``settled`` by both, and empty those of ``emptied``.

        Both may come from these folders.  ``settled`` rows lie together by day already and aren't shuffled.
        """
        parts = schemas.PARTITION_COLUMNS
        dealt = cleaning.date_parts(rows.drop(*parts).hint("rebalance", "order_date"), "order_date")
        # Spark writes the new files aside and replaces the folders when all are complete.
        (dealt.unionByName(settled) if settled else dealt).write.mode("overwrite").option("compression", "zstd").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
        for day in emptied:
            # Writing by partition leaves a day alone that has no rows any more.
            rows.drop(*parts).limit(0).write.mode("overwrite").parquet(_folder(path, day))

    def _log_days(self, days: list[int], refreshed: bool) -> None:
        self.spark.createDataFrame([(day, time.time_ns(), refreshed) for day in days], SUMMARY_LOG).coalesce(1).write.mode("append").parquet(self.log_path)

    def refresh_summary(self, shipments: DataFrame) -> None:
        """Compute the summary of the days that changed since their last one from the lake and the cleaned ``shipments``."""
        log_rows = self.spark.read.schema(SUMMARY_LOG).parquet(self.log_path)
        days = [r.day for r in log_rows.groupBy("day").agg(F.max_by("refreshed", "at").alias("done")).filter("not done").collect()]
        if days:
            sales = self.transactions().filter(day_number().isin(days))
            self._rewrite_days(reports.daily_summary(sales, shipments), self.summary_path, set(days) - _days(sales))
            self._log_days(days, True)

    def _crowded_days(self, days: list[int]) -> list[int]:
        """Those of ``days`` whose transactions lie in many files, to be brought together again."""
        files = Counter("/".join(f.split("/")[-4:-1]) for f in self.transactions().inputFiles())
        return [day for day in days if files[_folder("", day).lstrip("/")] > MOST_FILES]

    def _repeated(self, new: DataFrame) -> DataFrame:
        """Hashes of the ids that ``new`` holds more than once, or that the lake holds too."""
        seen = new.select(_id_hash(), F.lit(True).alias("new")).unionByName(self.transactions().select(_id_hash(), F.lit(False).alias("new")))
        found = materialize(seen.groupBy("id_hash").agg(F.max("new").alias("new"), F.count(F.lit(1)).alias("n")).filter("new and n > 1").select("id_hash"), "repeated")
        return F.broadcast(found) if found.count() <= MOST_SENT else found

    def _merged(self, new: DataFrame, repeated: DataFrame) -> DataFrame:
        """What changes for the ``repeated`` ids: the lake's rows that go (``_old``) and the rows to keep (``_first``)."""
        lake, again = self.transactions(), _id_hash() == F.col("id_hash")
        # Ids and folders alone show which days hold earlier rows; only those are read in full.
        days = _days(lake.join(repeated, again, "left_semi"))
        earlier = lake.filter(day_number().isin(list(days))).withColumn("_old", F.lit(True))
        both = earlier.unionByName(new.withColumn("_old", F.lit(False))).join(repeated, again, "left_semi")
        same = Window.partitionBy("transaction_id")
        ranked = both.withColumn("_first", F.row_number().over(same.orderBy(*cleaning.TRANSACTION_RULES.tie_breakers(), F.col("_old").desc())) == 1)
        changed = ranked.withColumn("_known", F.max("_old").over(same)).withColumn("_changed", F.max(
            (F.col("_first") & ~F.col("_old")) | (~F.col("_first") & F.col("_old"))).over(same))
        return changed.filter("_changed and (_first or _old)").drop("_changed")

    def merge(self, batch: str, path: str) -> bool:
        """Merge the CSV files in the folder ``path`` into the transactions; False if ``batch`` was loaded before."""
        if not self.ledger().filter(F.col("batch") == batch).isEmpty():
            log.info("batch %s is already loaded", batch)
            return False
        rules, read, valid = cleaning.TRANSACTION_RULES, Observation(f"{batch}_read"), Observation(f"{batch}_valid")
        raw = csv_scan(self.spark, path, schemas.RAW_TRANSACTIONS).observe(read, F.count(F.lit(1)).alias("n"))
        rows = cleaning.valid_rows(cleaning.normalize(raw, rules), rules).observe(valid, F.count(F.lit(1)).alias("n"))
        new = materialize(cleaning.date_parts(cleaning.audit_columns(rows), rules.date_col), "batch")
        repeated = self._repeated(new)
        merged = materialize(self._merged(new, repeated), "merged")
        single = new.join(repeated, _id_hash() == F.col("id_hash"), "left_anti")
        kept = single.withColumns({"_old": F.lit(False), "_first": F.lit(True), "_known": F.lit(False)}).unionByName(merged)
        added = F.col("_first") & ~F.col("_old")
        counts = kept.groupBy(day_number().alias("day")).agg(
            F.count_if(added & ~F.col("_known")).alias("inserted"), F.count_if(added & F.col("_known")).alias("updated"), F.max("_first").alias("filled")).collect()
        days = [r.day for r in counts]
        if days:
            others = self.transactions().filter(day_number().isin(days)).join(merged.filter("_old").select("transaction_id"), "transaction_id", "left_anti")
            left = [r.day for r in counts if not r.filled]
            emptied = set(left) - _days(others.filter(day_number().isin(left))) if left else set()
            self._log_days(days, False)
            crowded = day_number().isin(self._crowded_days(days))
            rows = kept.filter("_first").select(others.columns).unionByName(others.filter(crowded))
            self._rewrite_days(rows, self.transactions_path, emptied, others.filter(~crowded))
        entry = (batch, read.get["n"], read.get["n"] - valid.get["n"], sum(r.inserted for r in counts), sum(r.updated for r in counts), len(days), dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([entry], LEDGER).write.mode("append").parquet(self.ledger_path)
        log.info("loaded %s: read=%d rejected=%d inserted=%d updated=%d days=%d", *entry[:-1])
        return True

    def load(self, batch: str, path: str, shipments: DataFrame) -> bool:
        """Merge the CSV files in the folder ``path`` and refresh the summary; False if ``batch`` was loaded before."""
        merged = self.merge(batch, path)
        self.refresh_summary(shipments)
        return merged


def load_batches(spark: SparkSession, batches: list[tuple[str, str]], shipments: DataFrame, root: str) -> TransactionLake:
    """Load (name, folder) ``batches`` in order into the lake at ``root``; those loaded before are skipped."""
    lake = TransactionLake(spark, root)
    for batch, path in batches:
        lake.merge(batch, path)
    # Once for all batches, since most days change in several of them.
    lake.refresh_summary(shipments)
    return lake
