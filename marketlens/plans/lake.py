"""Cleaning jobs that write the processed zone of the lake.

A job reads one raw feed with its fixed all-text schema, cleans it, and
overwrites the cleaned dataset as Snappy Parquet in ``_year/_month/_day``
folders.  Row counts are gathered with ``Observation``s during the write
itself, so logging them costs no extra pass over the data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import cleaning
from marketlens.operators.cleaning import FeedRules
from marketlens.sources.feeds import read_feed
from marketlens.sources.sinks import write_partitioned

log = logging.getLogger("marketlens.lake")

RAW_SCHEMAS = {
    "transactions": schemas.RAW_TRANSACTIONS,
    "shipments": schemas.RAW_SHIPMENTS,
    "sellers": schemas.RAW_SELLERS,
}
CLEAN_SCHEMAS = {
    "transactions": schemas.CLEAN_TRANSACTIONS,
    "shipments": schemas.CLEAN_SHIPMENTS,
    "sellers": schemas.CLEAN_SELLERS,
}


@dataclass(frozen=True)
class CleaningCounts:
    feed: str
    raw_rows: int
    valid_rows: int
    written_rows: int

    @property
    def dropped_rows(self) -> int:
        return self.raw_rows - self.valid_rows

    @property
    def duplicate_rows(self) -> int:
        return self.valid_rows - self.written_rows


def clean_feed_to_lake(
    spark: SparkSession, raw_path: str, rules: FeedRules, out_path: str, now: Column | None = None
) -> CleaningCounts:
    """Clean one raw feed and overwrite its processed dataset at ``out_path``."""
    raw = read_feed(spark, raw_path, RAW_SCHEMAS[rules.feed])
    seen = Observation(f"{rules.feed}_raw")
    kept = Observation(f"{rules.feed}_valid")
    written = Observation(f"{rules.feed}_written")
    typed = cleaning.normalize(raw.observe(seen, F.count(F.lit(1)).alias("n")), rules)
    valid = cleaning.valid_rows(typed, rules).observe(kept, F.count(F.lit(1)).alias("n"))
    one_per_key = cleaning.dedup_by_key(valid, rules.key, rules.tie_breakers())
    out = cleaning.date_parts(cleaning.audit_columns(one_per_key, now), rules.date_col)
    write_partitioned(out.observe(written, F.count(F.lit(1)).alias("n")), out_path, schemas.PARTITION_COLUMNS)
    counts = CleaningCounts(rules.feed, seen.get["n"], kept.get["n"], written.get["n"])
    log.info(
        "cleaned %s: raw=%d valid=%d dropped=%d duplicates=%d written=%d",
        counts.feed, counts.raw_rows, counts.valid_rows, counts.dropped_rows, counts.duplicate_rows,
        counts.written_rows,
    )
    return counts


def read_clean(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A cleaned dataset written by :func:`clean_feed_to_lake`, in its column order."""
    schema = CLEAN_SCHEMAS[feed]
    df = spark.read.schema(schema).parquet(path)
    return df.select([f.name for f in schema.fields])


def date_range_filter(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of a processed dataset whose partition date lies in ``[start, end]``.

    The predicate is on the partition columns, so the scan only lists the
    folders of the range (partition pruning) instead of filtering rows.
    """
    day = F.make_date(F.col("_year"), F.col("_month"), F.col("_day"))
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    year_lo, year_hi = F.year(lo), F.year(hi)
    return df.filter(F.col("_year").between(year_lo, year_hi) & day.between(lo, hi))
