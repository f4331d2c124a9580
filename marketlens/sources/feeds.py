"""Readers for raw feeds and typed tables.

Raw feeds are bound to a fixed all-text schema by column name, never
inferred, so a reordered or widened upload still lines up.  CSV and Parquet
uploads are both accepted, as files or folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens import schemas


# Stands for a missing value while CSV is read; no text holds it.
NO_VALUE = "\x00"


def csv_scan(spark: SparkSession, path: str, schema: StructType, multiline: bool = False) -> DataFrame:
    """Header CSV, UTF-8: a file, or a folder of files with one header.

    Quoted values may hold commas, backslashes and quotes, each quote written
    twice.  Nothing between two commas is null, a quoted nothing an empty text.
    Each line is a record, so that large files are read by many tasks; with
    ``multiline``, quoted values may hold line breaks and each file is one task's.

    Columns are bound by name, all as text: their order and further columns
    don't matter, and a missing one is null.  A file whose header differs from
    the others' fails instead of mixing columns up.
    """
    found = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", "false")
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("multiLine", multiline)
        .csv(path)
    )
    return found.select([
        (F.col(f"`{f.name}`") if f.name in found.columns else F.lit(None)).cast("string").alias(f.name) for f in schema.fields])


def is_csv(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a CSV file or a folder that holds some."""
    name = path.lower().rstrip("/")
    if name.endswith((".csv", ".parquet")):
        return name.endswith(".csv")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv*")
    return not files.load(path).select("path").isEmpty()


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet dataset (file or partitioned folder); an unreadable path fails."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A raw feed at ``path`` with the all-text ``schema``, uploaded as CSV or Parquet."""
    if is_csv(spark, path):
        return csv_scan(spark, path, schema)
    df = parquet_scan(spark, path, schema)
    # Parquet uploads may carry typed columns; the cleaning jobs expect text.
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in schema.fields])


def read_raw_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, schemas.RAW_TRANSACTIONS)


def read_raw_shipments(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, schemas.RAW_SHIPMENTS)


def read_raw_sellers(spark: SparkSession, path: str) -> DataFrame:
    return read_feed(spark, path, schemas.RAW_SELLERS)


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A typed table, columns bound by name and cast to ``schema``."""
    df = parquet_scan(spark, path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
