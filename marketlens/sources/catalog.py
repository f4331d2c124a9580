"""A catalog of raw uploads for ad hoc lake queries.

Raw files are registered as external tables in a ``raw`` namespace with the
schema Spark infers from them (Parquet footers, or a CSV header and
all values), so analysts can query uploads by name before any cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.feeds import is_csv

RAW_NAMESPACE = "raw"


def register_raw_tables(spark: SparkSession, tables: dict[str, str], namespace_dir: str) -> DataFrame:
    """Registers each ``name -> path`` as ``raw.<name>``; returns one row per column.

    Columns: ``table_name``, ``column_name``, ``data_type``, ``position`` and
    the table's ``row_count``, counted by querying the registered table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RAW_NAMESPACE} LOCATION '{namespace_dir}/{RAW_NAMESPACE}.db'")
    listing = []
    counts = None
    for name, path in tables.items():
        fmt = "csv" if is_csv(spark, path) else "parquet"
        options = " OPTIONS (header 'true', inferSchema 'true')" if fmt == "csv" else ""
        spark.sql(f"DROP TABLE IF EXISTS {RAW_NAMESPACE}.{name}")
        spark.sql(f"CREATE TABLE {RAW_NAMESPACE}.{name} USING {fmt}{options} LOCATION '{path}'")
        table = spark.table(f"{RAW_NAMESPACE}.{name}")
        for pos, field in enumerate(table.schema.fields):
            listing.append((name, field.name, field.dataType.simpleString(), pos))
        n = table.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = n if counts is None else counts.unionByName(n)
    columns = spark.createDataFrame(listing, "table_name string, column_name string, data_type string, position int")
    return columns.join(F.broadcast(counts), "table_name").orderBy("table_name", "position")
