"""The warehouse: namespaces, staging tables, published views and score tables.

Three namespaces, as the serving layer expects them: ``staging`` holds the
typed feeds, ``analytics`` the published views and score tables, and
``reporting`` the stored daily summary.  The cleaned lake datasets are
registered in a ``lake`` namespace so views can be defined over them.

Staging fact tables are bucketed and sorted on their join key
(``transaction_id``, ``seller_id``), so later joins on that key read
co-located buckets instead of shuffling.  Every table lives at an explicit
location below the warehouse root the caller names.
"""

from __future__ import annotations

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens import schemas

log = logging.getLogger("marketlens.warehouse")

NAMESPACES = ["staging", "analytics", "reporting", "lake"]
STAGING = {
    "transactions": (schemas.TRANSACTIONS, "transaction_id", ["transaction_id", "order_date"]),
    "shipments": (schemas.SHIPMENTS, "transaction_id", ["shipment_id"]),
    "sellers": (schemas.SELLERS, "seller_id", ["seller_id"]),
}
DEFAULT_BUCKETS = 16

# Published analytics views over the cleaned lake tables.  Percentages are
# rounded half up with exact integral division, as in the DataFrame reports.
VIEW_TOP_SELLERS_SQL = """
SELECT t.seller_id, s.seller_name, s.tier, s.province,
       CAST(t.total_transactions AS BIGINT) AS total_transactions,
       CAST(t.total_revenue AS DECIMAL(22,2)) AS total_revenue,
       CAST(t.total_revenue AS DOUBLE) / t.n AS avg_transaction_value,
       CAST(t.unique_customers AS BIGINT) AS unique_customers,
       s.rating AS seller_rating
FROM (SELECT seller_id, count(*) AS total_transactions,
             sum(total_amount) AS total_revenue, count(*) AS n,
             count(DISTINCT buyer_id) AS unique_customers
      FROM lake.transactions WHERE status = 'COMPLETED' GROUP BY seller_id) t
JOIN lake.sellers s ON t.seller_id = s.seller_id
"""

# Buyers and sellers are counted apart: two distinct counts in one aggregate would send every row several times.
VIEW_CATEGORY_PERFORMANCE_SQL = """
SELECT t.category,
       CAST(t.n AS BIGINT) AS order_count,
       CAST(t.buyers AS BIGINT) AS unique_buyers,
       CAST(t.gmv AS DECIMAL(22,2)) AS gmv,
       CAST(t.gmv AS DOUBLE) / t.n AS aov,
       CAST(s.sellers AS BIGINT) AS seller_count,
       CAST(CASE WHEN t.gmv <> 0 THEN (t.completed * 20000 + t.gmv) div (t.gmv * 2) END AS DOUBLE) / 100 AS completion_rate_pct
FROM (SELECT category, count(*) AS n, count(DISTINCT buyer_id) AS buyers, sum(total_amount) AS gmv,
             coalesce(sum(CASE WHEN status = 'COMPLETED' THEN total_amount END), 0) AS completed
      FROM lake.transactions GROUP BY category) t
JOIN (SELECT category, count(DISTINCT seller_id) AS sellers FROM lake.transactions GROUP BY category) s
  ON t.category <=> s.category
"""

VIEW_PROVINCE_HEATMAP_SQL = """
SELECT province,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(count(DISTINCT buyer_id) AS BIGINT) AS unique_buyers,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS gmv,
       CAST(sum(total_amount) AS DOUBLE) / count(*) AS aov
FROM lake.transactions
WHERE status = 'COMPLETED'
GROUP BY province
"""

VIEWS = {
    "view_top_sellers": VIEW_TOP_SELLERS_SQL,
    "view_category_performance": VIEW_CATEGORY_PERFORMANCE_SQL,
    "view_province_heatmap": VIEW_PROVINCE_HEATMAP_SQL,
}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Catalog namespaces and tables below one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def location(self, namespace: str, table: str | None = None) -> str:
        base = f"{self.root}/{namespace}.db"
        return base if table is None else f"{base}/{table}"

    def ensure_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{self.location(ns)}'")

    def ensure_staging_tables(self) -> None:
        """Typed staging tables, bucketed and sorted on their join key."""
        self.ensure_namespaces()
        for table, (schema, cluster_key, _) in STAGING.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS staging.{table} ({_ddl(schema)}) USING parquet "
                f"CLUSTERED BY ({cluster_key}) SORTED BY ({cluster_key}) INTO {self.buckets} BUCKETS "
                f"LOCATION '{self.location('staging', table)}'"
            )

    def staging_load(self, frames: dict[str, DataFrame], mode: str = "overwrite") -> DataFrame:
        """Loads cleaned feeds into the staging tables, one status row per table.

        Columns are chosen by name; audit and partition columns are not
        loaded.  A table that can't be read, or whose rows have a null in a
        required column, fails and is left unchanged (``rows_loaded`` 0, the
        reason is logged); the others still load.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
        self.ensure_staging_tables()
        results = []
        for table in STAGING:
            if table not in frames:
                continue
            try:
                results.append((table, "FINISHED", self._load_staging_table(table, frames[table], mode)))
            except (PySparkException, ValueError) as reason:
                log.warning("staging load of %s failed: %s", table, reason)
                results.append((table, "FAILED", 0))
        return self.spark.createDataFrame(results, "table_name string, status string, rows_loaded bigint")

    def _load_staging_table(self, table: str, rows: DataFrame, mode: str) -> int:
        """Loads one staging table and returns its number of new rows; raises before writing if a required value is null."""
        schema, _, required = STAGING[table]
        typed = rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        if typed.filter(any_null).limit(1).count() > 0:
            raise ValueError(f"null in a required column {required}")
        loaded = Observation(f"staging_{table}")
        # Dealt out like the table's buckets: one task and one file for each.
        typed = typed.repartition(self.buckets, STAGING[table][1])
        typed.observe(loaded, F.count(F.lit(1)).alias("n")).write.insertInto(f"staging.{table}", overwrite=(mode == "overwrite"))
        return int(loaded.get["n"])

    def store_clustered(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Stores ``rows`` as ``lake.<table>`` in buckets by ``key``, one sorted file each, and reads it.

        Tables stored by one key with as many buckets are joined and grouped by it without a shuffle.
        """
        self.ensure_namespaces()
        self.spark.sql(f"DROP TABLE IF EXISTS lake.{table}")
        rows.repartition(self.buckets, key).write.bucketBy(self.buckets, key).sortBy(key).option(
            "path", self.location("lake", table)).saveAsTable(f"lake.{table}")
        return self.spark.table(f"lake.{table}")

    def register_lake(self, paths: dict[str, str]) -> None:
        """Registers cleaned lake datasets as ``lake.<feed>`` tables, with their partitions."""
        self.ensure_namespaces()
        for feed, path in paths.items():
            self.spark.sql(f"DROP TABLE IF EXISTS lake.{feed}")
            self.spark.sql(f"CREATE TABLE lake.{feed} USING parquet LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE lake.{feed} RECOVER PARTITIONS")

    def publish_views(self, names: list[str] | None = None) -> None:
        """Creates or replaces the analytics views over the lake tables."""
        self.ensure_namespaces()
        for name in names or list(VIEWS):
            self.spark.sql(f"CREATE OR REPLACE VIEW analytics.{name} AS {VIEWS[name]}")

    def refresh_summary(self, summary: DataFrame) -> int:
        """Rewrites ``reporting.daily_summary`` completely; returns its row count."""
        self.ensure_namespaces()
        self.spark.sql("DROP TABLE IF EXISTS reporting.daily_summary")
        self.spark.sql(
            f"CREATE TABLE reporting.daily_summary ({_ddl(summary.schema)}) USING parquet "
            f"LOCATION '{self.location('reporting', 'daily_summary')}'"
        )
        written = Observation("daily_summary")
        summary.observe(written, F.count(F.lit(1)).alias("n")).write.insertInto("reporting.daily_summary", overwrite=True)
        return int(written.get["n"])

    def publish_scores(self, seller_scores: DataFrame, user_segments: DataFrame) -> DataFrame:
        """Drops, recreates and loads both score tables; returns ``(tbl, cnt)`` counted after loading."""
        self.ensure_namespaces()
        for table, df, schema in (
            ("seller_scores", seller_scores, schemas.SELLER_SCORES),
            ("user_segments", user_segments, schemas.USER_SEGMENTS),
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS analytics.{table}")
            self.spark.sql(
                f"CREATE TABLE analytics.{table} ({_ddl(schema)}) USING parquet "
                f"LOCATION '{self.location('analytics', table)}'"
            )
            df.select([F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(
                f"analytics.{table}", overwrite=True
            )
        return table_row_counts(self.spark, ["analytics.seller_scores", "analytics.user_segments"])


def table_row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``UNION ALL`` of ``(tbl, cnt)`` for the named tables."""
    frames = [
        spark.table(t).agg(F.count(F.lit(1)).cast("long").alias("cnt")).select(F.lit(t.split(".")[-1]).alias("tbl"), "cnt")
        for t in tables
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
