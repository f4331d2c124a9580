"""Schemas and enumerations of the marketplace data model.

Raw feeds arrive as header CSV with every column a string; cleaning turns
them into the typed layouts below.  The enumerations are the values the
cleaning jobs accept (statuses, tiers) and the funnel stages the reports
count.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column order of the three raw feeds (as uploaded, all text).
TRANSACTION_COLUMNS = [
    "transaction_id", "order_date", "seller_id", "buyer_id", "product_id", "category",
    "province", "quantity", "unit_price", "total_amount", "payment_method", "status",
    "created_at",
]
SHIPMENT_COLUMNS = [
    "shipment_id", "transaction_id", "courier", "origin_province", "dest_province",
    "weight_kg", "shipping_cost", "pickup_date", "estimated_arrival", "actual_arrival",
    "status",
]
SELLER_COLUMNS = [
    "seller_id", "seller_name", "tier", "province", "join_date", "total_products",
    "rating", "is_official",
]


def text_schema(columns: list[str]) -> StructType:
    """All-text schema for a raw feed: no inference, columns bound by name."""
    return StructType([StructField(c, StringType(), True) for c in columns])


RAW_TRANSACTIONS = text_schema(TRANSACTION_COLUMNS)
RAW_SHIPMENTS = text_schema(SHIPMENT_COLUMNS)
RAW_SELLERS = text_schema(SELLER_COLUMNS)

MONEY = DecimalType(12, 2)
SUM_MONEY = DecimalType(22, 2)

TRANSACTIONS = StructType([
    StructField("transaction_id", StringType()),
    StructField("order_date", DateType()),
    StructField("seller_id", StringType()),
    StructField("buyer_id", StringType()),
    StructField("product_id", StringType()),
    StructField("category", StringType()),
    StructField("province", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DecimalType(12, 2)),
    StructField("total_amount", DecimalType(12, 2)),
    StructField("payment_method", StringType()),
    StructField("status", StringType()),
    StructField("created_at", TimestampType()),
])

SHIPMENTS = StructType([
    StructField("shipment_id", StringType()),
    StructField("transaction_id", StringType()),
    StructField("courier", StringType()),
    StructField("origin_province", StringType()),
    StructField("dest_province", StringType()),
    StructField("weight_kg", DecimalType(6, 2)),
    StructField("shipping_cost", DecimalType(10, 2)),
    StructField("pickup_date", DateType()),
    StructField("estimated_arrival", DateType()),
    StructField("actual_arrival", DateType()),
    StructField("status", StringType()),
])

SELLERS = StructType([
    StructField("seller_id", StringType()),
    StructField("seller_name", StringType()),
    StructField("tier", StringType()),
    StructField("province", StringType()),
    StructField("join_date", DateType()),
    StructField("total_products", IntegerType()),
    StructField("rating", DecimalType(3, 2)),
    StructField("is_official", BooleanType()),
])

AUDIT_FIELDS = [
    StructField("etl_timestamp", TimestampType()),
    StructField("data_source", StringType()),
    StructField("_year", IntegerType()),
    StructField("_month", IntegerType()),
    StructField("_day", IntegerType()),
]
PARTITION_COLUMNS = ["_year", "_month", "_day"]


def with_audit(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + AUDIT_FIELDS)


DAILY_SUMMARY = StructType([
    StructField("order_date", DateType()),
    StructField("category", StringType()),
    StructField("buyer_province", StringType()),
    StructField("payment_method", StringType()),
    StructField("order_count", LongType()),
    StructField("unique_buyers", LongType()),
    StructField("gmv", DecimalType(22, 2)),
    StructField("completed_gmv", DecimalType(22, 2)),
    StructField("aov", DoubleType()),
    StructField("completion_rate_pct", DoubleType()),
    StructField("avg_delivery_days", DoubleType()),
    StructField("total_shipping_cost", DecimalType(20, 2)),
    StructField("last_updated", TimestampType()),
])

CLEAN_TRANSACTIONS = with_audit(TRANSACTIONS)
CLEAN_SHIPMENTS = with_audit(SHIPMENTS)
CLEAN_SELLERS = with_audit(SELLERS)

USER_EVENTS = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("event_type", StringType()),
    StructField("event_timestamp", StringType()),
    StructField("platform", StringType()),
    StructField("session_id", StringType()),
    StructField("product_id", StringType()),
    StructField("amount", DoubleType()),
])

STREAM_RECORDS = StructType([
    StructField("sequence_number", StringType()),
    StructField("partition_key", StringType()),
    StructField("arrival_ts", TimestampType()),
    StructField("data", StringType()),
])

SHIPMENT_UPDATES = StructType([
    StructField("feed_seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("shipment_id", StringType()),
    StructField("status", StringType()),
])

METRIC_ITEMS = StructType([
    StructField("pk", StringType()),
    StructField("sk", StringType()),
    StructField("value", DecimalType(18, 2)),
    StructField("last_updated", TimestampType()),
    StructField("ttl", LongType()),
])

FILE_ARRIVALS = StructType([
    StructField("arrival_id", LongType()),
    StructField("bucket", StringType()),
    StructField("key", StringType()),
    StructField("timestamp", StringType()),
])

RUN_LOG = StructType([
    StructField("run_id", StringType()),
    StructField("seq", LongType()),
    StructField("event_time", TimestampType()),
    StructField("type", StringType()),
    StructField("step", StringType()),
])

SELLER_SCORES = StructType([
    StructField("seller_id", StringType()),
    StructField("seller_name", StringType()),
    StructField("tier", StringType()),
    StructField("composite_score", DoubleType()),
    StructField("gmv_score", DoubleType()),
    StructField("completion_score", DoubleType()),
    StructField("rating_score", DoubleType()),
    StructField("growth_score", DoubleType()),
    StructField("segment_label", StringType()),
])

USER_SEGMENTS = StructType([
    StructField("user_id", StringType()),
    StructField("recency_days", LongType()),
    StructField("frequency", LongType()),
    StructField("monetary", DoubleType()),
    StructField("cluster_id", LongType()),
    StructField("segment_label", StringType()),
])

VALIDATION_RESULT = StructType([
    StructField("arrival_id", LongType()),
    StructField("valid", BooleanType()),
    StructField("status_code", IntegerType()),
    StructField("errors", ArrayType(StringType())),
])

# Accepted enumerations of the cleaning jobs.
TRANSACTION_STATUSES = ["COMPLETED", "CANCELLED", "PENDING", "REFUNDED"]
SHIPMENT_STATUSES = ["PICKED_UP", "IN_TRANSIT", "DELIVERED", "RETURNED"]
SELLER_TIERS = ["BRONZE", "SILVER", "GOLD", "PLATINUM"]
# Text values of is_official read as true (after trim and lower-case).
TRUE_FLAGS = ["true", "1", "yes"]

# Funnel stages in order.
FUNNEL_STAGES = ["PAGE_VIEW", "ADD_TO_CART", "CHECKOUT", "PURCHASE"]

# Labels of the seller score bands, best first, with their lower bounds.
SELLER_BANDS = [("TOP", 0.75), ("GROWING", 0.50), ("STABLE", 0.25)]
SELLER_DEFAULT_BAND = "AT_RISK"
# Labels of the buyer segments, cluster 0 to 3.
BUYER_SEGMENT_LABELS = ["CHAMPION", "LOYAL", "AT_RISK", "DORMANT"]

# Feed key prefixes accepted in upload notices.
FEED_KEY_PREFIXES = ["transactions/", "shipments/", "sellers/"]

# Live metric names in the hourly metric store.
METRIC_GMV = "GMV"
METRIC_ORDER_COUNT = "ORDER_COUNT"
METRIC_ACTIVE_USERS = "ACTIVE_USERS"
