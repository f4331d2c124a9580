"""Cleaning of the three raw feeds into typed, validated, deduplicated rows.

Each feed has one declarative :class:`FeedRules`: how its text columns are
trimmed and cast, the validation rules in the order they are checked, the
key, and the column whose latest value wins among repeats of a key.  The
same rules drive the cleaned output, the quality counts and the reject list,
so the three always agree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens import schemas
from marketlens.functions import (
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    parse_local_timestamp,
    trim_spaces,
)


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


@dataclass(frozen=True)
class FeedRules:
    """Declarative cleaning rules of one feed."""

    feed: str
    key: str
    latest_by: str
    date_col: str
    typed_schema: StructType
    typed: Callable[[DataFrame], DataFrame]
    # (reason, failing condition) in the order the rules are checked.
    rules: Callable[[], list[tuple[str, Column]]]

    def reject_reason(self) -> Column:
        """The first failing rule's reason, or null for a valid row."""
        expr = None
        for reason, failing in reversed(self.rules()):
            expr = F.when(failing, F.lit(reason)) if expr is None else F.when(failing, F.lit(reason)).otherwise(expr)
        return expr

    def tie_breakers(self) -> list[Column]:
        """Total order among repeats of a key: latest first, then all columns ascending."""
        order = [F.col(self.latest_by).desc_nulls_last()]
        order += [
            F.col(f.name).asc_nulls_last()
            for f in self.typed_schema.fields
            if f.name not in (self.key, self.latest_by)
        ]
        return order


def _typed_transactions(raw: DataFrame) -> DataFrame:
    c = F.col
    return raw.select(
        trim_spaces("transaction_id").alias("transaction_id"),
        parse_date(c("order_date")).alias("order_date"),
        trim_spaces("seller_id").alias("seller_id"),
        trim_spaces("buyer_id").alias("buyer_id"),
        trim_spaces("product_id").alias("product_id"),
        F.upper(trim_spaces("category")).alias("category"),
        F.upper(trim_spaces("province")).alias("province"),
        parse_int(c("quantity")).alias("quantity"),
        parse_decimal(c("unit_price"), 12, 2).alias("unit_price"),
        parse_decimal(c("total_amount"), 12, 2).alias("total_amount"),
        F.upper(trim_spaces("payment_method")).alias("payment_method"),
        F.upper(trim_spaces("status")).alias("status"),
        parse_local_timestamp(c("created_at")).alias("created_at"),
    )


def _typed_shipments(raw: DataFrame) -> DataFrame:
    c = F.col
    return raw.select(
        trim_spaces("shipment_id").alias("shipment_id"),
        trim_spaces("transaction_id").alias("transaction_id"),
        F.upper(trim_spaces("courier")).alias("courier"),
        F.upper(trim_spaces("origin_province")).alias("origin_province"),
        F.upper(trim_spaces("dest_province")).alias("dest_province"),
        parse_decimal(c("weight_kg"), 6, 2).alias("weight_kg"),
        parse_decimal(c("shipping_cost"), 10, 2).alias("shipping_cost"),
        parse_date(c("pickup_date")).alias("pickup_date"),
        parse_date(c("estimated_arrival")).alias("estimated_arrival"),
        parse_date(c("actual_arrival")).alias("actual_arrival"),
        F.upper(trim_spaces("status")).alias("status"),
    )


def _typed_sellers(raw: DataFrame) -> DataFrame:
    c = F.col
    return raw.select(
        trim_spaces("seller_id").alias("seller_id"),
        trim_spaces("seller_name").alias("seller_name"),
        F.upper(trim_spaces("tier")).alias("tier"),
        F.upper(trim_spaces("province")).alias("province"),
        parse_date(c("join_date")).alias("join_date"),
        parse_int(c("total_products")).alias("total_products"),
        parse_decimal(c("rating"), 3, 2).alias("rating"),
        parse_flag(c("is_official"), schemas.TRUE_FLAGS).alias("is_official"),
    )


def _transaction_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("missing_id", _empty(c("transaction_id"))),
        ("bad_amount", c("total_amount").isNull() | (c("total_amount") <= 0)),
        ("bad_status", ~F.coalesce(c("status").isin(schemas.TRANSACTION_STATUSES), F.lit(False))),
    ]


def _shipment_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("missing_id", _empty(c("shipment_id")) | _empty(c("transaction_id"))),
        ("bad_cost", c("shipping_cost").isNull() | (c("shipping_cost") <= 0)),
        ("bad_status", ~F.coalesce(c("status").isin(schemas.SHIPMENT_STATUSES), F.lit(False))),
    ]


def _seller_rules() -> list[tuple[str, Column]]:
    c = F.col
    return [
        ("missing_id", _empty(c("seller_id"))),
        ("missing_name", _empty(c("seller_name"))),
        ("bad_tier", ~F.coalesce(c("tier").isin(schemas.SELLER_TIERS), F.lit(False))),
        ("bad_rating", ~F.coalesce(c("rating").between(1, 5), F.lit(False))),
    ]


TRANSACTION_RULES = FeedRules(
    feed="transactions", key="transaction_id", latest_by="created_at", date_col="order_date",
    typed_schema=schemas.TRANSACTIONS, typed=_typed_transactions, rules=_transaction_rules,
)
SHIPMENT_RULES = FeedRules(
    feed="shipments", key="shipment_id", latest_by="pickup_date", date_col="pickup_date",
    typed_schema=schemas.SHIPMENTS, typed=_typed_shipments, rules=_shipment_rules,
)
SELLER_RULES = FeedRules(
    feed="sellers", key="seller_id", latest_by="join_date", date_col="join_date",
    typed_schema=schemas.SELLERS, typed=_typed_sellers, rules=_seller_rules,
)
FEEDS = {r.feed: r for r in (TRANSACTION_RULES, SHIPMENT_RULES, SELLER_RULES)}


def normalize(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Trim, upper-case and cast a raw feed to its typed columns."""
    return rules.typed(raw)


def with_reject_reason(typed: DataFrame, rules: FeedRules) -> DataFrame:
    """Adds ``_reject``: the first failing validation rule, null when valid."""
    return typed.withColumn("_reject", rules.reject_reason())


def valid_rows(typed: DataFrame, rules: FeedRules) -> DataFrame:
    """Rows that pass every validation rule."""
    return typed.filter(rules.reject_reason().isNull())


def dedup_by_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row in ``order``.

    ``row_number() == 1`` over a window by key lets Spark insert a partial
    window group limit before the shuffle, so repeats within a map task are
    dropped before they are sent.  The order is total, so the surviving row
    does not depend on partitioning.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def audit_columns(df: DataFrame, now: Column | None = None, source: str = "batch_upload") -> DataFrame:
    """Adds ``etl_timestamp`` (the run time) and ``data_source``."""
    return df.withColumn("etl_timestamp", now if now is not None else F.current_timestamp()).withColumn(
        "data_source", F.lit(source)
    )


def date_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Adds ``_year``, ``_month`` and ``_day`` of ``date_col`` (null for a null date)."""
    d = F.col(date_col)
    return df.withColumn("_year", F.year(d)).withColumn("_month", F.month(d)).withColumn("_day", F.dayofmonth(d))


def clean_feed(raw: DataFrame, rules: FeedRules, now: Column | None = None) -> DataFrame:
    """Normalise, validate, deduplicate and stamp one raw feed."""
    typed = normalize(raw, rules)
    kept = valid_rows(typed, rules)
    one_per_key = dedup_by_key(kept, rules.key, rules.tie_breakers())
    return date_parts(audit_columns(one_per_key, now), rules.date_col)


def clean_transactions(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Typed transactions, one row per ``transaction_id``, with audit and date-part columns."""
    return clean_feed(raw, TRANSACTION_RULES, now)


def clean_shipments(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Typed shipments, one row per ``shipment_id``, with audit and date-part columns."""
    return clean_feed(raw, SHIPMENT_RULES, now)


def clean_sellers(raw: DataFrame, now: Column | None = None) -> DataFrame:
    """Typed sellers, one row per ``seller_id``, with audit and date-part columns."""
    return clean_feed(raw, SELLER_RULES, now)


def typed_columns(clean: DataFrame, rules: FeedRules) -> DataFrame:
    """The typed feed columns of a cleaned dataset, without audit or partition columns."""
    return clean.select([f.name for f in rules.typed_schema.fields])


def quality_counts(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Raw, valid, dropped, duplicate and written row counts of one feed, in one pass.

    ``written_rows`` is the number of distinct valid keys, which is what
    :func:`clean_feed` outputs.
    """
    checked = with_reject_reason(normalize(raw, rules), rules)
    valid = F.col("_reject").isNull()
    counts = checked.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col(rules.key))).alias("written_rows"),
    )
    return counts.select(
        F.lit(rules.feed).alias("feed"),
        F.col("raw_rows").cast("long"),
        F.col("valid_rows").cast("long"),
        (F.col("raw_rows") - F.col("valid_rows")).cast("long").alias("dropped_rows"),
        (F.col("valid_rows") - F.col("written_rows")).cast("long").alias("duplicate_rows"),
        F.col("written_rows").cast("long"),
    )


def rejects(raw: DataFrame, rules: FeedRules) -> DataFrame:
    """Every raw row that validation rejects, with its trimmed id and first failing rule."""
    checked = with_reject_reason(normalize(raw, rules), rules)
    return checked.filter(F.col("_reject").isNotNull()).select(
        F.lit(rules.feed).alias("feed"),
        F.col(rules.key).alias("record_id"),
        F.col("_reject").alias("reason"),
    )
