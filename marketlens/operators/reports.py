"""Sales reports over cleaned transactions, shipments and sellers.

Shorthand used below: *orders* are rows, as cleaning leaves one per ``transaction_id``; *buyers*
distinct non-null ``buyer_id``; *gmv* the exact decimal sum of
``total_amount``; means are ``double(sum) / rows``; a *completion rate* is
the COMPLETED share of gmv in percent, rounded half up to 2 places.

Every report aggregates the large fact table first and joins the small
result to sellers afterwards, so a hot seller is pre-aggregated map-side
and never ships its rows through a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import mean_of, ratio_pct_half_up

COMPLETED = "COMPLETED"


def _is_completed() -> Column:
    return F.col("status") == F.lit(COMPLETED)


def _completed_gmv() -> Column:
    return F.coalesce(
        F.sum(F.when(_is_completed(), F.col("total_amount"))), F.lit(0).cast("decimal(22,2)")
    )


def _date_lit(value: str | dt.date) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def _in_range(col: str, start: str | dt.date, end: str | dt.date) -> Column:
    return F.col(col).between(_date_lit(start), _date_lit(end))


def default_range(days: int = 30) -> tuple[dt.date, dt.date]:
    """``days`` days before today to today, in UTC."""
    today = dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=days), today


# ---------------------------------------------------------------- joins

def sales_with_sellers(tx: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every transaction of a known seller, with the seller's name, tier, province and rating.

    Inner equi-join on ``seller_id``; unknown or null seller ids drop out.
    The seller table is a dimension; adaptive execution broadcasts it when
    its measured size is under the broadcast threshold and otherwise
    sort-merges, splitting a hot seller's partition.
    """
    s = sellers.select(
        "seller_id", "seller_name", "tier", F.col("province").alias("seller_province"), "rating"
    )
    tx_cols = [
        "transaction_id", "order_date", "seller_id", "buyer_id", "product_id", "category",
        "province", "quantity", "unit_price", "total_amount", "payment_method", "status",
        "created_at",
    ]
    return tx.select(*tx_cols).join(s, "seller_id", "inner").select(
        *tx_cols, "seller_name", "tier", "seller_province", "rating"
    )


def shipments_per_transaction(sh: DataFrame) -> DataFrame:
    """Shipments folded to one row per ``transaction_id``.

    ``n_shipments`` rows, exact ``shipping_cost`` sum, and the sum and count
    of delivery days (pickup to arrival, where both are known).
    """
    days = F.datediff(F.col("actual_arrival"), F.col("pickup_date"))
    return sh.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n_shipments"),
        F.sum("shipping_cost").alias("shipping_cost_sum"),
        F.sum(days).alias("delivery_days_sum"),
        F.count(days).alias("delivery_days_n"),
    )


def sales_with_shipments(tx: DataFrame, sh: DataFrame) -> DataFrame:
    """One row per (transaction, shipment) pair; transactions without shipments keep one row.

    An inner join lets adaptive execution split a transaction with very many
    shipments, which a left join can't; the others are added by an anti join.
    """
    s = sh.select(
        "transaction_id", "shipment_id", "courier", "pickup_date", "actual_arrival", "shipping_cost",
        F.col("status").alias("shipment_status"),
    )
    t = tx.select("transaction_id", "order_date", "status", "total_amount")
    shipped = t.join(s, "transaction_id")
    return shipped.unionByName(t.join(s, "transaction_id", "left_anti"), allowMissingColumns=True)


def orphan_shipments(sh: DataFrame, tx: DataFrame) -> DataFrame:
    """Shipments whose ``transaction_id`` matches no transaction (anti join)."""
    return sh.join(tx.select("transaction_id"), "transaction_id", "left_anti").select(
        "shipment_id", "transaction_id", "status"
    )


def unknown_seller_sales(tx: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales per seller id that matches no seller: what seller joins silently lose.

    Aggregated per seller first (map-side partial sums), then anti-joined to
    the seller keys, so the join sees one row per seller id.
    """
    per_seller = tx.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("gmv"),
        _completed_gmv().alias("completed_gmv"),
    )
    known = sellers.select("seller_id").filter(F.col("seller_id").isNotNull())
    return per_seller.join(known, "seller_id", "left_anti").select(
        "seller_id",
        F.col("transactions").cast("long"),
        F.col("gmv").cast("decimal(22,2)"),
        F.col("completed_gmv").cast("decimal(22,2)"),
    )


# ---------------------------------------------------------------- sales reports

def daily_gmv(tx: DataFrame, start_date: str | dt.date, end_date: str | dt.date) -> DataFrame:
    """Sales per (order_date, category) over an inclusive date range, all statuses."""
    rows = tx.filter(_in_range("order_date", start_date, end_date))
    agg = rows.groupBy("order_date", "category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("buyer_id").alias("unique_buyers"),
        F.sum("total_amount").alias("gmv_idr"),
        F.count(F.lit(1)).alias("_rows"),
        _completed_gmv().alias("completed_gmv"),
    )
    return agg.select(
        "order_date",
        "category",
        F.col("total_orders").cast("long"),
        F.col("unique_buyers").cast("long"),
        F.col("gmv_idr").cast("decimal(22,2)"),
        mean_of(F.col("gmv_idr"), F.col("_rows")).alias("avg_order_value"),
        F.col("completed_gmv").cast("decimal(22,2)"),
        ratio_pct_half_up(F.col("completed_gmv"), F.col("gmv_idr")).alias("completion_rate_pct"),
    ).orderBy(F.col("order_date").asc_nulls_last(), F.col("gmv_idr").desc_nulls_last(), F.col("category").asc_nulls_last())


def _seller_completed_sales(tx: DataFrame) -> DataFrame:
    """COMPLETED sales per seller: orders, revenue, rows and distinct customers."""
    return tx.filter(_is_completed()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("buyer_id").alias("unique_customers"),
    )


def view_top_sellers(tx: DataFrame, sellers: DataFrame, province_name: str = "province") -> DataFrame:
    """Completed revenue, orders, customers and rating of every seller with a completed sale."""
    per_seller = _seller_completed_sales(tx)
    s = sellers.select("seller_id", "seller_name", "tier", F.col("province").alias(province_name), "rating")
    return per_seller.join(s, "seller_id", "inner").select(
        "seller_id",
        "seller_name",
        "tier",
        province_name,
        F.col("total_transactions").cast("long"),
        F.col("total_revenue").cast("decimal(22,2)"),
        mean_of(F.col("total_revenue"), F.col("_rows")).alias("avg_transaction_value"),
        F.col("unique_customers").cast("long"),
        F.col("rating").cast("decimal(3,2)").alias("seller_rating"),
    )


def top_sellers(tx: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest completed revenue, ties by ``seller_id``."""
    ranked = view_top_sellers(tx, sellers, province_name="seller_province")
    return ranked.orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc()).limit(n)


def _with_sellers(per_category: DataFrame, tx: DataFrame, name: str) -> DataFrame:
    """``per_category`` with the distinct sellers of each category as ``name``.

    Counting two columns' distinct values in one aggregate sends every row several
    times; here both are small aggregates of the same rows, one row per category.
    """
    sellers = tx.groupBy(F.col("category").alias("_of")).agg(F.count_distinct("seller_id").alias(name))
    return per_category.join(sellers, F.col("category").eqNullSafe(F.col("_of"))).drop("_of")


def category_performance(tx: DataFrame) -> DataFrame:
    """Orders, sellers, buyers, GMV, order-value mean/min/max and completion per category."""
    agg = tx.groupBy("category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("buyer_id").alias("unique_buyers"),
        F.sum("total_amount").alias("total_gmv"),
        F.count(F.lit(1)).alias("_rows"),
        F.min("total_amount").alias("min_order_value"),
        F.max("total_amount").alias("max_order_value"),
        _completed_gmv().alias("_completed"),
    )
    return _with_sellers(agg, tx, "unique_sellers").select(
        "category",
        F.col("total_orders").cast("long"),
        F.col("unique_sellers").cast("long"),
        F.col("unique_buyers").cast("long"),
        F.col("total_gmv").cast("decimal(22,2)"),
        mean_of(F.col("total_gmv"), F.col("_rows")).alias("avg_order_value"),
        F.col("min_order_value").cast("decimal(12,2)"),
        F.col("max_order_value").cast("decimal(12,2)"),
        ratio_pct_half_up(F.col("_completed"), F.col("total_gmv")).alias("completion_rate_pct"),
    ).orderBy(F.col("total_gmv").desc_nulls_last(), F.col("category").asc_nulls_last())


def view_category_performance(tx: DataFrame) -> DataFrame:
    """Published category view: orders, buyers, GMV, mean value, sellers, completion."""
    agg = tx.groupBy("category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("buyer_id").alias("unique_buyers"),
        F.sum("total_amount").alias("gmv"),
        F.count(F.lit(1)).alias("_rows"),
        _completed_gmv().alias("_completed"),
    )
    return _with_sellers(agg, tx, "seller_count").select(
        "category",
        F.col("order_count").cast("long"),
        F.col("unique_buyers").cast("long"),
        F.col("gmv").cast("decimal(22,2)"),
        mean_of(F.col("gmv"), F.col("_rows")).alias("aov"),
        F.col("seller_count").cast("long"),
        ratio_pct_half_up(F.col("_completed"), F.col("gmv")).alias("completion_rate_pct"),
    )


def _province_completed(tx: DataFrame) -> DataFrame:
    return tx.filter(_is_completed()).groupBy("province").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.sum("total_amount").alias("gmv"),
        F.count(F.lit(1)).alias("_rows"),
    )


def province_share(tx: DataFrame) -> DataFrame:
    """COMPLETED sales per buyer province and its share of all-status GMV.

    The all-status total is a one-row aggregate, broadcast to every group.
    """
    total = tx.agg(F.sum("total_amount").alias("_all_gmv"))
    per = _province_completed(tx).crossJoin(F.broadcast(total))
    return per.select(
        "province",
        F.col("orders").cast("long").alias("total_orders"),
        F.col("buyers").cast("long").alias("unique_buyers"),
        F.col("gmv").cast("decimal(22,2)").alias("total_gmv"),
        mean_of(F.col("gmv"), F.col("_rows")).alias("avg_order_value"),
        ratio_pct_half_up(F.col("gmv"), F.col("_all_gmv")).alias("gmv_percentage"),
    ).orderBy(F.col("total_gmv").desc_nulls_last(), F.col("province").asc_nulls_last())


def view_province_heatmap(tx: DataFrame) -> DataFrame:
    """Published province view of COMPLETED sales: orders, buyers, GMV and mean value."""
    return _province_completed(tx).select(
        "province",
        F.col("orders").cast("long").alias("order_count"),
        F.col("buyers").cast("long").alias("unique_buyers"),
        F.col("gmv").cast("decimal(22,2)").alias("gmv"),
        mean_of(F.col("gmv"), F.col("_rows")).alias("aov"),
    )


def daily_summary(tx: DataFrame, sh: DataFrame) -> DataFrame:
    """Sales, completion and delivery per (order_date, category, buyer_province, payment_method).

    Semantics of a left join of transactions to shipments: a transaction
    with k >= 1 shipments counts k times in gmv, completed gmv and the mean
    order value, and once in ``order_count``.  Shipments are first folded to
    one row per transaction, so the join never multiplies rows and the
    weights are applied arithmetically.
    """
    per_tx = shipments_per_transaction(sh)
    joined = tx.select(
        "transaction_id", "order_date", "category", "province", "payment_method", "buyer_id",
        "total_amount", "status", "created_at",
    ).join(per_tx, "transaction_id", "left")
    weight = F.coalesce(F.col("n_shipments"), F.lit(1))
    weighted_amount = F.col("total_amount") * weight
    agg = joined.groupBy(
        "order_date", "category", F.col("province").alias("buyer_province"), "payment_method"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("buyer_id").alias("unique_buyers"),
        F.sum(weighted_amount).alias("gmv"),
        F.coalesce(F.sum(F.when(_is_completed(), weighted_amount)), F.lit(0)).alias("completed_gmv"),
        F.sum(weight).alias("_rows"),
        F.sum("delivery_days_sum").alias("_days"),
        F.sum("delivery_days_n").alias("_days_n"),
        F.sum("shipping_cost_sum").alias("total_shipping_cost"),
        F.max("created_at").alias("last_updated"),
    )
    return agg.select(
        "order_date",
        "category",
        "buyer_province",
        "payment_method",
        F.col("order_count").cast("long"),
        F.col("unique_buyers").cast("long"),
        F.col("gmv").cast("decimal(22,2)"),
        F.col("completed_gmv").cast("decimal(22,2)"),
        mean_of(F.col("gmv"), F.col("_rows")).alias("aov"),
        ratio_pct_half_up(F.col("completed_gmv"), F.col("gmv")).alias("completion_rate_pct"),
        F.when(F.col("_days_n") > 0, F.col("_days").cast("double") / F.col("_days_n")).alias("avg_delivery_days"),
        F.col("total_shipping_cost").cast("decimal(20,2)"),
        F.col("last_updated").cast("timestamp"),
    )


SUMMARY_DIMENSIONS = {"category": "category", "province": "buyer_province", "buyer_province": "buyer_province"}


def sales_by_dimension(
    summary: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    group_by: str = "category",
    top: int = 50,
) -> DataFrame:
    """Roll the daily summary up by category or buyer province over a date range.

    ``aov`` is the plain mean of the summary rows' means, not weighted by
    orders.  Any other ``group_by`` is an error.
    """
    if group_by not in SUMMARY_DIMENSIONS:
        raise ValueError(f"group_by must be one of {sorted(SUMMARY_DIMENSIONS)}, got {group_by!r}")
    if start_date is None or end_date is None:
        d_start, d_end = default_range()
        start_date = start_date if start_date is not None else d_start
        end_date = end_date if end_date is not None else d_end
    col = SUMMARY_DIMENSIONS[group_by]
    agg = summary.filter(_in_range("order_date", start_date, end_date)).groupBy(F.col(col).alias("dimension")).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("gmv").alias("gmv"),
        F.avg("aov").alias("aov"),
    )
    return agg.select(
        F.col("dimension").cast("string"),
        F.col("order_count").cast("long"),
        F.col("gmv").cast("decimal(32,2)"),
        F.col("aov").cast("double"),
    ).orderBy(F.col("gmv").desc_nulls_last(), F.col("dimension").asc_nulls_last()).limit(top)


def sales_by_seller(
    tx: DataFrame,
    start_date: str | dt.date | None = None,
    end_date: str | dt.date | None = None,
    top: int = 50,
) -> DataFrame:
    """COMPLETED sales per seller over a date range: the ``top`` sellers by GMV."""
    if start_date is None or end_date is None:
        d_start, d_end = default_range()
        start_date = start_date if start_date is not None else d_start
        end_date = end_date if end_date is not None else d_end
    rows = tx.filter(_is_completed() & _in_range("order_date", start_date, end_date))
    agg = rows.groupBy(F.col("seller_id").alias("dimension")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("gmv"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "dimension",
        F.col("order_count").cast("long"),
        F.col("gmv").cast("decimal(22,2)"),
        mean_of(F.col("gmv"), F.col("_rows")).alias("aov"),
    ).orderBy(F.col("gmv").desc_nulls_last(), F.col("dimension").asc_nulls_last()).limit(top)


def courier_delivery_performance(sh: DataFrame) -> DataFrame:
    """Shipments, delivered, returned, mean delivery days, late arrivals and cost per courier and destination."""
    days = F.datediff(F.col("actual_arrival"), F.col("pickup_date"))
    agg = sh.groupBy("courier", "dest_province").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(F.col("status") == "DELIVERED").alias("delivered"),
        F.count_if(F.col("status") == "RETURNED").alias("returned"),
        F.avg(days).alias("avg_delivery_days"),
        F.count_if(F.col("actual_arrival") > F.col("estimated_arrival")).alias("late_shipments"),
        F.sum("shipping_cost").alias("total_shipping_cost"),
    )
    return agg.select(
        "courier",
        "dest_province",
        F.col("shipments").cast("long"),
        F.col("delivered").cast("long"),
        F.col("returned").cast("long"),
        F.col("avg_delivery_days").cast("double"),
        F.col("late_shipments").cast("long"),
        F.col("total_shipping_cost").cast("decimal(20,2)"),
    )


def seller_scorecard(scores: DataFrame, seller_view: DataFrame) -> DataFrame:
    """Composite score and segment of every scored seller beside its completed sales."""
    v = seller_view.select("seller_id", "total_transactions", "total_revenue", "unique_customers")
    return scores.select("seller_id", "seller_name", "tier", "composite_score", "segment_label").join(
        v, "seller_id", "left"
    ).select(
        "seller_id",
        "seller_name",
        "tier",
        "composite_score",
        "segment_label",
        F.coalesce(F.col("total_transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(F.col("unique_customers"), F.lit(0)).cast("long").alias("unique_customers"),
    )


def seller_fulfilment(tx: DataFrame, sh: DataFrame) -> DataFrame:
    """Per seller: completed orders without a parcel, delivered and returned ones, days to delivery, and sales not delivered.

    An order is delivered once all its parcels are, and returned if any parcel
    came back.  Orders without a seller have a row of their own.  Parcels are
    folded to one row per order first; over tables stored in buckets by
    transaction_id, neither that nor the join shuffles.
    """
    parcels = sh.groupBy("transaction_id").agg(
        F.min(F.col("status") == "DELIVERED").alias("delivered"), F.max(F.col("status") == "RETURNED").alias("returned"), F.max("actual_arrival").alias("arrived"))
    orders = tx.filter(_is_completed()).select("transaction_id", "seller_id", "order_date", "total_amount").join(parcels, "transaction_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(False))
    days = F.when(delivered, F.datediff("arrived", "order_date"))
    return orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.count_if(F.col("delivered").isNull()).cast("long").alias("unshipped_orders"),
        F.count_if(delivered).cast("long").alias("delivered_orders"), F.count_if("returned").cast("long").alias("returned_orders"),
        F.coalesce(F.sum(F.when(~delivered, F.col("total_amount"))), F.lit(0)).cast("decimal(22,2)").alias("undelivered_gmv"),
        mean_of(F.sum(days), F.count(days)).alias("avg_delivery_days"))
