"""Jobs: each query of the library wired to a folder of input tables.

Every job takes ``(spark, data_dir, **parameters)``; ``data_dir`` holds one
``<table>.parquet`` per input table (``raw_transactions``, ``raw_shipments``,
``raw_sellers``, ``user_events``, ``stream_records``, ``file_arrivals``,
``run_log``, ``metric_items``).  Jobs that write (cleaned feeds, warehouse
tables, score datasets, the metric store) write into a new run folder below
the shared ``spark.checkpoint.dir`` and return what they wrote, read back.

Reports take the cleaned feeds as their input.  Where ``data_dir`` holds the
raw feeds, the cleaning runs as part of the same plan; it orders copies of a
row by all columns, so it reads and shuffles them all.  Reports over a date range
also take ``lake_dir``, a folder with cleaned datasets as the cleaning jobs write
them, and then read the day folders of the range only.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import baskets, cleaning, cohorts, forecast, funnels, listings, migration, parcels, repeats, reports, runs, scoring, tastes, validation, visits
from marketlens.plans import lake
from marketlens.plans.warehouse import DEFAULT_BUCKETS, Warehouse
from marketlens.session import materialize, run_dir
from marketlens.sources import catalog
from marketlens.sources.feeds import read_feed, read_typed, table_path
from marketlens.sources.sinks import write_compact
from marketlens.streaming import carts, decode, metrics, reconciliation, retention, store

log = logging.getLogger("marketlens.jobs")

RAW_TABLES = {"transactions": "raw_transactions", "shipments": "raw_shipments", "sellers": "raw_sellers"}


# ---------------------------------------------------------------- inputs

def raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The raw ``feed`` (transactions, shipments or sellers) as uploaded, all text."""
    return read_feed(spark, table_path(data_dir, RAW_TABLES[feed]), lake.RAW_SCHEMAS[feed])


def cleaned(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The cleaned feed (typed columns, one row per key), as a lazy plan."""
    rules = cleaning.FEEDS[feed]
    return cleaning.typed_columns(cleaning.clean_feed(raw_feed(spark, data_dir, feed), rules), rules)


def cleaned_sales(spark: SparkSession, data_dir: str, lake_dir: str | None, start_date: str | None, end_date: str | None) -> DataFrame:
    """Cleaned transactions for a report over a date range: from the lake's folders of these days, or from the raw feed."""
    if lake_dir is None:
        return cleaned(spark, data_dir, "transactions")
    start, end = reports.default_range()
    stored = lake.read_clean(spark, f"{lake_dir.rstrip('/')}/transactions", "transactions")
    return lake.date_range_filter(stored, start_date or str(start), end_date or str(end))


def cleaned_shipments(spark: SparkSession, data_dir: str, lake_dir: str | None) -> DataFrame:
    """Cleaned shipments from the lake, or from the raw feed without one."""
    return cleaned(spark, data_dir, "shipments") if lake_dir is None else lake.read_clean(spark, f"{lake_dir.rstrip('/')}/shipments", "shipments")


def user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream as stored."""
    return read_typed(spark, table_path(data_dir, "user_events"), schemas.USER_EVENTS)


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-stream records as delivered (encoded payloads)."""
    return read_typed(spark, table_path(data_dir, "stream_records"), schemas.STREAM_RECORDS)


def metric_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier contents of the hourly live-metric store."""
    return read_typed(spark, table_path(data_dir, "metric_items"), schemas.METRIC_ITEMS)


# ---------------------------------------------------------------- cleaning

def _clean_job(spark: SparkSession, data_dir: str, feed: str, out_dir: str | None = None) -> DataFrame:
    out = f"{out_dir or run_dir(spark, 'lake')}/{feed}"
    lake.clean_feed_to_lake(spark, table_path(data_dir, RAW_TABLES[feed]), cleaning.FEEDS[feed], out)
    return lake.read_clean(spark, out, feed)


def clean_transactions_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw transactions into the processed zone; returns the written rows."""
    return _clean_job(spark, data_dir, "transactions", out_dir)


def clean_shipments_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw shipments into the processed zone; returns the written rows."""
    return _clean_job(spark, data_dir, "shipments", out_dir)


def clean_sellers_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean raw sellers into the processed zone; returns the written rows."""
    return _clean_job(spark, data_dir, "sellers", out_dir)


def feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, valid, dropped, duplicate and written rows of each raw feed."""
    frames = [cleaning.quality_counts(raw_feed(spark, data_dir, f), cleaning.FEEDS[f]) for f in RAW_TABLES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw row of each feed with the first rule it fails."""
    frames = [cleaning.rejects(raw_feed(spark, data_dir, f), cleaning.FEEDS[f]) for f in RAW_TABLES]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def validate_arrivals(spark: SparkSession, data_dir: str, bucket_prefix: str = "lake-") -> DataFrame:
    """Errors, validity and status code of every upload notice."""
    arrivals = read_typed(spark, table_path(data_dir, "file_arrivals"), schemas.FILE_ARRIVALS)
    return validation.validate_manifest(arrivals, bucket_prefix)


def raw_feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the raw uploads as ``raw.<table>`` with inferred schemas; list their columns."""
    tables = {name: table_path(data_dir, name) for name in [*RAW_TABLES.values(), "user_events"]}
    return catalog.register_raw_tables(spark, tables, run_dir(spark, "catalog"))


# ---------------------------------------------------------------- warehouse

def _lake_paths(spark: SparkSession, data_dir: str, root: str, feeds: list[str] | None = None) -> dict[str, str]:
    paths = {}
    for feed in feeds or list(RAW_TABLES):
        paths[feed] = f"{root}/lake/{feed}"
        lake.clean_feed_to_lake(spark, table_path(data_dir, RAW_TABLES[feed]), cleaning.FEEDS[feed], paths[feed])
    return paths


def warehouse_staging_load(spark: SparkSession, data_dir: str, mode: str = "overwrite", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Clean the three feeds, load them into staging and report a status per table."""
    root = run_dir(spark, "warehouse")
    paths = _lake_paths(spark, data_dir, root)
    wh = Warehouse(spark, f"{root}/warehouse", buckets)
    frames = {feed: lake.read_clean(spark, p, feed) for feed, p in paths.items()}
    return wh.staging_load(frames, mode)


def _published_view(spark: SparkSession, data_dir: str, name: str, feeds: list[str]) -> DataFrame:
    root = run_dir(spark, "views")
    paths = _lake_paths(spark, data_dir, root, feeds)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.register_lake(paths)
    wh.publish_views([name])
    return spark.table(f"analytics.{name}")


def view_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the analytics view of completed sales per seller."""
    return _published_view(spark, data_dir, "view_top_sellers", ["transactions", "sellers"])


def view_category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the analytics view of category performance."""
    return _published_view(spark, data_dir, "view_category_performance", ["transactions"])


def view_province_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the analytics view of completed sales per province."""
    return _published_view(spark, data_dir, "view_province_heatmap", ["transactions"])


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``reporting.daily_summary`` from the cleaned feeds and read it."""
    root = run_dir(spark, "summary")
    wh = Warehouse(spark, f"{root}/warehouse")
    summary = reports.daily_summary(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "shipments"))
    wh.refresh_summary(summary)
    return spark.table("reporting.daily_summary")


# ---------------------------------------------------------------- reports

def daily_gmv(
    spark: SparkSession, data_dir: str, start_date: str = "2026-01-01", end_date: str = "2026-06-30", lake_dir: str | None = None
) -> DataFrame:
    """Daily sales per order date and category over an inclusive date range, all statuses."""
    return reports.daily_gmv(cleaned_sales(spark, data_dir, lake_dir, start_date, end_date), start_date, end_date)


def top_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest completed revenue, with their profile and customers."""
    return reports.top_sellers(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "sellers"), n)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, sellers, buyers, GMV, order-value spread and completion per category."""
    return reports.category_performance(cleaned(spark, data_dir, "transactions"))


def province_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed sales per buyer province and its share of all-status GMV."""
    return reports.province_share(cleaned(spark, data_dir, "transactions"))


def sales_by_dimension(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None,
    group_by: str = "category", lake_dir: str | None = None,
) -> DataFrame:
    """Daily summary rolled up by category or buyer province over a date range, top fifty."""
    sales = cleaned_sales(spark, data_dir, lake_dir, start_date, end_date)
    summary = reports.daily_summary(sales, cleaned_shipments(spark, data_dir, lake_dir))
    return reports.sales_by_dimension(summary, start_date, end_date, group_by)


def sales_by_seller(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None, lake_dir: str | None = None
) -> DataFrame:
    """Completed sales per seller over a date range, the fifty with the highest GMV."""
    return reports.sales_by_seller(cleaned_sales(spark, data_dir, lake_dir, start_date, end_date), start_date, end_date)


def sales_with_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction of a known seller with the seller's name, tier, province and rating."""
    return reports.sales_with_sellers(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "sellers"))


def sales_with_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their shipments; transactions without one keep a row."""
    return reports.sales_with_shipments(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "shipments"))


def orphan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments whose transaction id matches no transaction (no foreign keys are enforced)."""
    return reports.orphan_shipments(cleaned(spark, data_dir, "shipments"), cleaned(spark, data_dir, "transactions"))


def unknown_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that seller joins lose because the seller id is not in the seller table."""
    return reports.unknown_seller_sales(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "sellers"))


def courier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered, returned, late and mean delivery days per courier and destination."""
    return reports.courier_delivery_performance(cleaned(spark, data_dir, "shipments"))


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily completed GMV per category for the next four weeks, and what the method said before the last four."""
    found = forecast.category_gmv_forecast(cleaned(spark, data_dir, "transactions"))
    row = forecast.forecast_error(found).first()
    log.info("category_gmv_forecast: backtest error %s of %s", row["error"], row["actual"])
    return found


def shipment_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known status of each shipment by arrival in the feed, and its number of updates."""
    return parcels.shipment_status_latest(read_typed(spark, table_path(data_dir, "shipment_updates"), schemas.SHIPMENT_UPDATES))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of buyers: how many order again in each later month, and what they spend."""
    return cohorts.buyer_cohort_retention(cleaned(spark, data_dir, "transactions"))


def buyer_repeat_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each buyer orders again within 30 days, with a backtest; logs its quality beside the baselines."""
    found = materialize(repeats.buyer_repeat_prediction(cleaned(spark, data_dir, "transactions")), "repeat-prediction")
    log.info("buyer_repeat_prediction: %s", repeats.prediction_quality(found))
    return found.drop("orders")


def buyer_segment_migration(spark: SparkSession, data_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Buyers per pair of segments in one month and the next, scored from the cleaned lake; stores every month's segments."""
    root = run_dir(spark, "migration")
    path = f"{lake_dir.rstrip('/')}/transactions" if lake_dir else _lake_paths(spark, data_dir, root, ["transactions"])["transactions"]
    stored = f"{root}/buyer_segments"
    migration.monthly_segments(lake.read_clean(spark, path, "transactions")).write.partitionBy("month").parquet(stored)
    return migration.segment_migration(spark.read.schema(migration.SEGMENTS).parquet(stored))


def products_bought_together(spark: SparkSession, data_dir: str, min_buyers: int = 3) -> DataFrame:
    """Pairs of products that at least ``min_buyers`` buyers both bought, and how much more often than by chance."""
    return baskets.products_bought_together(cleaned(spark, data_dir, "transactions"), min_buyers)


def seller_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing of each seller with its tier, its days and the completed sales of those days."""
    return listings.seller_tier_history(raw_feed(spark, data_dir, "sellers"), cleaned(spark, data_dir, "transactions"))


def seller_fulfilment(spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Shipped, delivered and returned orders per seller, over transactions and shipments stored by transaction."""
    wh = Warehouse(spark, f"{run_dir(spark, 'fulfilment')}/warehouse", buckets)
    stored = [wh.store_clustered(f"{feed}_by_order", cleaned(spark, data_dir, feed), "transaction_id") for feed in ("transactions", "shipments")]
    return reports.seller_fulfilment(*stored)


# ---------------------------------------------------------------- funnels

def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each funnel stage per event date and platform, with step rates."""
    return funnels.session_funnel(user_events(spark, data_dir))


def funnel_stage_counts(spark: SparkSession, data_dir: str, date: str | None = None, platform: str = "ALL") -> DataFrame:
    """One day's distinct users and events per event type, in funnel order."""
    return funnels.funnel_stage_counts(user_events(spark, data_dir), date, platform)


def user_funnel(spark: SparkSession, data_dir: str, date: str | None = None, platform: str = "ALL") -> DataFrame:
    """One day's user funnel as a single row with the rates between stages."""
    return funnels.user_funnel(funnels.funnel_stage_counts(user_events(spark, data_dir), date, platform))


def clickstream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user, parted by thirty minutes of inactivity, and how far each got."""
    return visits.clickstream_visits(user_events(spark, data_dir))


# ---------------------------------------------------------------- scoring

def seller_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: 90-day completed GMV, completion rate, rating and growth."""
    return scoring.seller_features(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "sellers"))


def seller_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month completed GMV growth per seller, clamped to [-1, 5]."""
    return scoring.seller_growth(cleaned(spark, data_dir, "transactions"))


def _seller_scores_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.seller_scores(seller_features(spark, data_dir))


def log_distribution(name: str, df: DataFrame) -> None:
    """Log the number of rows of each segment label."""
    for row in scoring.segment_distribution(df).collect():
        log.info("%s: %s = %d", name, row["segment_label"], row["count"])


def seller_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score sellers, write the scores in at most four files and return them."""
    path = f"{out_dir or run_dir(spark, 'scores')}/seller_scores"
    write_compact(_seller_scores_plan(spark, data_dir), path)
    written = spark.read.schema(schemas.SELLER_SCORES).parquet(path)
    log_distribution("seller_scores", written)
    return written


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: days since the last completed order, 90-day order count and spend."""
    return scoring.rfm_features(cleaned(spark, data_dir, "transactions"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised recency, frequency and spend per buyer and the combined RFM score."""
    scored = scoring.rfm_scores(scoring.rfm_features(cleaned(spark, data_dir, "transactions")))
    return scored.select("user_id", "r_scaled", "f_scaled", "m_scaled", "rfm_score")


def user_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Segment buyers, write the segments in at most four files and return them."""
    path = f"{out_dir or run_dir(spark, 'scores')}/user_segments"
    write_compact(scoring.user_segments(cleaned(spark, data_dir, "transactions")), path)
    written = spark.read.schema(schemas.USER_SEGMENTS).parquet(path)
    log_distribution("user_segments", written)
    return written


def buyer_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means clusters of buyers on standardised RFM values, best first."""
    return scoring.buyer_kmeans_segments(cleaned(spark, data_dir, "transactions"))


def score_tables_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, segment, and replace both warehouse score tables; report their row counts."""
    root = run_dir(spark, "publish")
    scores = seller_scores(spark, data_dir, root)
    segments = user_segments(spark, data_dir, root)
    return Warehouse(spark, f"{root}/warehouse").publish_scores(scores, segments)


def recommend_sellers(spark: SparkSession, data_dir: str, segment: str | None = None, limit: int = 20) -> DataFrame:
    """Best sellers by composite score, optionally in one segment; limit capped at 100."""
    return scoring.recommend_sellers(_seller_scores_plan(spark, data_dir), segment, limit)


def recommend_users(spark: SparkSession, data_dir: str, segment: str | None = None, limit: int = 20) -> DataFrame:
    """Highest-spending buyers, optionally in one segment; limit capped at 100."""
    return scoring.recommend_users(scoring.user_segments(cleaned(spark, data_dir, "transactions")), segment, limit)


def buyer_seller_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new sellers for every buyer; logs how many held-out sellers they and the most-bought sellers hit."""
    purchases = tastes.split_purchases(cleaned(spark, data_dir, "transactions"), cleaned(spark, data_dir, "sellers"))
    found = tastes.buyer_seller_recommendations(purchases.learned)
    log.info("buyer_seller_recommendations: hit share %.4f, most-bought sellers %.4f",
             tastes.hit_share(found, purchases.held_out), tastes.hit_share(tastes.most_bought_sellers(purchases.learned), purchases.held_out))
    return found


def seller_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers and mean composite score per segment label, best first."""
    return scoring.seller_segment_summary(_seller_scores_plan(spark, data_dir))


def user_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and mean spend per segment label, best first."""
    return scoring.user_segment_summary(scoring.user_segments(cleaned(spark, data_dir, "transactions")))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored seller: score and segment beside its completed sales."""
    tx = cleaned(spark, data_dir, "transactions")
    sellers = cleaned(spark, data_dir, "sellers")
    scores = scoring.seller_scores(scoring.seller_features(tx, sellers))
    return reports.seller_scorecard(scores, reports.view_top_sellers(tx, sellers))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per segment label of the seller scores and of the buyer segments."""
    tx = cleaned(spark, data_dir, "transactions")
    sellers = scoring.segment_distribution(_seller_scores_plan(spark, data_dir)).select(
        F.lit("seller_scores").alias("dataset"), "segment_label", F.col("count").cast("long").alias("rows"))
    buyers = scoring.segment_distribution(scoring.user_segments(tx)).select(
        F.lit("user_segments").alias("dataset"), "segment_label", F.col("count").cast("long").alias("rows"))
    return sellers.unionByName(buyers)


def seller_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers, completed sales, mean score and band mix per seller tier."""
    tx = cleaned(spark, data_dir, "transactions")
    sellers = cleaned(spark, data_dir, "sellers")
    scores = scoring.seller_scores(scoring.seller_features(tx, sellers))
    return scoring.tier_performance(scores, reports.view_top_sellers(tx, sellers))


# ---------------------------------------------------------------- run history

def run_step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status of every step of every batch run, and each run's current step."""
    return runs.run_step_status(read_typed(spark, table_path(data_dir, "run_log"), schemas.RUN_LOG))


def run_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry time, exit time and whole seconds of every step of every batch run."""
    return runs.run_step_durations(read_typed(spark, table_path(data_dir, "run_log"), schemas.RUN_LOG))


# ---------------------------------------------------------------- stream

def decode_stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records decoded into typed events with event date and hour, copies dropped."""
    return decode.decode_stream_events(stream_records(spark, data_dir))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records that cannot be decoded, as the metric stream sets them aside while it runs."""
    return dead_letter_table(spark, run_metric_store(spark, data_dir)).select("sequence_number", "arrival_ts", "data", "reason")


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undecodable stream records per arrival hour and reason."""
    return decode.dead_letter_summary(decode.stream_dead_letters(stream_records(spark, data_dir)))


def hourly_purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """GMV and order count per event hour from purchase events of the stream."""
    return metrics.hourly_purchase_metrics(decode_stream_events(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ACTIVE_USERS metric per event hour: events of any type."""
    return metrics.hourly_activity(decode_stream_events(spark, data_dir))


def hourly_unique_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per event hour of the stream."""
    return metrics.hourly_unique_users_exact(decode_stream_events(spark, data_dir))


def hourly_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per event hour, in fixed memory per hour."""
    return metrics.hourly_unique_users_approx(decode_stream_events(spark, data_dir))


def late_stream_events(spark: SparkSession, data_dir: str, threshold_seconds: int = metrics.LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per event hour, events that arrived more than the threshold after they happened."""
    return metrics.late_stream_events(decode_stream_events(spark, data_dir), threshold_seconds)


def run_metric_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Run the metric stream over ``stream_records`` until it is caught up; returns the store folder."""
    root = out_dir or run_dir(spark, "stream")
    source = store.event_stream(spark, table_path(data_dir, "stream_records"))
    query = store.start_metric_stream(source, f"{root}/store", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    return f"{root}/store"


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stream into the live metric store, starting from the earlier items; return the store."""
    store_dir = run_metric_store(spark, data_dir)
    return store.metric_store(spark, store_dir, metric_items(spark, data_dir))


def live_metrics_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stream into a live store that drops items without a write for 48 hours; return what is live at its end."""
    root = run_dir(spark, "live")
    live = retention.LiveMetrics(spark, f"{root}/store", metric_items(spark, data_dir))
    live.start(store.event_stream(spark, table_path(data_dir, "stream_records")), f"{root}/checkpoint").awaitTermination()
    live.remove_superseded()
    return live.items()


def metric_expiry(spark: SparkSession, data_dir: str, now: str = "2026-06-23T12:00:00Z") -> DataFrame:
    """Metric items still unexpired at ``now``."""
    return store.metric_expiry(metric_items(spark, data_dir), now)


def realtime_metrics(spark: SparkSession, data_dir: str, date: str | None = None, hour: str | None = None) -> DataFrame:
    """One hour's GMV, order count and activity from the live store, as whole numbers."""
    return store.realtime_metrics(stream_hourly_metrics(spark, data_dir), date, hour)


def hourly_metrics_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of the live store as one row with its three metrics side by side."""
    return store.hourly_metrics_board(stream_hourly_metrics(spark, data_dir))


def dead_letter_table(spark: SparkSession, store_dir: str) -> DataFrame:
    """Dead letters written by the metric stream."""
    return store.read_dead_letters(spark, store_dir).drop("batch_id").filter(F.col("sequence_number").isNotNull())


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carts of the event stream that the same user doesn't follow with a purchase within an hour."""
    root = run_dir(spark, "carts")
    carts.start_cart_stream(store.event_stream(spark, table_path(data_dir, "stream_records")), f"{root}/store", f"{root}/checkpoint").awaitTermination()
    return carts.abandoned_carts(spark, f"{root}/store")


def live_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly GMV and orders of the live store against the cleaned transactions."""
    return reconciliation.live_batch_reconciliation(hourly_metrics_board(spark, data_dir), cleaned(spark, data_dir, "transactions"))
