"""Hourly metrics over decoded stream events.

Each transform accepts a batch or a streaming DataFrame of decoded events
(see :mod:`marketlens.streaming.decode`).  There is no watermark: a late
event counts toward its own hour however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PURCHASE = "PURCHASE"
HOUR_KEYS = ["event_date", "event_hour"]
LATE_THRESHOLD_SECONDS = 3600


def hourly_purchase_metrics(events: DataFrame) -> DataFrame:
    """GMV and order count per event hour from events of type exactly ``PURCHASE``."""
    return (
        events.filter(F.col("event_type") == F.lit(PURCHASE))
        .groupBy(*HOUR_KEYS)
        .agg(F.sum("amount").cast("decimal(28,2)").alias("gmv"), F.count(F.lit(1)).cast("long").alias("order_count"))
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """The ACTIVE_USERS metric per event hour: it counts events of any type, not users."""
    return events.groupBy(*HOUR_KEYS).agg(F.count(F.lit(1)).cast("long").alias("active_users"))


def hourly_unique_users_exact(events: DataFrame) -> DataFrame:
    """Exact distinct ``user_id`` per event hour (``unknown`` counts as one user)."""
    return events.groupBy(*HOUR_KEYS).agg(F.count_distinct("user_id").cast("long").alias("unique_users"))


def hourly_unique_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per event hour with HyperLogLog++.

    State per hour is a fixed register array (about 12 KB at ``rsd=0.01``),
    independent of the number of users; partial sketches merge map-side.
    """
    return events.groupBy(*HOUR_KEYS).agg(
        F.approx_count_distinct("user_id", rsd=rsd).cast("long").alias("unique_users")
    )


def late_stream_events(events: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Per event hour, events that arrived more than ``threshold_seconds`` after they happened.

    Delay is arrival minus event time in whole seconds, truncated toward zero.
    """
    micros = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("event_ts"))
    delay = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000)).cast("long")
    late = events.withColumn("_delay", delay).filter(F.col("_delay") > F.lit(threshold_seconds))
    return late.groupBy(*HOUR_KEYS).agg(
        F.count(F.lit(1)).cast("long").alias("late_events"), F.max("_delay").cast("long").alias("max_delay_seconds")
    )
