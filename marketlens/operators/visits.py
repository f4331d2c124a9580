"""Visits rebuilt from the clickstream by gaps of inactivity, without session ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import wall_clock_timestamp
from marketlens.schemas import FUNNEL_STAGES

GAP_SECONDS = 1800


def clickstream_visits(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per visit of each user: its first and last event, events, purchases and furthest funnel stage.

    A visit ends before an event that comes more than ``gap_seconds`` after the
    user's last one.  Rows with one event_id count once; rows without a user or
    a valid time are left out.

    Events of a user in one stretch of ``gap_seconds`` always belong to one
    visit, so they are aggregated first, in the tasks that read them.  What is
    left to order per user grows with the calendar and not with the events,
    however busy one user is.
    """
    ts = wall_clock_timestamp(F.col("event_timestamp"))
    stage = F.array_position(F.array(*map(F.lit, FUNNEL_STAGES)), F.col("event_type"))
    known = events.dropDuplicates(["event_id"]).select("user_id", ts.alias("ts"), "event_type", F.coalesce(stage, F.lit(0)).alias("stage"))
    stretches = known.filter("user_id is not null and ts is not null").groupBy(
        "user_id", F.floor(F.unix_micros("ts") / (gap_seconds * 1_000_000)).alias("stretch")
    ).agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
          F.count_if(F.col("event_type") == "PURCHASE").alias("purchases"), F.max("stage").alias("stage"))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.when(F.coalesce(idle > gap_seconds * 1_000_000, F.lit(True)), F.col("first"))
    visits = stretches.withColumn("start", starts).withColumn("visit_start", F.max("start").over(by_time))
    return visits.groupBy("user_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("events").cast("long").alias("events"), F.sum("purchases").cast("long").alias("purchases"),
        F.try_element_at(F.array(*map(F.lit, FUNNEL_STAGES)), F.nullif(F.max("stage"), F.lit(0)).cast("int")).alias("furthest_stage"))
