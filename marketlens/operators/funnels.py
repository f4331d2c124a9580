"""Conversion funnels over clickstream events.

Two funnels, as served: by *sessions* per day and platform (null rate on a
zero denominator) and by *users* for one day (0.0 on a zero denominator).
Neither checks that stages happen in order, so a rate can exceed 100.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ISO_DATE_RE, ratio_pct_half_up
from marketlens.schemas import FUNNEL_STAGES

RATES = [
    ("view_to_cart_pct", "add_to_cart", "page_views"),
    ("cart_to_checkout_pct", "checkouts", "add_to_cart"),
    ("checkout_to_purchase_pct", "purchases", "checkouts"),
    ("overall_conversion_pct", "purchases", "page_views"),
]
STAGE_COLUMNS = ["page_views", "add_to_cart", "checkouts", "purchases"]


def event_date(ts_text: Column) -> Column:
    """The date written in the first 10 characters of an event time, when real."""
    head = F.substring(ts_text, 1, 10)
    return F.when(head.rlike(ISO_DATE_RE), F.try_to_date(head, "yyyy-MM-dd"))


def _rates(zero_as: float | None) -> list[Column]:
    out = []
    for name, num, den in RATES:
        r = ratio_pct_half_up(F.col(num), F.col(den))
        out.append((F.coalesce(r, F.lit(zero_as)) if zero_as is not None else r).alias(name))
    return out


def session_funnel(events: DataFrame) -> DataFrame:
    """Sessions reaching each stage, per (event_date, platform), with step conversion rates.

    Sessions are first folded to one row with four stage flags, so the four
    distinct counts become sums; a heavy session collapses map-side instead
    of being expanded four times.
    """
    dated = events.select(
        event_date(F.col("event_timestamp")).alias("event_date"),
        "platform",
        "session_id",
        "event_type",
    ).filter(F.col("event_date").isNotNull())
    flags = [
        F.max(F.col("event_type") == F.lit(stage)).alias(f"_s{i}") for i, stage in enumerate(FUNNEL_STAGES)
    ]
    per_session = dated.groupBy("event_date", "platform", "session_id").agg(*flags)
    has_session = F.col("session_id").isNotNull()
    counts = per_session.groupBy("event_date", "platform").agg(
        *[
            F.count_if(has_session & F.coalesce(F.col(f"_s{i}"), F.lit(False))).alias(name)
            for i, name in enumerate(STAGE_COLUMNS)
        ]
    )
    return counts.select(
        "event_date",
        "platform",
        *[F.col(c).cast("long") for c in STAGE_COLUMNS],
        *_rates(None),
    ).orderBy(F.col("event_date").desc_nulls_last(), F.col("platform").asc_nulls_last())


def _today_utc() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def funnel_stage_counts(events: DataFrame, date: str | None = None, platform: str = "ALL") -> DataFrame:
    """One day's distinct users and events per event type, in funnel order.

    ``date`` (``yyyy-MM-dd``, default today in UTC) selects events whose time
    text starts with it; ``platform`` other than ``ALL`` must match exactly.
    Both are bound as literals, never spliced into SQL text.
    """
    day = date if date is not None else _today_utc()
    cond = F.col("event_timestamp").startswith(F.lit(day))
    if platform != "ALL":
        cond = cond & (F.col("platform") == F.lit(platform))
    agg = events.filter(cond).groupBy("event_type").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("events"),
    )
    stage_rank = F.lit(len(FUNNEL_STAGES))
    for i, stage in reversed(list(enumerate(FUNNEL_STAGES))):
        stage_rank = F.when(F.col("event_type") == F.lit(stage), F.lit(i)).otherwise(stage_rank)
    return agg.select(
        "event_type", F.col("users").cast("long"), F.col("events").cast("long")
    ).orderBy(stage_rank.asc(), F.col("event_type").asc_nulls_last())


def user_funnel(stage_counts: DataFrame) -> DataFrame:
    """One row: users at each funnel stage and the rates between them (0.0 on a zero denominator)."""
    stages = stage_counts.agg(
        *[
            F.coalesce(F.max(F.when(F.col("event_type") == F.lit(stage), F.col("users"))), F.lit(0))
            .cast("long")
            .alias(name)
            for stage, name in zip(FUNNEL_STAGES, STAGE_COLUMNS)
        ]
    )
    return stages.select(*STAGE_COLUMNS, *_rates(0.0))
