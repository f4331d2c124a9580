"""The latest known status of each shipment, from updates as the feed received them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions import trim_spaces


def shipment_status_latest(updates: DataFrame) -> DataFrame:
    """Status of each shipment's last update by position in the feed, and how many updates it had.

    Updates without a shipment or with an unknown status are left out, so they
    never hide a known status.  An update delivered twice counts once.
    """
    known = updates.dropDuplicates(["feed_seq"]).select(
        trim_spaces("shipment_id").alias("shipment_id"), F.upper(trim_spaces("status")).alias("status"), "feed_seq", "received_at"
    ).filter((F.col("shipment_id") != "") & F.col("status").isin(schemas.SHIPMENT_STATUSES))
    last = F.max(F.struct("feed_seq", "status", "received_at"))
    return known.groupBy("shipment_id").agg(last.alias("last"), F.count(F.lit(1)).cast("long").alias("updates")).select(
        "shipment_id", "last.status", "last.feed_seq", "last.received_at", "updates")
