"""Validation of upload notices before a batch run.

Every notice gets the full list of its errors, in a fixed order, rather than
stopping at the first; a notice with no error is valid (status 200).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import is_iso8601
from marketlens.schemas import FEED_KEY_PREFIXES


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def validate_manifest(
    arrivals: DataFrame, bucket_prefix: str = "lake-", key_prefixes: list[str] | None = None
) -> DataFrame:
    """Errors, ``valid`` and ``status_code`` per upload notice.

    Checks are case-sensitive on untrimmed values: required bucket, key and
    timestamp; bucket prefix; feed key prefix; ISO 8601 timestamp.
    """
    prefixes = key_prefixes if key_prefixes is not None else FEED_KEY_PREFIXES
    bucket, key, ts = F.col("bucket"), F.col("key"), F.col("timestamp")
    key_ok = F.lit(False)
    for p in prefixes:
        key_ok = key_ok | key.startswith(F.lit(p))
    listed = ", ".join(prefixes[:-1]) + (", or " + prefixes[-1] if len(prefixes) > 1 else prefixes[-1])
    checks = [
        F.when(_missing(bucket), F.lit("Missing required field: bucket")),
        F.when(_missing(key), F.lit("Missing required field: key")),
        F.when(_missing(ts), F.lit("Missing required field: timestamp")),
        F.when(
            ~_missing(bucket) & ~bucket.startswith(F.lit(bucket_prefix)),
            F.concat(F.lit(f"Invalid bucket name: must start with {bucket_prefix} (got: "), bucket, F.lit(")")),
        ),
        F.when(
            ~_missing(key) & ~key_ok,
            F.concat(F.lit(f"Invalid key prefix: must start with {listed} (got: "), key, F.lit(")")),
        ),
        F.when(
            ~_missing(ts) & ~is_iso8601(ts),
            F.concat(F.lit("Invalid timestamp format: "), ts),
        ),
    ]
    errors = F.array_compact(F.array(*checks))
    return arrivals.select(
        F.col("arrival_id").cast("long"),
        (F.size(errors) == 0).alias("valid"),
        F.when(F.size(errors) == 0, F.lit(200)).otherwise(F.lit(400)).cast("int").alias("status_code"),
        errors.alias("errors"),
    )
