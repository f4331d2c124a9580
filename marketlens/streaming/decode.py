"""Decoding of event-stream records.

Each record carries a base64 payload of a UTF-8 JSON object with optional
``event_type``, ``event_timestamp``, ``amount`` and ``user_id``.  Decoding
is pure column expressions (no Python UDF), so the same transform serves a
batch table and a streaming DataFrame.  Records that cannot be decoded are
not errors: they get a reason and go to a dead-letter table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import wall_clock_timestamp

# Standard base64 with padding: groups of four characters of the standard
# alphabet, the last group optionally ending in "=" or "==".
BASE64_RE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
PAYLOAD_FIELDS = ("event_type", "event_timestamp", "amount", "user_id")
DEFAULT_EVENT_TYPE = "UNKNOWN"
DEFAULT_USER = "unknown"

DECODED_COLUMNS = [
    "sequence_number", "arrival_ts", "event_type", "user_id", "amount", "event_ts", "event_date",
    "event_hour",
]


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc_hour_text(ts: Column) -> Column:
    """Two-digit hour of a timestamp in UTC, whatever the session time zone."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
    return F.lpad(hour.cast("string"), 2, "0")


def _once(records: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds ``value`` as ``name``, computed once a row however often later columns and filters use it.

    The optimizer writes a plain column out wherever it is used, so a payload
    would be parsed again for each use; what a generator returns stays as it is.
    """
    return records.withColumn(name, F.explode(F.array(value)))


def with_payload(records: DataFrame) -> DataFrame:
    """Adds ``_reason`` (null when decodable), the payload's texts ``_p`` and its typed values ``_v``.

    An object that names a field twice is ambiguous and counts as ``not_json``.
    A number as user id is its shortest text: ``1.0`` and ``1`` are one user.
    """
    data, raw, parsed = F.col("data"), F.col("_raw"), F.col("_parsed")
    text = raw.cast("string")
    is_b64 = data.rlike(BASE64_RE) & raw.isNotNull()
    is_utf8 = F.is_valid_utf8(text)
    read = _once(records, "_raw", F.try_to_binary(data, F.lit("base64")))
    # A strict parser reads the values, so numbers keep all their digits.
    read = _once(read, "_parsed", F.try_parse_json(F.when(is_utf8, text)))
    payload = F.struct(*[F.try_variant_get(parsed, f"$.{name}", "string").alias(name) for name in PAYLOAD_FIELDS])
    read = _once(read, "_p", payload)
    ts_text, amount_text = F.col("_p.event_timestamp"), F.col("_p.amount")
    read = _once(read, "_v", F.struct(
        wall_clock_timestamp(ts_text).alias("event_ts"), amount_text.try_cast("decimal(18,2)").alias("amount")))
    # The parser stops after the first value: as an array's only element nothing can follow it.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_object = parsed.isNotNull() & alone & text.rlike(r"(?s)^\s*\{.*\}\s*\z")
    reason = (
        F.when(~is_b64, F.lit("not_base64"))
        .when(~is_utf8, F.lit("not_utf8"))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
        .when(ts_text.isNotNull() & F.col("_v.event_ts").isNull(), F.lit("bad_timestamp"))
        .when(amount_text.isNotNull() & F.col("_v.amount").isNull(), F.lit("bad_amount"))
    )
    readable = is_b64 & is_utf8
    return _once(read, "_reason", reason).withColumns({name: F.when(readable, F.col(name)) for name in ("_p", "_v")}).drop("_raw", "_parsed")


def _decoded_columns() -> list[Column]:
    p, values = F.col("_p"), F.col("_v")
    event_ts = F.coalesce(values.getField("event_ts"), F.col("arrival_ts"))
    return [
        F.col("sequence_number"),
        F.col("arrival_ts"),
        F.coalesce(p.getField("event_type"), F.lit(DEFAULT_EVENT_TYPE)).alias("event_type"),
        F.coalesce(p.getField("user_id"), F.lit(DEFAULT_USER)).alias("user_id"),
        F.coalesce(values.getField("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        event_ts.alias("event_ts"),
        utc_date_text(event_ts).alias("event_date"),
        utc_hour_text(event_ts).alias("event_hour"),
    ]


def decode_records(records: DataFrame) -> DataFrame:
    """Typed events from already-deduplicated records; undecodable ones are left out."""
    return with_payload(records).filter(F.col("_reason").isNull()).select(*_decoded_columns())


def dead_letter_records(records: DataFrame) -> DataFrame:
    """Undecodable records, unchanged, with the first failing reason."""
    return with_payload(records).filter(F.col("_reason").isNotNull()).select(
        "sequence_number", "arrival_ts", "data", F.col("_reason").alias("reason")
    )


def split_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded columns and ``reason`` (null when decoded), in one pass."""
    return with_payload(records).select(*_decoded_columns(), "data", F.col("_reason").alias("reason"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per ``sequence_number`` (replayed copies are identical)."""
    return records.dropDuplicates(["sequence_number"])


def decode_stream_events(records: DataFrame) -> DataFrame:
    """Deduplicate and decode stream records into typed events with event date and hour."""
    return decode_records(distinct_records(records))


def stream_dead_letters(records: DataFrame) -> DataFrame:
    """Deduplicated records that cannot be decoded, with their reason."""
    return dead_letter_records(distinct_records(records))


def dead_letter_summary(dead: DataFrame) -> DataFrame:
    """Dead letters per arrival hour (UTC) and reason, to watch producer health without payloads."""
    return (
        dead.groupBy(
            utc_date_text(F.col("arrival_ts")).alias("arrival_date"),
            utc_hour_text(F.col("arrival_ts")).alias("arrival_hour"),
            "reason",
        )
        .agg(F.count(F.lit(1)).cast("long").alias("records"))
        .orderBy("arrival_date", "arrival_hour", "reason")
    )
