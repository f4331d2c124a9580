"""Parsing raw text into typed values.

Spark runs with ANSI mode on, where a plain ``cast`` of bad text raises.
Every parser here returns null for text it cannot read, so validation can
drop or keep the row afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written exactly as yyyy-MM-dd.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A local date-time: yyyy-MM-dd, then T or a space, then HH:mm:ss with an
# optional fraction.
LOCAL_DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# ISO 8601 as accepted for upload times and event times: yyyy-MM-dd,
# optionally T or a space and HH:mm[:ss[.fraction]], optionally Z or +-HH:mm.
ISO_TIMESTAMP_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"([T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text of a real date, else null."""
    return F.when(c.rlike(ISO_DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def _utc(local_text: Column) -> Column:
    """A zone-less ``yyyy-MM-ddTHH:mm:ss[.f]`` text read as UTC, whatever the session zone."""
    return F.concat(local_text, F.lit("Z")).try_cast("timestamp")


def parse_local_timestamp(c: Column) -> Column:
    """ISO local date-time with ``T`` or a space as separator, read as UTC; else null."""
    return F.when(c.rlike(LOCAL_DATETIME_RE), _utc(F.regexp_replace(c, " ", "T")))


def parse_int(c: Column) -> Column:
    """Integer text, else null (``3.7`` and ``two`` are null)."""
    return c.try_cast("int")


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale``; unreadable or overflowing is null."""
    return c.try_cast(f"decimal({precision},{scale})")


def parse_flag(c: Column, true_values: list[str]) -> Column:
    """True when the trimmed, lower-cased text is one of ``true_values``; else false."""
    return F.coalesce(F.lower(F.trim(c)).isin(true_values), F.lit(False))


def is_iso8601(c: Column) -> Column:
    """Whether text is ISO 8601 (see ``ISO_TIMESTAMP_RE``) with a real date and time."""
    return wall_clock_timestamp(c).isNotNull()


def wall_clock_timestamp(c: Column) -> Column:
    """The written wall clock of ISO 8601 text as a UTC timestamp.

    A ``Z`` or offset is dropped, not applied: ``2026-06-24T23:30:00+07:00``
    becomes 23:30 UTC.  Text that is not ISO 8601 gives null.
    """
    date_part = F.regexp_extract(c, ISO_TIMESTAMP_RE, 1)
    hm = F.regexp_extract(c, ISO_TIMESTAMP_RE, 3)
    sec = F.regexp_extract(c, ISO_TIMESTAMP_RE, 4)
    local = F.concat(
        date_part,
        F.when(hm != "", F.concat(F.lit("T"), hm, F.when(sec != "", sec).otherwise(F.lit(":00"))))
        .otherwise(F.lit("T00:00:00")),
    )
    valid_time = (hm == "") | (
        (F.substring(hm, 1, 2).cast("int") < 24) & (F.substring(hm, 4, 2).cast("int") < 60)
        & ((sec == "") | (F.substring(sec, 2, 2).cast("int") < 60))
    )
    parsed = _utc(local)
    return F.when(c.rlike(ISO_TIMESTAMP_RE) & valid_time & parse_date(date_part).isNotNull(), parsed)
