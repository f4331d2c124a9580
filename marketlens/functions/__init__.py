"""Column-expression helpers shared by the operators.

All helpers return Spark ``Column`` expressions built from built-in
functions, so they stay inside whole-stage code generation.
"""

from marketlens.functions.numeric import mean_of, ratio_pct_half_up
from marketlens.functions.parse import (
    ISO_DATE_RE,
    ISO_TIMESTAMP_RE,
    is_iso8601,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_int,
    parse_local_timestamp,
    trim_spaces,
    wall_clock_timestamp,
)

__all__ = [
    "ISO_DATE_RE",
    "ISO_TIMESTAMP_RE",
    "is_iso8601",
    "mean_of",
    "parse_date",
    "parse_decimal",
    "parse_flag",
    "parse_int",
    "parse_local_timestamp",
    "ratio_pct_half_up",
    "trim_spaces",
    "wall_clock_timestamp",
]
