"""Exact percentages and means.

Rates are computed from exact decimal or integer sums and rounded half up,
so a rate of exactly x.xx5 always rounds up and equal inputs always give
equal outputs, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_pct_half_up(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half up to ``places``, as double.

    Both operands must be non-negative (money sums or counts).  Rounding uses
    exact integral division, ``floor((200 * 10^places * n + d) / 2d)``, never
    a rounded quotient.  Null when the denominator is 0 or null.
    """
    scale = 10 ** places
    num = numerator * F.lit(2 * 100 * scale) + denominator
    den = denominator * F.lit(2)
    units = F.when(denominator != 0, F.call_function("div", num, den))
    return units.cast("double") / F.lit(float(scale))


def mean_of(total: Column, count: Column) -> Column:
    """``double(sum) / count``: the mean of an exact sum, null for no rows."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))
