"""Daily sales per category over the next weeks, from their recent level and the rhythm of the week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

HORIZON_DAYS = 28
# Days learned from, and after how many of them a day counts half.
HISTORY_DAYS = 56
HALF_LIFE_DAYS = 21
# Mean weeks added to each weekday's, so that few weeks don't make a rhythm.
STEADY_WEEKS = 4


def _weights(first: dt.date, as_of: dt.date) -> dict[dt.date, float]:
    """Weight of each day of history before ``as_of``; nothing before ``first`` is known."""
    days = [as_of - dt.timedelta(days=n) for n in range(1, HISTORY_DAYS + 1)]
    return {d: 0.5 ** ((as_of - d).days / HALF_LIFE_DAYS) for d in days if d >= first}


def _rhythm(totals: dict[dt.date, float], weights: dict[dt.date, float]) -> list[float]:
    """Sales of each weekday (Monday first) as a multiple of an average day."""
    mean = sum(w * totals.get(d, 0.0) for d, w in weights.items()) / (sum(weights.values()) or 1)
    found = []
    for weekday in range(7):
        own = [(w, totals.get(d, 0.0)) for d, w in weights.items() if d.weekday() == weekday]
        weight = sum(w for w, _ in own) + STEADY_WEEKS
        found.append((sum(w * n for w, n in own) + STEADY_WEEKS * mean) / weight / mean if mean > 0 else 1.0)
    return found


def category_gmv_forecast(tx: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Completed GMV per category and day: a backtest over the last ``horizon`` days and a forecast of the next ones.

    The forecasts of the backtest use nothing from its days.  A category's level
    is the weighted mean of its recent days without the rhythm of the week, which
    all categories share; recent days weigh more, days without sales count as 0.
    ``actual_gmv`` is null in the future.  Only totals per day, for as many days as
    the model looks back, come to the driver.
    """
    sold = tx.filter((F.col("status") == "COMPLETED") & F.col("order_date").isNotNull())
    daily = materialize(sold.groupBy("category", "order_date").agg(F.sum("total_amount").alias("gmv")), "daily-sales")
    span = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).first()
    last = span["last"] or dt.date(1970, 1, 1)
    start, end = last - dt.timedelta(days=horizon - 1), last + dt.timedelta(days=horizon)
    recent = daily.filter(F.col("order_date") >= F.lit(start - dt.timedelta(days=HISTORY_DAYS)))
    totals = {r.order_date: float(r.gmv) for r in recent.groupBy("order_date").agg(F.sum("gmv").alias("gmv")).collect()}

    levels, rhythms = [], []
    for as_of in (start, last + dt.timedelta(days=1)):
        weights = _weights(span["first"] or last, as_of)
        rhythm = _rhythm(totals, weights)
        usual = sum(w * rhythm[d.weekday()] for d, w in weights.items())
        age = F.datediff(F.lit(as_of), "order_date")
        weight = F.when(age.between(1, HISTORY_DAYS), F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)).otherwise(0.0)
        levels.append(F.sum(F.col("gmv").cast("double") * weight) / (usual or 1.0))
        rhythms.append(F.array(*map(F.lit, rhythm)))
    tested = F.when(F.col("order_date") >= F.lit(start), F.struct("order_date", "gmv"))
    categories = daily.groupBy("category").agg(
        levels[0].alias("before"), levels[1].alias("now"), F.map_from_entries(F.collect_list(tested)).alias("sold"))
    days = categories.select("*", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("forecast_date"))
    past = F.col("forecast_date") <= F.lit(last)
    forecast = F.when(past, F.col("before") * rhythms[0][F.weekday("forecast_date")]).otherwise(F.col("now") * rhythms[1][F.weekday("forecast_date")])
    return days.select(
        "category", "forecast_date", forecast.alias("forecast_gmv"),
        F.when(past, F.coalesce(F.try_element_at("sold", "forecast_date"), F.lit(0))).cast("decimal(22,2)").alias("actual_gmv"))


def forecast_error(forecast: DataFrame) -> DataFrame:
    """One row: summed absolute error of the backtest (``error``) and the sales it covers (``actual``)."""
    apart = F.abs(F.col("forecast_gmv") - F.col("actual_gmv").cast("double"))
    return forecast.filter("actual_gmv is not null").agg(F.sum(apart).alias("error"), F.sum("actual_gmv").alias("actual"))
