"""How likely each buyer is to order again soon, learned from how buyers went on before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize

HORIZON_DAYS = 30
# Holds weights back where few buyers are known.
STEADINESS = 0.01
HABITS = ["log_orders", "log_recent", "log_idle", "log_known"]
PREDICTIONS = "as_of date, user_id string, probability double, ordered boolean, orders long"


def buyer_habits(daily: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """What was known of each buyer on ``as_of``, and whether they ``ordered`` in the ``horizon`` days after it.

    ``daily`` has the orders per user_id and order_date.
    """
    known, age = F.col("order_date") <= F.lit(as_of), F.datediff(F.lit(as_of), "order_date")
    found = daily.filter(age >= -horizon).groupBy("user_id").agg(
        F.sum(F.when(known, F.col("orders"))).alias("orders"), F.coalesce(F.sum(F.when(known & (age < horizon), F.col("orders"))), F.lit(0)).alias("recent"),
        F.min(F.when(known, age)).alias("idle"), F.max(F.when(known, age)).alias("known"), F.max(~known).alias("ordered"))
    logs = [F.log1p(name.removeprefix("log_")).alias(name) for name in HABITS]
    return found.filter("orders is not null").select("user_id", "orders", "ordered", *logs)


def predicted(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` buyers with the ``probability`` that logistic regression over ``learned`` ones gives them.

    Where nothing or only one outcome can be learned from, everyone gets the same.
    """
    seen = learned.agg(F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("again")).first()
    if seen.again in (0, seen.n):
        return asked.withColumn("probability", F.lit((seen.again + 1) / (seen.n + 2)))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=STEADINESS).fit(vectors.transform(learned.withColumn("label", F.col("ordered").cast("double"))))
    # A fitted model refers to its session, which can't be sent to tasks once it observes metrics; its weights can.
    odds = sum(F.col(name) * F.lit(float(weight)) for name, weight in zip(HABITS, model.coefficients)) + F.lit(float(model.intercept))
    return asked.withColumn("probability", 1 / (1 + F.exp(-odds)))


def buyer_repeat_prediction(tx: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The probability that each buyer orders within ``horizon`` days: a backtest, and the forecast from the latest order on.

    Each of both is learned from the ``horizon`` days before it, so the backtest
    knows nothing of its own days.  ``ordered`` is what came of it, null for the
    forecast; ``orders`` is the buyer's number of orders until then.
    """
    sold = tx.filter("status = 'COMPLETED' and order_date is not null and buyer_id is not null")
    daily = materialize(sold.groupBy(F.col("buyer_id").alias("user_id"), "order_date").agg(F.count(F.lit(1)).alias("orders")), "buyer-days")
    last = daily.agg(F.max("order_date")).first()[0]
    if last is None:
        return tx.sparkSession.createDataFrame([], PREDICTIONS)
    before, tested, now = (materialize(buyer_habits(daily, last - dt.timedelta(days=n * horizon), horizon), "habits") for n in (2, 1, 0))
    outcome = {last - dt.timedelta(days=horizon): (predicted(before, tested), F.col("ordered")), last: (predicted(tested, now), F.lit(None).cast("boolean"))}
    backtest, forecast = (
        found.select(F.lit(day).alias("as_of"), "user_id", "probability", ordered.alias("ordered"), "orders") for day, (found, ordered) in outcome.items())
    return backtest.unionByName(forecast)


def prediction_quality(predictions: DataFrame) -> dict[str, float] | None:
    """Quality of the backtest beside its baselines, or None where only one outcome occurred.

    ``ranking``: how often, of a buyer who ordered and one who didn't, the first
    had the higher probability; ``ranking_by_orders``: the same by number of
    orders.  ``error``: mean squared difference from the outcome; ``usual_error``:
    that of giving everyone the share who ordered.
    """
    tested = predictions.filter("ordered is not null").select("probability", F.col("orders").cast("double").alias("orders"), F.col("ordered").cast("double").alias("label"))
    found = tested.agg(F.avg("label").alias("share"), F.avg(F.pow(F.col("probability") - F.col("label"), 2)).alias("error")).first()
    if found.share in (None, 0.0, 1.0):
        return None
    ranking = {name: BinaryClassificationEvaluator(rawPredictionCol=by, numBins=0).evaluate(tested) for name, by in (("ranking", "probability"), ("ranking_by_orders", "orders"))}
    return {**ranking, "error": found.error, "usual_error": found.share * (1 - found.share)}
