"""Sellers recommended to buyers by what buyers of the same taste buy.

All buyers' purchases are factorised into a few non-negative tastes (alternating
least squares), and each buyer belongs to the taste that is strongest in them.
Sellers are ranked once per taste, by the share of its buyers who bought from
them, held towards the share among all buyers.  Buyers then read their taste's
ranking from the top and leave out the sellers they know.  So no buyer is ever
paired with every seller.

How far tastes are trusted is learned as well: a second seller per buyer is held
out of what may be learned, and the strength that finds most of them is taken.
Where tastes tell nothing, that leaves the sellers with the most buyers.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.scaling import global_rank
from marketlens.session import materialize

log = logging.getLogger("marketlens.tastes")

TASTES = 6
ROUNDS = 6
# Buyers with average behaviour that may be added to each taste: fewer trust it more.
STEADY_BUYERS = (100, 3000)
TOP = 10


@dataclass(frozen=True)
class Purchases:
    """Pairs of user_id and seller_id, ``met`` on their first day: those to learn from, and one ``held_out`` per buyer with several."""

    learned: DataFrame
    held_out: DataFrame


def hold_out_last(pairs: DataFrame) -> Purchases:
    """Hold out the seller that each buyer came to last; a buyer's only seller never is.

    A purchase without a date counts as the earliest; of sellers met on one day
    the greatest id is held out.
    """
    last = pairs.groupBy("user_id").agg(F.max(F.struct("met", "seller_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    held_out = materialize(last.filter("n > 1").select("user_id", "last.seller_id"), "held-out")
    return Purchases(materialize(pairs.join(held_out, ["user_id", "seller_id"], "left_anti"), "learned"), held_out)


def split_purchases(tx: DataFrame, sellers: DataFrame) -> Purchases:
    """Completed purchases from listed sellers, each buyer's last seller held out."""
    sold = tx.filter((F.col("status") == "COMPLETED") & F.col("buyer_id").isNotNull()).join(sellers.select("seller_id"), "seller_id", "left_semi")
    return hold_out_last(materialize(sold.groupBy(F.col("buyer_id").alias("user_id"), "seller_id").agg(F.min("order_date").alias("met")), "purchases"))


def buyer_tastes(learned: DataFrame, tastes: int = TASTES) -> DataFrame:
    """(user_id, taste) of every buyer: the strongest of ``tastes`` factors."""
    users = global_rank(learned.select("user_id").distinct(), [F.col("user_id")]).select("user_id", F.col("_rank").cast("int").alias("user"))
    items = global_rank(learned.select("seller_id").distinct(), [F.col("seller_id")]).select("seller_id", F.col("_rank").cast("int").alias("item"))
    numbered = materialize(learned.join(users, "user_id").join(items, "seller_id").select("user", "item", F.lit(1.0).alias("bought")), "numbered")
    if numbered.isEmpty():
        return users.select("user_id", F.lit(1).cast("long").alias("taste"))
    model = ALS(rank=tastes, maxIter=ROUNDS, implicitPrefs=True, nonnegative=True, seed=1, userCol="user", itemCol="item", ratingCol="bought").fit(numbered)
    strongest = F.array_position("features", F.array_max("features"))
    return users.join(model.userFactors.select(F.col("id").alias("user"), strongest.alias("taste")), "user").select("user_id", "taste")


def ranked_sellers(learned: DataFrame, taste_of: DataFrame, steady: int = 0) -> DataFrame:
    """(taste, place, seller_id, score): every seller's place from 1 in every taste."""
    sizes = taste_of.groupBy("taste").agg(F.count(F.lit(1)).alias("buyers"))
    # One row per taste.
    every = sizes.agg(F.sum("buyers").alias("all_buyers"), F.collect_list(F.struct("taste", "buyers")).alias("tastes"))
    known = learned.groupBy("seller_id").agg(F.count(F.lit(1)).alias("sold")).join(F.broadcast(every), how="cross")
    known = known.select("seller_id", (F.col("sold") / F.col("all_buyers")).alias("usual"), F.inline("tastes"))
    own = learned.join(taste_of, "user_id").groupBy("taste", "seller_id").agg(F.count(F.lit(1)).alias("own"))
    score = (F.coalesce("own", F.lit(0)) + steady * F.col("usual")) / (F.col("buyers") + steady)
    ranked = global_rank(known.join(own, ["taste", "seller_id"], "left").select("taste", "seller_id", score.alias("score")),
                         [F.col("taste"), F.col("score").desc(), F.col("seller_id")])
    first = ranked.groupBy("taste").agg(F.min("_rank").alias("first"))
    return ranked.join(F.broadcast(first), "taste").select("taste", (F.col("_rank") - F.col("first") + 1).alias("place"), "seller_id", "score")


def unknown_sellers(learned: DataFrame, taste_of: DataFrame, ranked: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` sellers of each buyer's taste that the buyer hasn't bought from."""
    most = learned.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    # Among so many places every buyer finds enough new sellers. They are few, so purchases needn't be sent to them.
    near = materialize(ranked.filter(F.col("place") <= most + top), "places")
    known = learned.select("user_id", "seller_id").join(taste_of, "user_id").join(near.select("taste", "seller_id", "place"), ["taste", "seller_id"], "left")
    known = known.groupBy("user_id", "taste").agg(F.count(F.lit(1)).alias("n"), F.collect_list("place").alias("places"))
    new = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.col("n") + top), "places"), 1, top)
    new = known.select("user_id", "taste", F.posexplode(new).alias("before", "place"))
    return new.join(near, ["taste", "place"]).select("user_id", (F.col("before") + 1).alias("rank"), "seller_id", "score")


def most_bought_sellers(learned: DataFrame, top: int = TOP) -> DataFrame:
    """The sellers with the most buyers, for every buyer without those they know."""
    same = learned.select("user_id", F.lit(1).alias("taste")).distinct()
    return unknown_sellers(learned, same, ranked_sellers(learned, same), top)


def by_taste(learned: DataFrame, strengths: tuple[int, ...], top: int = TOP) -> dict[int, DataFrame]:
    """Recommendations by taste, for each number of average buyers added to every taste."""
    found = materialize(buyer_tastes(learned), "tastes")
    return {n: unknown_sellers(learned, found, ranked_sellers(learned, found, n), top) for n in strengths}


def buyer_seller_recommendations(learned: DataFrame, top: int = TOP, strengths: tuple[int, ...] = STEADY_BUYERS) -> DataFrame:
    """Up to ``top`` sellers for every buyer of ``learned`` (user_id, seller_id, met), best first.

    Returns user_id, ``rank`` from 1, seller_id and ``score``, the share of
    comparable buyers who bought from the seller.
    """
    trial = hold_out_last(learned)
    usual = hit_share(most_bought_sellers(trial.learned, top), trial.held_out)
    shares = {n: hit_share(found, trial.held_out) for n, found in by_taste(trial.learned, strengths, top).items()}
    best = max(shares, key=shares.get)
    log.info("tastes find %s of the trial's sellers, the most-bought sellers %.4f", shares, usual)
    found = by_taste(learned, (best,), top)[best] if shares[best] > usual else most_bought_sellers(learned, top)
    return materialize(found, "recommended")


def hit_share(recommended: DataFrame, held_out: DataFrame) -> float:
    """Share of held-out sellers that are among their buyer's recommendations."""
    # Recommendations are made buyer by buyer and stay where they are.
    found = recommended.groupBy("user_id").agg(F.collect_set("seller_id").alias("found"))
    hits = held_out.join(found, "user_id").filter(F.array_contains("found", F.col("seller_id"))).count()
    return hits / max(1, held_out.count())
