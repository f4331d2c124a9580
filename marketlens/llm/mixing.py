"""Mixing the sources of a corpus to target weights.

Every source's documents are shuffled and laid end to end, and the line of
their words is cut into blocks of equal length.  A source gets as many slots of
the mix as blocks come to its target, and a schedule names the source of every
slot: the points of a golden-ratio lattice fall into the sources' shares of the
slots, which keeps every stretch of the mix close to the targets, not only the
whole, and meets each share exactly.  The n-th slot of a source takes its n-th
block; a source that is asked for more than it has starts again.

Everything runs as DataFrame operations.  No source is handled by one task:
documents and slots are numbered in bounded buckets first and the buckets'
totals are added afterwards.  Sources stay a table of their own, so there can be
as many as there are web domains.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.rows import keyed_rows, same_row
from marketlens.operators.scaling import global_rank
from marketlens.session import materialize

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
# A source is repeated at most this often.
MAX_PASSES = 3
BLOCK_WORDS = 64
WORD = r"[^\x20\x09-\x0D]+"
# Documents or slots that are numbered together.
BUCKET_ROWS = 1 << 12
# Neighbouring places of the schedule that are looked up together.
SHARE_SLOTS = 1 << 6
GOLDEN = (math.sqrt(5) - 1) / 2


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Share the words of all sources (``source``, ``source_size``) by the repeating ``weights``.

    Sources are numbered by code point, a null one last (``source_no``).  None
    gets a ``target`` above ``max_passes`` times its size; what it can't take goes
    to the others by weight, until none is above its limit.
    """
    numbered = global_rank(sizes, [F.col("source").asc_nulls_last()]).withColumnRenamed("_rank", "source_no")
    weight = F.array(*map(F.lit, weights))[(F.col("source_no") % len(weights)).cast("int")]
    sources = materialize(numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_passes), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    unit, full = 0.0, None
    while True:
        # As the unit grows, sources only ever reach their limits.
        reached = F.col("limit") <= F.col("weight") * unit
        now = sources.agg(
            F.count_if(reached).alias("full"), F.sum(F.when(reached, F.col("limit"))).alias("taken"),
            F.sum(F.when(~reached, F.col("weight"))).alias("weight")).first()
        if now.full == full or not now.weight:
            break
        unit, full = (total - (now.taken or 0)) / now.weight, now.full
    return sources.select("source", "source_no", "source_size", F.least("limit", F.col("weight") * unit).cast("double").alias("target"))


def _running(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: Column) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over earlier rows of ``group`` by (bucket, order)."""
    totals = rows.groupBy(*group, bucket).agg(F.sum(value).alias("in_bucket"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("earlier", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0))).drop("in_bucket")
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(totals, [*group, bucket]).withColumn(
        "before", F.col("earlier") + F.col("inside")).drop("earlier", "inside")


def _lattice_step(slots: int) -> int:
    """The step nearest to the golden section of ``slots`` that reaches every place once."""
    step = max(1, round(slots * GOLDEN))
    while math.gcd(step, slots) > 1:
        step += 1
    return step


def slot_schedule(sources: DataFrame) -> DataFrame:
    """The mix's slots in order: (slot, source_no, nth), ``nth`` counting the source's slots from 0.

    ``sources`` has a source_no and its number of ``slots``; each source is named exactly so often.
    """
    spark = sources.sparkSession
    shares = _running(sources.filter("slots > 0").select("source_no", "slots", F.floor(F.col("source_no") / BUCKET_ROWS).alias("bucket")),
                      [], "bucket", ["source_no"], F.col("slots"))
    first, end = F.col("before"), F.col("before") + F.col("slots")
    shares = shares.select("source_no", first.alias("first"), end.alias("end"), F.explode(
        F.sequence(F.floor(first / SHARE_SLOTS), F.floor((end - 1) / SHARE_SLOTS))).alias("stretch"))
    total = int(sources.agg(F.sum("slots")).first()[0] or 0)
    # The product may need more digits than a long has.
    place = (F.col("id").cast("decimal(19,0)") * F.lit(_lattice_step(total)).cast("decimal(19,0)") % F.lit(max(1, total))).cast("long")
    slots = spark.range(total).select(F.col("id").alias("slot"), place.alias("place")).withColumn("stretch", F.floor(F.col("place") / SHARE_SLOTS))
    named = slots.join(shares, "stretch").filter((F.col("place") >= F.col("first")) & (F.col("place") < F.col("end")))
    named = named.select("slot", "source_no", F.floor(F.col("slot") / BUCKET_ROWS).alias("bucket"))
    return _running(named, ["source_no"], "bucket", ["slot"], F.lit(1)).select(
        "slot", "source_no", F.col("before").cast("long").alias("nth"))


def _laid_out(rows: DataFrame, weights: tuple[int, ...], max_passes: int, block_words: int) -> tuple[DataFrame, DataFrame]:
    """Rows (row, source, size, mark) with their source's figures and place, and how often each block is used."""
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
    blocks = F.ceil(F.col("source_size") / block_words)
    # Blocks hold fewer words at a source's end; every source with words gets a slot.
    slots = F.greatest(F.round(F.col("target") * blocks / F.col("source_size")), F.lit(1)).cast("long")
    sources = materialize(sources.select(
        "*", blocks.alias("blocks"), F.when(F.col("source_size") > 0, slots).otherwise(0).alias("slots")), "targets")
    buckets = max(1, math.ceil(rows.count() / BUCKET_ROWS))
    named = sources.select(F.col("source").alias("name"), "source_no", "source_size", "target")
    known = rows.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = _running(known.withColumn("bucket", F.pmod("mark", F.lit(buckets))), ["source_no"], "bucket", ["mark", "row"], F.col("size"))
    used = slot_schedule(sources).join(sources.select("source_no", "blocks"), "source_no").groupBy(
        "source_no", (F.col("nth") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times"))
    return placed, used


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, ``size`` in words, ``source_size``, ``target`` (words the
    mix should take of the source) and ``taken`` (words it takes of this
    document, repeats counted).  A null text has no words; a null source is
    one of its own.  Null and repeated doc_ids stay as they are.  Other
    columns are ignored.  Every run gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = materialize(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")).select(
        "*", F.xxhash64("doc_id").alias("mark"), F.struct("doc_id", "size").alias("row")), "sizes")
    placed, used = _laid_out(rows, weights, max_passes, block_words)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "placed")
    start, end = F.col("before"), F.col("before") + F.col("size")
    pieces = placed.filter("size > 0").select("place", "source_no", "before", "size", F.explode(
        F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"))
    inside = F.least(end, (F.col("block") + 1) * block_words) - F.greatest(start, F.col("block") * block_words)
    taken = pieces.join(used, ["source_no", "block"]).groupBy("place").agg(F.sum(inside * F.col("times")).alias("taken"))
    return placed.join(taken, "place", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The documents of the mix, whole: each as often as the block in which it starts is used.

    All columns are kept as they are; a document of a source with more words
    than its target may not appear.
    """
    docs = keyed_rows(docs).withColumn("source", F.col("doc.source").cast("string"))
    size = F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long")
    # Copies of a row stay together and are taken equally often.
    rows = docs.groupBy("id", "text_mark", "source").agg(F.sum(size).alias("size"))
    rows = materialize(rows.select("source", "size", F.xxhash64("id").alias("mark"), F.struct("id", "text_mark").alias("row")), "sizes")
    placed, used = _laid_out(rows, weights, max_passes, block_words)
    # Documents without words at the very end of a source start in its last block.
    last = F.greatest(F.ceil(F.col("source_size") / block_words) - 1, F.lit(0))
    copies = placed.select("row.*", "source", "source_no", F.least(F.floor(F.col("before") / block_words), last).alias("block")).join(
        used, ["source_no", "block"]).select("id", "text_mark", "source", "times")
    taken = docs.join(copies, same_row(docs, copies) & docs.source.eqNullSafe(copies.source))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))).select("doc.*")
