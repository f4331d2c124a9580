"""Batch-run history: step status and step durations from an event log.

The log holds entered, exited and failed events of many runs, possibly
unordered and delivered twice.  Events equal in ``(run_id, seq)`` count
once; each run's events apply in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

ENTERED = ["TaskStateEntered", "ParallelStateEntered"]
EXITED = ["TaskStateExited", "ParallelStateExited"]
FAILED = ["TaskFailed", "ExecutionFailed"]


def distinct_events(log: DataFrame) -> DataFrame:
    """One event per ``(run_id, seq)``; the copies are identical."""
    return log.dropDuplicates(["run_id", "seq"])


def carry_forward(df: DataFrame, group: str, order: str, value: Column, out: str) -> DataFrame:
    """Adds ``out``: the latest non-null ``value`` so far within ``group``, in ``order``.

    A running ``last(ignorenulls)`` that also splits a hot group: rows are
    range-partitioned on ``(group, order)`` (so one group may span several
    partitions), written once, and scanned per (partition, group).  Each
    partition then receives the value carried out of earlier partitions of
    its first group, computed from one summary row per partition.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    staged = materialize(
        df.withColumn("_v", value)
        .repartitionByRange(parts, F.col(group), F.col(order))
        .withColumn("_pid", F.spark_partition_id()),
        "carry",
    )
    within = Window.partitionBy("_pid", group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_local", F.last("_v", ignorenulls=True).over(within))
    # One row per partition: its first and last group, and the last value of its last group.
    summary = staged.groupBy("_pid").agg(
        F.min(group).alias("_first"),
        F.max(group).alias("_last"),
        F.max_by(F.struct(F.col(group).alias("g"), F.col(order).alias("o"), F.col("_v").alias("v")),
                 F.when(F.col("_v").isNotNull(), F.struct(F.col(group), F.col(order)))).alias("_tail"),
    )
    tail = F.when(F.col("_tail.g") == F.col("_last"), F.col("_tail.v"))
    # Bounded work: one row per partition.  A group's partitions are contiguous,
    # so the carry into partition p is the running last value of the group that
    # ends partition p-1, when that group is also the first group of p.
    by_group = Window.partitionBy("_last").orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = summary.select("_pid", "_first", "_last", F.last(tail, ignorenulls=True).over(by_group).alias("_cum"))
    previous = Window.orderBy("_pid")
    carries = running.select(
        "_pid",
        "_first",
        F.when(F.lag("_last").over(previous) == F.col("_first"), F.lag("_cum").over(previous)).alias("_carry"),
    )
    joined = local.join(F.broadcast(carries), "_pid")
    filled = F.coalesce(F.col("_local"), F.when(F.col(group) == F.col("_first"), F.col("_carry")))
    return joined.withColumn(out, filled).drop("_v", "_pid", "_local", "_first", "_carry")


def run_step_status(log: DataFrame) -> DataFrame:
    """Latest status of every step of every run, and each run's current step.

    Entered sets a step ``running`` and makes it current; exited sets it
    ``success``; a failure marks the run's current step ``failed``.  The
    current step at each event is carried forward over the run's events in
    ``seq`` order (:func:`carry_forward`, which also splits a run holding a
    large share of the log); each step's status is then the status of its
    latest event (``max_by``), an aggregate that combines map-side.
    """
    ev = distinct_events(log).select("run_id", "seq", "type", "step")
    entered = F.col("type").isin(ENTERED)
    exited = F.col("type").isin(EXITED)
    failed = F.col("type").isin(FAILED)
    # The step of the latest entered event, even when that event names no step.
    entered_step = F.when(entered, F.struct(F.col("step").alias("s")))
    with_current = carry_forward(ev, "run_id", "seq", entered_step, "_current_s").withColumn(
        "_current", F.col("_current_s").getField("s")
    )
    touches = with_current.select(
        "run_id",
        "seq",
        F.when(entered | exited, F.col("step")).when(failed, F.col("_current")).alias("_target"),
        F.when(entered, F.lit("running")).when(exited, F.lit("success")).when(failed, F.lit("failed")).alias("_status"),
        F.when(entered, F.struct(F.col("step").alias("s"))).alias("_entered_step"),
        F.when(entered | exited, F.col("step")).alias("_named"),
    )
    steps = touches.filter(F.col("_target").isNotNull() & F.col("_status").isNotNull())
    per_step = steps.groupBy("run_id", F.col("_target").alias("step")).agg(
        F.max_by("_status", "seq").alias("status"),
        F.max(F.col("_named").isNotNull()).alias("_named"),
    ).filter(F.col("_named"))
    current = (
        touches.filter(F.col("_entered_step").isNotNull())
        .groupBy("run_id")
        .agg(F.max_by("_entered_step", "seq").getField("s").alias("current_step"))
    )
    return per_step.join(current, "run_id", "left").select("run_id", "step", "status", "current_step")


def run_step_durations(log: DataFrame) -> DataFrame:
    """Entry time, exit time and whole seconds of every entered step of every run."""
    ev = distinct_events(log)
    entered = F.col("type").isin(ENTERED)
    exited = F.col("type").isin(EXITED)
    per_step = ev.filter((entered | exited) & F.col("step").isNotNull()).groupBy("run_id", "step").agg(
        F.min(F.when(entered, F.col("event_time"))).alias("entered_at"),
        F.max(F.when(exited, F.col("event_time"))).alias("exited_at"),
    ).filter(F.col("entered_at").isNotNull())
    micros = F.unix_micros(F.col("exited_at")) - F.unix_micros(F.col("entered_at"))
    seconds = F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(F.ceil(micros / 1_000_000))
    return per_step.select(
        "run_id", "step", "entered_at", "exited_at", F.when(F.col("exited_at").isNotNull(), seconds.cast("long")).alias("seconds")
    )
