"""Keeping the memory of Python workers small: they live on from stage to stage beside the executor's heap."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


# What kinds of work keep in this worker from task to task, and how each is dropped.
KEPT: dict[str, Callable[[], object]] = {}


def free_unused(work: str | None = None) -> None:
    """Give back what Arrow keeps of earlier batches and stages, often more than 100 MB with long texts.

    Also drops what other kinds of work than ``work`` have kept: a worker that
    does something else now may not come back to them for long.
    """
    for other in [name for name in KEPT if name != work]:
        KEPT.pop(other)()
    pa.default_memory_pool().release_unused()


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most ``rows`` rows at once to Python in jobs that run inside this block."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
