"""Writers for the processed zone and compact score datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite ``path`` with Snappy Parquet in ``partition_cols`` folders.

    The ``rebalance`` hint lets adaptive execution shuffle rows by the
    partition columns into evenly sized tasks, splitting a hot date across
    several tasks instead of one, so each folder gets few, large files.
    Rows with a null partition value land in the default partition.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_compact(df: DataFrame, path: str, files: int = 4) -> None:
    """Overwrite ``path`` with at most ``files`` Parquet files.

    ``repartition`` rather than ``coalesce``: the upstream stages keep their
    full parallelism and only the final write narrows to ``files`` tasks.
    """
    df.repartition(files).write.mode("overwrite").option("compression", "snappy").parquet(path)
