"""Session helpers: shared output folders and lineage cuts.

Jobs write their outputs (cleaned feeds, warehouse tables, streaming state)
below a shared folder that every executor can reach.  The cluster names that
folder in ``spark.checkpoint.dir``; it is read from the session and only set
here when it is unset on a local master, as in tests.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  On a
    local master with neither set, a fresh folder is made and registered; on
    a cluster an unset folder is an error, since a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        existing = sc.getCheckpointDir()
        if existing:
            path = existing.rstrip("/").rpartition("/")[0]
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        path = tempfile.mkdtemp(prefix="marketlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared folder.

    Each run writes into its own folder, so a run never overwrites the output
    of another one.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/marketlens/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a new folder of the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and fixes the rows, so a nondeterministic step
    such as sampled range bounds is evaluated exactly once.
    """
    path = run_dir(df.sparkSession, f"stage-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def recommended_conf(input_bytes: int | None = None, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings the jobs are designed for.

    Adaptive execution re-plans joins from measured sizes (broadcasting a
    dimension only under the threshold), coalesces small shuffle partitions
    and splits skewed ones; scans are split at ``target_partition_bytes``.
    With ``input_bytes`` (the size of the largest input), the initial shuffle
    partition count is one per ``target_partition_bytes`` of input, at least 8;
    adaptive execution then coalesces or splits from measured sizes.  Streams
    keep their state in RocksDB, outside the executors' heap.
    """
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        conf["spark.sql.shuffle.partitions"] = str(max(8, -(-input_bytes // target_partition_bytes)))
    return conf


def build_session(app: str = "marketlens", master: str | None = None, **overrides: str) -> SparkSession:
    """A session with :func:`recommended_conf`, plus ``overrides`` (dots as ``__``)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf().items():
        builder = builder.config(key, value)
    for key, value in overrides.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
