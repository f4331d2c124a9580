"""The nightly batch run: validate, clean, load, summarise, score, publish.

Steps run in dependency order; independent steps (the three cleanings;
scoring beside the warehouse load) are submitted as concurrent Spark jobs
from separate threads, so the cluster's slots are shared between them.
Each step writes its output to its own folder of the run
(Parquet, overwritten as a whole) and is skipped on a restart when that
output is already complete.  A restart after a failed step therefore
resumes from that step, and rerunning a finished step cannot duplicate rows.
An invalid upload notice is reported in the run's ``validation`` output and
does not stop the run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import cleaning, reports, scoring, validation
from marketlens.plans import lake
from marketlens.plans.jobs import log_distribution
from marketlens.plans.warehouse import Warehouse
from marketlens.session import run_dir
from marketlens.sources.feeds import read_typed, table_path
from marketlens.sources.sinks import write_compact

log = logging.getLogger("marketlens.batch")

FEEDS = {"transactions": "raw_transactions", "shipments": "raw_shipments", "sellers": "raw_sellers"}


def _complete(spark: SparkSession, path: str) -> bool:
    """Whether a step's Parquet output at ``path`` was written to the end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _step(spark: SparkSession, name: str, path: str, run: Callable[[], None]) -> None:
    if _complete(spark, path):
        log.info("step %s already complete, skipped", name)
        return
    log.info("step %s started", name)
    run()
    log.info("step %s finished", name)


def nightly_batch_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Runs every batch step over the tables in ``data_dir``; one row count per written table.

    Pass the ``root`` of an earlier, failed run to resume it.
    """
    root = (root or run_dir(spark, "nightly")).rstrip("/")
    wh = Warehouse(spark, f"{root}/warehouse")

    arrivals = read_typed(spark, table_path(data_dir, "file_arrivals"), schemas.FILE_ARRIVALS)
    _step(spark, "validate", f"{root}/validation", lambda: validation.validate_manifest(arrivals)
          .write.mode("overwrite").parquet(f"{root}/validation"))
    invalid = spark.read.parquet(f"{root}/validation").filter(~F.col("valid")).count()
    if invalid:
        log.warning("%d upload notices are invalid; the run continues", invalid)

    paths = {feed: f"{root}/lake/{feed}" for feed in FEEDS}

    def clean_one(feed: str) -> None:
        _step(spark, f"clean_{feed}", paths[feed], lambda: lake.clean_feed_to_lake(
            spark, table_path(data_dir, FEEDS[feed]), cleaning.FEEDS[feed], paths[feed]))

    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        for done in [pool.submit(clean_one, feed) for feed in FEEDS]:
            done.result()
    clean = {feed: lake.read_clean(spark, p, feed) for feed, p in paths.items()}

    summary_path = f"{root}/steps/daily_summary"
    scores_path, segments_path = f"{root}/scores/seller_scores", f"{root}/scores/user_segments"

    def load_then_refresh() -> None:
        _step(spark, "load_staging", f"{root}/steps/load_staging", lambda: (
            wh.staging_load(clean).write.mode("overwrite").parquet(f"{root}/steps/load_staging")))

        def refresh() -> None:
            n = wh.refresh_summary(reports.daily_summary(clean["transactions"], clean["shipments"]))
            spark.createDataFrame([(n,)], "rows long").write.mode("overwrite").parquet(summary_path)

        _step(spark, "refresh_summary", summary_path, refresh)

    def score_then_segment() -> None:
        def score() -> None:
            write_compact(scoring.seller_scores(scoring.seller_features(clean["transactions"], clean["sellers"])), scores_path)
            log_distribution("seller_scores", spark.read.schema(schemas.SELLER_SCORES).parquet(scores_path))

        def segment() -> None:
            write_compact(scoring.user_segments(clean["transactions"]), segments_path)
            log_distribution("user_segments", spark.read.schema(schemas.USER_SEGMENTS).parquet(segments_path))

        _step(spark, "score_sellers", scores_path, score)
        _step(spark, "segment_buyers", segments_path, segment)

    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(load_then_refresh), pool.submit(score_then_segment)]:
            done.result()
    scores = spark.read.schema(schemas.SELLER_SCORES).parquet(scores_path)
    segments = spark.read.schema(schemas.USER_SEGMENTS).parquet(segments_path)
    _step(spark, "publish_scores", f"{root}/steps/publish_scores", lambda: (
        wh.publish_scores(scores, segments).write.mode("overwrite").parquet(f"{root}/steps/publish_scores")))

    outputs = [
        ("transactions", clean["transactions"]),
        ("shipments", clean["shipments"]),
        ("sellers", clean["sellers"]),
        ("daily_summary", spark.read.parquet(wh.location("reporting", "daily_summary"))),
        ("seller_scores", scores),
        ("user_segments", segments),
    ]
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in outputs]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
