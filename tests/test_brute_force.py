"""Queries without reference SQL, checked against plain-Python versions or laws."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators import scaling
from marketlens.plans import jobs
from marketlens.streaming import store
from tests.compare import assert_same_rows, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


def _dir(request, folder):
    return request.getfixturevalue("data_dir" if folder == "sf0.01" else "odd_dir")


def _rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("n", [4, 5, 7, 10, 33, 40])
@pytest.mark.parametrize("parts", ["1", "3", "8"])
def test_quantile_bucket_equals_ntile(spark, n, parts):
    rng = random.Random(n)
    rows = [(f"u{i:03d}", float(rng.choice([0, 1, 1, 2, 3]))) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, score double")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = scaling.quantile_bucket(df, [F.col("score").desc(), F.col("id").asc()], 4, "b")
        got = {r["id"]: r["b"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    q, r = divmod(n, 4)
    expected, i = {}, 0
    for b in range(4):
        size = q + 1 if b < r else q
        for row in order[i:i + size]:
            expected[row[0]] = b
        i += size
    assert got == expected
    ntile = df.withColumn("b", F.ntile(4).over(Window.orderBy(F.col("score").desc(), "id")) - 1)
    assert got == {x["id"]: x["b"] for x in ntile.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_segments_are_rfm_quartiles(spark, request, folder):
    d = _dir(request, folder)
    scores = {r["user_id"]: r["rfm_score"] for r in jobs.rfm_scores(spark, d).collect()}
    segs = {r["user_id"]: r["cluster_id"] for r in jobs.user_segments(spark, d).collect()}
    order = sorted(scores, key=lambda u: (-scores[u], u))
    n = len(order)
    q, r = divmod(n, 4)
    sizes = [q + 1 if b < r else q for b in range(4)]
    expected, i = {}, 0
    for b, size in enumerate(sizes):
        for u in order[i:i + size]:
            expected[u] = b
        i += size
    assert segs == expected


def test_buyer_kmeans_is_a_fixed_point(spark, data_dir):
    pts = {r["user_id"]: (r["r_scaled"], r["f_scaled"], r["m_scaled"], r["rfm_score"]) for r in jobs.rfm_scores(spark, data_dir).collect()}
    got = {r["user_id"]: (r["cluster_id"], r["segment_label"]) for r in jobs.buyer_kmeans_segments(spark, data_dir).collect()}
    quart = {r["user_id"]: r["cluster_id"] for r in jobs.user_segments(spark, data_dir).collect()}
    assert set(got) == set(pts)

    def centroids(assign):
        sums = {}
        for u, c in assign.items():
            s = sums.setdefault(c, [0.0, 0.0, 0.0, 0])
            for d in range(3):
                s[d] += pts[u][d]
            s[3] += 1
        return {c: [s[d] / s[3] for d in range(3)] for c, s in sums.items()}

    def sse(assign, cents):
        return sum(sum((pts[u][d] - cents[c][d]) ** 2 for d in range(3)) for u, c in assign.items())

    assign = {u: c for u, (c, _) in got.items()}
    cents = centroids(assign)
    assert sorted(cents) == [0, 1, 2, 3]
    for u, c in assign.items():
        own = sum((pts[u][d] - cents[c][d]) ** 2 for d in range(3))
        best = min(sum((pts[u][d] - cv[d]) ** 2 for d in range(3)) for cv in cents.values())
        assert own <= best + 1e-6
    assert sse(assign, cents) <= sse(quart, centroids(quart)) + 1e-9
    means = {c: sum(pts[u][3] for u, a in assign.items() if a == c) / sum(1 for a in assign.values() if a == c) for c in cents}
    assert sorted(means, key=lambda c: -means[c]) == [0, 1, 2, 3]
    labels = {c: lab for c, lab in got.values()}
    assert labels == {0: "CHAMPION", 1: "LOYAL", 2: "AT_RISK", 3: "DORMANT"}


def _fold_runs(rows):
    events = {}
    for r in rows:
        events[(r["run_id"], r["seq"])] = r
    by_run = {}
    for (run, seq), r in events.items():
        by_run.setdefault(run, []).append(r)
    out = []
    for run, evs in by_run.items():
        status, current = {}, None
        for r in sorted(evs, key=lambda e: e["seq"]):
            t = r["type"]
            if t in ("TaskStateEntered", "ParallelStateEntered"):
                status[r["step"]] = "running"
                current = r["step"]
            elif t in ("TaskStateExited", "ParallelStateExited"):
                status[r["step"]] = "success"
            elif t in ("TaskFailed", "ExecutionFailed") and current is not None:
                status[current] = "failed"
        named = {r["step"] for r in evs if r["type"] in ("TaskStateEntered", "ParallelStateEntered", "TaskStateExited", "ParallelStateExited")}
        for step in named - {None}:
            out.append((run, step, status[step], current))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_step_status_matches_fold(spark, request, folder):
    d = _dir(request, folder)
    got = [tuple(r) for r in jobs.run_step_status(spark, d).collect()]
    assert_same_rows(got, _fold_runs(_rows(f"{d}/run_log.parquet")), "run_step_status")


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})([T ](\d{2}):(\d{2})(:(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?\Z")


def _wall(text):
    m = ISO.match(text)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
    hh, mm, ss = int(m.group(3) or 0), int(m.group(4) or 0), int(m.group(6) or 0)
    if hh > 23 or mm > 59 or ss > 59:
        return None
    frac = m.group(7) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    return dt.datetime(day.year, day.month, day.day, hh, mm, ss, micros)


def _validate(row, prefix="lake-"):
    b, k, t = row["bucket"], row["key"], row["timestamp"]
    errs = []
    for name, v in (("bucket", b), ("key", k), ("timestamp", t)):
        if not v:
            errs.append(f"Missing required field: {name}")
    if b and not b.startswith(prefix):
        errs.append(f"Invalid bucket name: must start with {prefix} (got: {b})")
    if k and not any(k.startswith(p) for p in ("transactions/", "shipments/", "sellers/")):
        errs.append(f"Invalid key prefix: must start with transactions/, shipments/, or sellers/ (got: {k})")
    if t and _wall(t) is None:
        errs.append(f"Invalid timestamp format: {t}")
    return (row["arrival_id"], not errs, 200 if not errs else 400, tuple(errs))


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_arrivals_matches_python(spark, request, folder):
    d = _dir(request, folder)
    got = [(r[0], r[1], r[2], tuple(r[3])) for r in jobs.validate_arrivals(spark, d).collect()]
    assert_same_rows(got, [_validate(r) for r in _rows(f"{d}/file_arrivals.parquet")], "validate_arrivals")


B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z")


def _decode(rec):
    data = rec["data"]
    if not B64.match(data):
        return None, "not_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None, "not_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    ts_text, amount = obj.get("event_timestamp"), obj.get("amount")
    ts = None
    if ts_text is not None:
        ts = _wall(str(ts_text))
        if ts is None:
            return None, "bad_timestamp"
    if amount is not None:
        try:
            amount = Decimal(str(amount).strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except ArithmeticError:
            return None, "bad_amount"
    arrival = rec["arrival_ts"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    ts = ts or arrival
    return (
        rec["sequence_number"], arrival, obj.get("event_type") if obj.get("event_type") is not None else "UNKNOWN",
        obj.get("user_id") if obj.get("user_id") is not None else "unknown",
        amount if amount is not None else Decimal("0.00"), ts, ts.strftime("%Y-%m-%d"), ts.strftime("%H"),
    ), None


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_matches_python(spark, request, folder):
    d = _dir(request, folder)
    recs = {r["sequence_number"]: r for r in _rows(f"{d}/stream_records.parquet")}
    decoded, dead = [], []
    for r in recs.values():
        ev, reason = _decode(r)
        if ev is None:
            dead.append((r["sequence_number"], reason))
        else:
            decoded.append(ev)
    got = [tuple(r) for r in jobs.decode_stream_events(spark, d).collect()]
    assert_same_rows(got, decoded, "decode_stream_events")
    got_dead = [(r["sequence_number"], r["reason"]) for r in jobs.stream_dead_letters(spark, d).collect()]
    assert_same_rows(got_dead, dead, "stream_dead_letters")


def test_approx_unique_users_within_bound(spark, data_dir):
    exact = {(r[0], r[1]): r[2] for r in jobs.hourly_unique_users_exact(spark, data_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in jobs.hourly_unique_users_approx(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.05 * e + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_laws(spark, request, folder):
    d = _dir(request, folder)
    counts = {r["feed"]: r for r in jobs.feed_quality_counts(spark, d).collect()}
    rejects = {}
    for r in jobs.feed_rejects(spark, d).collect():
        rejects[r["feed"]] = rejects.get(r["feed"], 0) + 1
    for feed, c in counts.items():
        assert c["raw_rows"] == c["dropped_rows"] + c["duplicate_rows"] + c["written_rows"]
        assert min(c["dropped_rows"], c["duplicate_rows"], c["written_rows"]) >= 0
        assert rejects.get(feed, 0) == c["dropped_rows"]


def test_cleaning_is_stable_across_reruns_and_partitions(spark, odd_dir):
    first = jobs.clean_transactions_feed(spark, odd_dir).drop("etl_timestamp").collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = jobs.clean_transactions_feed(spark, odd_dir).drop("etl_timestamp").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same_rows([tuple(r) for r in first], [tuple(r) for r in second], "rerun")
    sql = duckdb_rows(odd_dir, "SELECT count(*) FROM read_parquet('" + odd_dir + "/raw_transactions.parquet')")
    assert sql[0][0] >= len(first)


def test_stream_store_equals_batch_across_batches_and_restart(spark, odd_dir, tmp_path):
    recs = spark.read.parquet(f"{odd_dir}/stream_records.parquet")
    src = tmp_path / "src"
    # Feed the stream in five files, read one per micro-batch, with a stop and restart.
    ordered = recs.withColumn("_i", F.monotonically_increasing_id())
    n = ordered.count()
    bounds = [0, n // 5, 2 * n // 5, 3 * n // 5, 4 * n // 5, n]
    rows = ordered.orderBy("_i").collect()
    for i in range(5):
        part = spark.createDataFrame(rows[bounds[i]:bounds[i + 1]], ordered.schema).drop("_i")
        part.coalesce(1).write.parquet(str(src / f"part-{i}"))
    staging = tmp_path / "incoming"
    store_dir, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    import shutil

    staging.mkdir()
    for i in range(3):
        f = next((src / f"part-{i}").glob("*.parquet"))
        shutil.copy(f, staging / f"{i}.parquet")
    q = store.start_metric_stream(store.event_stream(spark, str(staging) + "/", max_files_per_trigger=1), store_dir, ckpt, snapshot_every=2)
    q.awaitTermination()
    for i in range(3, 5):
        f = next((src / f"part-{i}").glob("*.parquet"))
        shutil.copy(f, staging / f"{i}.parquet")
    q = store.start_metric_stream(store.event_stream(spark, str(staging) + "/", max_files_per_trigger=1), store_dir, ckpt, snapshot_every=2)
    q.awaitTermination()
    assert (tmp_path / "store" / "snapshots" / "upto=3").is_dir()
    items = jobs.metric_items(spark, odd_dir)
    streamed = store.metric_store(spark, store_dir, items).select("pk", "sk", "value")
    batch_events = jobs.decode_stream_events(spark, odd_dir)
    batch = store.metric_store(spark, _batch_store(spark, batch_events, tmp_path), items).select("pk", "sk", "value")
    assert_same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()], "stream vs batch")
    dead = jobs.dead_letter_table(spark, store_dir).count()
    assert dead == jobs.stream_dead_letters(spark, odd_dir).count()


def _batch_store(spark, events, tmp_path):
    path = str(tmp_path / "batch_store")
    store.init_store(spark, path)
    store.hourly_deltas(events, dt.datetime(2026, 7, 1)).write.parquet(f"{path}/deltas/batch_id=0")
    return path


def test_no_python_udfs_in_plans(spark, data_dir):
    for name in ["daily_gmv", "session_funnel", "decode_stream_events", "run_step_status", "seller_features"]:
        job = getattr(jobs, name)
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_quantile_plan_has_no_single_partition_window_over_rows(spark, data_dir):
    tx = jobs.cleaned(spark, data_dir, "transactions")
    from marketlens.operators import scoring

    df = scaling.quantile_bucket(scoring.rfm_scores(scoring.rfm_features(tx)), [F.col("rfm_score").desc(), F.col("user_id")], 4, "b")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The only global window ranks one count per partition, not the rows themselves.
    assert "ntile" not in plan
    assert df.count() == scoring.rfm_features(tx).count()


def test_lake_date_range_prunes_partitions(spark, odd_dir):
    from marketlens.plans import lake

    clean = jobs.clean_transactions_feed(spark, odd_dir)
    path = clean.inputFiles()[0].split("/_year=")[0]
    ranged = lake.date_range_filter(spark.read.parquet(path), "2026-03-01", "2026-03-31")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_year" in plan or "PartitionFilters: [" in plan and "_year" in plan.split("PartitionFilters: [")[1].split("]")[0]
    dates = {r["order_date"] for r in ranged.select("order_date").distinct().collect()}
    assert dates and all(dt.date(2026, 3, 1) <= d <= dt.date(2026, 3, 31) for d in dates)


@pytest.mark.parametrize("folder", FOLDERS)
def test_dead_letter_summary_matches_python(spark, request, folder):
    d = _dir(request, folder)
    recs = {r["sequence_number"]: r for r in _rows(f"{d}/stream_records.parquet")}
    counts = {}
    for r in recs.values():
        ev, reason = _decode(r)
        if ev is None:
            at = r["arrival_ts"].astimezone(dt.timezone.utc)
            key = (at.strftime("%Y-%m-%d"), at.strftime("%H"), reason)
            counts[key] = counts.get(key, 0) + 1
    got = [tuple(r) for r in jobs.dead_letter_summary(spark, d).collect()]
    assert_same_rows(got, [(*k, v) for k, v in counts.items()], "dead_letter_summary")


def test_segment_distribution_counts_every_row(spark, data_dir):
    dist = {(r["dataset"], r["segment_label"]): r["rows"] for r in jobs.segment_distribution(spark, data_dir).collect()}
    n_buyers = jobs.rfm_features(spark, data_dir).count()
    n_sellers = jobs.seller_features(spark, data_dir).count()
    assert sum(v for (ds, _), v in dist.items() if ds == "user_segments") == n_buyers
    assert sum(v for (ds, _), v in dist.items() if ds == "seller_scores") == n_sellers
    buyer_sizes = sorted(v for (ds, _), v in dist.items() if ds == "user_segments")
    assert buyer_sizes[-1] - buyer_sizes[0] <= 1


@pytest.mark.parametrize("parts", ["2", "8"])
def test_run_step_status_splits_a_hot_run(spark, parts):
    # Made-up run log: one run holds most events and spans several range partitions.
    rng = random.Random(7)
    types = ["TaskStateEntered", "TaskStateExited", "TaskFailed", "ParallelStateEntered", "ExecutionFailed", "Other"]
    rows, t0 = [], dt.datetime(2026, 1, 1)
    for run, n in (("a", 5), ("hot", 400), ("b", 7), ("c", 1)):
        for seq in range(1, n + 1):
            typ = rng.choice(types)
            step = None if typ in ("TaskFailed", "ExecutionFailed") else rng.choice(["S1", "S2", "S3", None])
            rows.append((run, seq, t0 + dt.timedelta(seconds=seq), typ, step))
    rows += rows[:20]
    log = spark.createDataFrame(rows, "run_id string, seq long, event_time timestamp, type string, step string")
    from marketlens.operators import runs

    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = [tuple(r) for r in runs.run_step_status(log).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    as_dicts = [dict(zip(["run_id", "seq", "event_time", "type", "step"], r)) for r in rows]
    assert_same_rows(got, _fold_runs(as_dicts), "hot run")


def test_csv_upload_cleans_like_parquet(spark, odd_dir, tmp_path):
    from marketlens.operators import cleaning
    from marketlens.sources.feeds import read_feed
    from marketlens import schemas

    raw = spark.read.parquet(f"{odd_dir}/raw_shipments.parquet")
    csv_path = str(tmp_path / "shipments.csv")
    raw.coalesce(1).write.option("header", "true").option("quote", '"').option("escape", '"') \
        .option("nullValue", None).option("emptyValue", "").csv(csv_path)
    files = [p for p in (tmp_path / "shipments.csv").glob("*.csv")]
    via_csv = cleaning.clean_shipments(read_feed(spark, str(files[0]), schemas.RAW_SHIPMENTS)).drop("etl_timestamp")
    via_parquet = cleaning.clean_shipments(read_feed(spark, f"{odd_dir}/raw_shipments.parquet", schemas.RAW_SHIPMENTS)).drop("etl_timestamp")
    # CSV cannot tell an empty string from a missing value; compare the rows whose ids are present.
    keep = F.col("shipment_id").isNotNull()
    assert_same_rows([tuple(r) for r in via_csv.filter(keep).collect()],
                     [tuple(r) for r in via_parquet.filter(keep).collect()], "csv upload")


def test_stream_decoding_ignores_session_time_zone(spark, odd_dir):
    utc = [tuple(r) for r in jobs.decode_stream_events(spark, odd_dir).select("sequence_number", "event_date", "event_hour").collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        local = [tuple(r) for r in jobs.decode_stream_events(spark, odd_dir).select("sequence_number", "event_date", "event_hour").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(local, utc, "time zone")
