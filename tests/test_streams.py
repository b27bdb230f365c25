"""Streaming jobs: final tables equal the batch results, windows close only
when final, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import assert_same_rows, norm_rows
from pyspark.sql import functions as F

from shopcast.operators import delivery_sql as Q
from shopcast.plans import delivery as P
from shopcast.plans import streams as S
from shopcast.streaming import delivery as LD
from shopcast.streaming import lines as L
from shopcast.streaming import runs
from shopcast.streaming.runs import read_latest_version

CASES = [
    ("line_stream_archive", L.LINE_STREAM_ARCHIVE_SQL),
    ("minute_line_snapshots", L.MINUTE_LINE_SNAPSHOTS_SQL),
    ("minute_line_counts", L.MINUTE_LINE_COUNTS_SQL),
    ("storefront_error_rate", L.STOREFRONT_ERROR_RATE_SQL),
    ("hourly_campaign_impressions", LD.HOURLY_CAMPAIGN_IMPRESSIONS_SQL),
    ("live_impression_counts", Q.IMPRESSION_COUNTS_SQL),
    ("live_campaign_delivery", Q.CAMPAIGN_DELIVERY_SQL),
    ("live_state_delivery", Q.STATE_COVERAGE_SQL),
    ("live_delivery_totals", Q.DELIVERY_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, sf001, duck_sf001, name, sql):
    assert_same_rows(getattr(S, name)(spark, sf001), duck_sf001, sql)


def test_live_report_equals_batch(spark, sf001):
    live = S.live_delivery_report(spark, sf001)
    batch = P.delivery_report(spark, sf001)
    assert live.columns == batch.columns
    assert norm_rows(live.collect()) == norm_rows(batch.collect())


def _split_into_files(spark, df, order_col, folder, parts=3):
    """Write ``df`` as ``parts`` files in ``order_col`` order; returns their paths."""
    ordered = df.withColumn("_part", F.ntile(parts).over(_window(order_col))).cache()
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    ordered.unpersist()
    return paths


def _window(col):
    from pyspark.sql import Window

    return Window.orderBy(col)


def _arrive(staged, inbox, i):
    """Move the i-th staged part into the watched folder (the stream's arrival)."""
    for f in os.listdir(staged[i]):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staged[i], f), os.path.join(inbox, f"part{i}.parquet"))


def test_restart_keeps_live_counts_exact(spark, sf001):
    """Three runs over three arrivals with one checkpoint equal one batch run."""
    impressions = spark.read.parquet(f"{sf001}/impressions.parquet").withColumn("_n", F.monotonically_increasing_id())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(spark, impressions, "_n", os.path.join(work, "staged"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(staged[0]).schema
    for i in range(3):
        _arrive(staged, inbox, i)
        stream = spark.readStream.schema(schema).parquet(inbox).drop("_n")
        q = LD.start_live_impression_counts(stream, f"{work}/counts", f"{work}/ck", trigger={"availableNow": True})
        q.awaitTermination()
        assert not os.path.exists(f"{work}/ck/state")  # nothing is kept between batches but the log
    live = LD.read_live_impression_counts(spark, f"{work}/counts")
    batch = P.impression_counts(spark, sf001)
    assert norm_rows(live.collect()) == norm_rows(batch.collect())


def test_restart_keeps_archive_exact(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/line_messages.parquet").withColumn("_n", F.monotonically_increasing_id())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(spark, messages, "_n", os.path.join(work, "staged"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(staged[0]).schema
    for i in range(3):
        _arrive(staged, inbox, i)
        stream = spark.readStream.schema(schema).parquet(inbox).drop("_n")
        L.archive_lines(stream, f"{work}/table", f"{work}/ck", {"availableNow": True}).awaitTermination()
        # A second run with nothing new writes nothing.
        L.archive_lines(stream, f"{work}/table", f"{work}/ck", {"availableNow": True}).awaitTermination()
    got = spark.read.parquet(f"{work}/table")
    assert got.count() == messages.count()
    want = L.decode_lines(spark.read.parquet(f"{sf001}/line_messages.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _line_rows(spark, rows):
    schema = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    data = [(None, v.encode(), "t", 0, i, base + dt.timedelta(seconds=s), 0) for i, (v, s) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_minute_windows_and_late_line(spark):
    """Lines a@00:10, a@00:59, b@01:00, c@03:30, then a late line at 00:30."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    inbox = os.path.join(work, "inbox")
    first = _line_rows(spark, [("a", 10), ("a", 59), ("b", 60), ("c", 210)])
    first.coalesce(1).write.parquet(os.path.join(inbox, "1"))
    schema = first.schema

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(inbox, "*"))
        L.write_snapshots(stream, f"{work}/snap", f"{work}/ck1", trigger={"availableNow": True}).awaitTermination()
        stream = spark.readStream.schema(schema).parquet(os.path.join(inbox, "*"))
        L.write_window_counts(stream, f"{work}/counts", f"{work}/ck2", lateness="0 seconds",
                              trigger={"availableNow": True}).awaitTermination()

    run()
    counts = sorted((r.window_start.minute, r.lines) for r in spark.read.parquet(f"{work}/counts").collect())
    assert counts == [(0, 2), (1, 1)]
    late = _line_rows(spark, [("a", 30)])
    late.coalesce(1).write.parquet(os.path.join(inbox, "2"))
    run()
    snaps = sorted((r.window_start.minute, r.found) for r in spark.read.parquet(f"{work}/snap").collect())
    assert snaps == [(0, "a"), (0, "a"), (0, "a"), (1, "b"), (3, "c")]
    counts = sorted((r.window_start.minute, r.lines) for r in spark.read.parquet(f"{work}/counts").collect())
    assert counts == [(0, 2), (1, 1)]


def test_windows_may_overlap(spark):
    """Windows of two minutes, one started each minute: a line stands in two of them."""
    rows = _line_rows(spark, [("a", 130), ("b", 190)])
    found = [(r.window_start.minute, r.found) for r in L.window_snapshots(rows, "2 minutes", every="1 minute").collect()]
    assert sorted(found) == [(1, "a"), (2, "a"), (2, "b"), (3, "b")]
    counts = [(r.window_start.minute, r.lines) for r in L.window_counts(rows, "2 minutes", every="1 minute").collect()]
    assert sorted(counts) == [(1, 1), (2, 2), (3, 1)]


def test_versions_take_turns(spark):
    """Old versions are replaced; a half-written one and a replay of a complete batch change nothing for readers."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    numbers = lambda n: lambda to: spark.range(n).write.mode("overwrite").parquet(f"{to}/numbers")
    with pytest.raises(FileNotFoundError):
        read_latest_version(spark, work, "numbers")
    for batch in range(runs.VERSIONS + 2):
        before = read_latest_version(spark, work, "numbers") if batch else None
        runs.publish(work, batch, spark, numbers(batch))
        assert before is None or before.count() == batch - 1  # who reads the previous version still can
        assert read_latest_version(spark, work, "numbers").count() == batch
    assert len([f for f in os.listdir(work) if f.startswith("version=")]) == runs.VERSIONS

    def fails(to):
        numbers(99)(to)
        raise RuntimeError

    with pytest.raises(RuntimeError):
        runs.publish(work, batch + 1, spark, fails)
    runs.publish(work, batch, spark, numbers(77))
    assert read_latest_version(spark, work, "numbers").count() == batch


def test_log_merges_its_parts(spark, monkeypatch):
    """With parts that merge in threes, the sums are right after each batch, also a replayed one, and folders stay few."""
    monkeypatch.setattr(runs, "BASE", 3)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = spark.createDataFrame([], "k string, n long").schema
    assert runs.read_log(spark, work, ["k"], schema).count() == 0
    for batch in range(20):
        sums = spark.createDataFrame([("a", 1), (None, batch)], schema)
        runs.add_to_log(sums, work, batch, ["k"])
        runs.add_to_log(sums, work, batch, ["k"])
        if batch in (0, 2, 8, 9, 17, 19):
            got = {r.k: r.n for r in runs.read_log(spark, work, ["k"], schema).collect()}
            assert got == {"a": batch + 1, None: batch * (batch + 1) // 2}
    assert len(runs.current_parts(work, 20)) == 2 + 0 + 2  # 20 is 202 in base three
    assert max(len(os.listdir(f"{work}/{level}")) for level in os.listdir(work) if level.startswith("level=")) <= 6


def test_log_is_summed_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr("shopcast.session.TASK_ROWS", 100)
    twice = spark.range(1000).union(spark.range(1000)).select(F.col("id").alias("k"), F.lit(2).cast("long").alias("n"))
    sums = runs.summed(twice, ["k"])
    assert sums.where("n = 4").count() == 1000
    assert max(r["count"] for r in sums.groupBy(F.spark_partition_id()).count().collect()) < 100


def test_interrupted_merge_is_repeated(spark, monkeypatch):
    monkeypatch.setattr(runs, "BASE", 2)
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sums = spark.createDataFrame([("a", 1)], "k string, n long")
    for batch in range(3):
        runs.add_to_log(sums, work, batch, ["k"])
    with monkeypatch.context() as m:
        m.setattr(runs, "mark_complete", lambda *_: (_ for _ in ()).throw(RuntimeError))
        with pytest.raises(RuntimeError):
            runs.add_to_log(sums, work, 3, ["k"])
    assert runs.read_log(spark, work, ["k"], sums.schema).first().n == 3
    runs.add_to_log(sums, work, 3, ["k"])
    assert runs.read_log(spark, work, ["k"], sums.schema).first().n == 4


def test_error_rate_counts_redelivered_requests_once(spark):
    """Made-up lines: copies of a message arrive in one run and again after a restart; only final windows appear."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = [("GET / 200 12ms", 10), ("GET / 503 9ms", 70), ("no request 500", 80), ("x 500 7ms\n", 90), ("GET / 599 1ms", 130)]
    first = _line_rows(spark, lines)
    later = _line_rows(spark, [*lines, ("only moves the clock", 1800)])

    def run(name, rows):
        rows.coalesce(1).write.parquet(f"{work}/inbox/{name}")
        stream = L.read_line_stream(spark, "parquet", f"{work}/inbox/*", first.schema)
        L.write_error_rates(stream, f"{work}/table", f"{work}/ck", trigger={"availableNow": True}).awaitTermination()
        return sorted((r.window_start.timestamp() // 60, r.requests, r.errors) for r in spark.read.parquet(f"{work}/table").collect())

    assert run("1", first.union(first)) == []
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc).timestamp() // 60
    want = [(-4, 1, 0), (-3, 2, 1), (-2, 3, 2), (-1, 3, 2), (0, 3, 2), (1, 2, 2), (2, 1, 1)]
    assert run("2", later) == [(start + m, n, e) for m, n, e in want]


def _three_arrivals(spark, sf001, name, order_col):
    """Stage a table as three files in row order; yields (inbox, schema, work) per arrival."""
    df = spark.read.parquet(f"{sf001}/{name}.parquet").withColumn("_n", F.monotonically_increasing_id())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = _split_into_files(spark, df, "_n", os.path.join(work, "staged"))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    schema = spark.read.parquet(staged[0]).schema
    for i in range(3):
        _arrive(staged, inbox, i)
        yield spark.readStream.schema(schema).parquet(inbox).drop("_n"), work


def test_live_delivery_over_arrivals_equals_batch(spark, sf001):
    from shopcast.sources.tables import tables

    blocks, names, bookings, shapes = tables(spark, sf001, "ip_blocks", "region_names", "bookings", "region_shapes")
    for stream, work in _three_arrivals(spark, sf001, "impressions", "_n"):
        LD.start_live_delivery(stream, blocks, names, bookings, f"{work}/out", f"{work}/ck", shapes=shapes,
                               trigger={"availableNow": True}).awaitTermination()
    for report, batch in (("campaign_delivery", P.campaign_delivery), ("state_coverage", P.state_coverage),
                          ("delivery_totals", P.delivery_totals), ("state_features", P.state_features),
                          ("delivery_report", P.delivery_report)):
        live = read_latest_version(spark, f"{work}/out", report)
        assert norm_rows(live.collect()) == norm_rows(batch(spark, sf001).collect()), report
    assert spark.read.text(f"{runs.latest_version(spark, f'{work}/out')}/document").count() >= 1


def test_watermarked_counts_over_arrivals(spark, sf001, duck_sf001):
    for stream, work in _three_arrivals(spark, sf001, "impressions", "_n"):
        LD.write_hourly_campaign_impressions(stream, f"{work}/hourly", f"{work}/ck", lateness="3 hours",
                                             trigger={"availableNow": True}).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{work}/hourly"), duck_sf001, LD.HOURLY_CAMPAIGN_IMPRESSIONS_SQL)
    for stream, work in _three_arrivals(spark, sf001, "line_messages", "_n"):
        L.write_window_counts(stream, f"{work}/minutes", f"{work}/ck", lateness="15 minutes",
                              trigger={"availableNow": True}).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{work}/minutes"), duck_sf001, L.MINUTE_LINE_COUNTS_SQL)
