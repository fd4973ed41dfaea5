"""Streaming jobs on small made-up delivery files, stopped and restarted between landings."""

import datetime as dt

from pyspark.sql import functions as F

from nextword.plans.delivery import count_delivery, counting_lines, distinct_counting_lines, ingest_lines, merge_counts
from nextword.plans.model import model_from_count_table
from nextword.schemas import CORPUS_LINE_SCHEMA, SENTINEL
from nextword.streaming import jobs
from nextword.streaming.tables import read_latest, write_batch

A, B, C = "אב", "גד", "הו"
T0 = dt.datetime(2026, 2, 1, 10, 0, 0)


def _delivery(spark):
    # made-up delivery lines: valid, invalid, a line sent again with a new key, and a late landing time
    rows = []
    for i in range(60):
        words = [A, B, C][i % 3]
        line = f"{words}\t2010\t{i + 1}\t1\t1" if i % 7 else f"{words}\tbad"
        rows.append((i, 1, T0 + dt.timedelta(minutes=20 * i), line))
    rows.append((60, 1, T0 + dt.timedelta(minutes=20 * 61), rows[1][3]))
    rows.append((61, 3, T0 - dt.timedelta(hours=30), f"{A} {B} {C}\t2009\t4\t1\t1"))
    return spark.createDataFrame(rows, CORPUS_LINE_SCHEMA)


def _land_in_two_phases(spark, lines, landing, start):
    for phase in (lines.where(F.col("rec_id") < 30), lines.where(F.col("rec_id") >= 30)):
        phase.repartition(3).write.mode("append").parquet(landing)
        start().awaitTermination()


def test_ingest_stream_equals_batch(spark, scratch):
    lines = _delivery(spark)
    _land_in_two_phases(spark, lines, f"{scratch}/in", lambda: jobs.start_ingest(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", files_per_batch=1))
    assert sorted(jobs.read_ingested(spark, f"{scratch}/out").collect()) == sorted(ingest_lines(lines).collect())
    assert jobs.read_quarantined(spark, f"{scratch}/out").count() == 9


def test_running_counts_equal_batch_counts(spark, scratch):
    lines = _delivery(spark)
    _land_in_two_phases(spark, lines, f"{scratch}/in", lambda: jobs.start_running_counts(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", files_per_batch=2))
    want = count_delivery(distinct_counting_lines(counting_lines(lines)))
    got = jobs.read_running_counts(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))


def test_landing_windows_equal_hourly_counts(spark, scratch):
    lines = _delivery(spark)
    _land_in_two_phases(spark, lines, f"{scratch}/in", lambda: jobs.start_landing_windows(
        spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp", lateness="72 hours", files_per_batch=2))
    got = {(r.hour_start, r.order_n, r.valid): r.lines for r in jobs.read_landing_windows(spark, f"{scratch}/out").collect()}
    want = {}
    for r in lines.collect():
        hour = r.landed_at.replace(minute=0, second=0, microsecond=0)
        valid = len(r.line.split("\t")) == 5
        want[(hour, r.order_n, valid)] = want.get((hour, r.order_n, valid), 0) + 1
    assert got == want


def test_latest_counts_are_read_without_a_sort(spark, scratch):
    for batch, rows in enumerate([[(1, A, 3, 1), (1, B, None, 2)], [(1, A, 5, None)]]):
        write_batch(spark.createDataFrame(rows, jobs.COUNT_SCHEMA), f"{scratch}/updates", batch)
    latest = read_latest(spark, f"{scratch}/updates", ["order_n", "ngram"], jobs.COUNT_SCHEMA)
    assert sorted(map(tuple, latest.collect())) == [(1, A, 5, None), (1, B, None, 2)]
    assert "Sort" not in latest._jdf.queryExecution().executedPlan().toString()


def test_streamed_model_equals_a_rebuild_from_merged_counts(spark, scratch):
    saved = [(1, SENTINEL, 50), (1, A, 9), (1, B, 7), (1, C, 7), (2, f"{A} {B}", 5), (2, f"{B} {C}", 4), (2, f"{B} {A}", 2)]
    saved += [(3, f"{A} {B} {C}", 3), (3, f"{A} {B} {A}", 1)]
    counts = spark.createDataFrame(saved, "order_n int, ngram string, cnt bigint")
    counts.write.parquet(f"{scratch}/base")
    lines = _delivery(spark)
    _land_in_two_phases(spark, lines, f"{scratch}/in", lambda: jobs.start_model_updates(
        spark, f"{scratch}/in", f"{scratch}/base", f"{scratch}/out", f"{scratch}/cp", files_per_batch=2))
    merged = merge_counts(counts, count_delivery(distinct_counting_lines(counting_lines(lines))))
    want = sorted(map(tuple, model_from_count_table(merged).collect()), key=lambda r: (r[0], r[1], -r[3], r[2]))
    got = jobs.read_published_model(spark, f"{scratch}/out").orderBy("pos").collect()
    assert len(want) == 2 and [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(want, 1)]
