"""Streaming jobs on made-up landing files, stopped and restarted between files."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tillcast.operators import validate
from tillcast.sources.tables import SALES_SCHEMA
from tillcast.streaming import jobs

T0 = dt.datetime(2014, 3, 5, 9, 0, 0)


def _rows():
    # Made up for the test: a few days of lines, a replay, bad rows and late rows.
    r = []
    for k in range(40):
        day = dt.date(2014, 3, 1) + dt.timedelta(days=k // 4)
        at = dt.datetime.combine(day, dt.time(10)) + dt.timedelta(minutes=k)
        r.append((day.strftime("%d.%m.%Y"), 14, 1 + k % 2, 100 + k % 3, 10.0, float(k % 5 - 1), at))
    r.append(r[5])                                                 # a replay
    r.append(("31.02.2014", 13, 1, 100, 10.0, 1.0, T0))              # a bad date
    r.append(("05.03.2014", 14, None, 100, 10.0, 1.0, T0))           # no shop
    r.append(("01.03.2014", 14, 1, 100, 10.0, 7.0, dt.datetime(2014, 3, 12, 8)))  # too late
    r.append(("2.3.2014", 14, 2, 101, 10.0, float("nan"), dt.datetime(2014, 3, 5, 8)))  # late, not too late
    return sorted(r, key=lambda x: x[6])


def _land(spark, rows, landing, parts):
    size = (len(rows) + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"chunk={p:03d}"))


def _run(spark, start, rows):
    run = tempfile.mkdtemp(prefix="tillcast-test-stream-")
    landing, out, ckpt = (os.path.join(run, p) for p in ("landing", "out", "ckpt"))
    half = len(rows) // 2
    _land(spark, rows[:half], os.path.join(landing, "a"), 2)
    start(spark, os.path.join(landing, "*", "*", "*.parquet"), out, ckpt)
    _land(spark, rows[half:], os.path.join(landing, "b"), 3)
    start(spark, os.path.join(landing, "*", "*", "*.parquet"), out, ckpt)
    start(spark, os.path.join(landing, "*", "*", "*.parquet"), out, ckpt)  # nothing new: no change
    return out


def test_ingest_equals_batch_dedupe(spark):
    rows = _rows()
    out = _run(spark, jobs.ingest_feed, rows)
    batch = validate.distinct_valid_sales(spark.createDataFrame(rows, SALES_SCHEMA))
    assert spark_rows(jobs.read_ingested(spark, out)) == spark_rows(batch)
    assert jobs.read_ingested(spark, out, "quarantine").count() == 2


def test_live_totals_equal_batch_totals(spark):
    rows = _rows()
    out = _run(spark, jobs.upsert_daily_totals, rows)
    got = {(r.shop_id, r.item_id, r.ds): (r.units, r.lines) for r in jobs.daily_totals(spark, out).collect()}
    batch = validate.distinct_valid_sales(spark.createDataFrame(rows, SALES_SCHEMA))
    want = {(r.shop_id, r.item_id, r.ds): (r.u, r.n) for r in batch.groupBy("shop_id", "item_id", "ds").agg(
        F.sum(F.when(F.isnan("item_cnt_day"), 0.0).otherwise(F.col("item_cnt_day"))).alias("u"),
        F.count("*").alias("n")).collect()}
    assert got == want
    assert jobs.daily_totals(spark, out).count() == len(want)


def test_watermarked_shop_totals_split_too_late_rows(spark):
    rows = _rows()
    out = _run(spark, jobs.track_daily_shop_totals, rows)
    got = {(r.shop_id, r.ds): (r.units, r.lines, r.late_lines) for r in jobs.daily_shop_totals(spark, out).collect()}
    assert got[(1, dt.date(2014, 3, 1))][2] == 1
    emitted = jobs.closed_daily_shop_totals(spark, out).collect()
    closed = {(r.shop_id, r.ds): (r.units, r.lines) for r in emitted}
    assert closed and len(emitted) == len(closed)
    assert all(got[k][:2] == v for k, v in closed.items())
    assert all(k[1] + dt.timedelta(days=8) <= dt.date(2014, 3, 12) for k in closed)
    valid = validate.distinct_valid_sales(spark.createDataFrame(rows, SALES_SCHEMA))
    horizon = valid.agg(F.max("received_at")).first()[0]
    due = {k for k in got if dt.datetime.combine(k[1] + dt.timedelta(days=8), dt.time()) <= horizon}
    assert set(closed) == due


def test_validation_counts_and_complete_series(spark):
    rows = _rows()
    out = _run(spark, jobs.track_validation, rows)
    counts = {(r.arrival_day, r.reason): (r.rejected, r.total) for r in jobs.validation_counts(spark, out).collect()}
    assert counts == {(dt.date(2014, 3, 5), "bad_date"): (1, 7), (dt.date(2014, 3, 5), "null_shop"): (1, 7)}
    out = _run(spark, jobs.track_complete_series, rows)
    status = jobs.complete_series_status(spark, out, n_periods=1).collect()
    assert {(r.shop_id, r.item_id) for r in status if r.complete} == {(s, i) for s in (1, 2) for i in (100, 101, 102)}


def test_rows_that_land_days_late_are_kept_and_their_replays_are_not(spark):
    # Made up for the test: a day's file lands after later days, then lands again with one more row.
    def line(day, units):
        return (f"{day:02d}.03.2014", 14, 1, 100, None, units, dt.datetime(2014, 3, day, 10))

    files = [[line(10, 1.0)], [line(11, 2.0)], [line(5, 3.0)], [line(5, 3.0), line(5, 4.0), line(11, 2.0)]]
    run = tempfile.mkdtemp(prefix="tillcast-test-late-")
    landing = os.path.join(run, "landing")
    for k, rows in enumerate(files):
        spark.createDataFrame(rows, SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"chunk={k}"))
        for name, start in (("clean", jobs.ingest_feed), ("totals", jobs.upsert_daily_totals), ("shops", jobs.track_daily_shop_totals)):
            start(spark, os.path.join(landing, "*", "*.parquet"), os.path.join(run, name), os.path.join(run, f"{name}-checkpoint"))
    assert sorted(r.item_cnt_day for r in jobs.read_ingested(spark, os.path.join(run, "clean")).collect()) == [1, 2, 3, 4]
    want = {dt.date(2014, 3, 5): (7, 2), dt.date(2014, 3, 10): (1, 1), dt.date(2014, 3, 11): (2, 1)}
    assert {r.ds: (r.units, r.lines) for r in jobs.daily_totals(spark, os.path.join(run, "totals")).collect()} == want
    assert {r.ds: (r.units, r.lines) for r in jobs.daily_shop_totals(spark, os.path.join(run, "shops")).collect()} == want


def test_a_closed_day_is_corrected_by_a_file_that_lands_later(spark):
    # Made up for the test: both lines of the first arrived in time, but one of their files landed late.
    def line(day, units):
        return (f"{day:02d}.03.2014", 14, 1, 100, None, units, dt.datetime(2014, 3, day, 10))

    run = tempfile.mkdtemp(prefix="tillcast-test-closed-")
    landing, out = os.path.join(run, "landing"), os.path.join(run, "out")
    for k, (row, closed) in enumerate([(line(1, 3.0), []), (line(12, 1.0), [(3.0, 1)]), (line(1, 4.0), [(7.0, 2)])]):
        spark.createDataFrame([row], SALES_SCHEMA).write.parquet(os.path.join(landing, f"chunk={k}"))
        jobs.track_daily_shop_totals(spark, os.path.join(landing, "*", "*.parquet"), out, os.path.join(run, "checkpoint"))
        assert [(r.units, r.lines) for r in jobs.closed_daily_shop_totals(spark, out).collect()] == closed
