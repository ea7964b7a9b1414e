"""Multi-run scenarios over landing folders; all feed rows are made up for the test."""

import calendar
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from retailflow.session import READ_SIZE, bounded_reads
from retailflow.sources.feeds import ORDER_ITEMS
from retailflow.streaming import live

DAY = dt.datetime(2024, 3, 1, 22, 0)


def _land(spark, landing, feed, name, rows, landed):
    cols = list(feed.columns) + ["source_file", "file_time"]
    schema = ", ".join(f"{c} string" for c in cols[:-1]) + ", file_time timestamp_ntz"
    data = [tuple(r) + (f"/landing/{name}", landed) for r in rows]
    path = os.path.join(landing, name)
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(path)
    secs = calendar.timegm(landed.timetuple())
    for f in glob.glob(os.path.join(path, "*.parquet")):
        os.utime(f, (secs, secs))


def _item(order_id, seq, qty, price, day="2024-03-01", currency="USD", customer="CUS-1",
          ts="2024-03-01 10:00:00"):
    return (order_id, seq, day, ts, customer, "PRD-1", qty, currency, price, "0%", "0.00",
            "web", None, None)


def test_stream_daily_sales_counts_late_lines_once(spark):
    root = tempfile.mkdtemp(prefix="daily-sales-test-")
    landing = os.path.join(root, "landing")
    _land(spark, landing, ORDER_ITEMS, "i1.parquet",
          [_item("O1", "1", "1", "10.00"), _item("O2", "1", "2", "5.00", currency=None)], DAY)
    live.run_daily_sales(spark, landing, os.path.join(root, "state"), max_files=1)
    _land(spark, landing, ORDER_ITEMS, "i2.parquet",
          [_item("O1", "1", "9", "10.00"), _item("O3", "1", "1", "1.00", day="2023-01-01")],
          DAY + dt.timedelta(days=40))
    out = live.run_daily_sales(spark, landing, os.path.join(root, "state"), max_files=1)
    got = {(r.date_id, r.currency): (r.total_quantity, str(r.total_amount)) for r in out.collect()}
    assert got == {(20240301, "USD"): (1, "10.00"), (20240301, None): (2, "10.00"),
                   (20230101, "USD"): (1, "1.00")}


def test_first_order_takes_over_when_it_arrives_late(spark):
    root = tempfile.mkdtemp(prefix="first-orders-test-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    _land(spark, landing, ORDER_ITEMS, "i1.parquet",
          [_item("O5", "1", "1", "1.00", ts="2024-03-01 10:00:00"),
           _item("O2", "1", "1", "1.00", ts="2024-03-01 12:00:00", customer="CUS-2")], DAY)
    live.run_first_orders(spark, landing, state)
    # O2 also names CUS-1 now, at an earlier time: the id had landed the day before.
    _land(spark, landing, ORDER_ITEMS, "i2.parquet",
          [_item("O2", "2", "1", "1.00", ts="2024-03-01 09:00:00"),
           _item("O3", "1", "1", "1.00", ts="2024-03-01 09:00:00"),
           _item("O1", "1", "1", "1.00", ts="no time")], DAY + dt.timedelta(days=1))
    got = {r.customer_id: (r.first_order_id, r.first_order_ts, r.first_landed_at)
           for r in live.run_first_orders(spark, landing, state).collect()}
    assert got == {"CUS-1": ("O2", dt.datetime(2024, 3, 1, 9), DAY),
                   "CUS-2": ("O2", dt.datetime(2024, 3, 1, 12), DAY)}


def test_hourly_units_drop_late_lines_alike_in_any_batches(spark):
    landed = [
        [("2024-03-03 10:00:00", "1"), ("2024-03-01 09:30:00", "4")],
        [("2024-03-01 09:59:59", "2"), ("2024-03-01 10:00:00", "3"), (None, "9")],
        [("2024-03-02 08:00:00", "5")],
        [("2024-03-01 09:00:00", "6"), ("2024-03-06 00:30:00", "7")],
        [("2024-03-04 00:00:00", "8"), ("2024-03-04 00:30:00", "Two")],
    ]
    want = {("2024-03-03T10:00:00", 1, 1, 0), ("2024-03-01T09:00:00", 1, 4, 2), ("2024-03-01T10:00:00", 1, 3, 0),
            ("2024-03-02T08:00:00", 1, 5, 0), ("2024-03-06T00:00:00", 1, 7, 0), ("2024-03-04T00:00:00", 1, 2, 1)}

    def rows(hourly):
        return {(r.window_start.isoformat(), r.lines, r.units, r.dropped) for r in hourly.collect()}

    root = tempfile.mkdtemp(prefix="hourly-test-")
    landing = os.path.join(root, "landing")
    for k, lines in enumerate(landed):
        _land(spark, landing, ORDER_ITEMS, f"i{k}.parquet",
              [_item(f"O{k}", str(n), qty, "1.00", ts=ts) for n, (ts, qty) in enumerate(lines)],
              DAY + dt.timedelta(hours=k))
    for files in (1, 2, 100):
        assert rows(live.run_hourly_units(spark, landing, os.path.join(root, f"state{files}"), max_files=files)) == want
    stored = spark.read.option("recursiveFileLookup", "true").parquet(landing).withColumn(
        "file_time", F.col("file_time").cast("timestamp"))
    assert rows(live.hourly_units_replay(stored)) == want
    assert live.accepted_hours(live.hourly_units_replay(stored)).count() == 6


def test_a_stream_spreads_many_files_over_its_tasks(spark):
    root = tempfile.mkdtemp(prefix="spread-test-")
    spark.range(160).repartitionById(160, F.col("id").cast("int")).write.parquet(f"{root}/landing")
    tasks = []
    stream = spark.readStream.schema("id long").parquet(f"{root}/landing").writeStream.foreachBatch(
        lambda batch, _: tasks.append(batch.rdd.getNumPartitions()))
    live._drain(spark, stream, f"{root}/checkpoint")
    # A file counts as 4 MB at least, so that a task takes four of them.
    assert tasks == [40]
    assert spark.conf.get(READ_SIZE, None) is None


def test_a_limit_that_the_session_sets_is_kept(spark):
    spark.conf.set(READ_SIZE, "32m")
    try:
        with bounded_reads(spark):
            assert spark.conf.get(READ_SIZE) == "32m"
        assert spark.conf.get(READ_SIZE) == "32m"
    finally:
        spark.conf.unset(READ_SIZE)
