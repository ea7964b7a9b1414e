"""Upserts, change capture and the summary refresh across runs."""

import datetime as dt
import uuid
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from retailflow.operators.upsert import latest_changes
from retailflow.plans import summary
from retailflow.session import checkpoint_dir
from retailflow.sources.store import PART, TableStore


def _store(spark):
    return TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k string, m string, v int")


def test_upsert_replaces_inserts_and_logs_changes(spark):
    store = _store(spark)
    part = F.coalesce(F.col("m"), F.lit("none"))
    store.upsert("t", _rows(spark, [("a", "m1", 1), ("b", "m1", 2), (None, "m2", 3)]), ["k"], 0, part)
    changes = store.upsert("t", _rows(spark, [("a", "m2", 10), ("c", "m1", 4), (None, "m2", 30)]),
                           ["k"], 1, part)
    table = {r.k: (r.m, r.v) for r in store.read("t").collect()}
    assert table == {"a": ("m2", 10), "b": ("m1", 2), "c": ("m1", 4), None: ("m2", 30)}
    kinds = sorted((r.k or "", r._change_type) for r in changes.collect())
    assert kinds == [("", "update_postimage"), ("", "update_preimage"),
                     ("a", "update_postimage"), ("a", "update_preimage"), ("c", "insert")]


def test_replaying_a_batch_gives_the_same_table(spark):
    store = _store(spark)
    part = F.col("m")
    batch0 = _rows(spark, [("a", "m1", 1), ("b", "m1", 2)])
    batch1 = _rows(spark, [("a", "m1", 5), ("d", "m2", 7)])
    store.upsert("t", batch0, ["k"], 0, part)
    store.upsert("t", batch1, ["k"], 1, part)
    before = sorted(store.read("t").collect())
    log_before = sorted(store.read_changes("t").collect())
    store.upsert("t", batch1, ["k"], 1, part)
    assert sorted(store.read("t").collect()) == before
    assert sorted(store.read_changes("t").collect()) == log_before


def test_keep_existing_ignores_known_keys(spark):
    store = _store(spark)
    part = F.col("m")
    store.upsert("t", _rows(spark, [("a", "m1", 1)]), ["k"], 0, part, keep_existing=True)
    changes = store.upsert("t", _rows(spark, [("a", "m1", 9), ("b", "m1", 2)]), ["k"], 1, part,
                           keep_existing=True)
    assert {r.k: r.v for r in store.read("t").collect()} == {"a": 1, "b": 2}
    assert [(r.k, r._change_type) for r in changes.collect()] == [("b", "insert")]


def test_a_table_follows_the_change_sets_of_another(spark):
    """With the same result as a search for its keys, in far fewer jobs; and it can be searched again afterwards."""
    store, part, jobs = _store(spark), F.col("m"), {}
    batches = [[("a", "m1", 1), ("b", "m1", 2), (None, "m2", 3), ("d", "m3", 4)], [("a", "m2", 10), ("c", "m1", 4), ("d", "m1", 5)], [("a", "m3", 6)]]
    for n, rows in enumerate(batches):
        for name, options in (("leader", {}), ("follower", {"logged": n < 2})):
            batch = _rows(spark, rows)
            if options.get("logged"):
                batch = spark.read.parquet(store.changes_path("leader", n)).select("k", "m", "v", "_change_type")
            group = f"{name}-{uuid.uuid4().hex}"
            spark.sparkContext.setJobGroup(group, name)
            store.upsert(name, batch, ["k"], n, part, **options)
            jobs[name, n] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        assert sorted(store.read("follower").collect(), key=str) == sorted(store.read("leader").collect(), key=str)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.k: (r.m, r.v) for r in store.read("follower").collect()} == {"a": ("m3", 6), "b": ("m1", 2), "c": ("m1", 4), "d": ("m1", 5), None: ("m2", 3)}
    assert 0 < jobs["follower", 1] <= 0.6 * jobs["leader", 1]


def test_versions_of_a_key_compete_only_between_batches(spark):
    log = spark.createDataFrame([("a", 1, "insert", 0), ("b", 1, "insert", 0), ("a", 1, "update_preimage", 1), ("a", 2, "update_postimage", 1)],
                                "k string, v int, _change_type string, _batch_id bigint")
    latest, as_logged = latest_changes(log, ["k"])
    assert {r.k: r.v for r in latest.collect()} == {"a": 2, "b": 1} and not as_logged
    one, as_logged = latest_changes(log.where("_batch_id = 1"), ["k"])
    assert [(r.k, r.v) for r in one.collect()] == [("a", 2)] and as_logged
    assert "Exchange" not in one._jdf.queryExecution().executedPlan().toString()


def test_rows_that_lie_by_partition_are_stored_without_a_shuffle(spark):
    store = _store(spark)
    silver = store.replace("silver", _rows(spark, [(f"k{i}", f"m{i % 5}", i) for i in range(100)]), F.col("m"))
    written = store._by_part(silver.withColumn(PART, F.col("m")), laid_out=True)
    assert "Exchange" not in written._jdf.queryExecution().executedPlan().toString()
    gold = store.replace("gold", silver, F.col("m"), laid_out=True)
    assert sorted(gold.collect()) == sorted(silver.collect())
    assert store.read_raw("gold").where(F.col(PART) != F.col("m")).count() == 0


def _items(spark, rows):
    return spark.createDataFrame(
        [(d, int(d.strftime("%Y%m%d")), cur, q, Decimal(g), Decimal(g), Decimal("0"), Decimal("0"))
         for d, cur, q, g in rows],
        "transaction_date date, date_id int, unit_price_currency string, quantity int, "
        "net_amount decimal(18,2), gross_amount decimal(18,2), discount_amount decimal(18,2), "
        "tax_amount decimal(18,2)")


def test_refresh_recomputes_only_the_trailing_window(spark):
    d = dt.date
    first = _items(spark, [(d(2024, 2, 1), "USD", 1, "10"), (d(2024, 3, 31), None, 1, "5")])
    existing = summary.daily_totals(first)
    later = _items(spark, [(d(2024, 2, 1), "USD", 1, "10"), (d(2024, 3, 31), None, 1, "5"),
                           (d(2024, 3, 1), "USD", 2, "7"), (d(2024, 2, 29), "USD", 3, "9"),
                           (d(2024, 3, 31), None, 1, "1")])
    refreshed = summary.refresh_daily_summary(existing, later)
    twice = summary.refresh_daily_summary(refreshed, later)
    got = {(r.date_id, r.currency): r.total_amount for r in twice.collect()}
    assert got == {(20240201, "USD"): Decimal("10.00"), (20240331, None): Decimal("6.00"),
                   (20240301, "USD"): Decimal("7.00")}
    empty = later.where(F.lit(False))
    assert sorted(summary.refresh_daily_summary(existing, empty).collect()) == sorted(
        existing.collect())
    stale = {(r.date_id, r.in_refreshed, r.in_full)
             for r in summary.stale_groups(twice, summary.daily_totals(later)).collect()}
    assert stale == {(20240229, False, True)}


def _versions(rng, lines, n):
    """Made-up new versions of order lines, some moved to another day or currency."""
    return [(line, dt.date(2024, int(rng.integers(1, 6)), 3) if rng.random() > 0.1 else None, [None, "USD", "GBP"][rng.integers(3)],
             int(rng.integers(1, 4)) if rng.random() > 0.2 else None, Decimal(int(rng.integers(0, 900))) if rng.random() > 0.2 else None)
            for line in rng.choice(lines, n, replace=False).tolist()]


def test_retractions_keep_the_summary_equal_to_a_full_rebuild(spark):
    """Any changes of any age, group by group, with the run that last changed a total."""
    rng, store, current, stored = np.random.default_rng(6), _store(spark), {}, None
    state, runs = {}, {}
    for run in range(1, 5):
        new = {v[0]: v for v in _versions(rng, 40, 15 if run > 1 else 30)}
        changes = [(*current[k], "update_preimage") for k in new if k in current]
        changes += [(*v, "update_postimage" if k in current else "insert") for k, v in new.items()]
        current |= new
        schema = "seq_no int, transaction_date date, unit_price_currency string, quantity int, net_amount decimal(18,2)"

        def gold(rows, columns):
            df = spark.createDataFrame(rows, columns)
            return df.select("*", F.date_format("transaction_date", "yyyyMMdd").cast("int").alias("date_id"),
                             *[F.col("net_amount").alias(c) for c in ("gross_amount", "discount_amount", "tax_amount")])

        added = summary.changed_totals(gold(changes, f"{schema}, _change_type string"))
        stored = store.upsert("s", summary.corrected(stored, added, run), summary.SUMMARY_KEYS, run, F.lit("all")) and store.read("s")
        full = {tuple(r)[:2]: tuple(r)[2:] for r in summary.daily_totals(gold(list(current.values()), schema)).collect()}
        runs = {k: runs[k] if state.get(k) == v else run for k, v in full.items()}
        state = full
        got = stored.where("lines > 0").select(*summary.SUMMARY_COLUMNS, "last_changed_run").collect()
        assert {tuple(r)[:2]: tuple(r)[2:-1] for r in got} == full
        assert {tuple(r)[:2]: r.last_changed_run for r in got} == runs
