"""Invariants: upserts follow a dictionary model, joins keep counts, totals reconcile."""

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailflow import jobs
from retailflow.session import RECOMMENDED_CONF, checkpoint_dir
from retailflow.sources.store import TableStore

KEYS = st.sampled_from(["a", "b", "c", "d", None])
BATCH = st.dictionaries(KEYS, st.tuples(st.sampled_from(["m1", "m2"]), st.integers(0, 9)),
                        max_size=4)


@settings(max_examples=3, deadline=None)
@given(st.lists(BATCH, min_size=1, max_size=3))
def test_upserts_follow_a_dictionary_model(spark, batches):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    model = {}
    applied = 0
    for batch in batches:
        if not batch:
            continue
        rows = [(k, m, v) for k, (m, v) in batch.items()]
        store.upsert("t", spark.createDataFrame(rows, "k string, m string, v int"), ["k"],
                     applied, F.col("m"))
        model.update(batch)
        applied += 1
    if not applied:
        return
    table = store.read("t").collect()
    assert len(table) == len({r.k for r in table})
    assert {r.k: (r.m, r.v) for r in table} == model
    # Replaying the last batch changes nothing.
    last = [b for b in batches if b][-1]
    rows = [(k, m, v) for k, (m, v) in last.items()]
    store.upsert("t", spark.createDataFrame(rows, "k string, m string, v int"), ["k"],
                 applied - 1, F.col("m"))
    assert {r.k: (r.m, r.v) for r in store.read("t").collect()} == model


def test_dimension_joins_keep_row_counts(spark, sf0001):
    assert jobs.gold_dim_products(spark, sf0001).count() == jobs.silver_products(spark, sf0001).count()
    assert jobs.gold_dim_customers(spark, sf0001).count() == jobs.silver_customers(spark, sf0001).count()
    assert jobs.sales_star(spark, sf0001).count() == jobs.gold_fact_order_items(spark, sf0001).count()


def test_summary_totals_equal_fact_totals(spark, sf0001):
    facts = {r.currency: (r.q, r.n) for r in jobs.gold_fact_order_items(spark, sf0001).groupBy(
        F.col("unit_price_currency").alias("currency")).agg(
        F.sum("quantity").alias("q"), F.sum("net_amount").alias("n")).collect()}
    summary = {r.currency: (r.q, r.n) for r in jobs.daily_orders_summary(spark, sf0001).groupBy(
        "currency").agg(F.sum("total_quantity").alias("q"), F.sum("total_amount").alias("n")).collect()}
    assert facts == summary


def test_incremental_and_full_builds_agree(spark, sf0001):
    refreshed = jobs.refresh_daily_summary(spark, sf0001, split="2100-01-01 00:00:00")
    full = jobs.daily_orders_summary(spark, sf0001)
    assert sorted(map(tuple, refreshed.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    assert jobs.stale_summary_groups(spark, sf0001, split="2100-01-01 00:00:00").count() == 0


def test_a_key_that_changes_partition_stays_single(spark, tmp_path):
    """Also with dynamic partition overwrite, which the recommended settings turn on."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    try:
        for mode in (before, RECOMMENDED_CONF[name]):
            store = TableStore(spark, f"{tmp_path}/{mode}-{before}")
            spark.conf.set(name, mode)
            for batch, rows in enumerate([[("a", "m1", 1), ("b", "m1", 1)], [("a", "m2", 2)], [("a", "m3", 3)], [("b", "m2", 4)]]):
                store.upsert("t", spark.createDataFrame(rows, "k string, m string, v int"), ["k"], batch, F.col("m"))
            assert sorted(tuple(r) for r in store.read("t").collect()) == [("a", "m3", 3), ("b", "m2", 4)]
    finally:
        spark.conf.set(name, before)
