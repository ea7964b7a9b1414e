"""Order lifecycle, dashboard tiles, star-schema checks and rebuilds from bronze, on small rows."""

import datetime as dt
from decimal import Decimal

from retailflow import jobs
from retailflow.plans import facts, star, summary
from retailflow.plans.layers import Layers
from retailflow.plans.lifecycle import order_lifecycle

ITEMS = ("transaction_id string, seq_no int, transaction_date date, unit_price_currency string, "
         "net_amount decimal(18,2), quantity int, channel string, customer_id string, product_id string")
DAY = dt.date(2025, 1, 2)


def items(spark, rows):
    return spark.createDataFrame(
        [(i, n, DAY, currency, Decimal(amount) if amount else None, 1, "web", customer, product)
         for i, n, currency, amount, customer, product in rows], ITEMS)


def test_lifecycle_has_one_row_per_order_and_never_adds_currencies(spark):
    lines = items(spark, [("A", 1, "INR", "10.00", "c", "p"), ("A", 2, None, "2.50", "c", "p"),
                          ("B", 1, "INR", "1.00", "c", "p"), ("B", 2, "USD", "1.00", "c", "p"),
                          ("C", 1, None, None, "c", "p"), (None, 1, "INR", "9.00", "c", "p")])
    sent = spark.createDataFrame([("A",), ("A",), ("B",), ("D",), (None,)], "transaction_id string")
    back = spark.createDataFrame([("A", dt.datetime(2025, 1, 5), 3), ("E", None, None)],
                                 "transaction_id string, return_date timestamp, return_days int")
    got = {r[0]: tuple(r[1:]) for r in order_lifecycle(lines, sent, back).collect()}
    assert got == {
        "A": (DAY, "INR", 2, Decimal("12.50"), 2, dt.datetime(2025, 1, 5), 3, "returned"),
        "B": (DAY, None, 2, None, 1, None, None, "shipped"),
        "C": (DAY, None, 1, None, 0, None, None, "ordered"),
        "D": (None, None, 0, None, 1, None, None, "shipped"),
        "E": (None, None, 0, None, 0, None, None, "returned"),
    }


def test_key_check_counts_repeats_nulls_and_unmatched_rows(spark):
    fact = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("A",)], "k string")
    dimension = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("c",)], "k string")
    assert tuple(star.key_check(fact, dimension, "k").first()) == (1, 5, 1, 2, False)
    assert tuple(star.key_check(fact.limit(0), dimension.limit(0), "k").first()) == (0, 0, 0, 0, True)


def test_dashboard_tiles(spark):
    gold = {
        "gold_fact_order_items": items(spark, [("A", 1, "INR", "30.00", "c1", "p1"), ("B", 1, "INR", "10.00", "c1", "p2"),
                                               ("C", 1, None, None, "c2", "p1")]),
        "gold_dim_products": spark.createDataFrame([("p1", "Acme")], "product_id string, brand_name string"),
        "gold_dim_customers": spark.createDataFrame([("c1", "South"), ("c2", None)], "customer_id string, region string"),
    }
    got = {tuple(r[:3]): r[3] for r in star.dashboard_tiles(gold).collect()}
    assert got == {
        ("total_sales", "INR", None): 40.0, ("total_sales", None, None): None,
        ("units_sold", None, None): 3.0, ("total_customers", None, None): 2.0, ("repeat_rate", None, None): 0.5,
        ("channel_sales", "INR", "web"): 40.0, ("channel_share", "INR", "web"): 1.0,
        ("channel_sales", None, "web"): None, ("channel_share", None, "web"): None,
        ("brand_sales", "INR", "Acme"): 30.0, ("brand_sales", "INR", "Not Available"): 10.0,
        ("region_customers", None, "South"): 1.0, ("region_customers", None, None): 1.0,
    }


def test_dashboard_reads_only_stored_tables(spark, sf0001):
    plan = jobs.dashboard_refresh(spark, sf0001)
    files = plan.inputFiles()
    assert files and not any(sf0001 in f for f in files)
    assert spark.sql("SELECT count(*) FROM gold_fact_order_items").first()[0] > 0


def test_rebuild_from_bronze_equals_a_build_by_the_new_rule(spark, sf0001):
    silver = facts.silver_order_items(Layers(spark, sf0001).bronze_order_items, "last")
    expected = summary.daily_totals(facts.gold_fact_order_items(silver)).select(*summary.SUMMARY_COLUMNS)
    got = jobs.backfill_from_bronze(spark, sf0001)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
