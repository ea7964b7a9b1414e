"""Measures on a few made-up rows whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailflow.plans import customers, fulfilment, measures, summary

FACT = ("transaction_id string, seq_no int, customer_id string, product_id string, channel string, "
        "coupon_flag int, unit_price_currency string, quantity int, gross_amount decimal(18,2), "
        "discount_amount decimal(18,2), tax_amount decimal(18,2), net_amount decimal(18,2), date_id int, "
        "transaction_date date")


@pytest.fixture(scope="module")
def items(spark):
    may, june = dt.date(2024, 5, 31), dt.date(2024, 6, 1)
    rows = [
        ("O1", 1, "C1", "P1", "Website", 1, "USD", 2, D(20), D(2), D(1), D(19), 20240531, may),
        ("O1", 2, "C1", "P2", "Website", 0, "USD", 1, D(5), D(0), D(0), D(5), 20240531, may),
        ("O2", 1, "C1", "P1", "Mobile", 0, "USD", 1, D(10), D(0), D(0), D(10), 20240601, june),
        ("O3", 1, "C2", "P9", "Mobile", 0, "INR", None, None, None, D(3), None, 20240601, june),
        ("O4", 1, None, "P2", "Mobile", 0, None, 4, D(20), D(0), D(0), D(20), None, None),
    ]
    return spark.createDataFrame(rows, FACT)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("P1", "Acme", "Toys"), ("P2", "Bolt", "Tools"), ("P3", "Bolt", "Tools")],
                                 "product_id string, brand_name string, category_name string")


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame([("C1", "India", "South"), ("C1", "India", "South"), (None, "India", "North")],
                                 "customer_id string, country string, region string")


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_sales_stay_apart_by_currency(items):
    assert _rows(measures.total_sales_by_currency(items)) == {("USD", D(34), 3), ("INR", None, 1), (None, D(20), 1)}


def test_units_count_lines_without_quantity(items):
    assert _rows(measures.units_sold(items)) == {(8, 1)}


def test_customers_are_counted_once(people):
    assert _rows(measures.total_customers(people)) == {(1,)}


def test_repeat_customers(items):
    row = measures.repeat_customer_rate(items).first().asDict()
    assert 0.5 in row.values() and {1, 2} <= set(row.values())


def test_daily_totals(items):
    assert _rows(summary.daily_totals(items)) == {
        (20240531, "USD", 3, D(25), D(2), D(1), D(24)), (20240601, "USD", 1, D(10), D(0), D(0), D(10)),
        (20240601, "INR", None, None, None, D(3), None), (None, None, 4, D(20), D(0), D(0), D(20))}


def test_high_water_mark(items):
    assert _rows(summary.high_water_mark(items)) == {(dt.date(2024, 6, 1), dt.date(2024, 5, 2))}


def test_regions_take_orders_of_unknown_customers(items, people):
    assert _rows(measures.sales_by_region_and_channel(items, people)) == {
        ("South", "Website", "USD", D(24), 1), ("South", "Mobile", "USD", D(10), 1),
        (None, "Mobile", "INR", None, 1), (None, "Mobile", None, D(20), 1)}


def test_orphan_lines_name_what_is_missing(items, products, people):
    assert _rows(measures.orphan_order_lines(items, products, people)) == {
        ("O3", 1, "P9", "C2", "both"), ("O4", 1, "P2", None, "customer")}


def test_return_rate_counts_an_order_once_per_brand(spark, items, products):
    returns = spark.createDataFrame([("O1",), ("O1",), (None,)], "transaction_id string")
    assert _rows(fulfilment.return_rate_by_brand(items, returns, products)) == {
        ("Acme", 2, 1, 0.5), ("Bolt", 2, 1, 0.5), ("Not Available", 1, 0, 0.0)}


def test_lifetime_value(items):
    got = {(r[0], r["currency"]) for r in customers.customer_lifetime_value(items).collect()}
    assert ("C1", "USD") in got and ("C2", "INR") in got
