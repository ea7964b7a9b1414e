"""Customer periods, people, filter mixes and shipping alerts on rows made up for the tests."""

import datetime as dt
import uuid
from decimal import Decimal

from retailflow.plans import cross_filter, history, identity
from retailflow.session import checkpoint_dir
from retailflow.sources.store import TableStore
from retailflow.streaming.live import unshipped_alerts

ITEMS = ("customer_id string, transaction_id string, transaction_date date, quantity int, net_amount decimal(18,2), "
         "unit_price_currency string, channel string")
D = dt.date


def items(spark):
    return spark.createDataFrame([
        ("a", "t1", D(2024, 1, 5), 2, Decimal("10"), "USD", "web"), ("a", "t1", D(2024, 1, 5), 1, None, "USD", "web"),
        ("a", "t2", D(2024, 6, 1), 3, Decimal("5"), None, "web"), ("b", "t3", D(2024, 6, 2), None, Decimal("7"), "GBP", None),
        ("b", None, D(2024, 6, 2), 1, Decimal("1"), "GBP", None), (None, "t4", D(2024, 6, 2), 4, Decimal("2"), "USD", "app"),
        ("new", "t5", None, 1, Decimal("3"), "USD", "app")], ITEMS)


def test_periods_follow_snapshots(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")

    def load(day, number, rows):
        snapshot = spark.createDataFrame(rows, "customer_id string, region string")
        return history.load_snapshot(store, "h", snapshot, "customer_id", ["region"], day, number)

    load(D(2024, 2, 1), 0, [("a", "North"), ("b", None), (None, "x")])
    load(D(2024, 3, 1), 1, [("a", "South"), ("b", None), ("c", "East")])
    load(D(2024, 3, 1), 2, [("a", "West"), ("b", None), ("c", "North")])  # corrected on the same day
    table = load(D(2024, 7, 1), 3, [("a", "West"), ("b", "East")])
    got = {(r.customer_id, r.region): (r.valid_from, r.valid_to, r.orders, r.units) for r in history.sales_by_period(table, items(spark)).collect()}
    assert got == {("a", "North"): (D(2024, 2, 1), D(2024, 3, 1), 1, 3), ("a", "West"): (D(2024, 3, 1), None, 1, 3),
                   ("b", None): (D(2024, 2, 1), D(2024, 7, 1), 1, 1), ("b", "East"): (D(2024, 7, 1), None, 0, 0),
                   ("c", "North"): (D(2024, 3, 1), None, 0, 0)}


def test_people_join_all_their_ids(spark):
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c")], "customer_id string, cluster_id string")
    customers = spark.createDataFrame([("a", "West"), ("a", "East"), ("b", "Alps"), ("c", None)], "customer_id string, region string")
    returns = spark.createDataFrame([("t1",), ("t1",), ("t9",), (None,)], "transaction_id string")
    purchases = spark.createDataFrame([("b",), ("b",), ("shop",), (None,)], "customer_id string")
    got = {r.person_id: tuple(r)[1:] for r in identity.people(clusters, customers, items(spark), returns, purchases).collect()}
    assert got == {
        "a": (["a", "b"], "East", D(2024, 1, 5), D(2024, 6, 2), 3, 1, {"USD": Decimal("10"), "GBP": Decimal("8")}, 2),
        "c": (["c"], None, None, None, 0, 0, {}, 0), "new": (["new"], None, None, None, 1, 0, {"USD": Decimal("3")}, 0),
        "shop": (["shop"], None, None, None, 0, 0, {}, 1)}


def test_mixes_count_customers_once(spark):
    customers = spark.createDataFrame([("a", "West"), ("b", "East"), ("b", "Alps")], "customer_id string, region string")
    mixes = cross_filter.every_mix(cross_filter.filter_cells(items(spark), customers))
    got = {tuple(r)[:5]: tuple(r)[5:] for r in mixes.collect()}
    assert got[("", None, None, None, None)] == (12, None, 3)  # a buys in two months and counts once
    assert got[("channel", None, "web", None, None)] == (6, None, 1)
    assert got[("currency", None, None, None, "USD")] == (8, Decimal("15"), 2)
    assert got[("currency", None, None, None, None)] == (3, Decimal("5"), 1)
    assert got[("month,region", "2024-06", None, None, None)] == (4, None, 0)  # a line without a customer
    assert len({k[0] for k in got}) == 16


def test_alerts_are_due_after_the_limit(spark):
    at = dt.datetime
    landed = [("late", at(2024, 1, 1)), ("late", at(2024, 1, 2)), ("in time", at(2024, 1, 1)), ("never", at(2024, 1, 2)),
              ("too early to tell", at(2024, 1, 5)), (None, at(2024, 1, 1)), ("before", at(2024, 1, 3))]
    shipped = [("late", at(2024, 1, 3, 0, 0, 1)), ("in time", at(2024, 1, 3)), ("in time", at(2024, 1, 6)), ("before", at(2024, 1, 1)),
               ("unknown", at(2024, 1, 7)), (None, at(2024, 1, 1))]
    schema = "order_id string, at timestamp"
    got = unshipped_alerts(spark.createDataFrame(landed, schema), spark.createDataFrame(shipped, schema)).collect()
    assert sorted(r.order_id for r in got) == ["late", "never"]
