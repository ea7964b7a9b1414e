"""Customer identity resolution: records that are the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.operators.graph import connected_components
from retailflow.plans.dimensions import NOT_AVAILABLE
from retailflow.session import checkpoint_dir


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Ids linked transitively through shared phone numbers.

    ``cluster_id`` is the smallest id of the group and ``cluster_size``
    counts its distinct ids. The placeholder ``Not Available`` is no phone.
    """
    with_id = customers.where(F.col("customer_id").isNotNull())
    phones = with_id.where(F.col("phone").isNotNull() & (F.col("phone") != NOT_AVAILABLE))
    components = connected_components(
        with_id.select(F.col("customer_id").alias("id")),
        phones.select(F.col("customer_id").alias("id"), F.col("phone").alias("link")))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("cluster_id"),
        "cluster_size")


def people(clusters: DataFrame, customers: DataFrame, items: DataFrame, returns: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row for each person: their ids, region, online orders and returns, and shop purchases.

    A person is a cluster of ids; an id found only in orders or purchases is a person
    of its own. Orders and purchases are added up by id before they meet the clusters.
    """
    checkpoint_dir(clusters.sparkSession)
    has_id = F.col("customer_id").isNotNull()
    orders = items.where(has_id).groupBy("customer_id", "transaction_id", F.col("unit_price_currency").alias("currency")).agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"), a.money_sum("net_amount").alias("amount")).checkpoint()
    bought = purchases.where(has_id).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ids = clusters.select("customer_id").union(orders.select("customer_id")).union(bought.select("customer_id")).distinct()
    person = ids.join(clusters.select("customer_id", "cluster_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("cluster_id", "customer_id").alias("person_id")).checkpoint()
    returned = returns.where("transaction_id IS NOT NULL").select(F.col("transaction_id"), F.lit(True).alias("returned")).distinct()
    own = orders.join(person, "customer_id").groupBy("person_id", "transaction_id", "currency").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("amount").alias("amount"))
    own = own.join(returned, "transaction_id", "left").checkpoint()
    totals = own.groupBy("person_id").agg(
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"), F.count_distinct("transaction_id").alias("orders"),
        F.count_distinct(F.when(F.col("returned"), F.col("transaction_id"))).alias("returned_orders"))
    sales = own.where("currency IS NOT NULL AND amount IS NOT NULL").groupBy("person_id", "currency").agg(F.sum("amount").cast(a.TOTAL).alias("amount"))
    sales = sales.groupBy("person_id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("currency", "amount")))).alias("sales"))
    everyone = person.join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("shop_purchases"))
    regions = customers.where(has_id).groupBy(F.col("customer_id").alias("person_id")).agg(F.min("region").alias("region"))
    empty = F.create_map().cast("map<string,decimal(28,2)>")
    return everyone.join(regions, "person_id", "left").join(totals, "person_id", "left").join(sales, "person_id", "left").select(
        "person_id", "customer_ids", "region", "first_order_date", "last_order_date", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("returned_orders", F.lit(0)).alias("returned_orders"), F.coalesce("sales", empty).alias("sales"), "shop_purchases")
