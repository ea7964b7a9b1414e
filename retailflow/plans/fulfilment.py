"""Return and shipment analytics over the gold facts.

Lines are reduced to distinct (order, key) pairs before they meet returns,
shipments or dimensions, so every join runs at order grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.functions import calendar as cal
from retailflow.plans.measures import NOT_AVAILABLE, customer_region, product_attribute, stored_lookup


def _returned_orders(returns: DataFrame) -> DataFrame:
    return (returns.where(F.col("transaction_id").isNotNull())
            .select("transaction_id").distinct().withColumn("_returned", F.lit(1)))


def _return_rate(orders: DataFrame, returns: DataFrame, group: str) -> DataFrame:
    flagged = orders.join(_returned_orders(returns), "transaction_id", "left")
    return flagged.groupBy(group).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_returned").alias("returned_orders"),
    ).select(group, "orders", "returned_orders",
             (F.col("returned_orders").cast("double") / F.col("orders")).alias("return_rate"))


def return_rate_by_carrier(shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of orders shipped by each carrier that came back."""
    orders = (shipments.where(F.col("transaction_id").isNotNull())
              .select("carrier", "transaction_id").distinct())
    return _return_rate(orders, returns, "carrier")


def return_rate_by_brand(items: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Share of orders containing each brand that came back."""
    lines = items.where(F.col("transaction_id").isNotNull()).select("product_id", "transaction_id")
    brands = stored_lookup(product_attribute(products, "brand_name"))
    orders = (lines.join(brands, "product_id", "left")
              .select(F.coalesce("brand_name", F.lit(NOT_AVAILABLE)).alias("brand_name"),
                      "transaction_id").distinct())
    return _return_rate(orders, returns, "brand_name")


def return_reasons_breakdown(returns: DataFrame) -> DataFrame:
    """Returns per reason with share and mean days.

    Free-text reasons make the number of distinct reasons grow with the
    data, so the share divides by a total counted separately rather than by
    a window over all reasons in one task.
    """
    by_reason = returns.groupBy("reason").agg(
        F.count(F.lit(1)).alias("returns"),
        F.avg(F.col("return_days").cast("double")).alias("avg_return_days"),
    )
    total = returns.count()
    return by_reason.select("reason", "returns",
                            (F.col("returns").cast("double") / F.lit(float(max(total, 1))))
                            .alias("share"),
                            "avg_return_days")


def late_return_share_by_month(returns: DataFrame) -> DataFrame:
    monthly = returns.where(F.col("order_date").isNotNull()).groupBy(
        cal.month_label("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"),
        F.count_if(F.col("is_late_return") == 1).alias("late_returns"),
        F.count_if(F.col("return_days").isNull()).alias("unknown_days"),
    )
    known = F.col("returns") - F.col("unknown_days")
    return monthly.select("month", "returns", "late_returns", "unknown_days",
                          a.share(F.col("late_returns"), known).alias("late_share"))


def days_to_return_distribution(returns: DataFrame) -> DataFrame:
    """Returns per day count and the cumulative share (one small window over day counts)."""
    counts = returns.where(F.col("return_days").isNotNull()).groupBy("return_days").agg(
        F.count(F.lit(1)).alias("returns"))
    running = Window.orderBy("return_days").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("returns").over(Window.partitionBy())
    return counts.select("return_days", "returns",
                         (F.sum("returns").over(running).cast("double") / total)
                         .alias("cumulative_share"))


def _order_regions(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order, region) pairs from the customers on each order's lines."""
    order_customers = (items.where(F.col("customer_id").isNotNull()
                                   & F.col("transaction_id").isNotNull())
                       .select("transaction_id", "customer_id").distinct())
    return (order_customers.join(customer_region(customers), "customer_id", "left")
            .select("transaction_id", "region").distinct())


def carrier_mix_by_region(shipments: DataFrame, items: DataFrame,
                          customers: DataFrame) -> DataFrame:
    regions = _order_regions(items, customers)
    joined = shipments.join(regions, "transaction_id", "left")
    return joined.groupBy("region", "carrier_group", "carrier").agg(
        F.count_distinct(F.struct("transaction_id", "shipment_id")).alias("shipments"))


def multi_shipment_orders(shipments: DataFrame) -> DataFrame:
    per_order = shipments.where(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.array_sort(F.collect_set("carrier")).alias("carriers"),
        (F.count_distinct("carrier_group") > 1).alias("mixed_groups"),
    )
    return per_order.where(F.col("shipments") >= 2)


def unshipped_orders(items: DataFrame, shipments: DataFrame) -> DataFrame:
    orders = items.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("transaction_date").alias("order_date"),
        F.count(F.lit(1)).alias("line_count"),
    )
    shipped = shipments.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    return orders.join(shipped, "transaction_id", "left_anti")


def orphan_returns(returns: DataFrame, items: DataFrame) -> DataFrame:
    ordered = items.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    return returns.join(ordered, "transaction_id", "left_anti").select(
        "transaction_id", "return_date", "order_date")


def returns_with_customers(returns: DataFrame, items: DataFrame,
                           customers: DataFrame) -> DataFrame:
    """Each return with every distinct customer on its order's lines and their region."""
    order_customers = (items.where(F.col("customer_id").isNotNull()
                                   & F.col("transaction_id").isNotNull())
                       .select("transaction_id", "customer_id").distinct())
    joined = returns.join(order_customers, "transaction_id", "left")
    with_region = joined.join(customer_region(customers), "customer_id", "left")
    return with_region.select("transaction_id", "customer_id", "region", "return_days",
                              "is_late_return")
