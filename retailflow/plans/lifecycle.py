"""Each order's way through sale, shipment and return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a


def order_lifecycle(items: DataFrame, shipments: DataFrame, returns: DataFrame) -> DataFrame:
    """One row for each order id found in any of the three gold facts.

    The facts are stacked and grouped once, so no join can multiply lines. An
    order whose lines carry several currencies has neither a currency nor a total.
    """
    sold = items.select("transaction_id", "transaction_date", "unit_price_currency", "net_amount",
                        F.lit(1).alias("line"))
    sent = shipments.select("transaction_id", F.lit(1).alias("shipment"))
    returned = returns.select("transaction_id", F.struct("return_date", "return_days").alias("back"))
    events = (sold.unionByName(sent, allowMissingColumns=True)
              .unionByName(returned, allowMissingColumns=True))
    orders = events.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("transaction_date").alias("order_date"),
        F.count("line").alias("lines"),
        F.min("unit_price_currency").alias("currency"),
        F.max("unit_price_currency").alias("_last_currency"),
        a.money_sum("net_amount").alias("net_total"),
        F.count("shipment").alias("shipments"),
        F.max("back").alias("back"),
    )
    mixed = F.col("currency") != F.col("_last_currency")
    status = (F.when(F.col("back").isNotNull(), "returned")
              .when(F.col("shipments") > 0, "shipped").otherwise("ordered"))
    return orders.select(
        "transaction_id", "order_date",
        F.when(mixed, None).otherwise(F.col("currency")).alias("currency"),
        "lines",
        F.when(mixed, None).otherwise(F.col("net_total")).alias("net_total"),
        "shipments", "back.return_date", "back.return_days", status.alias("status"))
