"""Dashboard figures under any mix of filters, from one small stored table.

Units and sales add up, but distinct customers don't: someone who orders in two months
counts once over both. The table therefore keeps a sketch of the customers of each
cell, and sketches merge. Order lines are read when the table is built, never when a
filter changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a

FILTERS = ["month", "channel", "region", "currency"]
SKETCH_LEVEL = 15  # 2^15 registers: distinct counts are about 0.6% off


def filter_cells(items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row for each month, channel, region and currency found: units, sales and a sketch of customer ids."""
    regions = customers.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("region").alias("region"))
    # A customer's lines meet their region as one row for each month, channel and currency.
    lines = items.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"), "channel",
                          F.col("unit_price_currency").alias("currency"), "customer_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), a.money_sum("net_amount").alias("sales"))
    return lines.join(regions, "customer_id", "left").groupBy(*FILTERS).agg(
        F.sum("units").alias("units"), F.sum("sales").cast(a.TOTAL).alias("sales"),
        F.hll_sketch_agg("customer_id", SKETCH_LEVEL).alias("customers"))


def every_mix(cells: DataFrame) -> DataFrame:
    """The figures for every value of every mix of filters, 16 mixes in all.

    ``filters`` names the filters in use; the others are null. Without a currency
    there are no sales, as amounts of different currencies don't add up.
    """
    used = {c: F.grouping(c) == 0 for c in FILTERS}
    figures = cells.cube(*FILTERS).agg(
        F.concat_ws(",", *[F.when(use, F.lit(c)) for c, use in used.items()]).alias("filters"),
        F.sum("units").cast("bigint").alias("units"), F.when(used["currency"], F.sum("sales")).cast(a.TOTAL).alias("sales"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("bigint").alias("customers"))
    return figures.select("filters", *FILTERS, "units", "sales", "customers")
