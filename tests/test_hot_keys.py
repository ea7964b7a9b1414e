"""Joins split the partition of a key that holds half of all lines (rows made up for the test)."""

import pytest
from pyspark.sql import functions as F

from retailflow.plans import fulfilment, measures

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def small_partitions(spark):
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _tables(spark):
    product = F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("P"), F.col("id") % 500))
    items = spark.range(0, 60_000, 1, 8).select(
        F.concat(F.lit("O"), F.xxhash64("id")).alias("transaction_id"), F.lit(1).alias("seq_no"),
        F.lit(20240301).alias("date_id"), product.alias("product_id"),
        F.concat(F.lit("C"), F.col("id") % 900).alias("customer_id"), F.lit("USD").alias("unit_price_currency"),
        F.lit(1).alias("quantity"), F.lit("1.00").cast("decimal(18,2)").alias("net_amount"))
    products = spark.range(500).select(F.concat(F.lit("P"), "id").alias("product_id"), F.lit("B").alias("brand_name"),
                                       F.lit("K").alias("category_name"))
    customers = spark.range(900).select(F.concat(F.lit("C"), "id").alias("customer_id"), F.lit("X").alias("country"),
                                        F.lit("R").alias("region"))
    dates = spark.createDataFrame([(20240301, "March", "Friday", 0)],
                                  "date_id int, month_name string, day_name string, is_weekend int")
    returns = spark.createDataFrame([("O1",)], "transaction_id string")
    return items, products, customers, dates, returns


@pytest.mark.parametrize("name", ["sales_star", "orphan_order_lines", "return_rate_by_brand"])
def test_hot_product_is_split(spark, small_partitions, name):
    items, products, customers, dates, returns = _tables(spark)
    df = {"sales_star": lambda: measures.sales_star(items, dates, customers, products),
          "orphan_order_lines": lambda: measures.orphan_order_lines(items, products, customers),
          "return_rate_by_brand": lambda: fulfilment.return_rate_by_brand(items, returns, products)}[name]()
    rows = df.collect()
    assert len(rows) == {"sales_star": 60_000, "orphan_order_lines": 30_000, "return_rate_by_brand": 2}[name]
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
