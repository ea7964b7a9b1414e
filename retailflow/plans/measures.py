"""Dashboard and sales measures over the gold order-line fact.

Money is reported per currency; no code converts between currencies.
Joins to dimensions happen after the lines are aggregated to the grain of
the dimension key, so a product or customer holding a large share of all
lines reaches the join as one row per task rather than as a skewed
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.functions import calendar as cal
from retailflow.operators.ranking import top_k
from retailflow.session import checkpoint_dir

NOT_AVAILABLE = "Not Available"


def _currency():
    return F.col("unit_price_currency").alias("currency")


def product_attribute(products: DataFrame, attr: str) -> DataFrame:
    """One value per product id: the smallest among its dimension rows."""
    return products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min(attr).alias(attr))


def customer_region(customers: DataFrame) -> DataFrame:
    """One region per customer id: the smallest among its dimension rows."""
    return customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("region").alias("region"))


def stored_lookup(lookup: DataFrame) -> DataFrame:
    """A lookup of one row per key, written once before lines are joined to it.

    Spark splits the partition of a hot key only when the other side of the
    join isn't itself grouped on that key within the same stage.
    """
    checkpoint_dir(lookup.sparkSession)
    return lookup.checkpoint()


def total_sales_by_currency(items: DataFrame) -> DataFrame:
    return items.groupBy(_currency()).agg(
        a.money_sum("net_amount").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
    )


def units_sold(items: DataFrame) -> DataFrame:
    return items.agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity_lines"),
    )


def total_customers(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("customer_id").alias("total_customers"))


def repeat_customer_rate(items: DataFrame) -> DataFrame:
    """Share of ordering customers with two or more distinct orders."""
    per_customer = (
        items.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.count_distinct("transaction_id").alias("orders"))
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("ordering_customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).select(
        "ordering_customers", "repeat_customers",
        a.share(F.col("repeat_customers"), F.col("ordering_customers")).alias("repeat_rate"),
    )


def channel_split(items: DataFrame) -> DataFrame:
    """Sales per channel and its share of the currency's sales."""
    by_channel = items.groupBy(_currency(), "channel").agg(
        a.money_sum("net_amount").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("currency"))
    return by_channel.select("currency", "channel", "sales",
                             a.share(F.col("sales"), total).alias("share"))


def _lines_with_product_attr(items: DataFrame, products: DataFrame, attr: str,
                             measures: list, group: list) -> DataFrame:
    """Pre-aggregate lines per product (and ``group``), then attach one attribute."""
    per_product = items.groupBy(*group, "product_id").agg(*measures)
    attrs = product_attribute(products, attr)
    joined = per_product.join(attrs, "product_id", "left")
    return joined.withColumn(attr, F.coalesce(F.col(attr), F.lit(NOT_AVAILABLE)))


def top_brands(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest sales per currency, ties by name."""
    lines = _lines_with_product_attr(
        items.withColumn("currency", F.col("unit_price_currency")), products, "brand_name",
        [F.sum("net_amount").alias("sales")], ["currency"])
    by_brand = lines.groupBy("currency", "brand_name").agg(
        F.sum("sales").cast(a.TOTAL).alias("sales")).where(F.col("sales").isNotNull())
    ranked = top_k(by_brand, ["currency"], [F.desc("sales"), F.asc("brand_name")], k,
                   salt_on=["brand_name"])
    return ranked.select("currency", F.col("rank").cast("int"), "brand_name", "sales")


def customers_by_region(customers: DataFrame) -> DataFrame:
    """Distinct customers per region, ranked from the largest (ties by name).

    Regions come from a fixed lookup, so ranking them is one small task.
    """
    counts = customers.groupBy("region").agg(F.count_distinct("customer_id").alias("customers"))
    w = Window.orderBy(F.desc("customers"), F.asc_nulls_first("region"))
    return counts.select("region", "customers", F.row_number().over(w).cast("int").alias("rank"))


def _orders(items: DataFrame, keys: list) -> DataFrame:
    return items.where(F.col("transaction_id").isNotNull()).groupBy(*keys)


def average_order_value_by_channel(items: DataFrame) -> DataFrame:
    orders = _orders(items, ["transaction_id", "channel", _currency()]).agg(
        F.sum("net_amount").alias("value")).where(F.col("value").isNotNull())
    return orders.groupBy("currency", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("value").cast("double")).alias("avg_order_value"),
    )


def basket_size_distribution(items: DataFrame) -> DataFrame:
    orders = _orders(items, ["transaction_id"]).agg(
        F.count(F.lit(1)).alias("lines_per_order"), F.sum("quantity").alias("units"))
    return orders.groupBy("lines_per_order").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("units").cast("double")).alias("avg_units"),
    )


def coupon_effect(items: DataFrame) -> DataFrame:
    orders = _orders(items, ["transaction_id", _currency()]).agg(
        F.max("coupon_flag").alias("has_coupon"),
        F.sum("net_amount").alias("value"),
        F.sum("discount_amount").alias("discount"),
    )
    return orders.groupBy("currency", "has_coupon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("value").cast("double")).alias("avg_order_value"),
        F.sum("discount").cast(a.TOTAL).alias("total_discount"),
    )


def weekend_sales_share(items: DataFrame) -> DataFrame:
    dated = items.where(F.col("transaction_date").isNotNull())
    is_weekend = cal.day_name("transaction_date").isin(*cal.WEEKEND_DAYS)
    zero = F.lit(0).cast(a.TOTAL)
    sums = dated.groupBy(_currency()).agg(
        F.coalesce(F.sum(F.when(is_weekend, F.col("net_amount"))).cast(a.TOTAL), zero)
        .alias("weekend_sales"),
        F.coalesce(F.sum(F.when(~is_weekend, F.col("net_amount"))).cast(a.TOTAL), zero)
        .alias("weekday_sales"),
    )
    return sums.select("currency", "weekend_sales", "weekday_sales",
                       a.share(F.col("weekend_sales"),
                               F.col("weekend_sales") + F.col("weekday_sales"))
                       .alias("weekend_share"))


def hourly_order_profile(items: DataFrame) -> DataFrame:
    timed = items.where(F.col("transaction_ts").isNotNull())
    return timed.groupBy(
        _currency(),
        cal.day_name("transaction_ts").alias("day_name"),
        F.hour("transaction_ts").cast("int").alias("hour"),
    ).agg(
        F.count_distinct("transaction_id").alias("orders"),
        F.coalesce(a.money_sum("net_amount"), F.lit(0).cast(a.TOTAL)).alias("sales"),
    )


def daily_sales(items: DataFrame) -> DataFrame:
    """Net sales per currency and order date (0 when every amount is null)."""
    return items.where(F.col("transaction_date").isNotNull()).groupBy(
        _currency(), "transaction_date").agg(
        F.coalesce(a.money_sum("net_amount"), F.lit(0).cast(a.TOTAL)).alias("daily_sales"))


def cumulative_sales(items: DataFrame) -> DataFrame:
    """Daily sales and their running total per currency.

    The window runs over one row per currency and date, a few thousand rows
    per currency whatever the number of lines.
    """
    w = (Window.partitionBy("currency").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily_sales(items).select(
        "currency", "transaction_date", "daily_sales",
        F.sum("daily_sales").over(w).cast(a.TOTAL).alias("cumulative_sales"))


def sales_moving_average_7d(items: DataFrame) -> DataFrame:
    """Mean daily sales over the 7 calendar days ending on each sales date."""
    days = daily_sales(items).withColumn("_day", F.unix_date("transaction_date"))
    w = Window.partitionBy("currency").orderBy("_day").rangeBetween(-6, 0)
    return days.select(
        "currency", "transaction_date", "daily_sales",
        (F.sum("daily_sales").over(w).cast("double") / 7.0).alias("avg_7d"))


def week_over_week_growth(items: DataFrame) -> DataFrame:
    """Weekly sales (Monday to Sunday) with growth against the previous week."""
    weekly = items.where(F.col("transaction_date").isNotNull()).groupBy(
        _currency(), cal.week_start("transaction_date").alias("week_start")).agg(
        F.coalesce(a.money_sum("net_amount"), F.lit(0).cast(a.TOTAL)).alias("sales"))
    prev = weekly.select(
        F.col("currency").alias("p_currency"),
        F.date_add("week_start", 7).alias("p_next_week"),
        F.col("sales").alias("prev_sales"))
    cond = (weekly["currency"].eqNullSafe(prev["p_currency"])
            & (weekly["week_start"] == prev["p_next_week"]))
    joined = weekly.join(prev, cond, "left")
    growth = F.when(
        F.col("prev_sales").isNotNull() & (F.col("prev_sales") != 0),
        (F.col("sales") - F.col("prev_sales")).cast("double") / F.col("prev_sales").cast("double"))
    return joined.select("currency", "week_start", "sales", "prev_sales",
                         growth.alias("growth"))


def monthly_sales_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    dated = items.where(F.col("transaction_date").isNotNull()).select(
        cal.month_label("transaction_date").alias("month"), _currency(), "product_id",
        "net_amount", "quantity")
    lines = _lines_with_product_attr(
        dated, products, "category_name",
        [F.sum("net_amount").alias("sales"), F.sum("quantity").alias("units"),
         F.count(F.lit(1)).alias("lines")],
        ["month", "currency"])
    return lines.groupBy("month", "currency", "category_name").agg(
        F.sum("sales").cast(a.TOTAL).alias("sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("lines"),
    )


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most units in each category (ties by product id)."""
    per_product = items.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    attrs = product_attribute(products, "category_name")
    lines = per_product.join(attrs, "product_id", "left").withColumn(
        "category_name", F.coalesce("category_name", F.lit(NOT_AVAILABLE)))
    ranked = top_k(lines, ["category_name"],
                   [F.desc_nulls_last("units"), F.asc("product_id")], k,
                   salt_on=["product_id"])
    return ranked.select("category_name", F.col("rank").cast("int"), "product_id", "units")


def product_price_history(silver_items: DataFrame) -> DataFrame:
    priced = silver_items.where(
        F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    return priced.groupBy("product_id", _currency()).agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.min("dt").alias("first_seen"),
        F.max("dt").alias("last_seen"),
    )


def sales_by_region_and_channel(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Net sales and orders per customer region, channel and currency."""
    per_order = items.groupBy("customer_id", "channel", _currency(), "transaction_id").agg(
        F.sum("net_amount").alias("sales"))
    joined = per_order.join(stored_lookup(customer_region(customers)), "customer_id", "left")
    return joined.groupBy("region", "channel", "currency").agg(
        F.sum("sales").cast(a.TOTAL).alias("sales"),
        F.count_distinct("transaction_id").alias("orders"),
    )


def sales_star(items: DataFrame, dates: DataFrame, customers: DataFrame,
               products: DataFrame) -> DataFrame:
    """One row per fact line with date, customer and product attributes.

    Each dimension is first reduced to one row per key (the smallest
    attribute tuple) and stored, so a line is never multiplied and AQE splits
    the hot product's partition when the product side is too big to broadcast.
    """
    d = dates.where(F.col("date_id").isNotNull()).groupBy("date_id").agg(
        F.min(F.struct("month_name", "day_name", "is_weekend")).alias("_d"))
    c = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(F.struct("country", "region")).alias("_c"))
    p = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min(F.struct("brand_name", "category_name")).alias("_p"))
    joined = (items.join(stored_lookup(d), "date_id", "left")
              .join(stored_lookup(c), "customer_id", "left")
              .join(stored_lookup(p), "product_id", "left"))
    return joined.select(
        "transaction_id", "seq_no", "date_id", "unit_price_currency", "quantity", "net_amount",
        F.col("_d.month_name").alias("month_name"), F.col("_d.day_name").alias("day_name"),
        F.col("_d.is_weekend").alias("is_weekend"),
        F.col("_c.country").alias("country"), F.col("_c.region").alias("region"),
        F.col("_p.brand_name").alias("brand_name"),
        F.col("_p.category_name").alias("category_name"),
    )


def orphan_order_lines(items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose product or customer has no dimension row (a null id never matches)."""
    known_products = (products.where(F.col("product_id").isNotNull()).select("product_id")
                      .distinct().withColumn("_has_product", F.lit(True)))
    known_customers = (customers.where(F.col("customer_id").isNotNull()).select("customer_id")
                       .distinct().withColumn("_has_customer", F.lit(True)))
    joined = (items.select("transaction_id", "seq_no", "product_id", "customer_id")
              .join(stored_lookup(known_products), "product_id", "left")
              .join(stored_lookup(known_customers), "customer_id", "left"))
    no_product = F.col("_has_product").isNull()
    no_customer = F.col("_has_customer").isNull()
    missing = (F.when(no_product & no_customer, F.lit("both"))
               .when(no_product, F.lit("product")).when(no_customer, F.lit("customer")))
    return joined.where(no_product | no_customer).select(
        "transaction_id", "seq_no", "product_id", "customer_id", missing.alias("missing"))
