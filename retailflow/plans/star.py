"""Gold tables stored once: built in one go, then read by name, checked and shown.

A dashboard reads these tables many times between builds, so no figure here
goes back to bronze or silver.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.plans import measures, summary
from retailflow.plans.layers import Layers
from retailflow.sources.store import TableStore

# Fact table, dimension table and the key that joins them.
RELATIONSHIPS = [
    ("gold_fact_order_items", "gold_dim_date", "date_id"),
    ("gold_fact_order_items", "gold_dim_customers", "customer_id"),
    ("gold_fact_order_items", "gold_dim_products", "product_id"),
    ("gold_fact_order_returns", "gold_dim_date", "date_id"),
    ("gold_fact_order_shipments", "gold_dim_date", "date_id"),
    ("daily_orders_summary", "gold_dim_date", "date_id"),
]

# Tables laid out by the columns that dashboards filter on.
LAYOUTS = {"gold_fact_order_items": ["transaction_date", "customer_id", "product_id"], "daily_orders_summary": ["date_id"]}


def store_gold(layers: Layers, store: TableStore, names: Iterable[str]) -> dict[str, DataFrame]:
    """Write each named gold table once and return the stored tables.

    Each is also a temporary view of its name, for SQL. The summary is added
    up from the stored order lines, so it needs them among ``names``.
    """
    plans = {
        "gold_fact_order_items": lambda: layers.order_items,
        "gold_fact_order_returns": lambda: layers.order_returns,
        "gold_fact_order_shipments": lambda: layers.order_shipments,
        "gold_dim_products": lambda: layers.dim_products,
        "gold_dim_customers": lambda: layers.dim_customers,
        "gold_dim_date": lambda: layers.dim_date,
        "daily_orders_summary": lambda: summary.daily_totals(store.read("gold_fact_order_items")),
    }
    stored = {}
    for name in names:
        if name in LAYOUTS:
            stored[name] = store.write_clustered(name, plans[name](), LAYOUTS[name])
        else:
            stored[name] = store.write_snapshot(name, plans[name]())
        stored[name].createOrReplaceTempView(name)
    return stored


# Dashboard -----------------------------------------------------------------------

def _tiles(measure: DataFrame, figures: Mapping[str, str], item: str | None = None) -> DataFrame:
    """``(tile, currency, item, value)`` of a measure; ``figures`` maps tiles to its columns."""
    none = F.lit(None).cast("string")
    each = F.array(*[F.struct(F.lit(tile).alias("tile"), F.col(c).cast("double").alias("value"))
                     for tile, c in figures.items()])
    rows = measure.select((F.col("currency") if "currency" in measure.columns else none).alias("currency"),
                          (F.col(item) if item else none).alias("item"), F.inline(each))
    return rows.select("tile", "currency", "item", "value")


def dashboard_tiles(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Every figure of the sales dashboard, one row each, from the stored gold tables."""
    items, products = gold["gold_fact_order_items"], gold["gold_dim_products"]
    customers = gold["gold_dim_customers"]
    return reduce(DataFrame.unionByName, [
        _tiles(measures.total_sales_by_currency(items), {"total_sales": "total_sales"}),
        _tiles(measures.units_sold(items), {"units_sold": "units_sold"}),
        _tiles(measures.total_customers(customers), {"total_customers": "total_customers"}),
        _tiles(measures.repeat_customer_rate(items), {"repeat_rate": "repeat_rate"}),
        _tiles(measures.channel_split(items), {"channel_sales": "sales", "channel_share": "share"}, "channel"),
        _tiles(measures.top_brands(items, products), {"brand_sales": "sales"}, "brand_name"),
        _tiles(measures.customers_by_region(customers), {"region_customers": "customers"}, "region"),
    ])


# Validation ----------------------------------------------------------------------

def key_check(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """One row: how well a fact's key fits a dimension.

    Both sides are counted by key before they meet, so repeated dimension rows
    multiply nothing and a hot key reaches the join as one row.
    """
    used = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_used"))
    known = (dimension.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("_known")))

    def fact_rows(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("_used"))), F.lit(0))

    return used.join(known, key, "full").agg(
        F.count_if(F.col("_known") > 1).alias("repeated_keys"),
        fact_rows(F.lit(True)).alias("fact_rows"),
        fact_rows(F.col(key).isNull()).alias("null_key_rows"),
        fact_rows(F.col(key).isNotNull() & F.col("_known").isNull()).alias("unmatched_rows"),
    ).withColumn("is_one_to_many", F.col("repeated_keys") == 0)


def check_star_schema(gold: Mapping[str, DataFrame]) -> DataFrame:
    """One row for each relationship of the star schema, whether its tables have rows or not."""
    return reduce(DataFrame.unionByName, [
        key_check(gold[fact], gold[dimension], key).select(
            F.lit(fact).alias("fact_table"), F.lit(dimension).alias("dimension_table"),
            F.lit(key).alias("key_column"), "*")
        for fact, dimension, key in RELATIONSHIPS])
