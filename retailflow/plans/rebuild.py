"""Full rebuild of the star schema from every landed feed, in dependency order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import dimensions as dim
from retailflow.plans import facts, summary
from retailflow.plans.layers import Layers
from retailflow.sources.bronze import BRONZE_SPECS
from retailflow.sources.feeds import DIMENSION_FEEDS
from retailflow.sources.store import TableStore, month_partition

BRONZE_DIMENSIONS = {"brands": "brz_brands", "categories": "brz_category",
                     "calendar_days": "brz_date", "products": "brz_products",
                     "customers": "brz_customers"}


def full_refresh(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Write bronze, silver and gold tables and the daily summary; report row counts.

    Dimensions are snapshots (replaced, columns of earlier snapshots kept);
    facts go through the same keyed upserts as incremental runs, as one batch.
    """
    layers = Layers(spark, data_dir)
    written: list[str] = []

    def snapshot(name, df):
        store.write_snapshot(name, df)
        written.append(name)

    for feed in DIMENSION_FEEDS:
        snapshot(BRONZE_DIMENSIONS[feed], layers.bronze_dimension(feed))
    snapshot("slv_brands", layers.silver_brands)
    snapshot("slv_category", layers.silver_categories)
    snapshot("slv_products", layers.silver_products)
    snapshot("slv_customers", layers.silver_customers)
    snapshot("slv_calendar", layers.silver_calendar)
    snapshot("gld_dim_products", layers.dim_products)
    snapshot("gld_dim_customers", layers.dim_customers)
    snapshot("gld_dim_date", layers.dim_date)

    fact_plan = [
        ("order_items", layers.bronze_order_items,
         lambda b: facts.silver_order_items(b, "first"), facts.ORDER_ITEM_KEYS, "dt",
         facts.gold_fact_order_items, ["transaction_id", "seq_no"]),
        ("order_returns", layers.bronze_order_returns, facts.silver_order_returns,
         facts.RETURN_KEYS, "order_dt", facts.gold_fact_order_returns, ["transaction_id"]),
        ("order_shipments", layers.bronze_order_shipments, facts.silver_order_shipments,
         facts.SHIPMENT_KEYS, "order_dt", facts.gold_fact_order_shipments,
         ["transaction_id", "shipment_id"]),
    ]
    for feed, bronze, to_silver, keys, date_col, to_gold, gold_keys in fact_plan:
        store.append(f"brz_{feed}", bronze.select(*BRONZE_SPECS[feed].output_columns(),
                                                  F.col("arrival").alias("file_time")), 0)
        written.append(f"brz_{feed}")
        silver_rows = to_silver(store.read(f"brz_{feed}").withColumnRenamed("file_time",
                                                                              "arrival"))
        store.upsert(f"slv_{feed}", silver_rows, keys, 0, month_partition(date_col))
        written.append(f"slv_{feed}")
        gold_rows = to_gold(store.read(f"slv_{feed}"))
        store.upsert(f"gld_fact_{feed}", gold_rows, gold_keys, 0,
                     month_partition("transaction_date" if feed == "order_items"
                                     else "order_date"), laid_out=True)
        written.append(f"gld_fact_{feed}")

    store.write_clustered("gld_fact_daily_orders_summary",
                          summary.daily_totals(store.read("gld_fact_order_items")), ["date_id"])
    written.append("gld_fact_daily_orders_summary")

    counts = [store.read(n).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in written]
    dropped = dim.dropped_customer_rows(layers.raw("customers")).select(
        F.lit("slv_customers dropped null ids").alias("table_name"),
        F.col("dropped_null_ids").alias("rows"))
    counts.append(dropped)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
