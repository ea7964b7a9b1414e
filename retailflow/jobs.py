"""Runnable jobs: each takes a Spark session and the folder of raw feed tables.

Every function returns a DataFrame (lazily planned) over the whole of the
given tables. Jobs that maintain stored tables (ingestion, upserts, summary
refresh, streams) keep their state in a fresh folder under the cluster's
``spark.checkpoint.dir`` and return the resulting table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import parsing
from retailflow.operators import profiling, sketches
from retailflow.plans import (basket, cross_filter, customers, dimensions, facts, fulfilment, identity, lifecycle, measures,
                              quality, rebuild, star, summary)
from retailflow.plans.layers import Layers
from retailflow.session import ensure_utc, scratch_root
from retailflow.sources.bronze import BRONZE_SPECS
from retailflow.sources.feeds import feed_path, read_feed
from retailflow.sources.store import TableStore, month_partition
from retailflow.streaming import live
from retailflow.streaming.incremental import FLOWS, FactChain

log = logging.getLogger(__name__)


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir)


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace the snapshot table ``name`` (keeping columns of earlier snapshots) and read it.

    The table lives in a fresh folder under the checkpoint directory; reading
    it back gives every reader the same stored load time.
    """
    store = TableStore(spark, scratch_root(spark, "snapshots"))
    return store.write_snapshot(name, df)


# Bronze ------------------------------------------------------------------------

def _bronze_dimension(spark, data_dir, name) -> DataFrame:
    return _written(spark, f"brz_{name}", _layers(spark, data_dir).bronze_dimension(name))


def bronze_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_dimension(spark, data_dir, "brands")


def bronze_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_dimension(spark, data_dir, "categories")


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_dimension(spark, data_dir, "customers")


def bronze_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_dimension(spark, data_dir, "calendar_days")


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_dimension(spark, data_dir, "products")


def _chain(spark: SparkSession, data_dir: str, feed: str, keep: str = "first") -> FactChain:
    """A fact chain that has taken the feed's landed files into bronze, each once."""
    ensure_utc(spark)
    chain = FactChain(spark, scratch_root(spark, "facts"), keep)
    chain.ingest(feed, feed_path(data_dir, feed))
    return chain


def _bronze_fact(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    chain = _chain(spark, data_dir, feed)
    return spark.read.parquet(chain.bronze_dir(feed)).select(*BRONZE_SPECS[feed].output_columns())


def bronze_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_fact(spark, data_dir, "order_items")


def bronze_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_fact(spark, data_dir, "order_returns")


def bronze_order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_fact(spark, data_dir, "order_shipments")


# Silver ------------------------------------------------------------------------

def _silver_fact(spark: SparkSession, data_dir: str, feed: str, columns: list[str],
                 keep: str = "first") -> DataFrame:
    """Upsert the new bronze rows into the keyed silver table (change log first) and read it."""
    chain = _chain(spark, data_dir, feed, keep)
    chain.refine(feed)
    return chain.store.read(FLOWS[feed].silver).select(*columns)


def silver_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "slv_brands", _layers(spark, data_dir).silver_brands)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "slv_category", _layers(spark, data_dir).silver_categories)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "slv_products", _layers(spark, data_dir).silver_products)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed customers; a warning in the log tells how many rows had no id and were dropped."""
    dropped = dimensions.dropped_customer_rows(_layers(spark, data_dir).bronze_dimension("customers")).first()[0]
    if dropped:
        log.warning("%d customer rows without an id were dropped", dropped)
    return _written(spark, "slv_customers", _layers(spark, data_dir).silver_customers)


def silver_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "slv_calendar", _layers(spark, data_dir).silver_calendar)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_fact(spark, data_dir, "order_items", facts.SILVER_ORDER_ITEMS_COLUMNS)


def silver_order_items_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_fact(spark, data_dir, "order_items", facts.SILVER_ORDER_ITEMS_COLUMNS, "last")


def silver_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_fact(spark, data_dir, "order_returns", facts.SILVER_RETURNS_COLUMNS)


def silver_order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_fact(spark, data_dir, "order_shipments", facts.SILVER_SHIPMENTS_COLUMNS)


# Gold --------------------------------------------------------------------------

def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "gld_dim_products", _layers(spark, data_dir).dim_products)


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "gld_dim_customers", _layers(spark, data_dir).dim_customers)


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, "gld_dim_date", _layers(spark, data_dir).dim_date)


def _gold_fact(spark: SparkSession, data_dir: str, feed: str, columns: list[str]) -> DataFrame:
    """Upsert the changes of silver into the gold fact and read it."""
    chain = _chain(spark, data_dir, feed)
    chain.refine(feed)
    chain.propagate(feed)
    return chain.store.read(FLOWS[feed].gold).select(*columns)


def gold_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_fact(spark, data_dir, "order_items", facts.GOLD_ORDER_ITEMS_COLUMNS)


def gold_fact_order_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_fact(spark, data_dir, "order_returns", facts.GOLD_RETURNS_COLUMNS)


def gold_fact_order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold_fact(spark, data_dir, "order_shipments", facts.GOLD_SHIPMENTS_COLUMNS)


def daily_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary table, laid out by date so that readers of a period skip the rest."""
    store = TableStore(spark, scratch_root(spark, "daily-summary"))
    return store.write_clustered("daily_orders_summary", summary.daily_totals(_layers(spark, data_dir).order_items), ["date_id"])


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.high_water_mark(_layers(spark, data_dir).order_items)


# Measures ----------------------------------------------------------------------

def total_sales_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.total_sales_by_currency(_layers(spark, data_dir).order_items)


def units_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.units_sold(_layers(spark, data_dir).order_items)


def total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.total_customers(_layers(spark, data_dir).dim_customers)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.repeat_customer_rate(_layers(spark, data_dir).order_items)


def channel_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.channel_split(_layers(spark, data_dir).order_items)


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.top_brands(layers.order_items, layers.dim_products)


def customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.customers_by_region(_layers(spark, data_dir).dim_customers)


def average_order_value_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.average_order_value_by_channel(_layers(spark, data_dir).order_items)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.basket_size_distribution(_layers(spark, data_dir).order_items)


def coupon_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.coupon_effect(_layers(spark, data_dir).order_items)


def weekend_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.weekend_sales_share(_layers(spark, data_dir).order_items)


def hourly_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.hourly_order_profile(_layers(spark, data_dir).order_items)


def cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.cumulative_sales(_layers(spark, data_dir).order_items)


def sales_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.sales_moving_average_7d(_layers(spark, data_dir).order_items)


def week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.week_over_week_growth(_layers(spark, data_dir).order_items)


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.monthly_sales_by_category(layers.order_items, layers.dim_products)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.top_products_per_category(layers.order_items, layers.dim_products)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.product_price_history(_layers(spark, data_dir).silver_order_items("first"))


def sales_by_region_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.sales_by_region_and_channel(layers.order_items, layers.dim_customers)


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.sales_star(layers.order_items, layers.dim_date, layers.dim_customers,
                               layers.dim_products)


# Returns and shipments ---------------------------------------------------------

def return_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.return_rate_by_carrier(layers.order_shipments, layers.order_returns)


def return_rate_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.return_rate_by_brand(layers.order_items, layers.order_returns,
                                           layers.dim_products)


def return_reasons_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.return_reasons_breakdown(_layers(spark, data_dir).order_returns)


def late_return_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.late_return_share_by_month(_layers(spark, data_dir).order_returns)


def days_to_return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.days_to_return_distribution(_layers(spark, data_dir).order_returns)


def carrier_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.carrier_mix_by_region(layers.order_shipments, layers.order_items,
                                            layers.dim_customers)


def multi_shipment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfilment.multi_shipment_orders(_layers(spark, data_dir).order_shipments)


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.unshipped_orders(layers.order_items, layers.order_shipments)


def orphan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.orphan_returns(layers.order_returns, layers.order_items)


def returns_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return fulfilment.returns_with_customers(layers.order_returns, layers.order_items,
                                             layers.dim_customers)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return measures.orphan_order_lines(layers.order_items, layers.dim_products,
                                       layers.dim_customers)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return lifecycle.order_lifecycle(layers.order_items, layers.order_shipments, layers.order_returns)


# Dashboard ---------------------------------------------------------------------

def _stored_gold(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return star.store_gold(_layers(spark, data_dir), TableStore(spark, scratch_root(spark, "gold")), names)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gold tables once, then fill every dashboard tile from them."""
    return star.dashboard_tiles(_stored_gold(
        spark, data_dir, ["gold_fact_order_items", "gold_dim_customers", "gold_dim_products"]))


def check_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether dimension keys are unique and the facts' keys are found in them."""
    names = dict.fromkeys(name for fact, dimension, _ in star.RELATIONSHIPS for name in (fact, dimension))
    return star.check_star_schema(_stored_gold(spark, data_dir, list(names)))


# Customers ---------------------------------------------------------------------

def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_lifetime_value(_layers(spark, data_dir).order_items)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.cohort_retention(_layers(spark, data_dir).order_items)


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers(_layers(spark, data_dir).order_items)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(_layers(spark, data_dir).order_items)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, "customers").where(F.col("customer_id").isNotNull())
    return identity.identity_clusters(raw)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's scattered records, online orders, returns and shop purchases in one row."""
    layers = _layers(spark, data_dir)
    purchases = spark.read.parquet(feed_path(data_dir, "store_purchases"))
    return identity.people(customer_identity_clusters(spark, data_dir), layers.dim_customers, layers.order_items,
                           layers.order_returns, purchases)


def dashboard_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures under every mix of dashboard filters, answered from one stored table."""
    layers = _layers(spark, data_dir)
    cells = _written(spark, "dashboard_cells", cross_filter.filter_cells(layers.order_items, layers.dim_customers))
    return cross_filter.every_mix(cells)


# Data quality ------------------------------------------------------------------

def table_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape_report(spark, data_dir)


def null_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts_report(spark, data_dir)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys_report(spark, data_dir)


def distinct_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_values_report(spark, data_dir)


def value_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_range_report(spark, data_dir)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_violations(spark, data_dir)


def quality_scorecard_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scorecard_by_file(_layers(spark, data_dir).bronze_order_items)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals_report(read_feed(spark, data_dir, "order_items"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_drift_report(spark, data_dir)


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.infer_feed_schema(spark, data_dir, "order_items")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ingest_audit(read_feed(spark, data_dir, "order_items"))


def unmapped_customer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmapped_customer_places(_layers(spark, data_dir).dim_customers)


def brand_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = _layers(spark, data_dir)
    return quality.brand_category_mismatch(layers.silver_products, layers.silver_brands)


# Approximate and sampled -------------------------------------------------------

def approx_daily_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, "order_items")
    dated = raw.select(parsing.as_date("dt").alias("order_date"), "customer_id").where(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    return sketches.approx_distinct(["order_date"], "customer_id", "approx_customers", dated)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _layers(spark, data_dir).order_items
    orders = items.where(F.col("transaction_id").isNotNull()).groupBy(
        "transaction_id", F.col("unit_price_currency").alias("currency")).agg(
        F.sum("net_amount").cast("double").alias("value")).where(F.col("value").isNotNull())
    q = sketches.approx_quantiles(orders, ["currency"], "value", [0.5, 0.9])
    return q.select("currency", F.col("n").alias("orders"), F.col("q0").alias("p50"),
                    F.col("q1").alias("p90"))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_feed(spark, data_dir, "order_items")
    return sketches.heavy_hitters(raw, "product_id", 0.01, "est_lines")


def stratified_order_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    items = _layers(spark, data_dir).order_items
    chosen = sketches.bernoulli_by_key(items, "transaction_id", fraction, seed)
    return chosen.select("transaction_id", "seq_no", "unit_price_currency", "net_amount")


def product_pairs_bought_together(spark: SparkSession, data_dir: str,
                                  min_baskets: int = 20) -> DataFrame:
    return basket.product_pairs(_layers(spark, data_dir).order_items, min_baskets)


def frequent_itemsets(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    return basket.product_itemsets(_layers(spark, data_dir).order_items, min_share)


# Incremental maintenance -------------------------------------------------------

CHANGE_FEED_SPLIT = "2025-10-01 00:00:00"
REFRESH_SPLIT = "2025-12-15 00:00:00"


def order_items_change_feed(spark: SparkSession, data_dir: str,
                            split: str = CHANGE_FEED_SPLIT) -> DataFrame:
    """Change log of two last-wins silver upserts: lines landed before ``split``, then the rest.

    Each batch's change set is written before the silver table is updated.
    """
    store = TableStore(spark, scratch_root(spark, "change-feed"))
    bronze = _layers(spark, data_dir).bronze_order_items
    cut = F.lit(split).cast("timestamp")
    for batch_id, landed in enumerate([F.col("arrival") < cut, F.col("arrival") >= cut]):
        rows = facts.silver_order_items(bronze.where(landed), keep="last")
        store.upsert("slv_order_items", rows, facts.ORDER_ITEM_KEYS, batch_id,
                     month_partition("dt"))
    cols = [c for c in facts.SILVER_ORDER_ITEMS_COLUMNS if c != "processed_time"]
    return store.read_changes("slv_order_items").select(
        *cols, "_change_type", F.col("_batch_id").cast("bigint"))


def backfill_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after the survivor rule of order lines changed from first to latest arrival.

    Landed files are taken once; both builds read the stored bronze rows.
    """
    chain = _chain(spark, data_dir, "order_items")
    chain.rederive_order_items("first")
    return chain.rederive_order_items("last").select(*summary.SUMMARY_COLUMNS)


def _refreshed_summary(spark: SparkSession, data_dir: str, split: str) -> tuple[DataFrame, DataFrame]:
    """The stored summary of lines landed before ``split`` after its refresh, and all silver lines.

    Silver is built once: the first arrival of a line that landed before ``split``
    stays it after. The refresh reads the months of its window only.
    """
    store = TableStore(spark, scratch_root(spark, "summary-refresh"))
    silver = store.replace("slv_order_items", facts.silver_order_items(
        _layers(spark, data_dir).bronze_order_items, keep_arrival=True), month_partition("dt"))
    before = facts.gold_fact_order_items(silver.where(F.col("arrival") < F.lit(split).cast("timestamp")))
    refreshed = store.replace("daily_orders_summary", summary.daily_totals(before), summary.summary_month())
    latest = silver.agg(F.max("dt")).first()[0]
    if latest is not None:
        lines = store.read_months("slv_order_items", latest - dt.timedelta(days=summary.REFRESH_DAYS))
        window = summary.trailing_window(facts.gold_fact_order_items(lines), latest)
        store.upsert("daily_orders_summary", summary.daily_totals(window), summary.SUMMARY_KEYS, 1, summary.summary_month())
        refreshed = store.read("daily_orders_summary")
    return refreshed.select(*summary.SUMMARY_COLUMNS), silver


def refresh_daily_summary(spark: SparkSession, data_dir: str,
                          split: str = REFRESH_SPLIT) -> DataFrame:
    """Summary of the lines landed before ``split``, refreshed after all lines landed."""
    return _refreshed_summary(spark, data_dir, split)[0]


def stale_summary_groups(spark: SparkSession, data_dir: str,
                         split: str = REFRESH_SPLIT) -> DataFrame:
    refreshed, silver = _refreshed_summary(spark, data_dir, split)
    return summary.stale_groups(refreshed, summary.daily_totals(facts.gold_fact_order_items(silver)))


def full_refresh_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every bronze, silver and gold table and the summary, in order.

    Returns each written table with its row count.
    """
    store = TableStore(spark, scratch_root(spark, "full-refresh"))
    return rebuild.full_refresh(spark, data_dir, store)


def stream_hourly_units_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly units with the 48-hour lateness rule, streamed from the landed files in landing order."""
    root = scratch_root(spark, "hourly-units")
    return live.accepted_hours(live.run_hourly_units(spark, feed_path(data_dir, "order_items"), root))
