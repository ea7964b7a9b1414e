"""Wiring of the medallion layers as lazy DataFrame plans over one feed folder.

``Layers`` builds each table's plan from the raw feeds on first use, with one
load time shared by all tables of the run. Nothing is cached or collected:
every accessor returns a plan that Catalyst optimises together with the
query that uses it, so unused columns are never read.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.plans import dimensions as dim
from retailflow.plans import facts
from retailflow.plans.rules import region_lookup
from retailflow.sources.bronze import (ORDER_ITEMS_BRONZE, ORDER_RETURNS_BRONZE,
                                       ORDER_SHIPMENTS_BRONZE, type_with_rescue)
from retailflow.sources.feeds import read_feed


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, run_time: Column | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_time = run_time if run_time is not None else F.lit(dt.datetime.now(dt.timezone.utc))

    def raw(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    # Bronze -------------------------------------------------------------------
    def bronze_dimension(self, name: str) -> DataFrame:
        raw = self.raw(name)
        cols = [c for c in raw.columns if c != "source_file"]
        return dim.bronze_snapshot(raw, cols, self.run_time)

    def _bronze_fact(self, name, spec) -> DataFrame:
        """Bronze rows plus the landing time of their file as ``arrival``."""
        return type_with_rescue(self.raw(name), spec, self.run_time, keep=("file_time",)) \
            .withColumnRenamed("file_time", "arrival")

    @cached_property
    def bronze_order_items(self) -> DataFrame:
        return self._bronze_fact("order_items", ORDER_ITEMS_BRONZE)

    @cached_property
    def bronze_order_returns(self) -> DataFrame:
        return self._bronze_fact("order_returns", ORDER_RETURNS_BRONZE)

    @cached_property
    def bronze_order_shipments(self) -> DataFrame:
        return self._bronze_fact("order_shipments", ORDER_SHIPMENTS_BRONZE)

    # Silver -------------------------------------------------------------------
    @cached_property
    def silver_brands(self) -> DataFrame:
        return dim.silver_brands(self.raw("brands"), self.run_time)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return dim.silver_categories(self.raw("categories"), self.run_time)

    @cached_property
    def silver_products(self) -> DataFrame:
        return dim.silver_products(self.raw("products"), self.run_time)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return dim.silver_customers(self.raw("customers"), self.run_time)

    @cached_property
    def silver_calendar(self) -> DataFrame:
        return dim.silver_calendar(self.raw("calendar_days"), self.run_time)

    def silver_order_items(self, keep: str = "first") -> DataFrame:
        return facts.silver_order_items(self.bronze_order_items, keep, self.run_time)

    @cached_property
    def silver_order_returns(self) -> DataFrame:
        return facts.silver_order_returns(self.bronze_order_returns, self.run_time)

    @cached_property
    def silver_order_shipments(self) -> DataFrame:
        return facts.silver_order_shipments(self.bronze_order_shipments, self.run_time)

    # Gold ---------------------------------------------------------------------
    @cached_property
    def dim_products(self) -> DataFrame:
        return dim.gold_dim_products(self.silver_products, self.silver_brands,
                                     self.silver_categories)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim.gold_dim_customers(self.silver_customers, region_lookup(self.spark))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim.gold_dim_date(self.silver_calendar)

    @cached_property
    def order_items(self) -> DataFrame:
        return facts.gold_fact_order_items(self.silver_order_items("first"))

    @cached_property
    def order_returns(self) -> DataFrame:
        return facts.gold_fact_order_returns(self.silver_order_returns)

    @cached_property
    def order_shipments(self) -> DataFrame:
        return facts.gold_fact_order_shipments(self.silver_order_shipments)
