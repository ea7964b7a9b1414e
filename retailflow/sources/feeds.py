"""The eight raw retail feeds as they land.

Every feed field is text exactly as sent. Fact feeds also carry
``file_time``, when their landing file arrived; all feeds carry
``source_file``, the landing path a row came from. The readers select
columns explicitly so Parquet scans prune everything a job does not use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.session import ensure_utc


@dataclass(frozen=True)
class Feed:
    name: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    is_fact: bool = False

    @property
    def lineage(self) -> tuple[str, ...]:
        return ("source_file", "file_time") if self.is_fact else ("source_file",)


BRANDS = Feed("brands", ("brand_code", "brand_name", "category_code"), ("brand_code",))
CATEGORIES = Feed("categories", ("category_code", "category_name"), ("category_code",))
CALENDAR = Feed(
    "calendar_days", ("date", "year", "day_name", "quarter", "week_of_year"), ("date",)
)
PRODUCTS = Feed(
    "products",
    ("product_id", "sku", "category_code", "brand_code", "color", "size", "material",
     "weight_grams", "length_cm", "width_cm", "height_cm", "rating_count"),
    ("product_id",),
)
CUSTOMERS = Feed(
    "customers", ("customer_id", "phone", "country_code", "country", "state"), ("customer_id",)
)
ORDER_ITEMS = Feed(
    "order_items",
    ("order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
     "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
     "coupon_code", "gift_note"),
    ("order_id", "item_seq"),
    True,
)
ORDER_RETURNS = Feed(
    "order_returns", ("order_id", "order_dt", "return_ts", "reason"), ("order_id",), True
)
ORDER_SHIPMENTS = Feed(
    "order_shipments", ("shipment_id", "order_id", "order_dt", "carrier"),
    ("order_id", "shipment_id"), True,
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (BRANDS, CATEGORIES, CALENDAR, PRODUCTS, CUSTOMERS, ORDER_ITEMS, ORDER_RETURNS,
              ORDER_SHIPMENTS)
}
DIMENSION_FEEDS = ("brands", "categories", "calendar_days", "products", "customers")
FACT_FEEDS = ("order_items", "order_returns", "order_shipments")


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All rows of one raw feed; ``file_time`` is typed as a UTC timestamp.

    Columns the stored table lacks (a feed that has not yet sent a newer
    column) are added as nulls so downstream code sees one stable shape.
    """
    ensure_utc(spark)
    feed = FEEDS[name]
    df = spark.read.parquet(feed_path(data_dir, name))
    present = set(df.columns)
    cols = [
        F.col(c) if c in present else F.lit(None).cast("string").alias(c)
        for c in feed.columns
    ]
    cols.append(F.col("source_file"))
    if feed.is_fact:
        cols.append(F.col("file_time").cast("timestamp").alias("file_time"))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw feed with every stored column as it is, for profiling reports."""
    ensure_utc(spark)
    return spark.read.parquet(feed_path(data_dir, name))
