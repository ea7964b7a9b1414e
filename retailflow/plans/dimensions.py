"""Dimension snapshots: silver cleansing and gold star-schema dimensions.

Dimensions are rebuilt in full from each landing snapshot. Inputs are raw
feed rows (text plus ``source_file``); ``ingested_at`` is the load time of
the run, one value for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import calendar as cal
from retailflow.functions import parsing as p
from retailflow.functions import text as t
from retailflow.operators.dedupe import keep_first
from retailflow.plans import rules

NOT_AVAILABLE = "Not Available"


def _load_time(ingested_at: Column | None) -> Column:
    return (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at")


def bronze_snapshot(raw: DataFrame, columns: list[str], ingested_at: Column | None = None) -> DataFrame:
    """Feed rows as text with lineage: ``_source_file`` and ``ingested_at``."""
    return raw.select(*columns, F.col("source_file").alias("_source_file"), _load_time(ingested_at))


def silver_brands(brands: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One row per normalised brand code.

    Codes keep only ASCII letters and digits and are upper-cased, so
    ``#acme`` and ``AC-ME!`` are one brand. Long category names become codes.
    """
    cleaned = brands.select(
        F.upper(t.alnum_only("brand_code")).alias("brand_code"),
        t.trimmed("brand_name").alias("brand_name"),
        t.remap(F.upper("category_code"), rules.CATEGORY_CODE_FIXES).alias("category_code"),
        F.col("source_file").alias("_source_file"),
    )
    one = keep_first(cleaned, ["brand_code"], ["_source_file", "brand_name", "category_code"])
    return one.select("brand_code", "brand_name", "category_code", "_source_file",
                      _load_time(ingested_at))


def silver_categories(categories: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One row per upper-cased category code (``bks`` and ``BKS`` are one)."""
    cleaned = categories.select(
        F.upper("category_code").alias("category_code"),
        "category_name",
        F.col("source_file").alias("_source_file"),
    )
    one = keep_first(cleaned, ["category_code"], ["_source_file", "category_name"])
    return one.select("category_code", "category_name", "_source_file", _load_time(ingested_at))


def silver_products(products: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Typed product attributes; one row per input row (ids are not deduplicated)."""
    return products.select(
        "product_id",
        "sku",
        F.upper("category_code").alias("category_code"),
        F.upper("brand_code").alias("brand_code"),
        "color",
        "size",
        t.remap("material", rules.MATERIAL_FIXES).alias("material"),
        p.parse_grams("weight_grams").alias("weight_grams"),
        p.parse_decimal_comma("length_cm").alias("length_cm"),
        p.parse_decimal_comma("width_cm").alias("width_cm"),
        p.parse_decimal_comma("height_cm").alias("height_cm"),
        p.magnitude("rating_count", default=0).alias("rating_count"),
        F.col("source_file").alias("_source_file"),
        _load_time(ingested_at),
    )


def silver_customers(customers: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Customers with an id; a missing phone reads ``Not Available``. No dedupe."""
    return customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.coalesce("phone", F.lit(NOT_AVAILABLE)).alias("phone"),
        "country_code",
        "country",
        "state",
        F.col("source_file").alias("_source_file"),
        _load_time(ingested_at),
    )


def dropped_customer_rows(customers: DataFrame) -> DataFrame:
    """How many raw customer rows the silver step drops for having no id (one row)."""
    return customers.agg(F.count_if(F.col("customer_id").isNull()).alias("dropped_null_ids"))


def silver_calendar(calendar_days: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """One row per date text, typed, with title-cased days and period labels."""
    one = keep_first(calendar_days, ["date"], ["day_name", "week_of_year", "year", "quarter"])
    year = p.as_int("year")
    return one.select(
        p.as_date("date").alias("date"),
        year.alias("year"),
        t.title_case("day_name").alias("day_name"),
        t.period_label("Q", p.as_int("quarter"), year).alias("quarter"),
        t.period_label("W", p.magnitude("week_of_year"), year).alias("week"),
        F.col("source_file").alias("_source_file"),
        _load_time(ingested_at),
    )


def brand_categories(brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Each brand paired with its category's name; brands of unknown categories drop out."""
    return brands.select("brand_code", "brand_name", "category_code").join(
        categories.select("category_code", "category_name"), "category_code", "inner"
    ).select("brand_code", "brand_name", "category_name")


def gold_dim_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Silver products with brand and category names; never drops or multiplies products.

    The category name is the brand's category, which may differ from the
    product's own ``category_code``; both are reported side by side.
    Brand and category snapshots are one row per code, and AQE turns the
    join into a broadcast once it has measured that side.
    """
    pairs = brand_categories(brands, categories)
    joined = products.join(pairs, "brand_code", "left")
    return joined.select(
        "product_id", "sku", "category_code",
        t.or_default("category_name", NOT_AVAILABLE).alias("category_name"),
        "brand_code",
        t.or_default("brand_name", NOT_AVAILABLE).alias("brand_name"),
        "color", "size", "material", "weight_grams", "length_cm", "width_cm", "height_cm",
        "rating_count", "_source_file", "ingested_at",
    )


def gold_dim_customers(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Silver customers with a sales region from an exact (country, state) lookup.

    The lookup is a fixed table of a few dozen rows, so it is broadcast.
    No match, or a null part, gives ``other``.
    """
    joined = customers.join(F.broadcast(regions), ["country", "state"], "left")
    return joined.select(
        "customer_id", "phone", "country_code", "country", "state",
        F.coalesce("region", F.lit(rules.UNMAPPED_REGION)).alias("region"),
        "_source_file", "ingested_at",
    )


def gold_dim_date(calendar: DataFrame) -> DataFrame:
    """Date dimension: ``yyyyMMdd`` key, month name and weekend flag from the day name."""
    return calendar.select(
        cal.date_key("date").alias("date_id"),
        "date",
        "year",
        cal.month_name("date").alias("month_name"),
        "day_name",
        cal.weekend_flag(F.col("day_name")).alias("is_weekend"),
        "quarter",
        "week",
        "_source_file",
        "ingested_at",
    )
