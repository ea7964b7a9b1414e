"""Data-quality reports over the raw feeds and the cleansed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import parsing as p
from retailflow.functions import text as t
from retailflow.operators import profiling
from retailflow.operators.dedupe import keep_one
from retailflow.plans import facts, rules
from retailflow.sources.feeds import FEEDS, read_raw
from retailflow.sources.schema_registry import common_type


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda x, y: x.unionByName(y), frames)


def table_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profiling.table_shape(read_raw(spark, data_dir, n), n) for n in FEEDS])


def null_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([profiling.null_counts(read_raw(spark, data_dir, n), n) for n in FEEDS])


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys seen in two or more raw rows, compared as exact text."""
    frames = []
    for name, feed in FEEDS.items():
        df = read_raw(spark, data_dir, name)
        keys = list(feed.keys)
        cond = reduce(lambda x, y: x & y, [F.col(k).isNotNull() for k in keys])
        counted = df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(counted.where(F.col("occurrences") > 1).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.col(k) for k in keys]).alias("key_value"),
            "occurrences"))
    return _union(frames)


# Coded columns and the silver rule that cleanses each.
CODED_COLUMNS = [
    ("order_items", "channel", lambda c: t.remap(c, rules.CHANNEL_NAMES)),
    ("order_items", "coupon_code", t.lower_code),
    ("order_items", "unit_price_currency", None),
    ("order_returns", "reason", lambda c: t.upper_code(c, trim=True)),
    ("order_shipments", "carrier", lambda c: t.upper_code(c, trim=True)),
    ("products", "material", lambda c: t.remap(c, rules.MATERIAL_FIXES)),
    ("categories", "category_code", F.upper),
]


def distinct_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for table, column, rule in CODED_COLUMNS:
        counts = profiling.value_counts(read_raw(spark, data_dir, table), column, rule)
        frames.append(counts.select(F.lit(table).alias("table_name"),
                                    F.lit(column).alias("column_name"), "raw_value",
                                    "cleaned_value", "row_count"))
    return _union(frames)


# Date and time columns of the fact feeds and how each is parsed.
TIME_COLUMNS = [
    ("order_items", "dt", p.as_date), ("order_items", "order_ts", p.as_timestamp),
    ("order_items", "file_time", None),
    ("order_returns", "order_dt", p.as_date), ("order_returns", "return_ts", p.as_timestamp),
    ("order_returns", "file_time", None),
    ("order_shipments", "order_dt", p.as_date), ("order_shipments", "file_time", None),
]


def value_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for table, column, parse in TIME_COLUMNS:
        df = read_raw(spark, data_dir, table)
        parsed = parse(F.col(column)) if parse else F.col(column).cast("timestamp")
        frames.append(profiling.value_range(df, table, column, parsed))
    return _union(frames)


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = read_raw(spark, data_dir, "customers")
    products = read_raw(spark, data_dir, "products")
    negative = F.when(F.col("rating_count").rlike(p.INTEGER_SHAPE),
                      F.col("rating_count").try_cast("decimal(38,0)")) < 0

    def rule(df, table, name, cond, id_col):
        return df.where(cond).select(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                                     F.col(id_col).alias("row_id"), "source_file")

    return _union([
        rule(customers, "customers", "null_customer_id", F.col("customer_id").isNull(),
             "customer_id"),
        rule(customers, "customers", "null_phone", F.col("phone").isNull(), "customer_id"),
        rule(products, "products", "negative_rating_count", F.coalesce(negative, F.lit(False)),
             "product_id"),
    ])


def late_arrivals_report(order_items: DataFrame) -> DataFrame:
    """Lines that landed more than a day after their order date, per landing date."""
    landed = F.to_date("file_time")
    lateness = F.datediff(landed, p.as_date("dt"))
    late = order_items.select(landed.alias("landed_date"), lateness.alias("lateness")).where(
        F.col("lateness") > 1)
    return late.groupBy("landed_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max("lateness").cast("int").alias("max_lateness_days"),
        F.count_if(F.col("lateness") > 30).alias("over_30_rows"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each feed column first and last carried values, and in how many files.

    Rows are first reduced to one per landing file, so the per-column
    distinct counts run over files, not lines.
    """
    raw = read_raw(spark, data_dir, "order_items")
    cols = [c for c in raw.columns if c not in ("source_file", "file_time")]
    ft = F.col("file_time").cast("timestamp")
    per_file = raw.groupBy("source_file").agg(*[
        agg for i, c in enumerate(cols) for agg in (
            F.min(F.when(F.col(c).isNotNull(), ft)).alias(f"lo{i}"),
            F.max(F.when(F.col(c).isNotNull(), ft)).alias(f"hi{i}"),
        )
    ])
    overall = per_file.agg(
        F.count(F.lit(1)).alias("_files"),
        *[agg for i, _ in enumerate(cols) for agg in (
            F.min(f"lo{i}").alias(f"first{i}"), F.max(f"hi{i}").alias(f"last{i}"),
            F.count(f"lo{i}").alias(f"files{i}"))])
    out = profiling.unpivot(overall, [(c, [f"first{i}", f"last{i}", f"files{i}"])
                                      for i, c in enumerate(cols)],
                            ["column_name", "first_file_time", "last_file_time",
                             "files_with_values"], keep=["_files"])
    return out.select("column_name", "first_file_time", "last_file_time", "files_with_values",
                      F.col("_files").alias("total_files"))


FIRST_RUN_FILES = 30


def infer_feed_schema(spark: SparkSession, data_dir: str, name: str = "order_items",
                      first_files: int = FIRST_RUN_FILES) -> DataFrame:
    """Column types inferred from the first landed files of a feed.

    Each non-null value votes for the narrowest type it fits exactly (no
    trimming); a column takes the first type every value fits.
    """
    raw = read_raw(spark, data_dir, name)
    cutoff = (raw.select("file_time").distinct().orderBy("file_time").limit(first_files)
              .agg(F.max("file_time")).first()[0])
    sample = raw.where(F.col("file_time") <= F.lit(cutoff)) if cutoff is not None else raw.limit(0)
    cols = [c for c in raw.columns if c not in ("source_file", "file_time")]
    long = profiling.unpivot(
        sample.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(cols)]),
        [(c, [f"c{i}"]) for i, c in enumerate(cols)], ["column_name", "value"])
    types = long.where("value IS NOT NULL").groupBy("column_name").agg(
        common_type(F.col("value"), whole_as_double=False).alias("inferred_type"))
    position = F.element_at(F.create_map(*[x for i, c in enumerate(cols)
                                           for x in (F.lit(c), F.lit(i + 1))]),
                            F.col("column_name"))
    return types.select("column_name", "inferred_type",
                        position.cast("int").alias("position"))


def quality_scorecard_by_file(bronze_items: DataFrame) -> DataFrame:
    """Per landing file: rows, unparsable rows, rows missing references and dropped repeats."""
    failed = reduce(lambda x, y: x | y, [
        p.failed("quantity", p.parse_quantity("quantity")),
        p.failed("unit_price", p.parse_money("unit_price")),
        p.failed("discount_pct", p.parse_percent("discount_pct")),
        F.get_json_object("_rescued_data", "$.tax_amount").isNotNull(),
        F.get_json_object("_rescued_data", "$.dt").isNotNull(),
        F.get_json_object("_rescued_data", "$.order_ts").isNotNull(),
    ])
    per_file = bronze_items.groupBy("source_file").agg(
        F.min("arrival").alias("file_time"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(failed).alias("unparsable_rows"),
        F.count_if(F.col("customer_id").isNull() | F.col("product_id").isNull())
        .alias("missing_ref_rows"),
    )
    # Landing time and file come first in the survivor order, so they alone tell the survivor's file.
    survivors = keep_one(bronze_items.select(*facts.ORDER_ITEM_KEYS, "arrival", "source_file"), facts.ORDER_ITEM_KEYS,
                         facts.order_item_survivor_order("first")[:2])
    kept = survivors.groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    joined = per_file.join(kept, "source_file", "left")
    return joined.select(
        "source_file", "file_time", "row_count", "unparsable_rows", "missing_ref_rows",
        (F.col("row_count") - F.coalesce("_kept", F.lit(0))).alias("dropped_repeat_rows"))


def unmapped_customer_places(customers: DataFrame) -> DataFrame:
    """Country and state pairs whose customers fall back to the unmapped region."""
    return customers.where(F.col("region") == rules.UNMAPPED_REGION).groupBy(
        "country", "state").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("rows"),
    )


def brand_category_mismatch(products: DataFrame, brands: DataFrame) -> DataFrame:
    """Products whose own category differs from their brand's category (null-safe)."""
    b = brands.where(F.col("brand_code").isNotNull()).select(
        "brand_code", F.col("category_code").alias("brand_category_code"))
    joined = products.where(F.col("brand_code").isNotNull()).join(b, "brand_code", "inner")
    return joined.where(~F.col("category_code").eqNullSafe(F.col("brand_category_code"))).select(
        "product_id", "brand_code", F.col("category_code").alias("product_category_code"),
        "brand_category_code")
