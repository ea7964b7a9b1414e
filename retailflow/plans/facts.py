"""Fact chain: bronze rows -> silver (deduplicated, cleansed) -> gold measures.

Silver transforms take bronze-shaped rows (typed dates, times and tax, the
rest text) plus an ``arrival`` column, the landing time of each row's file,
which orders first-wins and last-wins survivors. Gold transforms take silver
rows and are pure projections, so they pipeline inside one codegen stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.functions import calendar as cal
from retailflow.functions import parsing as p
from retailflow.functions import text as t
from retailflow.operators.dedupe import asc, desc, keep_one
from retailflow.plans import rules

SILVER_ORDER_ITEMS_COLUMNS = [
    "order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
    "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel", "coupon_code",
    "source_file", "processed_time",
]
SILVER_RETURNS_COLUMNS = ["order_id", "order_dt", "return_ts", "reason", "source_file",
                          "processed_time"]
SILVER_SHIPMENTS_COLUMNS = ["shipment_id", "order_id", "order_dt", "carrier", "source_file",
                            "processed_time"]

GOLD_ORDER_ITEMS_COLUMNS = [
    "date_id", "transaction_date", "transaction_ts", "transaction_id", "customer_id", "seq_no",
    "product_id", "channel", "coupon_code", "coupon_flag", "unit_price_currency", "quantity",
    "unit_price", "gross_amount", "discount_percent", "discount_amount", "tax_amount",
    "net_amount",
]
GOLD_RETURNS_COLUMNS = ["date_id", "return_date", "order_date", "transaction_id", "reason",
                        "return_days", "within_policy", "is_late_return"]
GOLD_SHIPMENTS_COLUMNS = ["date_id", "shipment_id", "order_date", "transaction_id", "carrier",
                          "carrier_group", "order_day_name", "is_weekend"]

ORDER_ITEM_KEYS = ["order_id", "item_seq"]
RETURN_KEYS = ["order_id"]
SHIPMENT_KEYS = ["order_id", "shipment_id"]

_ITEM_PAYLOAD = ["quantity", "unit_price", "discount_pct", "tax_amount"]


def _now(processed_time: Column | None) -> Column:
    return (processed_time if processed_time is not None else F.current_timestamp())


def order_item_survivor_order(keep: str = "first"):
    """Survivor order of order lines: arrival, then file, then the line's values.

    ``first`` keeps the earliest arrival (later corrections are ignored);
    ``last`` keeps the latest, so corrections replace earlier versions.
    """
    cols = ["arrival", "source_file", *_ITEM_PAYLOAD]
    if keep == "first":
        return [asc(c) for c in cols]
    if keep == "last":
        return [desc(c) for c in cols]
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def _lineage(bronze: DataFrame, keep_arrival: bool) -> list:
    return ["arrival"] if keep_arrival and "arrival" in bronze.columns else []


# Bronze columns each silver table is built from. Deduplicating only these
# keeps rescued text and bronze lineage out of the shuffle.
_ITEM_INPUT = ["order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
               "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
               "coupon_code", "source_file", "arrival"]
_RETURN_INPUT = ["order_id", "order_dt", "return_ts", "reason", "source_file", "arrival"]
_SHIPMENT_INPUT = ["shipment_id", "order_id", "order_dt", "carrier", "source_file", "arrival"]


def _inputs(bronze: DataFrame, cols: list[str]) -> DataFrame:
    return bronze.select(*[c for c in cols if c in bronze.columns])


def cleanse_order_items(bronze: DataFrame, processed_time: Column | None = None,
                        keep_arrival: bool = False) -> DataFrame:
    """Typed, normalised order lines (no deduplication)."""
    return bronze.select(
        "order_id",
        "item_seq",
        "dt",
        "order_ts",
        "customer_id",
        "product_id",
        p.parse_quantity("quantity").alias("quantity"),
        "unit_price_currency",
        p.parse_money("unit_price").alias("unit_price"),
        p.parse_percent("discount_pct").alias("discount_pct"),
        "tax_amount",
        t.remap("channel", rules.CHANNEL_NAMES).alias("channel"),
        t.lower_code("coupon_code").alias("coupon_code"),
        "source_file",
        _now(processed_time).alias("processed_time"),
        *_lineage(bronze, keep_arrival),
    )


def silver_order_items(
    bronze: DataFrame, keep: str = "first", processed_time: Column | None = None,
    keep_arrival: bool = False,
) -> DataFrame:
    """One cleansed row per (order_id, item_seq); null keys compare equal."""
    one = keep_one(_inputs(bronze, _ITEM_INPUT), ORDER_ITEM_KEYS, order_item_survivor_order(keep))
    return cleanse_order_items(one, processed_time, keep_arrival)


def return_survivor_order():
    """Latest return time (null lowest), latest arrival, largest file, smallest reason."""
    return [desc("return_ts"), desc("arrival"), desc("source_file"), asc("reason")]


def cleanse_returns(bronze: DataFrame, processed_time: Column | None = None,
                    keep_arrival: bool = False) -> DataFrame:
    return bronze.select(
        "order_id", "order_dt", "return_ts",
        t.upper_code("reason", trim=True).alias("reason"),
        "source_file", _now(processed_time).alias("processed_time"),
        *_lineage(bronze, keep_arrival),
    )


def silver_order_returns(bronze: DataFrame, processed_time: Column | None = None,
                         keep_arrival: bool = False) -> DataFrame:
    """One row per order: its latest return wins."""
    one = keep_one(_inputs(bronze, _RETURN_INPUT), RETURN_KEYS, return_survivor_order())
    return cleanse_returns(one, processed_time, keep_arrival)


def shipment_survivor_order():
    return [asc("arrival"), asc("source_file"), asc("carrier")]


def cleanse_shipments(bronze: DataFrame, processed_time: Column | None = None,
                      keep_arrival: bool = False) -> DataFrame:
    return bronze.select(
        "shipment_id", "order_id", "order_dt",
        t.upper_code("carrier", trim=True).alias("carrier"),
        "source_file", _now(processed_time).alias("processed_time"),
        *_lineage(bronze, keep_arrival),
    )


def silver_order_shipments(bronze: DataFrame, processed_time: Column | None = None,
                           keep_arrival: bool = False) -> DataFrame:
    """One row per (order_id, shipment_id); first arrival wins."""
    one = keep_one(_inputs(bronze, _SHIPMENT_INPUT), SHIPMENT_KEYS, shipment_survivor_order())
    return cleanse_shipments(one, processed_time, keep_arrival)


def gold_fact_order_items(silver: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Order-line fact: gross, rounded-up discount, net, date key and coupon flag; ``also`` names columns to keep."""
    gross = a.gross_amount("quantity", "unit_price")
    discount = a.discount_amount(gross, F.col("discount_pct"))
    return silver.select(
        cal.date_key("dt").alias("date_id"),
        F.col("dt").alias("transaction_date"),
        F.col("order_ts").alias("transaction_ts"),
        F.col("order_id").alias("transaction_id"),
        "customer_id",
        F.col("item_seq").alias("seq_no"),
        "product_id",
        "channel",
        "coupon_code",
        a.coupon_flag("coupon_code").alias("coupon_flag"),
        "unit_price_currency",
        "quantity",
        "unit_price",
        gross.alias("gross_amount"),
        F.col("discount_pct").alias("discount_percent"),
        discount.alias("discount_amount"),
        "tax_amount",
        a.net_amount(gross, discount, F.col("tax_amount")).alias("net_amount"),
        *also,
    )


def gold_fact_order_returns(silver: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return fact dated by the order: days to return and policy flags; ``also`` names columns to keep."""
    days = cal.days_between("return_ts", "order_dt")
    within, late = a.return_flags(days)
    return silver.select(
        cal.date_key("order_dt").alias("date_id"),
        F.col("return_ts").alias("return_date"),
        F.col("order_dt").alias("order_date"),
        F.col("order_id").alias("transaction_id"),
        "reason",
        days.alias("return_days"),
        within.alias("within_policy"),
        late.alias("is_late_return"),
        *also,
    )


def gold_fact_order_shipments(silver: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Shipment fact: order weekday, weekend flag and carrier group; ``also`` names columns to keep."""
    day = cal.day_name("order_dt")
    return silver.select(
        cal.date_key("order_dt").alias("date_id"),
        "shipment_id",
        F.col("order_dt").alias("order_date"),
        F.col("order_id").alias("transaction_id"),
        "carrier",
        a.carrier_group("carrier").alias("carrier_group"),
        day.alias("order_day_name"),
        cal.weekend_flag(day).alias("is_weekend"),
        *also,
    )
