"""Dimension rows over time: each period in which a customer's attributes stayed the same.

A new snapshot of a dimension replaces the last one. The history keeps what it said:
where a customer lived when an order came in stays known after a move.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.upsert import null_safe_match
from retailflow.session import checkpoint_dir
from retailflow.sources.store import PART, TableStore

OPEN = "open"  # periods that still last; ended ones lie by the date they ended


def load_snapshot(store: TableStore, name: str, snapshot: DataFrame, key: str, tracked: Sequence[str],
                  valid_from: dt.date, load: int) -> DataFrame:
    """Bring a history table up to date with a snapshot, one row for each ``key``, and read it.

    Where a tracked column differs (nulls are equal), the period ends at ``valid_from``
    and a new one begins. Keys that the snapshot lacks stay as they are. ``load`` numbers
    the loads; the same snapshot again changes nothing. Only periods that still last are read.
    """
    checkpoint_dir(store.spark)
    day = F.lit(valid_from)
    rows = snapshot.where(F.col(key).isNotNull()).select(key, *tracked)
    opened = rows.select(*rows.columns, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    if store.exists(name):
        last = store.read_raw(name).where(F.col(PART) == OPEN).drop(PART)
        old = last.select(*[F.col(c).alias(f"_old_{c}") for c in last.columns])
        both = rows.join(old, F.col(key) == F.col(f"_old_{key}"), "left")
        same = null_safe_match(both, both, tracked, [f"_old_{c}" for c in tracked])
        moved = both.where(F.col(f"_old_{key}").isNull() | ~same).checkpoint()
        opened = moved.select(*rows.columns, day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                              F.col(f"_old_{key}").isNull().alias("is_first"), F.col("_old_valid_from"), F.col("_old_is_first"))
        # A snapshot that is corrected on its own day replaces the period that began on it.
        is_first = F.col("is_first") | (F.col("_old_is_first") & (F.col("_old_valid_from") == day))
        opened = opened.select(*last.columns[:-1], F.coalesce(is_first, F.lit(False)).alias("is_first"))
        ended = moved.where(F.col("_old_valid_from") < day).select(*[F.col(f"_old_{c}").alias(c) for c in last.columns])
        opened = opened.unionByName(ended.withColumn("valid_to", day))
    else:
        opened = opened.withColumn("is_first", F.lit(True))
    period = F.coalesce(F.col("valid_to").cast("string"), F.lit(OPEN))
    store.upsert(name, opened, [key, "valid_from"], load, period)
    return store.read(name)


def sales_by_period(history: DataFrame, items: DataFrame, key: str = "customer_id") -> DataFrame:
    """Each period with the orders and units that fall into it; a key's first period also takes earlier lines.

    Lines are added up by customer, day and order before they meet the history, so a
    customer with a large share of all lines reaches the join as few rows.
    """
    lines = items.where(F.col(key).isNotNull() & F.col("transaction_date").isNotNull()).groupBy(
        F.col(key).alias("_key"), "transaction_date", "transaction_id").agg(F.sum("quantity").alias("_units"))
    begun = (F.col("transaction_date") >= F.col("valid_from")) | F.col("is_first")
    lasts = F.col("valid_to").isNull() | (F.col("transaction_date") < F.col("valid_to"))
    columns = [c for c in history.columns if c != "is_first"]
    return history.join(lines, (F.col(key) == F.col("_key")) & begun & lasts, "left").groupBy(*columns).agg(
        F.count_distinct("transaction_id").alias("orders"), F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"))
