"""Daily order summary: full build, high-water mark and trailing-window refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.operators.upsert import CHANGE_TYPE, PREIMAGE, apply_upsert, null_safe_match
from retailflow.sources.store import NULL_PART

SUMMARY_KEYS = ["date_id", "currency"]
SUMMARY_COLUMNS = ["date_id", "currency", "total_quantity", "total_gross_amount",
                   "total_discount_amount", "total_tax_amount", "total_amount"]
REFRESH_DAYS = 30


def daily_totals(items: DataFrame) -> DataFrame:
    """Quantity and money totals per order date key and currency (nulls form groups).

    Amounts of different currencies are never added together.
    """
    return items.groupBy("date_id", F.col("unit_price_currency").alias("currency")).agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        a.money_sum("gross_amount").alias("total_gross_amount"),
        a.money_sum("discount_amount").alias("total_discount_amount"),
        a.money_sum("tax_amount").alias("total_tax_amount"),
        a.money_sum("net_amount").alias("total_amount"),
    )


def summary_month() -> Column:
    """Partition value of a summary row: the month of its date key."""
    return F.coalesce(F.concat(F.lit("m"), F.floor(F.col("date_id") / 100).cast("string")), F.lit(NULL_PART))


def high_water_mark(items: DataFrame, days: int = REFRESH_DAYS) -> DataFrame:
    """Latest transaction date and the start of the refresh window (one row)."""
    return items.agg(F.max("transaction_date").alias("max_transaction_date")).select(
        "max_transaction_date",
        F.date_sub("max_transaction_date", days).alias("window_start"),
    )


def latest_date(items: DataFrame) -> dt.date | None:
    """The high-water mark as a literal, so the window filter prunes partitions."""
    return items.agg(F.max("transaction_date")).first()[0]


def trailing_window(items: DataFrame, anchor: dt.date, days: int = REFRESH_DAYS) -> DataFrame:
    """Lines dated from ``anchor - days`` to ``anchor`` inclusive (``days + 1`` dates)."""
    start = anchor - dt.timedelta(days=days)
    return items.where(F.col("transaction_date").between(F.lit(start), F.lit(anchor)))


def refresh_daily_summary(
    existing: DataFrame, items: DataFrame, days: int = REFRESH_DAYS
) -> DataFrame:
    """Recompute the trailing window from all lines and upsert it, null-safe.

    Groups dated before the window keep their stored values, and new groups
    dated before the window are not added; an empty input changes nothing.
    """
    anchor = latest_date(items)
    if anchor is None:
        return existing
    fresh = daily_totals(trailing_window(items, anchor, days))
    return apply_upsert(existing.select(*SUMMARY_COLUMNS), fresh.select(*SUMMARY_COLUMNS),
                        SUMMARY_KEYS)


def stale_groups(refreshed: DataFrame, full: DataFrame) -> DataFrame:
    """Groups where an incremental summary differs from a full rebuild, null-safe."""
    r = refreshed.select(*[F.col(c).alias(f"r_{c}") for c in SUMMARY_COLUMNS],
                         F.lit(True).alias("in_refreshed"))
    f = full.select(*[F.col(c).alias(f"f_{c}") for c in SUMMARY_COLUMNS],
                    F.lit(True).alias("in_full"))
    joined = r.join(f, null_safe_match(r, f, [f"r_{k}" for k in SUMMARY_KEYS],
                                       [f"f_{k}" for k in SUMMARY_KEYS]), "full")
    same = F.lit(True)
    for c in SUMMARY_COLUMNS[2:]:
        same = same & F.col(f"r_{c}").eqNullSafe(F.col(f"f_{c}"))
    both = F.col("in_refreshed").isNotNull() & F.col("in_full").isNotNull()
    return joined.where(~(both & same)).select(
        F.coalesce("r_date_id", "f_date_id").alias("date_id"),
        F.when(F.col("in_refreshed").isNotNull(), F.col("r_currency"))
        .otherwise(F.col("f_currency")).alias("currency"),
        F.coalesce("in_refreshed", F.lit(False)).alias("in_refreshed"),
        F.coalesce("in_full", F.lit(False)).alias("in_full"),
        F.col("r_total_amount").alias("refreshed_amount"),
        F.col("f_total_amount").alias("full_amount"),
    )


# Exact summary -------------------------------------------------------------------

_SUMMED = {"total_quantity": "quantity", "total_gross_amount": "gross_amount", "total_discount_amount": "discount_amount",
           "total_tax_amount": "tax_amount", "total_amount": "net_amount"}


def changed_totals(changes: DataFrame) -> DataFrame:
    """What changed order lines add to each group: earlier versions are subtracted, new ones added.

    ``changes`` are gold order lines with their change type. Beside each total stands
    the number of its non-null values (``n_...``), and ``lines`` counts the lines.
    """
    sign = F.when(F.col(CHANGE_TYPE) == PREIMAGE, -1).otherwise(1)
    sums = [a.money_sum(F.col(c) * sign).alias(t) if t != "total_quantity" else F.sum(F.col(c) * sign).cast("bigint").alias(t)
            for t, c in _SUMMED.items()]
    counts = [F.sum(F.when(F.col(c).isNotNull(), sign).otherwise(0)).alias(f"n_{t}") for t, c in _SUMMED.items()]
    return changes.groupBy("date_id", F.col("unit_price_currency").alias("currency")).agg(F.sum(sign).alias("lines"), *sums, *counts)


def corrected(stored: DataFrame | None, added: DataFrame, run: int) -> DataFrame:
    """The stored groups that ``added`` touches, brought up to date.

    ``last_changed_run`` becomes ``run`` where a total changes or a group appears or
    disappears. A group without lines stays as a row with 0 ``lines``.
    """
    if stored is None:
        return added.withColumn("last_changed_run", F.lit(run))
    old = stored.select(*[F.col(c).alias(f"_old_{c}") for c in stored.columns])
    both = added.join(old, null_safe_match(added, old, SUMMARY_KEYS, [f"_old_{k}" for k in SUMMARY_KEYS]), "left")

    def before(c):
        return F.coalesce(F.col(f"_old_{c}"), F.lit(0))

    counts = {c: before(c) + F.col(c) for c in ["lines", *[f"n_{t}" for t in _SUMMED]]}
    totals = {t: F.when(counts[f"n_{t}"] > 0, before(t) + F.coalesce(t, F.lit(0))).cast(added.schema[t].dataType) for t in _SUMMED}
    same = (before("lines") > 0) == (counts["lines"] > 0)
    for t, total in totals.items():
        same = same & total.eqNullSafe(F.col(f"_old_{t}"))
    return both.select(*SUMMARY_KEYS, *[value.alias(c) for c, value in (counts | totals).items()],
                       F.when(same, F.col("_old_last_changed_run")).otherwise(run).alias("last_changed_run"))
