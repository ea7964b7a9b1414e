"""Frequent itemsets and item pairs over baskets, level by level (Apriori).

A (k+1)-itemset can only be frequent if its k-item prefix and its new item
are frequent, so each level extends only the surviving k-itemset
occurrences of a basket with the basket's larger frequent items. Support
counts are aggregates combined map-side; when one basket is very large,
AQE splits its side of the basket join across tasks. Every level is
checkpointed, cutting the lineage of the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir


def baskets(lines: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Distinct ``(basket, item)`` pairs with both present."""
    return (lines.where(F.col(basket_col).isNotNull() & F.col(item_col).isNotNull())
            .select(F.col(basket_col).alias("basket"), F.col(item_col).alias("item"))
            .distinct())


def min_support_count(n_baskets: int, min_share: float) -> int:
    return max(1, math.ceil(min_share * n_baskets - 1e-9))


def frequent_items(pairs: DataFrame, min_count: int) -> DataFrame:
    return (pairs.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_count))


def frequent_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    """``(item_a, item_b, support)`` with ``item_a < item_b`` in at least ``min_count`` baskets."""
    items = frequent_items(pairs, min_count).select("item")
    kept = pairs.join(items, "item", "left_semi")
    a = kept.select("basket", F.col("item").alias("item_a"))
    b = kept.select("basket", F.col("item").alias("item_b"))
    together = a.join(b, "basket").where(F.col("item_a") < F.col("item_b"))
    return (together.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
            .where(F.col("support") >= min_count))


def frequent_itemsets(pairs: DataFrame, min_count: int) -> DataFrame:
    """Every itemset (sorted ``items`` array) in at least ``min_count`` baskets."""
    checkpoint_dir(pairs.sparkSession)
    level_items = frequent_items(pairs, min_count)
    kept = pairs.join(level_items.select("item"), "item", "left_semi").checkpoint()
    results = [level_items.select(F.array("item").alias("items"), "support")]
    # Occurrences of frequent k-itemsets: (basket, items, last item).
    occ = kept.select("basket", F.array("item").alias("items"), F.col("item").alias("last"))
    while True:
        ext = occ.join(kept.withColumnRenamed("item", "next"), "basket").where(
            F.col("next") > F.col("last"))
        grown = ext.select("basket", F.concat("items", F.array("next")).alias("items"),
                           F.col("next").alias("last"))
        support = (grown.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
                   .where(F.col("support") >= min_count)).checkpoint()
        if support.limit(1).count() == 0:
            break
        results.append(support)
        occ = grown.join(support.select("items"), "items", "left_semi").checkpoint()
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("items", F.size("items").cast("int").alias("size"), "support")
