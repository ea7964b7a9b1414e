"""Market-basket analysis: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators import itemsets


def _product_baskets(items: DataFrame) -> DataFrame:
    return itemsets.baskets(items, "transaction_id", "product_id")


def product_pairs(items: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Product pairs in at least ``min_baskets`` orders, with support and confidence."""
    pairs = _product_baskets(items)
    together = itemsets.frequent_pairs(pairs, min_baskets)
    per_item = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    a = per_item.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    b = per_item.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    joined = together.join(a, "item_a").join(b, "item_b")
    return joined.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), "support",
        (F.col("support") / F.col("n_a")).alias("confidence_a_to_b"),
        (F.col("support") / F.col("n_b")).alias("confidence_b_to_a"))


def product_itemsets(items: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Every product set in at least ``min_share`` of order baskets (rounded up)."""
    pairs = _product_baskets(items)
    n_baskets = pairs.select("basket").distinct().count()
    return itemsets.frequent_itemsets(pairs, itemsets.min_support_count(n_baskets, min_share))
