"""Approximate and sampled aggregates with stated error bounds.

All run as ordinary mergeable aggregates: each task summarises its rows,
and only the summaries (HyperLogLog++ registers, quantile digests, counts)
cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps errors well inside 5%.
DISTINCT_RSD = 0.01
# Quantile digest accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(group: list[Column | str], value: str, name: str,
                    df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(*group).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles(df: DataFrame, group: list[Column | str], value: str,
                     probabilities: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact group sizes and approximate quantiles (``q0``, ``q1``...) of ``value``."""
    q = F.percentile_approx(F.col(value), probabilities, accuracy)
    out = df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*[c for c in out.columns if c != "_q"],
                      *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probabilities))])


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "count") -> DataFrame:
    """Keys on at least ``min_share`` of the rows with non-null key, with their row counts.

    Counts are exact (combined map-side, one row per key and task), which
    is within any error bound; only the total row count visits the driver.
    """
    keyed = df.where(F.col(key).isNotNull())
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = keyed.agg(F.count(F.lit(1))).first()[0]
    return counts.where(F.col(name) >= F.lit(min_share * total))


def bernoulli_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key is chosen, each key independently with probability ``fraction``.

    The choice hashes the key with the seed, so all rows of a key go
    together and the same seed always picks the same keys.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 52)).cast("double")
         / float(1 << 52))
    return df.where(F.col(key).isNotNull() & (u < fraction))
