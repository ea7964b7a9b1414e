"""Ranking operators that never gather a whole group into one task.

``top_k`` keeps the first k rows per group in two rounds: rows are spread
over salt buckets, each bucket keeps its own first k, and only those
survivors meet in the final per-group ranking.

``positions`` gives every row its exact 1-based place within its group
under a total order, for quantile scores. It range-partitions the sorted
rows across tasks, numbers rows inside each task with an Arrow-batched
scan, and adds per-task offsets computed from per-task group counts (a
table of tasks x groups rows, small whatever the data size).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.session import checkpoint_dir

TOP_K_SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_on: Sequence[str] | None = None,
    buckets: int = TOP_K_SALT_BUCKETS,
) -> DataFrame:
    """First ``k`` rows per group under ``order`` (a total order), ranked 1..k.

    ``salt_on`` names columns that spread one group over ``buckets`` salt
    values for the first round (default: all columns).
    """
    salt_cols = list(salt_on) if salt_on else df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (local.drop("_r", "_salt").withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    position_col: str = "position",
    size_col: str | None = None,
) -> DataFrame:
    """Exact 1-based position of each row within its group, computed distributed.

    ``order`` must make rows unique within a group. With ``size_col`` the
    group's row count is added too.
    """
    group = list(group)
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    spread = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Numbers and counts must come from one evaluation: another may cut the ranges elsewhere.
    checkpoint_dir(df.sparkSession)
    tagged = spread.withColumn("_part", F.spark_partition_id()).checkpoint()

    schema = T.StructType(tagged.schema.fields + [T.StructField("_local", T.LongType(), False)])
    group_cols = list(group)

    def number(batches):
        # Rows arrive sorted within the task; count per group across batches.
        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            if group_cols:
                # One text key per row; a null part encodes apart from every value.
                parts = [("v" + pdf[c].astype(str)).where(pdf[c].notna(), "n") for c in group_cols]
                key = parts[0].str.cat(parts[1:], sep="\x1f") if len(parts) > 1 else parts[0]
                codes, uniques = pd.factorize(key)
            else:
                codes, uniques = np.zeros(len(pdf), dtype=np.int64), [""]
            local = pd.Series(codes).groupby(codes).cumcount().to_numpy() + 1
            base = np.array([seen.get(u, 0) for u in uniques], dtype=np.int64)
            sizes = np.bincount(codes, minlength=len(uniques))
            for u, b, n in zip(uniques, base, sizes):
                seen[u] = int(b + n)
            yield pdf.assign(_local=(local + base[codes]).astype("int64"))

    numbered = tagged.mapInPandas(number, schema)
    counts = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*group)))
    keep = ["_part", *group, "_offset"] + ([size_col] if size_col else [])
    cond = [numbered["_part"] == offsets["_part"]] + [
        numbered[g].eqNullSafe(offsets[g]) for g in group
    ]
    joined = numbered.join(F.broadcast(offsets.select(*keep)), cond, "inner")
    out = [numbered[c] for c in df.columns]
    out.append((F.col("_offset") + numbered["_local"]).alias(position_col))
    if size_col:
        out.append(offsets[size_col])
    return joined.select(*out)
