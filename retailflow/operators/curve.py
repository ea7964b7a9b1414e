"""Places on a Hilbert curve, to lay out a table by several columns at once.

Sorting by one column lets readers skip files only for filters on that column. A
Hilbert curve visits a grid cell by cell without jumps, so a stretch of it covers a
short range of every column, and so does each file.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 8  # each column is cut into 256 ranges of about equally many rows
SAMPLE_ROWS = 20_000


def hilbert_place(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place of each grid cell, a row of ``cells``, on the curve.

    By Skilling's method: from the coarsest bit down, each quadrant is mirrored or
    turned into the position in which the curve enters it; a Gray code then orders
    the quadrants.
    """
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(mirrored, finer, swapped)
            if axis:
                x[axis] ^= swapped
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit & 1)
    return place


def _cuts(df: DataFrame, columns: Sequence[str]) -> list[np.ndarray]:
    """Values that cut each column into ranges, from the rows that hash lowest."""
    order = F.xxhash64(*columns)
    sample = df.select(*[F.col(c).cast("string").alias(c) for c in columns], order.alias("_order")).orderBy("_order").limit(SAMPLE_ROWS).toPandas()
    cuts = []
    for c in columns:
        values = np.sort(sample[c].dropna().to_numpy(dtype=object))
        places = np.linspace(0, len(values) - 1, (1 << BITS) + 1)[1:-1].astype(int) if len(values) else []
        cuts.append(np.unique(values[places]) if len(values) else values)
    return cuts


def curve_place(df: DataFrame, columns: Sequence[str]) -> Column:
    """The place of a row on the curve through ``columns``, whose text must sort like their values; nulls come first."""
    cuts = _cuts(df, columns)

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = np.zeros((len(values), len(cuts)), dtype=np.int64)
        for k, cut in enumerate(cuts):
            column = values.iloc[:, k]
            known = column.notna().to_numpy()
            cells[known, k] = np.searchsorted(cut, column[known].to_numpy(dtype=object), side="right")
        return pd.Series(hilbert_place(cells))

    return place(F.struct(*[F.col(c).cast("string").alias(c) for c in columns]))
