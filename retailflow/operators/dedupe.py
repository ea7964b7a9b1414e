"""Keyed deduplication with a deterministic survivor.

The survivor of each key is the first row of a window. As only the first is
asked for, Spark already drops the others of each input partition before the
shuffle, so a key holding a third of all rows (often the null key of a dirty
feed) reaches the reducer as one row per input partition. Rows are sorted and
sent as they are, without a second copy of the columns that order them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One sort term of a survivor order."""

    column: str | Column
    descending: bool = False
    nulls_first: bool | None = None  # default: nulls first ascending, last descending

    def expr(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column

    def sorted(self) -> Column:
        """The term as a sort order."""
        nulls_first = self.nulls_first if self.nulls_first is not None else not self.descending
        c = self.expr()
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def asc(c, nulls_first: bool = True) -> By:
    return By(c, False, nulls_first)


def desc(c, nulls_first: bool = False) -> By:
    return By(c, True, nulls_first)


def descending_text(c: Column) -> Column:
    """Text whose ascending order is the descending order of ``c``.

    Each UTF-8 byte is written as two complemented hex digits and a ``G``
    (above every hex digit) ends the text, so a prefix sorts after its
    extensions, exactly reversing Spark's byte-wise string order.
    """
    return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def full_order(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> list[Column]:
    """``order``, followed by all other columns outside the keys as ascending tie-breaks."""
    named = {term.column for term in order if isinstance(term.column, str)}
    return [term.sorted() for term in [*order, *[asc(c) for c in df.columns if c not in named and c not in keys]]]


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[By],
) -> DataFrame:
    """One row per key (null keys group together): the first row in ``order``.

    Columns outside the order follow it as final ascending tie-breaks, so the
    survivor is the same on every run whatever the input partitioning.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*full_order(df, keys, order)))
    return df.withColumn("_place", place).where(F.col("_place") == 1).drop("_place")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | By]) -> DataFrame:
    """Smallest row per key by ``order`` ascending, nulls first."""
    return keep_one(df, keys, [o if isinstance(o, By) else asc(o) for o in order])
