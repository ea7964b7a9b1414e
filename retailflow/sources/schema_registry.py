"""Freeze a feed's inferred column types on first ingestion and reuse them after.

The first run infers types from the files it sees and stores them as JSON
next to the stream's checkpoint; later runs read the stored types, so a
column's type never changes under an existing table. New columns are not
added to the frozen schema: bronze rescues their values instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions import parsing as p
from retailflow.sources.store import is_missing

TYPES = ("int", "bigint", "double", "date", "timestamp")  # narrowest first; any other text is a string


def common_type(value: Column, whole_as_double: bool = True) -> Column:
    """Aggregate: the narrowest type that every non-null text fits exactly, ``string`` if there is none.

    Each text gives one bit for each type that it fits, and the bits common to all
    are kept, so partial results of tasks merge by a bitwise and. With
    ``whole_as_double``, whole numbers are doubles too if other texts have a point.
    """
    fits = {
        "int": p.as_int(value), "bigint": p.as_bigint(value),
        "double": p.as_double(value) if whole_as_double else F.when(value.rlike(p.POINT_SHAPE), value.try_cast("double")),
        "date": p.as_date(value), "timestamp": p.as_timestamp(value),
    }
    bits = sum((F.when(fits[t].isNotNull(), 1 << k).otherwise(0) for k, t in enumerate(TYPES)), F.lit(0))
    common = F.coalesce(F.bit_and(F.when(value.isNotNull(), bits)), F.lit(0))
    return F.coalesce(*[F.when(common.bitwiseAND(1 << k) != 0, F.lit(t)) for k, t in enumerate(TYPES)], F.lit("string"))


def frozen_types(spark: SparkSession, location: str, infer: DataFrame | Callable[[], DataFrame]) -> dict[str, str]:
    """``{column: type}`` stored at ``location``; ``infer`` is evaluated only on first use.

    ``infer`` has, or returns, rows ``(column_name, inferred_type, position)``. Without
    any rows there is nothing to freeze yet, and the next run infers again.
    """
    try:
        stored = spark.read.text(location).first()
        if stored is not None:
            return json.loads(stored[0])
    except AnalysisException as error:
        if not is_missing(error):  # types that can't be read just now must not be inferred anew
            raise
    rows = (infer() if callable(infer) else infer).orderBy("position", "column_name").collect()
    types = {r.column_name: r.inferred_type for r in rows}
    if not types:
        return types
    spark.createDataFrame([(json.dumps(types),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(location)
    return types


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their frozen types; columns outside the schema stay text."""
    from retailflow.sources.bronze import PARSERS

    return df.select(*[
        PARSERS.get(types.get(c, "string"), PARSERS["string"])(F.col(c)).alias(c)
        if c in types else F.col(c) for c in df.columns
    ])
