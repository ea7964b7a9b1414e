"""Single-pass table profiles: shapes, null counts, value ranges, domains.

Each profile is one aggregate over the table (Spark combines it map-side),
then a ``stack`` turns the one wide result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot(row: DataFrame, pairs: Sequence[tuple[str, Sequence[str]]], names: Sequence[str],
            keep: Sequence[str] = ()) -> DataFrame:
    """Turn a wide row into one row per ``(label, columns...)`` pair via ``stack``."""
    parts = []
    for label, cols in pairs:
        parts.append("'" + label.replace("'", "\\'") + "'")
        parts += [_quote(c) for c in cols]
    expr = f"stack({len(pairs)}, {', '.join(parts)}) as ({', '.join(names)})"
    return row.selectExpr(*[_quote(k) for k in keep], expr)


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column and the row count, in one pass (blank text is not null)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    out = unpivot(row, [(c, [f"n{i}"]) for i, c in enumerate(df.columns)],
                  ["column_name", "null_count"], keep=["_rows"])
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "null_count",
                      F.col("_rows").alias("row_count"))


def value_counts(df: DataFrame, column: str,
                 clean: Callable[[Column], Column] | None = None) -> DataFrame:
    """Distinct values of a column (null is a value) with row counts and a cleansed form.

    The cleansing rule is applied after grouping, once per distinct value.
    """
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
    raw = F.col("raw_value")
    return counts.select("raw_value", (clean(raw) if clean else raw).alias("cleaned_value"),
                         "row_count")


def value_range(df: DataFrame, table: str, column: str, parsed: Column) -> DataFrame:
    """Earliest and latest parsed value (as a timestamp) and the count that failed to parse."""
    value = parsed.cast("timestamp")
    return df.agg(
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias("unparsed_count"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
             "min_value", "max_value", "unparsed_count")


def ingest_audit(df: DataFrame) -> DataFrame:
    """Files taken in and the rows each contributed; files with no rows do not appear."""
    return df.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
