"""Headed CSV landing files: snapshots, and fact files whose header drifts.

Each file's own header decides which column a value belongs to, so files may order
their columns differently, add some or lack some. Quoted fields may hold commas and
line breaks. The types of a fact feed come from the files of its first run and stay;
what doesn't fit them later is rescued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.sources import schema_registry
from retailflow.sources.bronze import BronzeSpec, type_with_rescue
from retailflow.sources.csv_records import other_values, read_records, value_of
from retailflow.sources.store import TableStore

LINES = {"lineSep": "\n"}  # carriage returns stay, as they may be data


def _text_columns(records: DataFrame, columns: list[str]) -> DataFrame:
    return records.select(*[value_of(c).alias(c) for c in columns], "source_file", "file_time",
                          other_values(columns).alias("_other"))


def read_csv_snapshot(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """All headed CSV files of a dimension feed, every value as text, with ``source_file``."""
    records = read_records(spark.read.options(**LINES).text(paths))
    headers = sorted(r[0] for r in records.select("names").distinct().collect())
    names = list(dict.fromkeys(name for header in headers for name in header if name))
    return _text_columns(records, names).drop("file_time", "_other")


def bronze_from_csv(spark: SparkSession, paths: list[str] | str, spec: BronzeSpec,
                    ingest_timestamp: Column | None = None) -> DataFrame:
    """Bronze rows from landed CSV files: typed, rescued, with lineage and landing time."""
    return _bronze(read_records(spark.read.options(**LINES).text(paths)), spec, ingest_timestamp)


def _bronze(records: DataFrame, spec: BronzeSpec, ingest_timestamp: Column | None = None) -> DataFrame:
    return type_with_rescue(_text_columns(records, spec.names), spec, ingest_timestamp, keep=("file_time",), others="_other")


def infer_types(records: DataFrame) -> DataFrame:
    """``(column_name, inferred_type, position)`` of CSV records; a column without any value is text."""
    each = records.select(F.posexplode(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))))
    each = each.select((F.col("pos") + 1).alias("position"), F.col("col.name").alias("column_name"), F.col("col.value").alias("value"))
    return each.where("column_name IS NOT NULL").groupBy("column_name").agg(
        schema_registry.common_type(F.col("value")).alias("inferred_type"), F.min("position").alias("position"))


def ingest_csv(store: TableStore, feed: str, landing_dir: str, max_files: int = 500) -> None:
    """Append newly landed CSV files to the bronze table ``brz_<feed>``, each file exactly once.

    The first run infers the column types from all files it finds and freezes them.
    The checkpoint records the files taken, and each micro-batch has its own folder,
    so a batch that is run again replaces only its own rows.
    """
    spark = store.spark
    source = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv", **LINES}
    state = store.path(f"_intake/{feed}")
    landed = spark.read.options(**source).text(landing_dir)
    types = schema_registry.frozen_types(spark, f"{state}/schema", lambda: infer_types(read_records(landed)))
    if not types:
        return  # no file has landed yet
    spec = BronzeSpec(feed, tuple(types.items()))
    now = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    stream = spark.readStream.options(**source, maxFilesPerTrigger=max_files).format("text").load(landing_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        store.append(f"brz_{feed}", _bronze(read_records(batch), spec, now), batch_id)

    query = (stream.select("value", "_metadata").writeStream.foreachBatch(append)
             .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
