"""Incremental intake of landed fact files into append-only bronze tables.

Landing folders are read with Spark's file stream source: its checkpoint
records every file already taken, so each file is ingested exactly once,
files present at first start included, and a rerun with nothing new is a
no-op. ``availableNow`` processes what has landed and stops, in landing
(modification time) order, ``max_files`` files per micro-batch.

Landing files are Parquet written by the upstream collector with the
feed's text columns, ``source_file`` and ``file_time``. Columns the frozen
bronze schema does not type are rescued into ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.sources.bronze import BronzeSpec, type_with_rescue
from retailflow.sources.feeds import FEEDS
from retailflow.sources.store import CODEC

DEFAULT_MAX_FILES = 500


def landing_schema(feed_name: str) -> T.StructType:
    """All feed columns as text, plus lineage, as the collector lands them."""
    feed = FEEDS[feed_name]
    fields = [T.StructField(c, T.StringType()) for c in feed.columns]
    fields.append(T.StructField("source_file", T.StringType()))
    if feed.is_fact:
        fields.append(T.StructField("file_time", T.TimestampNTZType()))
    return T.StructType(fields)


def read_landing_stream(spark: SparkSession, landing_dir: str, feed_name: str,
                        max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    stream = (spark.readStream.schema(landing_schema(feed_name))
              .option("maxFilesPerTrigger", max_files)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet")
              .parquet(landing_dir))
    if "file_time" in stream.columns:
        stream = stream.withColumn("file_time", F.col("file_time").cast("timestamp"))
    return stream


def ingest_landed_files(spark: SparkSession, landing_dir: str, bronze_dir: str,
                        checkpoint: str, spec: BronzeSpec,
                        max_files: int = DEFAULT_MAX_FILES) -> int:
    """Append newly landed files to bronze; returns the number of micro-batches run.

    The Parquet file sink and the checkpoint commit together, so a restart
    after a failure neither loses nor repeats a file. Bronze rows keep
    their file's landing time as ``file_time`` for later survivor order.
    """
    stream = read_landing_stream(spark, landing_dir, spec.feed, max_files)
    bronze = type_with_rescue(stream, spec, keep=("file_time",))
    query = (bronze.writeStream.format("parquet").option("compression", CODEC)
             .option("checkpointLocation", checkpoint)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(bronze_dir))
    query.awaitTermination()
    return len(query.recentProgress)
