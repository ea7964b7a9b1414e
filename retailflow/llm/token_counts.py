"""Count the tokens of each document in flat token files.

A token file is one long row of fixed-width numbers; an end-of-document number
closes each document and there is no index. Files are read in blocks that start
and end anywhere. Each block is searched for the separator at once, and yields
the lengths between separators and what is left at its end. A prefix scan over
these summaries then carries the open length, and the number of documents so
far, from block to block. Tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir

BLOCK_TOKENS = 1 << 20


def read_token_files(spark: SparkSession, path: str, token_type: str = "uint16", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Blocks ``(file, block, tokens)`` of the flat files under ``path``.

    Spark reads a whole file at a time, so files should be far smaller than an
    executor's memory.
    """
    size = block_tokens * np.dtype(token_type).itemsize
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("length") - 1) / size)).cast("int"))).alias("block")
    return spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), start, "content").select(
        "file", F.col("block").cast("bigint"), F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("tokens"))


def document_lengths(tokens: np.ndarray, separator: int) -> tuple[np.ndarray, int]:
    """Tokens before each separator of a block, and those after the last one."""
    ends = np.flatnonzero(tokens == separator)
    return np.diff(np.r_[-1, ends]) - 1, len(tokens) - (int(ends[-1]) + 1 if len(ends) else 0)


def count_tokens(blocks: DataFrame, separator: int, token_type: str = "uint16") -> DataFrame:
    """``(file, document, n_tokens)``, the documents of a file numbered from 0.

    Separators don't count. Tokens after a file's last separator are a document
    too; an empty rest is none. Null or empty blocks hold nothing, a null file is
    a file of its own, and a repeated block counts once.
    """
    checkpoint_dir(blocks.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [document_lengths(np.frombuffer(b.as_buffer(), dtype=token_type) if b.is_valid else np.zeros(0, token_type), separator)
                     for b in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([lengths for lengths, _ in found], pa.list_(pa.int64())), pa.array([rest for _, rest in found], pa.int64())],
                ["file", "block", "lengths", "rest"])

    scanned = blocks.select("file", F.col("block").cast("bigint"), "tokens").mapInArrow(
        run, "file string, block bigint, lengths array<bigint>, rest bigint").checkpoint()
    parts = scanned.select("file", "block", F.size("lengths").alias("ends"), "rest").dropDuplicates(["file", "block"])
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The open length into a block: what is left since the last block with a separator, that block's rest included.
    so_far = F.coalesce(F.sum("rest").over(before), F.lit(0))
    closed = F.coalesce(F.max(F.when(F.col("ends") > 0, F.struct("block", "all_before"))).over(before).getField("all_before"), F.lit(0))
    carried = parts.withColumn("all_before", so_far).select(
        "file", "block", "ends", "rest", (so_far - closed).alias("open"), F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"))
    same = [F.col("s.file").eqNullSafe(F.col("c.file")), F.col("s.block").eqNullSafe(F.col("c.block"))]
    ended = scanned.dropDuplicates(["file", "block"]).alias("s").join(carried.alias("c"), same).select(
        "s.file", "first", "open", F.posexplode("lengths").alias("place", "length")).select(
        "file", (F.col("first") + F.col("place")).alias("document"),
        (F.col("length") + F.when(F.col("place") == 0, F.col("open")).otherwise(0)).alias("n_tokens"))
    last = carried.groupBy("file").agg(F.max(F.struct("block", "first", "ends", "open", "rest")).alias("l")).select(
        "file", (F.col("l.first") + F.col("l.ends")).alias("document"),
        (F.col("l.rest") + F.when(F.col("l.ends") == 0, F.col("l.open")).otherwise(0)).alias("n_tokens")).where("n_tokens > 0")
    return ended.unionByName(last)
