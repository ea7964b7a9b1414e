"""Find the records of CSV files that are read in blocks.

A quoted field may hold line breaks, so a line of text isn't always a record, and a
task that reads a block in the middle of a file can't know whether it starts inside
quotes. Each task therefore numbers its records for both cases. The number of quotes
in each block then tells, by a running parity over the blocks of a file, which case
holds. Files are never read whole, and only records of several lines are shuffled.

A header takes one line. A quote that is never closed makes the rest of its file one
record, as with any CSV reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir

CSV_OPTIONS = {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}


def _follow_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line its quotes, its place in the block, the record it belongs to in both cases, and whether odd quotes came before.

    Records count from 1. A line with record 0 goes on with the last record of an earlier block.
    """
    block, lines, quotes, outside, inside = None, 0, 0, 0, 0
    for batch in batches:
        if not len(batch):
            continue
        n = pc.count_substring(batch["line"], '"').to_numpy()
        same = [pc.equal(batch[c].slice(1), batch[c].slice(0, len(batch) - 1)) for c in ("source_file", "block")]
        new = np.flatnonzero(~pc.and_(*same).to_numpy(zero_copy_only=False)) + 1
        columns = [[], [], [], []]
        for start, end in zip([0, *new], [*new, len(batch)]):
            here = batch["source_file"][start].as_py(), batch["block"][start].as_py()
            if here != block:
                block, lines, quotes, outside, inside = here, 0, 0, 0, 0
            before = quotes + np.cumsum(n[start:end]) - n[start:end]
            numbered = (np.arange(lines, lines + end - start), outside + np.cumsum(before % 2 == 0), inside + np.cumsum(before % 2),
                        before % 2)
            for column, values in zip(columns, numbered):
                column.append(values)
            lines, quotes = lines + end - start, quotes + int(n[start:end].sum())
            outside, inside = int(numbered[1][-1]), int(numbered[2][-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n.astype(np.int64)), *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)],
                                         [*batch.schema.names, "quotes", "at", "if_outside", "if_inside", "odd"])


def _with_fields(rows: DataFrame, text: str, width: int, name: str) -> DataFrame:
    """Replace a record's text by the array ``name`` of its values; an empty value is null."""
    schema = ", ".join(f"_c{i} string" for i in range(width))
    others = [c for c in rows.columns if c != text]
    # As a generator, the parser runs once a record and not once for each of its fields.
    parsed = rows.select(*others, F.inline(F.array(F.from_csv(text, schema, CSV_OPTIONS))))
    return parsed.select(*others, F.array(*[F.nullif(F.col(f"_c{i}"), F.lit("")) for i in range(width)]).alias(name))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row a block: whether it starts inside quotes, where its first lines belong, and the file's header."""
    counted = lines.groupBy("source_file", "block").agg(
        F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"),
        F.min_by("line", "at").alias("first_line"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("starts_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    records = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    # A record that began in an earlier block is the last one of the nearest block in which any began.
    last = F.when(records > 0, F.struct(F.col("block").alias("of_block"), records.alias("of_record")))
    whole_file = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    header = F.regexp_replace(F.first("first_line").over(whole_file), "^\ufeff|\r\\z", "")
    return placed.select("source_file", "block", "starts_inside", F.last(last, ignorenulls=True).over(earlier).alias("goes_on"),
                         header.alias("header"))


def read_records(text: DataFrame) -> DataFrame:
    """``(source_file, file_time, names, values)`` of every record below a header line.

    ``text`` is read with Spark's ``text`` source and the option ``lineSep`` set to a
    line feed. ``names`` are the fields of the file's header and ``values`` the
    record's, in the same order. Blank lines are no records. Lines may end with a
    line feed or with a carriage return and a line feed.
    """
    checkpoint_dir(text.sparkSession)
    lines = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("file_time"), F.col("_metadata.file_block_start").alias("block"))
    lines = lines.mapInArrow(_follow_quotes, "line string, source_file string, file_time timestamp, block bigint, quotes bigint, "
                                             "at bigint, if_outside bigint, if_inside bigint, odd bigint")
    blocks = _blocks(lines).checkpoint()
    commas = blocks.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","))))).first()[0]
    width = (commas or 0) + 1
    blocks = _with_fields(blocks, "header", width, "names")
    record = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(F.col("if_outside"))
    here = F.struct(F.col("block").alias("of_block"), record.alias("of_record"))
    placed = lines.join(blocks, ["source_file", "block"]).withColumn("of", F.when(record > 0, here).otherwise(F.col("goes_on")))
    placed = placed.where("of.of_block > 0 OR of.of_record > 1")
    inside_before = (F.col("odd") == 1) != F.col("starts_inside")
    whole = ~inside_before & (F.col("quotes") % 2 == 0)
    of_file = ["source_file", "file_time", "names"]
    pieces = F.sort_array(F.collect_list(F.struct("block", "at", "line")))
    joined = placed.where(~whole).groupBy("source_file", "of").agg(
        F.first("file_time").alias("file_time"), F.first("names").alias("names"), pieces.alias("pieces"))
    records = placed.where(whole).select(*of_file, "line").unionByName(
        joined.select(*of_file, F.array_join("pieces.line", "\n").alias("line")))
    records = records.withColumn("line", F.regexp_replace("line", "\r\\z", "")).where("line != ''")
    return _with_fields(records, "line", width, "values")


def value_of(name: str) -> Column:
    """The text of a column by its exact header name; null if the file has no such column."""
    return F.get("values", F.array_position("names", name).cast("int") - 1)


def other_values(known: list[str]) -> Column:
    """A map of the values whose header names aren't known; the first of equal names counts."""
    pairs = F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))
    others = F.filter(pairs, lambda pair, i: pair["name"].isNotNull() & pair["value"].isNotNull() & ~pair["name"].isin(known)
                      & (F.array_position("names", pair["name"]) == i + 1))
    unknown = F.size(F.array_except("names", F.array(*[F.lit(c) for c in known], F.lit(None).cast("string")))) > 0
    return F.when(unknown, F.map_from_entries(others))
