"""Bloom filters of the keys in each partition of a table, built and asked with joins.

A key sets six bits in each of two 64-bit words of its partition's filter, chosen by
hashes of the key. A partition can only hold a key whose bits are all set, so a
lookup reads these words, about 4 bytes a key, instead of the table's keys. Of a
million keys that a partition doesn't hold, a few look as if it might.

A filter is a table with one row a word. Its size follows the number of keys: a
filter of level n has 2^n words for each of the two hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_WORD = 4
BITS_PER_WORD = 6
SCHEMA = "level int, hash int, word bigint, bits bigint"


def _bits(keys: Sequence[str], which: int) -> Column:
    """The bits that a key sets: six places of 0 to 63 from one hash."""
    number = F.xxhash64(F.lit(which), *keys)
    bits = F.lit(0).cast("bigint")
    for k in range(BITS_PER_WORD):
        place = F.shiftrightunsigned(number, 6 * k).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def _words(rows: DataFrame, keys: Sequence[str], level: Column, keep: Sequence[str | Column]) -> DataFrame:
    """Two rows for each row: the word of either hash and the bits set in it."""
    words = [F.struct(F.lit(which).alias("hash"),
                      F.xxhash64(F.lit(2 + which), *keys).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), level) - 1).alias("word"),
                      _bits(keys, which).alias("bits")) for which in (0, 1)]
    return rows.select(*keep, level.alias("level"), F.inline(F.array(*words)))


def build(rows: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """``(part, level, hash, word, bits)`` of the keys in each partition of ``rows``."""
    counts = {r[0]: r[1] for r in rows.groupBy(part).count().collect()}
    if not counts:
        return rows.sparkSession.createDataFrame([], f"{part} string, {SCHEMA}")
    levels = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, max(math.ceil(math.log2(n / KEYS_PER_WORD)), 0))])
    words = _words(rows, keys, F.element_at(levels, F.col(part)), [part])
    return words.groupBy(part, "level", "hash", "word").agg(F.bit_or("bits").alias("bits"))


def possible_parts(filters: DataFrame, batch: DataFrame, keys: Sequence[str], part: str) -> list[str]:
    """The partitions that may hold a key of ``batch``; all others hold none."""
    levels = [r[0] for r in filters.select("level").distinct().collect()]
    if not levels:
        return []
    keyed = batch.select(*keys).distinct().withColumn("_level", F.explode(F.array(*map(F.lit, levels))))
    asked = _words(keyed, keys, F.col("_level"), [F.xxhash64(F.lit(4), *keys).alias("_key")])
    asked = asked.withColumnRenamed("bits", "asked")
    hits = filters.join(asked, ["level", "hash", "word"]).where(F.col("bits").bitwiseAND(F.col("asked")) == F.col("asked"))
    both = hits.groupBy(part, "_key").agg(F.count_distinct("hash").alias("hashes")).where("hashes = 2")
    return sorted(r[0] for r in both.select(part).distinct().collect())
