"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds 64 majority bits over the hashes of a text's shingles. Two
texts link when their fingerprints differ in a few bits at most.

The candidate search embeds each fingerprint as the bit counts of its 32
segments of two bits. The Manhattan distance of two such points is never above
the number of differing bits, so a range join over the points finds every link.
The points are split into two halves; of a distance of 3 or less, one half has
at most 1. Within a half, points at distance 0 share a grid cell and points at
distance 1 lie in neighbouring cells, where one has one more bit in one segment.
Each point therefore looks into its own cell and, from the side with fewer bits,
into its neighbours. The join keeps a pair only if its differing bits, counted
exactly, are within the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import lower_words, texts
from retailflow.operators.graph import component_labels
from retailflow.session import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SEGMENTS_PER_HALF = 16
LOW_BITS = 0x55555555  # the lower bit of each two-bit segment of a half


def _hashes(text: bytes, width: int) -> np.ndarray:
    words = lower_words(text)
    if len(words) <= width:
        shingles, n = iter([b" ".join(words)]), int(bool(words))
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        n = len(words) - width + 1
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64, count=n)


def majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint for each array of hashes: the bits set in over half of them."""
    sizes = np.array([len(h) for h in hashes], dtype=np.int64)
    out = np.zeros(len(hashes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    values, sizes = np.concatenate([hashes[i] for i in full]), sizes[full]
    # One bit of each byte is summed at a time: runs of up to 255 hashes can't overflow a byte.
    runs = -(-sizes // 255)
    first_run = np.cumsum(runs) - runs
    step = np.arange(runs.sum()) - np.repeat(first_run, runs)
    cuts = np.repeat(np.cumsum(sizes) - sizes, runs) + 255 * step
    ones = np.uint64(0x0101010101010101)
    bits = np.zeros((len(full), 8, 8), dtype=bool)
    for k in range(8):
        sums = np.add.reduceat((values >> np.uint64(k)) & ones, cuts)
        lanes = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        bits[:, :, k] = 2 * lanes > sizes[:, None]
    out[full] = np.packbits(bits.reshape(len(full), 64), axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit number.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has the fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = majority_bits([_hashes(t, shingle_words) for t in texts(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def _cell(half: int) -> Column:
    """The bit counts of a half's 16 segments, two bits for each."""
    bits = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
    return bits - F.shiftright(bits, 1).bitwiseAND(F.lit(LOW_BITS))


def close_pairs(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of representatives whose fingerprints differ in few bits.

    ``classes`` has one row ``(fingerprint, representative)`` for each distinct
    fingerprint. A pair may come twice.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds pairs up to 3 differing bits")
    cells = classes.select("fingerprint", "representative", F.explode(F.array(*[
        F.struct(F.lit(half).alias("half"), _cell(half).alias("cell")) for half in (0, 1)])).alias("at"))
    cells = cells.select("fingerprint", "representative", "at.half", "at.cell")
    one_more = F.filter(F.array(*[
        F.when(F.shiftrightunsigned("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << (2 * i)))
        for i in range(SEGMENTS_PER_HALF)]), lambda c: c.isNotNull())
    looks = cells.select(F.col("fingerprint").alias("other_fingerprint"), F.col("representative").alias("other"),
                         "half", F.col("cell").alias("home"),
                         F.explode(F.concat(F.array("cell"), one_more)).alias("cell"))
    within = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other_fingerprint"))) <= max_bits
    once = (F.col("home") != F.col("cell")) | (F.col("representative") < F.col("other"))
    return (cells.join(looks, ["half", "cell"]).where(within & once)
            .select(F.col("representative").alias("a"), F.col("other").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every row.

    ``component_id`` is the smallest id that links reach, the row's own id
    included. Documents with equal fingerprints form one class before the search,
    so copies are never expanded into pairs. Rows that repeat an id each get a
    row; a null id gets the component of its fingerprint's other documents.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("representative")).checkpoint()
    linked = component_labels(close_pairs(classes.where(F.col("representative").isNotNull()), max_bits))
    named = classes.join(linked, classes["representative"] == linked["id"], "left").select(
        "fingerprint", F.coalesce("component", "representative").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents whose id is the smallest of their near-duplicate group.

    All columns stay. Of rows that repeat an id, one stays.
    """
    groups = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("rows")).checkpoint()
    kept = docs.join(groups, docs["doc_id"] == groups["doc_id"], "left_semi")
    return kept.dropDuplicates(["doc_id"]) if groups.where("rows > 1").head(1) else kept
