"""Draw the documents that resemble a target text collection (importance resampling).

Every document is described by its runs of one to three words, hashed into
buckets. A bucket gains weight where the target holds more of it than the
documents do. A document's score is the sum of its gains plus Gumbel noise, so
the highest scores are a sample without replacement, weighted by resemblance.

Scores are computed in arrays and stored once. The lowest score that is still
drawn is then found by counting: each job counts the rows above a few thresholds
at once and narrows the range, until the count is exact. Ties go on to the ids.
Only the drawn rows are sorted, range by range, to give them ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import texts
from retailflow.operators.ranking import positions
from retailflow.session import checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
PERCENT = 5
SEED = 42
THRESHOLDS = 32  # counted in one job

# Letters and digits stay, A-Z in lower case, and so does everything outside ASCII.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def hashed_runs(found: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """The bucket of every run of one to three words: the checksum of the words with a space between."""
    spaced = [b" " + word for word in found]
    sums = list(map(zlib.crc32, found))
    every = sums
    for length in range(1, LONGEST_RUN):
        # A checksum goes on from that of the shorter run before it.
        sums = list(map(zlib.crc32, spaced[length:], sums))
        every = every + sums
    return np.array(every, dtype=np.int64) % buckets


def count_buckets(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; one row a bucket reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in texts(batch.column(0)):
                counts += np.bincount(hashed_runs(words(text), buckets), minlength=buckets)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket bigint, n bigint")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target holds more of each bucket, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by the id."""
    name = f"{seed}:{'' if doc_id is None else doc_id}".encode()
    uniform = (int(hashlib.sha256(name).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def score(docs: DataFrame, gain: np.ndarray, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, n_words)`` of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, weights, lengths = batch.column(0).to_pylist(), [], [], []
            for text in texts(batch.column(1)):
                found = words(text)
                features = hashed_runs(found, len(gain))
                lengths.append(len(found))
                sizes.append(len(features))
                weights.append(int(gain[features].sum()))
            scores = [w + noise(i, seed) for w, i in zip(weights, ids)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, weights, scores, lengths))],
                                             ["doc_id", "n_features", "weight", "score", "n_words"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n_features bigint, weight bigint, score bigint, n_words bigint")


def _last_drawn(rows: DataFrame, key: Column, wanted: int) -> tuple[int, int]:
    """The largest key among the ``wanted`` smallest ones, and how many rows lie below it.

    ``rows`` hold at least ``wanted`` rows, one or more. Each job counts the rows
    up to several thresholds and keeps the gap in which the count reaches ``wanted``.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    below = 0
    while low < high:
        gap = high - low
        cuts = sorted({low + gap * k // THRESHOLDS for k in range(THRESHOLDS)})
        counts = rows.agg(*[F.count(F.when(key <= cut, 1)) for cut in cuts]).first()
        reached = next((k for k, n in enumerate(counts) if n >= wanted), len(cuts))
        if reached:
            low, below = cuts[reached - 1] + 1, counts[reached - 1]
        if reached < len(cuts):
            high = cuts[reached]
    return low, below


def _is_drawn(rows: DataFrame, keys: list[Column], wanted: int) -> Column:
    """Whether a row is among the ``wanted`` first ones in the order of the keys, the next key deciding ties."""
    drawn, tied = F.lit(False), F.lit(True)
    for key in keys:
        last, below = _last_drawn(rows.where(tied), key, wanted)
        drawn, tied = drawn | (tied & (key < last)), tied & (key == last)
        wanted -= below
        if rows.where(tied).count() == wanted:
            break
    return drawn | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS,
             seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` of every row of ``docs``.

    ``rank`` is 1, 2, ... for the ``percent`` of the documents with ``min_words``
    words or more that score highest, and null for all others; ties go to the
    smaller id. ``target`` needs a ``text`` column. A null or empty text has no
    features and weighs 0. Rows that repeat an id are separate documents, and a
    null id comes last among ties. An empty target or table works like any other.
    """
    checkpoint_dir(docs.sparkSession)
    gain = gains(count_buckets(docs), count_buckets(target))
    # Later steps read these few numbers for each row again, never the texts.
    scored = score(docs, gain, seed).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    long_enough = F.col("n_words") >= min_words
    wanted = scored.where(long_enough).count() * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    undrawn = scored.select(*result, F.lit(None).cast("bigint").alias("rank"))
    if not wanted:
        return undrawn
    by_id = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    drawn = long_enough & _is_drawn(scored.where(long_enough), [-F.col("score"), by_id, F.col("row")], wanted)
    ranked = positions(scored.where(drawn), [], [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")], "rank")
    rest = scored.where(~drawn).select(*result, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*result, "rank").unionByName(rest)


def resampled_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns. Of rows that repeat an id, all stay if one is drawn."""
    drawn = resample(docs, target, **settings).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn")).distinct()
    # The document travels as one column, so none of its names can clash with the one used here.
    rows = docs.select(F.struct("*").alias("_row"))
    kept = rows.join(drawn, F.col("_row.doc_id").cast("bigint").eqNullSafe(F.col("_drawn")), "left_semi")
    return kept.select([F.col("_row").getField(c).alias(c) for c in docs.columns])
