"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole passes over the source come first;
the rest of the budget selects documents in the order of exponential keys
(Efraimidis and Spirakis): a key is an exponential random number divided by the
document's quality weight, so better documents tend to come earlier.

Only one bucket of keys per source needs its documents sorted. Sizes are summed
by source and bucket of keys, a prefix sum over the buckets finds the one in
which the budget runs out, and a window orders that bucket alone. No source is
ever gathered or sorted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.llm.words import word_counts
from retailflow.session import checkpoint_dir

SOURCE_WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_EPOCHS = 2
BUCKETS_PER_UNIT = 1024  # of a key's logarithm
SEED = 17


def sizes(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size)``; size counts a text's words, 0 for null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(word_counts(batch.column(2)))], ["doc_id", "source", "size"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), F.col("text"))
    return rows.mapInArrow(run, "doc_id bigint, source string, size bigint")


def targets(totals: DataFrame, share: float = SHARE, max_epochs: int = MAX_EPOCHS,
            weights: tuple[int, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row for each source.

    Sources in the order of their code points, null last, weigh as ``weights``
    repeats. They share ``share`` times all words by weight; what a source would
    get above ``max_epochs`` times its size goes to the others by weight.

    The final level is the one at which the capped shares add up to the total:
    sources whose size for its weight is smallest reach their cap first.
    """
    # One row for each source and few columns: the only global order in this module.
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    cap = F.col("source_size") * float(max_epochs)
    full_at = Window.orderBy(cap / F.col("_weight"), "_weight", F.col("source").isNull(), "source")
    so_far, every = full_at.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum(cap).over(so_far), F.lit(0.0))
    still = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(so_far), F.lit(0.0))
    levels = weighed.select("*", (left / still).alias("_level"), F.row_number().over(full_at).alias("_place"))
    # The first source that isn't full sets the level for all after it.
    open_level = F.min(F.when(cap / F.col("_weight") > F.col("_level"), F.struct("_place", "_level"))).over(every)
    level = open_level.getField("_level")
    return levels.select("source", "source_size", F.when(level.isNull(), cap).otherwise(
        F.least(cap, level * F.col("_weight"))).alias("target"))


def _key(seed: int) -> Column:
    """An exponential number for each document, the same on every run, divided by its weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.lit(1e-9))
    return -F.log(uniform) / weight


def mix(docs: DataFrame, quality: DataFrame | None = None, share: float = SHARE, max_epochs: int = MAX_EPOCHS,
        weights: tuple[int, ...] = SOURCE_WEIGHTS, seed: int = SEED) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` of every row of ``documents``.

    ``taken`` counts the words that the mix takes from a document, repeats
    included. The document in which a source's budget runs out gives its first
    words only, so a source gives its target up to a word. ``quality`` has
    ``(doc_id, weight)``, an id once at most; without a weight a document counts
    as 1, and with 0 or less it comes last.
    Documents without words give nothing. Rows that repeat an id are taken alike
    as separate rows. An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    sized = sizes(docs)  # texts are counted where they are read; only sizes meet the weights
    weighed = sized.withColumn("weight", F.lit(1.0)) if quality is None else sized.join(
        quality.select(F.col("doc_id").cast("bigint").alias("_id"), F.col("weight").cast("double")),
        F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id").fillna(1.0, ["weight"])
    keyed = weighed.withColumn("key", _key(seed))
    # Weights only shift the logarithms of keys, so no bucket gets a large share of the documents, however low they weigh.
    keyed = keyed.withColumn("bucket", F.floor(F.log("key") * BUCKETS_PER_UNIT).cast("int")).checkpoint()
    buckets = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size")).checkpoint()
    plan = targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), share, max_epochs, weights)
    plan = plan.select("*", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                       .otherwise(0).alias("epochs"))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")).checkpoint()
    in_order = Window.partitionBy("b.source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    same_source = F.col("b.source").eqNullSafe(F.col("p.source"))
    open_bucket = (buckets.alias("b").join(plan.alias("p"), same_source)
                   .select("p.*", "bucket", "bucket_size",
                           F.coalesce(F.sum("bucket_size").over(in_order), F.lit(0)).alias("before"))
                   .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bucket_size")))
                   .select(F.col("source").alias("_source"), F.col("bucket").alias("open"), (F.col("rest") - F.col("before")).alias("due")))
    plan = (plan.join(open_bucket, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint())
    rows = keyed.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "doc_id", "size", "source_size", "target", "epochs", "key", "bucket", "open", "due", F.col("d.source").alias("source"))
    whole = F.col("open").isNull() & (F.col("target") > F.col("epochs") * F.col("source_size")) | (F.col("bucket") < F.col("open"))
    settled = rows.where(F.col("open").isNull() | (F.col("bucket") != F.col("open"))).withColumn(
        "part", F.when(whole, F.col("size")).otherwise(0))
    earlier = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where(F.col("bucket") == F.col("open")).withColumn(
        "part", F.greatest(F.lit(0), F.least("size", F.col("due") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))))
    return settled.unionByName(cut).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, **settings) -> DataFrame:
    """The mix itself: each document once for every pass that takes it, all columns kept.

    A document that a budget cuts comes last with its first words only, one
    space between them. Of rows that repeat an id, each is taken alike.
    """
    taken = mix(docs, quality, **settings).where("taken > 0").groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max("taken").alias("taken"))
    # The document travels as one column, so none of its names can clash with those used here.
    passes = docs.select(F.struct("*").alias("row")).join(taken, F.col("row.doc_id") == F.col("doc_id")).select(
        "row", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("turn"))
    left = (F.col("taken") - (F.col("turn") - 1) * F.col("size")).cast("int")
    spaces, text = "[ \\t-\\r]+", F.col("row.text")
    first_words = F.array_join(F.slice(F.split(F.regexp_replace(text, "^" + spaces, ""), spaces), 1, left), " ")
    return passes.select(*[(F.when(left < F.col("size"), first_words).otherwise(text) if c == "text" else F.col("row").getField(c)).alias(c)
                           for c in docs.columns])
