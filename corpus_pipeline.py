"""Prepare training text: drop poor documents, near-duplicates and benchmark
items, mask personal data, and mix the sources.

Each stage reads what the one before has written, so a lost executor costs at
most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import contamination, mixing, personal_data, quality, simhash
from retailflow.llm.queries import is_good, quality_weights, table
from retailflow.session import scratch_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs, table(spark, data_dir, "labels"), is_good())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.first_of_each_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return contamination.without_benchmark(docs, table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``n_chars`` follows the masked text."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each pass that takes a document, better ones first; one cut by the budget has its first words."""
    return mixing.mixed_documents(docs, quality_weights(spark, docs, data_dir))


STAGES = [
    ("drop poor documents", keep_good_documents),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark items", drop_benchmark_items),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its result for the next."""
    docs, folder = table(spark, data_dir, "documents"), scratch_root(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
