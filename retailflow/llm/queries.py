"""Each corpus operator applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm import (centroids, contamination, language_model, mixing, personal_data, quality, resampling,
                            simhash, url_reputation, vectors)

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_good() -> Column:
    """Labelled as good text that isn't toxic; null if a label is missing."""
    return (F.col("quality") == 1) & (F.col("toxic") == 0)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return personal_data.personal_data(table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), is_good())


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.score(table(spark, data_dir, "documents"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the documents with the pages' ids are the pages' outcomes."""
    outcomes = table(spark, data_dir, "labels").select(F.col("doc_id").alias("page_id"), is_good().alias("good"))
    return url_reputation.judge(table(spark, data_dir, "pages"), outcomes, URL_RULES)


def quality_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, weight)`` of documents of a folder: the probability that each is good, labelled or not."""
    scored = quality.document_quality(docs, table(spark, data_dir, "labels"), is_good(), learn_from=table(spark, data_dir, "documents"))
    return scored.groupBy("doc_id").agg(F.min("quality").alias("weight"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    return mixing.mix(docs, quality_weights(spark, docs, data_dir))


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return contamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids.cluster(table(spark, data_dir, "embeddings"))


def resample_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that resemble the benchmark's texts."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
