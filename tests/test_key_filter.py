"""Key filters: partitions that hold a key are always found, and few others."""

import uuid

from pyspark.sql import functions as F

from retailflow.operators import key_filter
from retailflow.operators.dedupe import desc
from retailflow.session import checkpoint_dir
from retailflow.sources.store import PART, TableStore

def _month():
    return F.concat(F.lit("m"), F.col("month").cast("string"))


def _rows(spark, start, end, months=12):
    return spark.range(start, end).select(
        F.concat(F.lit("K"), "id").alias("k"), F.when(F.col("id") % 5 > 0, F.col("id") % 7).alias("n"),
        (F.col("id") % months).alias("month"), (F.col("id") * 2).alias("v"))


def test_filters_lose_no_key_and_rarely_name_others(spark):
    rows = _rows(spark, 0, 20_000).withColumn("part", _month())
    filters = key_filter.build(rows, ["k", "n"], "part").cache()
    for month in (0, 7):
        held = rows.where(F.col("month") == month).limit(500)
        assert f"m{month}" in key_filter.possible_parts(filters, held, ["k", "n"], "part")
    assert key_filter.possible_parts(filters, rows.where("k = 'K25'"), ["k", "n"], "part") == ["m1"]
    assert len(key_filter.possible_parts(filters, _rows(spark, 50_000, 52_000), ["k", "n"], "part")) <= 2


def test_upserts_of_new_keys_open_no_old_partition(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    store.upsert("t", _rows(spark, 0, 5000), ["k", "n"], 0, _month())
    assert store.parts_with_keys("t", _rows(spark, 9000, 9100), ["k", "n"]) == []
    # A correction moves a key to another month; both old and new keys are found afterwards.
    moved = _rows(spark, 14, 15).withColumn("month", F.lit(99).cast("bigint"))
    changes = store.upsert("t", moved.unionByName(_rows(spark, 9000, 9100)), ["k", "n"], 1, _month())
    assert dict(changes.groupBy("_change_type").count().collect()) == {"insert": 100, "update_preimage": 1, "update_postimage": 1}
    assert store.parts_with_keys("t", moved, ["k", "n"]) == ["m99"]
    assert store.read("t").count() == 5100 and store.read("t").where("k = 'K14'").first().month == 99


def test_replaced_and_older_tables_are_searched_whole_until_filters_exist(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    store.upsert("t", _rows(spark, 0, 100), ["k", "n"], 0, _month())
    store.replace("t", _rows(spark, 1000, 1100), _month())
    assert store.parts_with_keys("t", _rows(spark, 1000, 1001), ["k", "n"]) is None
    store.upsert("t", _rows(spark, 1000, 1003).withColumn("v", F.lit(-1).cast("bigint")), ["k", "n"], 1, _month())
    assert store.read("t").count() == 100 and store.read("t").where("v = -1").count() == 3
    assert store.parts_with_keys("t", _rows(spark, 1050, 1051), ["k", "n"]) == ["m6"]


def test_a_month_has_few_files_however_many_tasks_write(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        store.upsert("t", _rows(spark, 0, 5000).repartition(60), ["k", "n"], 0, _month())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    files = store.read_raw("t").groupBy(PART).agg(F.count_distinct("_metadata.file_path").alias("files"))
    assert files.agg(F.max("files")).first()[0] <= 2


def test_a_later_upsert_computes_its_batch_once(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    store.upsert("t", _rows(spark, 0, 100), ["k", "n"], 0, _month())
    computed = spark.sparkContext.accumulator(0)

    def seen(key):
        computed.add(1)
        return key

    # Stored rows of even months win over the new ones.
    batch = _rows(spark, 90, 120).withColumn("k", F.udf(seen, "string")("k")).withColumn(
        "v", F.when(F.col("month") % 2 == 0, -1).otherwise(1000).cast("bigint"))
    changes = store.upsert("t", batch, ["k", "n"], 1, _month(), survivor=[desc("v")])
    assert computed.value == 30
    assert dict(changes.groupBy("_change_type").count().collect()) == {"insert": 20, "update_preimage": 5, "update_postimage": 5}
    table = store.read("t")
    assert table.count() == 120 and table.where("v = 1000").count() == 15 and table.where("v = -1").count() == 10
