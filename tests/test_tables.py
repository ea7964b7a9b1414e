"""Snapshot replacement, SQL materialisation and frozen feed schemas."""

import uuid

from retailflow.plans import quality
from retailflow.session import checkpoint_dir
from retailflow.sources.schema_registry import apply_types, frozen_types
from retailflow.sources.store import TableStore, materialize_sql


def _store(spark):
    return TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")


def test_snapshot_keeps_columns_of_earlier_snapshots(spark):
    store = _store(spark)
    store.write_snapshot("t", spark.createDataFrame([("a", "x")], "k string, old string"))
    out = store.write_snapshot("t", spark.createDataFrame([("b", 1)], "k string, new int"))
    assert sorted(out.columns) == ["k", "new", "old"]
    (row,) = out.collect()
    assert (row.k, row.new, row.old) == ("b", 1, None)


def test_materialize_sql_over_views(spark):
    store = _store(spark)
    brands = spark.createDataFrame([("B1", "C1"), ("B2", "C9")], "brand_code string, category_code string")
    cats = spark.createDataFrame([("C1", "Books")], "category_code string, category_name string")
    out = materialize_sql(store, "pairs", """
        WITH paired AS (SELECT b.brand_code, c.category_name FROM brands_v b
                        JOIN categories_v c ON b.category_code = c.category_code)
        SELECT * FROM paired""", {"brands_v": brands, "categories_v": cats})
    assert [tuple(r) for r in out.collect()] == [("B1", "Books")]


def test_feed_types_freeze_on_first_run(spark, sf0001):
    location = f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}/schema"
    types = frozen_types(spark, location, quality.infer_feed_schema(spark, sf0001))
    assert types["item_seq"] == "int" and types["order_id"] == "string"
    again = frozen_types(spark, location, spark.createDataFrame([], "column_name string, "
                                                                    "inferred_type string, position int"))
    assert again == types
    df = spark.createDataFrame([("3", "x")], "item_seq string, extra string")
    row = apply_types(df, types).first()
    assert row.item_seq == 3 and row.extra == "x"
