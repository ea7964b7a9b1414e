"""Tables laid out along a space-filling curve are skipped by filters on any of their columns."""

import uuid

import numpy as np
from pyspark.sql import functions as F

from retailflow.operators.curve import hilbert_place
from retailflow.session import checkpoint_dir
from retailflow.sources.store import TableStore


def test_the_curve_visits_every_cell_without_jumps():
    for dimensions in (2, 3):
        cells = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), axis=-1).reshape(-1, dimensions)
        place = hilbert_place(cells, 3)
        assert sorted(place.tolist()) == list(range(8 ** dimensions))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_each_column_finds_its_rows_in_few_files(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    number = [F.pmod(F.xxhash64(F.lit(k), "id"), F.lit(500)) for k in range(3)]
    rows = spark.range(40_000).select(
        "id", F.date_add(F.lit("2024-01-01").cast("date"), number[0].cast("int")).alias("day"),
        F.when(number[1] > 2, F.format_string("C%05d", number[1])).alias("customer"),
        # A product with a third of all rows, whose files hold the products next to it as well.
        F.when(F.col("id") % 3 == 0, F.lit("P00000")).otherwise(F.format_string("P%05d", number[2])).alias("product"))
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        table = store.write_clustered("t", rows, ["day", "customer", "product"])
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(table.columns) == sorted(rows.columns) and table.exceptAll(rows).count() == 0 == rows.exceptAll(table).count()
    files = table.groupBy("_metadata.file_path").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("day", "customer", "product") for f in (F.min, F.max)],
                                                     F.count("*").alias("rows")).collect()
    assert len(files) > 50 and max(f.rows for f in files) < 4000
    for column, values in {"day": [r[0] for r in rows.select("day").distinct().limit(20).collect()],
                           "customer": ["C00007", "C00250", "C00499"], "product": ["P00120", "P00250", "P00480"]}.items():
        opened = [sum(f[f"min_{column}"] <= value <= f[f"max_{column}"] for f in files if f[f"min_{column}"] is not None) for value in values]
        assert max(opened) <= 0.55 * len(files) and sum(opened) <= 0.4 * len(files) * len(values)


def test_empty_table(spark):
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    assert store.write_clustered("t", spark.createDataFrame([], "a int, b string"), ["a", "b"]).count() == 0
