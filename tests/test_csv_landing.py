"""CSV landing files whose header changes between files; rows are made up for the test."""

import csv
import io
import json
import os
import random
import tempfile
import uuid

from retailflow.session import checkpoint_dir
from retailflow.sources.bronze import ORDER_ITEMS_BRONZE
from retailflow.sources.csv_landing import bronze_from_csv, ingest_csv, read_csv_snapshot
from retailflow.sources.csv_records import read_records
from retailflow.sources.store import TableStore

FIRST = (
    "order_id,item_seq,dt,order_ts,customer_id,product_id,quantity,unit_price_currency,"
    "unit_price,discount_pct,tax_amount,channel,coupon_code\n"
    'ORD1,1,2024-01-06,2024-01-06 10:00:00,CUS-1,PRD-1,Two,USD,$12.50,10%,1.20,web," SAVE10 "\n'
    "ORD1,2,2024-01-06,2024-01-06 10:00:00,CUS-1,PRD-2,1,USD,5.00,0%,0.50,web,\n"
)
# Reordered columns, a new column, and a date in another format.
SECOND = (
    "item_seq,order_id,gift_note,dt,order_ts,customer_id,product_id,quantity,"
    "unit_price_currency,unit_price,discount_pct,tax_amount,channel,coupon_code\n"
    "1,ORD2,\"happy birthday, made up\",06/01/2024,2024-01-07 09:00:00,CUS-2,PRD-3,3,GBP,"
    "7.00,5%,0.10,app,\n"
)


def _landing(**files):
    root = tempfile.mkdtemp(prefix="landing-test-")
    _land(root, **files)
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not a feed file\n")
    return root


def _land(root, **files):
    for name, content in files.items():
        with open(os.path.join(root, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(content)


def test_columns_bind_by_each_files_header(spark):
    root = _landing(a=FIRST, b=SECOND)
    paths = [os.path.join(root, "a.csv"), os.path.join(root, "b.csv")]
    rows = {(r.order_id, r.item_seq): r for r in bronze_from_csv(spark, paths, ORDER_ITEMS_BRONZE).collect()}
    assert set(rows) == {("ORD1", 1), ("ORD1", 2), ("ORD2", 1)}
    moved = rows[("ORD2", 1)]
    assert (moved.customer_id, moved.quantity, moved.channel) == ("CUS-2", "3", "app")
    assert moved.dt is None
    assert json.loads(moved._rescued_data) == {"dt": "06/01/2024",
                                               "gift_note": "happy birthday, made up"}
    assert rows[("ORD1", 1)].coupon_code == " SAVE10 "
    assert rows[("ORD1", 1)]._rescued_data is None
    assert rows[("ORD1", 1)].source_file.endswith("a.csv")


def test_records_across_blocks_equal_those_of_a_whole_file(spark):
    """Blocks of 150 bytes cut most records, also inside quotes and between the lines of one value."""
    rng, want, files = random.Random(1), [], {}
    for k in range(4):
        names = rng.sample(["a", "b", 'c,"x"', "note"], 4)
        rows = [[str(i), rng.choice(["", "x", "1,2"]), rng.choice(['q"q', '""', "\\", 'z\\"']),
                 rng.choice(["line\nbreak", "a\n\n\nb" * 9, "x\r\ny", "", " pad ", "déjà 🎁"])] for i in range(40)]
        text = io.StringIO(newline="")
        writer = csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerows([names, *rows])
        files[f"f{k}"] = text.getvalue() if k % 2 else text.getvalue().rstrip("\r\n")
        want += [(f"f{k}.csv", *(sorted((n, v) for n, v in zip(names, row) if v))) for row in rows]
    settings = {"spark.sql.files.maxPartitionBytes": "150b", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = read_records(spark.read.option("lineSep", "\n").text(os.path.join(_landing(**files), "*.csv"))).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((os.path.basename(r.source_file), *sorted((n, v) for n, v in zip(r.names, r["values"]) if v)) for r in got) == sorted(want)


def test_types_of_the_first_run_stay(spark):
    root = _landing(a="id,qty,price,at,note\n1,2,3,2025-01-01 10:00:00,\"two\nlines\"\n", b="qty,id,price\r\n5,9000000000,1.5\r\n\r\n")
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    ingest_csv(store, "shop", root)
    ingest_csv(store, "shop", root)
    first = store.read("brz_shop")
    assert dict(first.dtypes) | {"file_time": ""} == {
        "id": "bigint", "qty": "int", "price": "double", "at": "timestamp", "note": "string", "_rescued_data": "string",
        "source_file": "string", "ingest_timestamp": "timestamp", "file_time": ""}
    assert sorted((r.id, r.qty, r.price, r.note) for r in first.collect()) == [(1, 2, 3.0, "two\nlines"), (9000000000, 5, 1.5, None)]
    _land(root, c='id,Qty,price,shop\n3,7,$4,"S,1"\n4,,2,\n')
    ingest_csv(store, "shop", root)
    ingest_csv(store, "shop", root)
    rows = {r.id: r for r in store.read("brz_shop").collect()}
    assert len(rows) == 4 == store.read("brz_shop").count()
    assert (rows[3].qty, rows[3].price) == (None, None)
    assert json.loads(rows[3]._rescued_data) == {"Qty": "7", "price": "$4", "shop": "S,1"}
    assert rows[4]._rescued_data is None and rows[4].price == 2.0


def test_empty_landing_folder_freezes_nothing(spark):
    root = _landing()
    store = TableStore(spark, f"{checkpoint_dir(spark)}/tests/{uuid.uuid4().hex}")
    ingest_csv(store, "shop", root)
    assert not store.exists("brz_shop")
    _land(root, a="id\n1\n")
    ingest_csv(store, "shop", root)
    assert [r.id for r in store.read("brz_shop").collect()] == [1]


def test_snapshot_reads_text_with_lineage(spark):
    root = _landing(a="brand_code,brand_name,category_code\n ac-me! , Acme ,BOOKS\n", b="category_code,brand_code\nTOYS,x\n")
    rows = sorted(read_csv_snapshot(spark, os.path.join(root, "*.csv")).collect(), key=lambda r: r.source_file)
    assert [(r.brand_code, r.brand_name, r.category_code) for r in rows] == [(" ac-me! ", " Acme ", "BOOKS"), ("x", None, "TOYS")]
    assert rows[0].source_file.endswith("a.csv")
