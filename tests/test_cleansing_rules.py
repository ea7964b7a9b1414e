"""Edge rows for the cleansing and measure rules, built in the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailflow.plans import dimensions as dim
from retailflow.plans import facts
from retailflow.plans.rules import region_lookup
from retailflow.sources.bronze import ORDER_ITEMS_BRONZE, type_with_rescue

T0 = dt.datetime(2024, 1, 10, 22, 0)


def _raw_items(spark, rows):
    cols = ["order_id", "item_seq", "dt", "order_ts", "customer_id", "product_id", "quantity",
            "unit_price_currency", "unit_price", "discount_pct", "tax_amount", "channel",
            "coupon_code", "gift_note", "source_file", "file_time"]
    schema = ", ".join(f"{c} string" for c in cols[:-1]) + ", file_time timestamp"
    return spark.createDataFrame(rows, schema)


def _line(order_id, seq="1", qty="1", price="100.00", pct="7%", tax="0.00", channel="web",
          coupon=None, file_time=T0, source="/landing/a.csv", dt_text="2024-01-06",
          gift=None):
    return (order_id, seq, dt_text, "2024-01-06 10:00:00", "CUS-1", "PRD-1", qty, "USD", price,
            pct, tax, channel, coupon, gift, source, file_time)


def _gold(spark, rows, keep="first"):
    bronze = type_with_rescue(_raw_items(spark, rows), ORDER_ITEMS_BRONZE, keep=("file_time",))
    silver = facts.silver_order_items(bronze.withColumnRenamed("file_time", "arrival"), keep)
    return {(r.transaction_id, r.seq_no): r for r in facts.gold_fact_order_items(silver).collect()}


def test_order_line_amounts_stay_exact(spark):
    rows = [
        _line("A", qty="Two", price="$12.50", pct="10%", tax="1.20", coupon=" SAVE10 "),
        _line("B", qty="1", price="100.00", pct="7%"),
        _line("C", qty="two"),
        _line("D", coupon="   "),
        _line("E", price="£19.99"),
        _line("F", price="1,299.00", channel="kiosk"),
    ]
    g = _gold(spark, rows)
    a = g[("A", 1)]
    assert (a.gross_amount, a.discount_amount, a.net_amount) == (
        Decimal("25.00"), Decimal("3.00"), Decimal("23.20"))
    assert (a.channel, a.coupon_code, a.coupon_flag) == ("Website", "save10", 1)
    assert g[("B", 1)].discount_amount == Decimal("7.00")
    assert g[("C", 1)].quantity is None and g[("C", 1)].net_amount is None
    assert (g[("D", 1)].coupon_code, g[("D", 1)].coupon_flag) == ("", 1)
    assert g[("E", 1)].unit_price is None
    assert g[("F", 1)].unit_price is None and g[("F", 1)].channel == "kiosk"
    assert a.date_id == 20240106


def test_first_and_last_arrival_win(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        _line("A", qty="1", file_time=T0),
        _line("A", qty="5", file_time=later, source="/landing/b.csv"),
        _line("A", qty="1", file_time=T0),
    ]
    assert _gold(spark, rows, "first")[("A", 1)].quantity == 1
    assert _gold(spark, rows, "last")[("A", 1)].quantity == 5


def test_bronze_rescues_bad_values_and_new_columns(spark):
    rows = [_line("A", dt_text="06/01/2024", tax="1,20", gift="made-up note"),
            _line("B")]
    bronze = {r.order_id: r for r in type_with_rescue(
        _raw_items(spark, rows), ORDER_ITEMS_BRONZE).collect()}
    import json
    rescued = json.loads(bronze["A"]._rescued_data)
    assert rescued == {"dt": "06/01/2024", "tax_amount": "1,20", "gift_note": "made-up note"}
    assert bronze["A"].dt is None and bronze["A"].tax_amount is None
    assert bronze["B"]._rescued_data is None


def test_return_flags_and_days(spark):
    rows = [("R1", "2024-01-01", "2024-01-16 23:59:00", " damaged ", "/l/r.csv", T0),
            ("R2", "2024-01-01", "2024-01-17 00:00:00", "DAMAGED", "/l/r.csv", T0),
            ("R3", "2024-01-01", None, None, "/l/r.csv", T0),
            ("R4", "2024-01-01", "2023-12-31 08:00:00", "x", "/l/r.csv", T0)]
    raw = spark.createDataFrame(rows, "order_id string, order_dt string, return_ts string, "
                                      "reason string, source_file string, file_time timestamp")
    from retailflow.sources.bronze import ORDER_RETURNS_BRONZE
    bronze = type_with_rescue(raw, ORDER_RETURNS_BRONZE, keep=("file_time",))
    silver = facts.silver_order_returns(bronze.withColumnRenamed("file_time", "arrival"))
    g = {r.transaction_id: r for r in facts.gold_fact_order_returns(silver).collect()}
    assert [g[k].return_days for k in ("R1", "R2", "R3", "R4")] == [15, 16, None, -1]
    assert [g[k].within_policy for k in ("R1", "R2", "R3", "R4")] == [1, 0, 0, 1]
    assert [g[k].is_late_return for k in ("R1", "R2", "R3", "R4")] == [0, 1, 0, 0]
    assert g["R1"].reason == "DAMAGED"


def test_latest_return_wins(spark):
    rows = [("R1", "2024-01-01", "2024-01-05 10:00:00", "a", "/l/1.csv", T0),
            ("R1", "2024-01-01", "2024-01-20 10:00:00", "b", "/l/2.csv", T0),
            ("R1", "2024-01-01", None, "c", "/l/3.csv", T0 + dt.timedelta(days=30))]
    raw = spark.createDataFrame(rows, "order_id string, order_dt string, return_ts string, "
                                      "reason string, source_file string, file_time timestamp")
    from retailflow.sources.bronze import ORDER_RETURNS_BRONZE
    bronze = type_with_rescue(raw, ORDER_RETURNS_BRONZE, keep=("file_time",))
    silver = facts.silver_order_returns(bronze.withColumnRenamed("file_time", "arrival"))
    (only,) = silver.collect()
    assert only.reason == "B"


def test_shipment_weekend_and_carrier_group(spark):
    rows = [("S1", "O1", "2024-01-06", " bluedart ", "/l/s.csv", T0),
            ("S2", "O1", "2024-01-08", None, "/l/s.csv", T0),
            ("S3", "O2", "2024-01-07", "Blue Dart", "/l/s.csv", T0)]
    raw = spark.createDataFrame(rows, "shipment_id string, order_id string, order_dt string, "
                                      "carrier string, source_file string, file_time timestamp")
    from retailflow.sources.bronze import ORDER_SHIPMENTS_BRONZE
    bronze = type_with_rescue(raw, ORDER_SHIPMENTS_BRONZE, keep=("file_time",))
    silver = facts.silver_order_shipments(bronze.withColumnRenamed("file_time", "arrival"))
    g = {r.shipment_id: r for r in facts.gold_fact_order_shipments(silver).collect()}
    assert (g["S1"].order_day_name, g["S1"].is_weekend, g["S1"].carrier_group) == (
        "Saturday", 1, "Domestic")
    assert (g["S2"].is_weekend, g["S2"].carrier_group) == (0, "International")
    assert (g["S3"].carrier, g["S3"].carrier_group) == ("BLUE DART", "International")


def test_brand_codes_normalise_and_dedupe(spark):
    rows = [(" ac-me! ", " Acme ", "BOOKS", "/l/b1.csv"), ("#acme", "Acme", "BOOKS", "/l/b2.csv"),
            (None, "Unbranded", "toy", "/l/b1.csv"), ("ZED", "Zed", "GROCERY", "/l/b1.csv")]
    raw = spark.createDataFrame(rows, "brand_code string, brand_name string, "
                                      "category_code string, source_file string")
    out = {r.brand_code: r for r in dim.silver_brands(raw).collect()}
    assert set(out) == {"ACME", None, "ZED"}
    assert (out["ACME"].brand_name, out["ACME"].category_code) == ("Acme", "BKS")
    assert out["ZED"].category_code == "GRCY" and out[None].category_code == "TOY"


def test_products_parse_and_repair(spark):
    rows = [("P1", "s", "jwl", "acme", "Red", "1", "Coton", "250g", "12,5", "3.5", "1", "-4",
             "/l/p.csv"),
            ("P2", "s", "JWL", None, "Red", "1", "Ruber", "2kg", "x", None, None, None, "/l/p.csv")]
    raw = spark.createDataFrame(rows, ", ".join(
        f"{c} string" for c in ["product_id", "sku", "category_code", "brand_code", "color",
                                "size", "material", "weight_grams", "length_cm", "width_cm",
                                "height_cm", "rating_count", "source_file"]))
    out = {r.product_id: r for r in dim.silver_products(raw).collect()}
    p1, p2 = out["P1"], out["P2"]
    assert (p1.weight_grams, p1.length_cm, p1.width_cm, p1.material, p1.rating_count) == (
        250, 12.5, 3.5, "Cotton", 4)
    assert (p1.category_code, p1.brand_code) == ("JWL", "ACME")
    assert (p2.weight_grams, p2.length_cm, p2.rating_count, p2.material) == (None, None, 0, "Rubber")


def test_customer_regions(spark):
    rows = [("C1", None, "IN", "India", "KA", "/l/c.csv"),
            ("C2", "1", "AE", "United Arab Emirated", "DU", "/l/c.csv"),
            ("C3", "2", "CA", "Canada", "IL", "/l/c.csv"),
            ("C4", "3", "IN", "India", "ZZ", "/l/c.csv"),
            (None, "4", "IN", "India", "KA", "/l/c.csv")]
    raw = spark.createDataFrame(rows, "customer_id string, phone string, country_code string, "
                                      "country string, state string, source_file string")
    silver = dim.silver_customers(raw)
    gold = {r.customer_id: r for r in dim.gold_dim_customers(silver, region_lookup(spark)).collect()}
    assert set(gold) == {"C1", "C2", "C3", "C4"}
    assert [gold[c].region for c in ("C1", "C2", "C3", "C4")] == ["South", "Dubai", "Other", "other"]
    assert gold["C1"].phone == "Not Available"
    assert gold["C2"].country == "United Arab Emirated"


def test_calendar_labels(spark):
    rows = [("2024-01-06", "2024", "sATURDAY", "1", "-1", "/l/d.csv"),
            ("2024-01-06", "2024", "Saturday", "1", "1", "/l/d.csv"),
            ("2024-01-08", "2024", "monday", None, "2", "/l/d.csv")]
    raw = spark.createDataFrame(rows, "date string, year string, day_name string, "
                                      "quarter string, week_of_year string, source_file string")
    out = {r.date: r for r in dim.gold_dim_date(dim.silver_calendar(raw)).collect()}
    sat = out[dt.date(2024, 1, 6)]
    assert (sat.date_id, sat.month_name, sat.day_name, sat.is_weekend, sat.quarter, sat.week) == (
        20240106, "January", "Saturday", 1, "Q1-2024", "W1-2024")
    mon = out[dt.date(2024, 1, 8)]
    assert (mon.quarter, mon.week, mon.is_weekend) == ("", "W2-2024", 0)
    assert len(out) == 2


def test_categories_upper_then_dedupe(spark):
    rows = [("bks", "Books", "/l/c.csv"), ("BKS", "Books!", "/l/c.csv"),
            (None, "Misc", "/l/c.csv")]
    raw = spark.createDataFrame(rows, "category_code string, category_name string, "
                                      "source_file string")
    out = {r.category_code: r.category_name for r in dim.silver_categories(raw).collect()}
    assert out == {"BKS": "Books", None: "Misc"}


def test_product_dimension_never_multiplies(spark):
    products = spark.createDataFrame(
        [("P1", "X", "ELEC"), ("P2", None, "ELEC"), ("P3", "NOPE", "HOME")],
        "product_id string, brand_code string, category_code string")
    for c in ["sku", "color", "size", "material", "_source_file"]:
        products = products.withColumn(c, F.lit(None).cast("string"))
    for c in ["weight_grams", "rating_count"]:
        products = products.withColumn(c, F.lit(None).cast("int"))
    for c in ["length_cm", "width_cm", "height_cm"]:
        products = products.withColumn(c, F.lit(None).cast("double"))
    products = products.withColumn("ingested_at", F.current_timestamp())
    brands = spark.createDataFrame([("X", "Brand X", "BKS"), ("NOPE", "Nope", "MUSC")],
                                   "brand_code string, brand_name string, category_code string")
    cats = spark.createDataFrame([("BKS", "Books")], "category_code string, category_name string")
    out = {r.product_id: r for r in dim.gold_dim_products(products, brands, cats).collect()}
    assert len(out) == 3
    assert (out["P1"].brand_name, out["P1"].category_name) == ("Brand X", "Books")
    assert (out["P2"].brand_name, out["P3"].category_name) == ("Not Available", "Not Available")
