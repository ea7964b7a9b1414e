"""Operators checked against brute-force versions on small rows built here."""

import itertools
import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailflow.operators import itemsets, sketches
from retailflow.operators.dedupe import asc, desc, descending_text, keep_one
from retailflow.operators.graph import connected_components
from retailflow.operators.ranking import positions, top_k


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(max_size=6), min_size=2, max_size=40))
def test_descending_text_reverses_order(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.w for r in df.orderBy(descending_text(F.col("w"))).collect()]
    want = sorted(words, key=lambda s: s.encode("utf-8"), reverse=True)
    assert got == want


def test_keep_one_matches_python_sort(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2, None]), rng.choice(["x", "y", None]),
             rng.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t int, s string, v int")
    got = {r.k: (r.t, r.s, r.v) for r in
           keep_one(df, ["k"], [desc("t"), asc("s"), asc("v")]).collect()}

    def rank(row):
        _, t, s, v = row
        return (t is None, -(t or 0), s is not None, s or "", v)

    want = {}
    for row in sorted(rows, key=rank):
        want.setdefault(row[0], row[1:])
    assert got == want


def test_top_k_and_positions_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["g1", "g2", None]), f"id{i:03d}", rng.randint(0, 20)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id string, v int")
    top = top_k(df, ["g"], [F.desc("v"), F.asc("id")], 5).collect()
    by_group = {}
    for g, i, v in rows:
        by_group.setdefault(g, []).append((-v, i))
    want = {(g, rank + 1, i) for g, items in by_group.items()
            for rank, (_, i) in enumerate(sorted(items)[:5])}
    assert {(r.g, r["rank"], r.id) for r in top} == want

    # Small Arrow batches make each task number its rows across several batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        pos = positions(df, ["g"], [F.asc("v"), F.asc("id")], "p", "n").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want_pos = {}
    for g, items in by_group.items():
        for p, (_, i) in enumerate(sorted(items, key=lambda x: (-x[0], x[1]))):
            want_pos[(g, i)] = (p + 1, len(items))
    assert {(r.g, r.id): (r.p, r.n) for r in pos} == want_pos


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    ids = [f"c{i:02d}" for i in range(40)]
    links = [(rng.choice(ids), f"p{rng.randint(0, 25)}") for _ in range(45)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link = {}
    for i, link in links:
        by_link.setdefault(link, []).append(i)
    for members in by_link.values():
        for a, b in zip(members, members[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    got = connected_components(spark.createDataFrame([(i,) for i in ids], "id string"),
                               spark.createDataFrame(links, "id string, link string"))
    assert {r.id: r.component for r in got.collect()} == want


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = {f"b{i}": set(rng.sample("abcdefg", rng.randint(1, 5))) for i in range(120)}
    rows = [(b, item) for b, items in baskets.items() for item in items] + [("b0", None)]
    pairs = itemsets.baskets(spark.createDataFrame(rows, "b string, item string"), "b", "item")
    min_count = 12
    got = {(tuple(r["items"]), r.support) for r in itemsets.frequent_itemsets(pairs, min_count).collect()}
    want = set()
    for size in range(1, 8):
        for combo in itertools.combinations("abcdefg", size):
            support = sum(1 for items in baskets.values() if set(combo) <= items)
            if support >= min_count:
                want.add((combo, support))
    assert got == want
    got_pairs = {(r.item_a, r.item_b, r.support) for r in itemsets.frequent_pairs(pairs, min_count).collect()}
    assert got_pairs == {(c[0], c[1], s) for c, s in want if len(c) == 2}


def test_sketch_bounds(spark):
    rng = random.Random(9)
    rows = [(f"d{rng.randint(0, 3)}", f"c{rng.randint(0, 3000)}", rng.random()) for _ in range(20000)]
    df = spark.createDataFrame(rows, "d string, c string, v double")
    exact = {}
    for d, c, _ in rows:
        exact.setdefault(d, set()).add(c)
    for r in sketches.approx_distinct(["d"], "c", "n", df).collect():
        true = len(exact[r.d])
        assert abs(r.n - true) <= max(0.05 * true, 2)
    (q,) = sketches.approx_quantiles(df, [], "v", [0.5, 0.9]).collect()
    values = sorted(v for *_, v in rows)
    n = len(values)
    for prob, got in ((0.5, q.q0), (0.9, q.q1)):
        rank = values.index(got) + 1
        assert abs(rank - math.ceil(prob * n)) <= max(1, 0.01 * n)
    hot = spark.createDataFrame([("p0",)] * 300 + [(f"p{i}",) for i in range(1, 400)], "k string")
    hitters = {r.k: r.cnt for r in sketches.heavy_hitters(hot, "k", 0.01, "cnt").collect()}
    assert hitters == {"p0": 300}


def test_bernoulli_by_key_is_seeded_and_keeps_whole_keys(spark):
    rows = [(f"o{i % 5000}", i) for i in range(15000)]
    df = spark.createDataFrame(rows, "k string, line int")
    first = sketches.bernoulli_by_key(df, "k", 0.01, 42)
    again = sketches.bernoulli_by_key(df, "k", 0.01, 42)
    got = first.collect()
    assert sorted(got) == sorted(again.collect())
    chosen = {r.k for r in got}
    assert abs(len(chosen) - 50) <= 4 * math.sqrt(0.0099 * 5000) + 1
    assert len(got) == 3 * len(chosen)


def test_positions_keep_every_row_of_a_large_table(spark):
    n = 300_000
    df = spark.range(0, n, 1, 8).select(
        F.xxhash64("id").alias("v"), "id", (F.col("id") % 3).alias("g"), F.repeat(F.lit("x"), 20).alias("extra"))
    got = positions(df, ["g"], [F.col("v"), F.col("id")], size_col="n")
    exact = Window.partitionBy("g").orderBy("v", "id")
    row = got.withColumn("want", F.row_number().over(exact)).agg(
        F.count(F.lit(1)), F.countDistinct("id"), F.count_if(F.col("want") != F.col("position")), F.min("n"), F.max("n")).first()
    assert tuple(row) == (n, n, 0, n // 3, n // 3)


def test_repeats_are_dropped_before_the_shuffle_and_rows_sent_once(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("s"))
    plan = keep_one(df, ["k"], [desc("s")])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "translate" not in plan
