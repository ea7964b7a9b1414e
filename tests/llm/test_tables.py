"""Mixing, quality, licences and web addresses."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from retailflow.llm import licenses, mixing, quality, queries, url_reputation


def shares(sizes, share=1.5, most=2, weights=(3, 1, 2)):
    """Targets by handing out the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, rest, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while rest > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += rest * weight[s] / total
        rest = sum(max(0, target[s] - most * sizes[s]) for s in names)
        for s in names:
            target[s] = min(target[s], most * sizes[s])
        free = {s for s in names if target[s] < most * sizes[s]}
    return target


# Texts and labels in this file are made up for the tests.
def test_sources_reach_their_targets(frame):
    rng = random.Random(3)
    names = ["b", "B", "é", "", None, "a", "big"]
    docs = [(i, " ".join("w" * rng.randint(0, 30)), "big" if i % 3 == 0 else rng.choice(names)) for i in range(900)]
    docs += [(1000, None, "a"), (1001, "", "only empty"), (5, docs[5][1], docs[5][2])]
    got = mixing.mix(frame(docs, "doc_id long, text string, source string")).collect()
    again = mixing.mix(frame(docs[::-1], "doc_id long, text string, source string")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    sizes = {}
    for _, text, source in docs:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, source_of, taken = shares(sizes), {i: s for i, _, s in docs}, {}
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - want[source]) < 1e-6
        assert 0 <= r.taken <= 2 * r.size
        taken[source] = taken.get(source, 0) + r.taken
    assert len(got) == len(docs) and all(abs(taken[s] - want[s]) <= 1 for s in sizes)


def test_better_documents_come_first(frame):
    docs = frame([(i, "a b c d", "s" if i < 2000 else "t", 5.0 if i % 2 else 0.2) for i in range(4000)],
                 "doc_id long, text string, source string, q double")
    once = mixing.mix(docs, docs.select("doc_id", F.col("q").alias("weight")), share=0.4, weights=(1,)).where("taken > 0").groupBy((F.col("doc_id") % 2).alias("odd")).count()
    counts = {r[0]: r[1] for r in once.collect()}
    assert counts[1] > 5 * counts.get(0, 0)


def test_unlabelled_documents_are_mixed_by_their_quality(spark, frame, tmp_path, monkeypatch):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(200)]
    docs = [(i, " ".join(rng.choices(words, k=40) + ["rascal"] * (i % 2)), "en", "s") for i in range(3000)]
    frame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    frame([(i, 1 - i % 2, 0) for i in range(1000)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(mixing.mix, "__defaults__", (None, 0.3, *mixing.mix.__defaults__[2:]))  # room for a part of the source only
    mixed = corpus_pipeline.mix_sources(spark, queries.table(spark, tmp_path, "documents"), tmp_path)
    for taken in (mixed, queries.mix_sources(spark, tmp_path).where("taken > 0")):
        ids = [r.doc_id for r in taken.select("doc_id").collect() if r.doc_id >= 1000]
        assert len(ids) > 300 and sum(i % 2 for i in ids) < 0.2 * len(ids)


def test_the_mix_repeats_and_cuts_texts(frame):
    docs = frame([(i, " x y\tz ", "s", "keep") for i in range(10)], "doc_id long, text string, source string, _size string")
    rows = mixing.mixed_documents(docs).collect()
    assert rows[0]["_size"] == "keep" and sum(len(r.text.split()) for r in rows) == 45
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(frame):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(200)]
    docs, labels = [], []
    for i in range(1500):
        kind, text = rng.choice(["good", "good", "rude", "loud"]), rng.choices(words, k=80)
        if kind == "rude":
            text[rng.randrange(80)] = "rascal"
        text = " ".join(text)
        docs.append((i, text.upper() + "!!" * 20 if kind == "loud" else text, "en", "s"))
        labels.append((i, kind == "good"))
    docs += [(2000, None, None, None), (2001, "", "en", "s")]
    schema = "doc_id long, text string, lang string, source string"
    got = quality.document_quality(frame(docs, schema), frame(labels[:900], "doc_id long, good boolean"), F.col("good"))
    got = {r.doc_id: r.kept for r in got.collect()}
    assert len(got) == len(docs)
    assert sum(got[i] == good for i, good in labels[900:]) > 0.97 * 600
    none = quality.good_documents(frame(docs, schema), frame([], "doc_id long, good boolean"), F.col("good"))
    assert none.count() == len(docs)


def test_licences_and_inheritance(frame):
    files = [(1, "r/LICENSE", "Intro words\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "r/a/b/x.py", "code"),
             (3, "r/a/LICENSE.txt", "Released under the MIT License."), (4, "r/a/y.py", "text. Licensed under CC BY-NC 4.0."),
             (5, "q/z.py", "we license nothing here, the general public may use it or not as it likes"), (6, None, None), (7, "r/u.py", "")]
    files += [(100 + i, f"p/{i}", "plain prose of the day") for i in range(200)]
    got = {r.file_id: (r.license, r.inherited_from) for r in licenses.file_licenses(frame(files, "file_id long, path string, text string")).collect()}
    assert len(got) == len(files)
    assert {i: got[i] for i in range(1, 8)} == {
        1: ("Apache-2.0", None), 2: ("MIT", "r/a"), 3: ("MIT", None), 4: ("CC-BY-NC-4.0", None), 5: (None, None), 6: (None, None),
        7: ("Apache-2.0", "r")}


def test_a_licence_in_the_top_directory_covers_all_below(frame):
    files = [(1, "LICENSE", "Licensed under the Apache License, Version 2.0."), (2, "src/x.py", "code"), (3, "y.py", "code"),
             (4, "src/a/COPYING", "Released under the MIT License."), (5, "src/a/b/z.py", "code")]
    got = {r.file_id: (r.license, r.inherited_from) for r in licenses.file_licenses(frame(files, "file_id long, path string, text string")).collect()}
    assert got == {1: ("Apache-2.0", None), 2: ("Apache-2.0", ""), 3: ("Apache-2.0", ""), 4: ("MIT", None), 5: ("MIT", "src/a")}


def test_any_mix_of_labels_trains():
    rng = np.random.default_rng(1)
    for n_good, n_bad, n_open in [(1, 40, 9), (40, 1, 0), (1, 1, 3), (2, 5, 0), (0, 5, 5), (0, 0, 4)]:
        label = np.array([np.nan] * n_open + [1.0] * n_good + [0.0] * n_bad)
        for _ in range(5):
            rng.shuffle(label)
            rows = [np.unique(rng.integers(0, 50, 20)).astype(np.int32) for _ in label]
            page = rng.random((len(label), quality.PAGE))
            assert np.isfinite(quality.train(rows, page, label).quality(rows, page)).all()


def test_rules_and_reputations(frame):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    pages = [(1, "HTTP://A.Example.COM/en/x?y#z"), (2, "http://www.example.com/en/"), (3, "http://notexample.com/en/"),
             (4, None), (5, "no scheme"), (6, "http://h.net?q=/en/"), (7, "x://y://z/a")]
    pages += [(100 + i, f"http://bad.site.org/{i}") for i in range(60)] + [(200 + i, f"http://good.site.org/{i}") for i in range(60)]
    outcomes = [(100 + i, i % 10 == 0) for i in range(50)] + [(200 + i, True) for i in range(50)] + [(1, None)]
    got = {r.page_id: r for r in url_reputation.judge(
        frame(pages, "page_id long, url string"), frame(outcomes, "page_id long, good boolean"), rules).collect()}
    assert len(got) == len(pages)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in (1, 2, 3)] == [
        ("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("notexample.com", "/en/", "com/", "allow")]
    assert [(got[i].host, got[i].path, got[i].rule) for i in (4, 5, 6, 7)] == [
        ("", "", None), ("", "", None), ("h.net", "", None), ("y:", "//z/a", None)]
    assert got[155].verdict == "block" and got[255].verdict == "allow"
    assert url_reputation.judge(frame([], "page_id long, url string"), frame([], "page_id long, good boolean"), rules).count() == 0
