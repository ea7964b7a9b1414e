"""Importance resampling against a plain version, on texts made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from retailflow.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain(docs, target):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(features(text)[1])
    for (text,) in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000)))) for b in found)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, n_words])
    long_enough = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(long_enough[:5 * len(long_enough) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def corpus(n=400):
    rng = np.random.default_rng(4)
    words = ["Größe", "the", "x-ray", "A1", "naïve.", "İstanbul", "don't", " ", "e=mc2", "UPPER", "日本", "und"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 60)))) for i in range(n)]
    return docs + [(n, None), (n + 1, ""), (n + 2, "--- !!!"), (n + 3, "wide river " * 20_000)]


def test_scores_and_ranks_equal_the_plain_version(frame):
    docs, target = corpus(), [("the UPPER und naïve 日本",), (None,), ("the UPPER",)]
    got = resampling.resample(frame([(*d, "x") for d in docs], "doc_id long, text string, score string"), frame(target, "text string"))
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[0]) == plain(docs, target)


def test_cutoff_goes_through_ties(frame):
    # One score for all, so the ids decide; rows that repeat an id are told apart as well.
    rows = frame([(7, i // 3, i) for i in range(90)], "score long, doc_id long, row long")
    keys = [-rows["score"], rows["doc_id"], rows["row"]]
    for wanted in (1, 2, 3, 44, 90):
        drawn = rows.where(resampling._is_drawn(rows, keys, wanted)).collect()
        assert sorted(r.row for r in drawn) == list(range(wanted))


@pytest.mark.parametrize("empty", ["documents", "target"])
def test_empty_tables(frame, empty):
    docs = [] if empty == "documents" else corpus(40)
    target = [] if empty == "target" else [("the und",)]
    got = resampling.resample(frame(docs, "doc_id long, text string"), frame(target, "text string")).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[0]) == plain(docs, target)


def test_repeated_and_null_ids_are_separate_rows(frame):
    text = "one two three four five " * 5
    docs = frame([(1, text)] * 30 + [(None, text)] * 30, "doc_id long, text string")
    got = resampling.resample(docs, frame([("one two",)], "text string")).collect()
    assert len(got) == 60 and sorted(r.rank for r in got if r.rank) == [1, 2, 3]


def test_drawn_documents_resemble_the_target(frame):
    rng = np.random.default_rng(5)
    topics = ["river lake water boat".split(), "engine wheel road car".split()]
    docs = [(i, " ".join(rng.choice(topics[i % 2], 40)), "x") for i in range(400)]
    kept = resampling.resampled_documents(frame(docs, "doc_id long, text string, _drawn string"),
                                          frame([(" ".join(rng.choice(topics[0], 300)),)], "text string")).collect()
    assert len(kept) == 20 and all(r.doc_id % 2 == 0 and r._drawn == "x" for r in kept)
