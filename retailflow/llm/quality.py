"""Score documents by quality with two classifiers that teach each other.

One classifier sees a document's words. The other sees its metadata: language,
source, length and the shares of letters, capitals, digits, signs, line
breaks and repeats. Both start from the same labelled documents. In each round either one
labels the documents of an unlabelled pool that it is surest about, and the other
learns from them. At the end both views are calibrated and combined on labelled
documents that neither has learnt from, and score every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import lower_words, texts

LABELLED_ROWS = 6000
POOL_ROWS = 4000
ROUNDS = 4
SHARE_PER_ROUND = 0.1
SURE = 0.97
MIN_QUALITY = 0.5
NAMES = 64  # hashed columns for languages and sources
PAGE = 12 + NAMES


def word_features(words: list[bytes]) -> np.ndarray:
    """Checksums of the distinct words, of how they begin and of how they end, in order."""
    words = set(words)
    parts = {b"\n" + w[:4] for w in words} | {b"\r" + w[:5] for w in words} | {b"\t" + w[-2:] for w in words}
    found = {*map(zlib.crc32, words), *map(zlib.crc32, parts)}
    return np.sort(np.fromiter(found, dtype=np.uint32, count=len(found)).view(np.int32))


_CLASSES = np.zeros((256, 6))
for _byte in range(256):
    _c = chr(_byte)
    _CLASSES[_byte] = (_c in "abcdefghijklmnopqrstuvwxyz", _c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ", _c in "0123456789",
                       _c == "\n", _c in " \t\r", _byte > 127)


# Shares of the classes above, and of other signs, in plain prose. Short texts are drawn to them.
PROSE = np.array([0.8, 0.02, 0.002, 0.003, 0.155, 0.01, 0.01])
PROSE_BYTES = 150


def page_features(text: bytes, words: list[bytes], lang: str | None, source: str | None) -> np.ndarray:
    """Shares of kinds of bytes and of words that repeat the one before, the length, and hashed names."""
    classes = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ _CLASSES
    shares = (np.append(classes, len(text) - classes.sum()) + PROSE_BYTES * PROSE) / (len(text) + PROSE_BYTES)
    repeats = sum(map(eq, words, words[1:])) / (len(words) + 10)
    out = np.zeros(PAGE)
    out[:7], out[7:12] = shares, (np.log1p(len(text)) / 10, *np.sqrt(shares[[1, 6]]), repeats, np.sqrt(repeats))
    for kind, name in enumerate((lang, source)):
        out[12 + zlib.crc32(f"{kind}{name}".encode()) % NAMES] += 0.3
    return out


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _logistic(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, x.T @ (p - y) / len(x) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w


@dataclass
class Words:
    """The classifier of words: those that are clearly more common in one class."""

    keys: np.ndarray
    weights: np.ndarray

    @staticmethod
    def columns(rows: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), len(keys)))
        if len(keys):
            for k, row in enumerate(rows):
                at = np.minimum(np.searchsorted(keys, row), len(keys) - 1)
                out[k, at[keys[at] == row]] = 1
        return out

    @classmethod
    def learn(cls, rows: list[np.ndarray], y: np.ndarray, most: int = 400) -> Words:
        keys, total = np.unique(np.concatenate(rows), return_counts=True)
        liked, times = np.unique(np.concatenate([r for r, answer in zip(rows, y) if answer]), return_counts=True)
        good = np.zeros(len(keys))
        good[np.searchsorted(keys, liked)] = times
        share, n = y.mean(), len(y)
        spread = total * share * (1 - share) * (1 - total / n) + 1e-9
        z = np.abs(good - total * share) / np.sqrt(spread + 0.5)
        chosen = np.sort(np.argsort(-z, kind="stable")[:most])
        keys = keys[chosen[z[chosen] > 4.5]]
        return cls(keys, _fit(cls.columns(rows, keys), y))

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        return self.columns(rows, self.keys) @ self.weights[:-1] + self.weights[-1]


@dataclass
class Model:
    words: Words
    page: np.ndarray
    combined: np.ndarray

    def page_score(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.page[:-1] + self.page[-1]

    @staticmethod
    def views(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Both scores and the worse one: either view alone may know that a document is bad."""
        a, b = np.clip(a, -8, 8), np.clip(b, -8, 8)
        return np.stack([a, b, np.minimum(a, b)], axis=1)

    def quality(self, words: list[np.ndarray], page: np.ndarray) -> np.ndarray:
        x = self.views(self.words.score(words), self.page_score(page))
        return _logistic(x @ self.combined[:-1] + self.combined[-1])


def _held_back(known: np.ndarray, label: np.ndarray) -> np.ndarray:
    """A fifth of the labelled rows; of each label apart where a rare one would be left without rows to learn from."""
    held = known[::5]
    if len(np.unique(label[np.setdiff1d(known, held)])) < 2:
        held = np.sort(np.concatenate([known[label[known] == answer][1::5] for answer in (0, 1)]))
    return held


def train(words: list[np.ndarray], page: np.ndarray, label: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Co-train on rows with a label of 1 or 0 and on a pool of rows whose label is NaN.

    A fifth of the labelled rows is held back for calibration. With labels of
    one kind only, every document gets the share of good labels.
    """
    known = np.flatnonzero(~np.isnan(label))
    if not len(known) or label[known].min() == label[known].max():
        share = label[known].mean() if len(known) else 1.0
        flat = np.log((share + 1e-3) / (1 - share + 1e-3))
        return Model(Words(np.zeros(0, np.int32), np.zeros(1)), np.zeros(PAGE + 1), np.array([0.0, 0, 0, flat]))
    held = _held_back(known, label)
    first = np.setdiff1d(known, held)
    taught = [label.copy(), label.copy()]  # what the word view and the page view learn from
    for y in taught:
        y[held] = np.nan
    pool = np.flatnonzero(np.isnan(label))
    for turn in range(rounds + 1):
        rows = [np.flatnonzero(~np.isnan(y)) for y in taught]
        by_words = Words.learn([words[i] for i in rows[0]], taught[0][rows[0]])
        by_page = _fit(page[rows[1]], taught[1][rows[1]])
        if turn == rounds or not len(pool):
            break
        scores = by_words.score([words[i] for i in pool]), page[pool] @ by_page[:-1] + by_page[-1]
        for score, pupil in zip(scores, (1, 0)):
            p = _logistic(score)
            for answer, sure in ((1.0, p), (0.0, 1 - p)):
                share = label[first].mean() if answer else 1 - label[first].mean()
                best = np.argsort(-sure, kind="stable")[:int(SHARE_PER_ROUND * share * len(pool))]
                best = pool[best[sure[best] >= SURE]]
                taught[pupil][best[np.isnan(taught[pupil][best])]] = answer
    model = Model(by_words, by_page, np.zeros(4))
    held = held if len(held) else first  # two labelled rows in all
    x = model.views(by_words.score([words[i] for i in held]), model.page_score(page[held]))
    model.combined = _fit(x, label[held], penalty=1e-2)
    return model


def _features(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Of a batch whose first columns are text, lang and source."""
    every = list(texts(batch.column(0)))
    words, page = [], np.zeros((len(every), PAGE))
    for k, (text, lang, source) in enumerate(zip(every, batch.column(1).to_pylist(), batch.column(2).to_pylist())):
        own = lower_words(text)
        words.append(word_features(own))
        page[k] = page_features(text, own, lang, source)
    return words, page


def fit(docs: DataFrame, labels: DataFrame, good: Column, labelled_rows: int = LABELLED_ROWS,
        pool_rows: int = POOL_ROWS) -> Model:
    """Co-train on the rows whose ids hash lowest: so many labelled ones, and so many others.

    ``labels`` has ``doc_id``; ``good`` tells from its columns whether the
    document is one to keep. Null means unlabelled.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = docs.select(F.col("doc_id").cast("bigint")).distinct()
    known = labels.select(F.col("doc_id").cast("bigint"), good.cast("double").alias("label")).where(
        F.col("label").isNotNull()).groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = {r[0]: r[1] for r in ids.join(known, "doc_id").orderBy(*order).limit(labelled_rows).collect()}
    chosen |= {r[0]: np.nan for r in ids.join(known, "doc_id", "left_anti").orderBy(*order).limit(pool_rows).collect()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, page = _features(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(3), pa.array(words, pa.list_(pa.int32())), pa.array(list(page), pa.list_(pa.float64()))],
                ["doc_id", "words", "page"])

    rows = docs.where(F.col("doc_id").isin(list(chosen))).select(
        F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"), F.col("doc_id").cast("bigint"))
    sample = rows.mapInArrow(encode, "doc_id bigint, words array<int>, page array<double>").toArrow()
    order = np.argsort(sample["doc_id"].to_numpy(), kind="stable")  # whichever task ended first
    words, page = ([v.values.to_numpy() for v in sample[c]] for c in ("words", "page"))
    label = np.array([chosen[i] for i in sample["doc_id"].to_pylist()], dtype=float)
    return train([words[i] for i in order], np.array(page).reshape(-1, PAGE)[order], label[order])


def _quality(model: Model):
    @F.arrow_udf("double")
    def quality(text: pa.Array, lang: pa.Array, source: pa.Array) -> pa.Array:
        if not len(text):
            return pa.array([], pa.float64())
        return pa.array(model.quality(*_features(pa.RecordBatch.from_arrays([text, lang, source], ["t", "l", "s"]))))

    return quality(F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"))


def document_quality(docs: DataFrame, labels: DataFrame, good: Column, min_quality: float = MIN_QUALITY,
                     learn_from: DataFrame | None = None) -> DataFrame:
    """``(doc_id, quality, kept)`` of every row; quality is the probability of being good.

    A null text, language or source counts as empty or as a name of its own.
    Rows that repeat an id are scored alike. ``learn_from`` has the documents to
    learn from if ``docs`` are only a selection of them, such as the good ones.
    """
    model = fit(docs if learn_from is None else learn_from, labels, good)
    return docs.select("doc_id", _quality(model).alias("quality")).select("*", (F.col("quality") >= min_quality).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, good: Column, min_quality: float = MIN_QUALITY) -> DataFrame:
    """The documents of at least ``min_quality``, with all their columns."""
    return docs.where(_quality(fit(docs, labels, good)) >= min_quality)
