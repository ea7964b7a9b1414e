"""Find benchmark items in training documents.

The items form an inverted index with BM25 weights. Every document is a query
against it: postings are kept in blocks of items with the highest weight that a
term has in each block, so the sum of these block maxima bounds the score of all
items in a block, and blocks below the threshold are skipped unread. Documents
that pass are scored again passage by passage, and a passage that reaches the
threshold must hold the item's question and its answer in running words. Signs
at the edges of words don't count. One differing word breaks most shingles of a
short part, so an item whose shingles as a whole are there is also found if
either part stands there up to a few words.

Weights are shares of an item's full score. Each item has its own threshold: its
full score less the most that the words can weigh which a passage may lack and
still hold the item. So no item is lost before its words are compared, however its
weight is spread. Items are indexed with others of about their length, and long
texts query an index section by section, so time grows with the text.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import lower_words, texts
from retailflow.session import checkpoint_dir

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
ITEMS_PER_INDEX = 20_000
INDEX_CHARACTERS = 50_000_000
SHORT_ITEM = 64  # words; each further index takes items up to eight times as long
ITEMS_PER_BLOCK = 16
K1, B = 1.2, 0.75
SIGNS = string.punctuation.encode()
# Quotation marks, dashes, ellipses and East Asian stops in UTF-8.
OTHER_SIGNS = re.compile(rb"\xe2\x80[\x90-\xa7\xb0-\xbe]|\xc2[\xa1\xab\xb7\xbb\xbf]|\xe3\x80[\x81\x82\x88-\x91]|\xef\xbc[\x81\x8c\x9a\x9b\x9f]")
LAST_SENTENCE = re.compile(r"(?<=[.?!\n])\s+(?=\S[^.?!\n]*[.?!]?\s*\Z)")

SCHEMA = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without signs at their edges; a word of signs only stays."""
    if not text.isascii():
        text = OTHER_SIGNS.sub(b"'", text)
    return [word.strip(SIGNS) or word for word in lower_words(text)]


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of an item up to its last sentence, and of that sentence.

    An item of one sentence is a question without an answer.
    """
    parts = LAST_SENTENCE.split(text.strip(), maxsplit=1)
    return plain_words(parts[0].encode()), plain_words(parts[1].encode()) if len(parts) > 1 else []


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """The share of a part's shingles that the passage holds; 1 for an empty part."""
    if not part:
        return 1.0
    width = min(SHINGLE_WORDS, len(part))
    wanted = set(zip(*(part[i:] for i in range(width))))
    return len(wanted & set(zip(*(passage[i:] for i in range(width))))) / len(wanted)


def differing_words(part: list[bytes], passage: list[bytes]) -> int:
    """The fewest words to replace, add or leave out until the part stands in the passage."""
    codes = {word: k for k, word in enumerate(part)}
    there = np.fromiter(map(codes.get, passage, repeat(-1)), dtype=np.int64, count=len(passage))
    steps = np.arange(len(passage) + 1)
    fewest = np.zeros(len(passage) + 1, dtype=np.int64)  # for the part so far, by where it ends
    for k, word in enumerate(part, 1):
        fewest = np.r_[k, np.minimum(fewest[:-1] + (there != codes[word]), fewest[1:] + 1)]
        fewest = np.minimum.accumulate(fewest - steps) + steps
    return int(fewest.min())


def holds(passage: list[bytes], question: list[bytes], answer: list[bytes], min_overlap: float) -> bool:
    """Whether both parts' shingles are there, or the whole item's and each part up to a few words.

    A part may lack the share of words that shingles may lack, and one word however short it is.
    """
    if min(overlap(question, passage), overlap(answer, passage)) >= min_overlap:
        return True
    return overlap(question + answer, passage) >= min_overlap and all(
        differing_words(part, passage) <= max(1, (1 - min_overlap) * len(part)) for part in (question, answer))


def most_missing(part: list[bytes], weights: dict[bytes, float], min_overlap: float) -> float:
    """No less than the words can weigh that are absent from a passage with ``min_overlap`` of the part's shingles.

    An absent word takes all its shingles along, and a shingle has room for
    ``SHINGLE_WORDS`` absent words at most.
    """
    width = min(SHINGLE_WORDS, len(part))
    shingles = set(zip(*(part[i:] for i in range(width))))
    spare = int(len(shingles) * (1 - min_overlap) + 1e-9)
    taken = Counter(word for shingle in shingles for word in set(shingle))
    room, weight = float(spare * width), 0.0
    for word, n in sorted(taken.items(), key=lambda t: -weights[t[0]] / t[1]):
        if n <= spare and room > 0:
            weight += weights[word] * min(1.0, room / n)
            room -= n
    return weight


class ItemIndex:
    """An inverted index of items of at most ``longest`` words: ``(item_id, question, answer)``."""

    def __init__(self, parts: list[tuple[int, list[bytes], list[bytes]]], longest: int = SHORT_ITEM,
                 min_overlap: float = MIN_OVERLAP):
        self.parts, self.longest, self.min_overlap = parts, longest, min_overlap
        counts = [Counter(q + a) for _, q, a in parts]
        lengths = np.array([len(q) + len(a) for _, q, a in parts], dtype=float)
        self.lengths = lengths.astype(int)
        frequency = Counter(word for c in counts for word in c)
        self.terms = {word: k for k, word in enumerate(frequency)}
        idf = np.log1p([(len(parts) - n + 0.5) / (n + 0.5) for n in frequency.values()])
        item = np.repeat(np.arange(len(parts)), [len(c) for c in counts])
        term = np.array([self.terms[w] for c in counts for w in c], dtype=np.int64)
        tf = np.array([n for c in counts for n in c.values()], dtype=float)
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / max(lengths.mean(), 1))) if parts else tf
        weight = weight / np.bincount(item, weight)[item] if parts else weight
        self.item_terms = np.split(term, np.cumsum([len(c) for c in counts])[:-1]) if parts else []
        self.item_weights = np.split(weight, np.cumsum([len(c) for c in counts])[:-1]) if parts else []
        self.thresholds = np.array([self._threshold(k) for k in range(len(parts))])
        order = np.lexsort((item, term))
        self.items, self.weights = item[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        # The highest weight that a term has in each block of items.
        blocks = -(-len(parts) // ITEMS_PER_BLOCK)
        pair = term[order] * max(blocks, 1) + self.items // ITEMS_PER_BLOCK
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, np.int64)
        self.block_max = np.maximum.reduceat(self.weights, first) if len(pair) else self.weights
        self.block_of = self.items[first] // ITEMS_PER_BLOCK
        self.block_starts = np.searchsorted(term[order][first], np.arange(len(self.terms) + 1))
        self.blocks = blocks

    def _threshold(self, item: int) -> float:
        """The least score of a passage that holds the item."""
        _, question, answer = self.parts[item]
        words = dict.fromkeys(question + answer)  # in the order of the item's terms
        weights = dict(zip(words, self.item_weights[item].tolist()))
        apart = sum(most_missing(part, weights, self.min_overlap) for part in (question, answer))
        return 1 - max(apart, most_missing(question + answer, weights, self.min_overlap))

    @staticmethod
    def _ranges(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Positions of the postings of all the terms, one after another."""
        sizes = starts[terms + 1] - starts[terms]
        return np.arange(sizes.sum()) + np.repeat(starts[terms] - np.cumsum(sizes) + sizes, sizes)

    def retrieve(self, terms: np.ndarray, min_score: np.ndarray | float) -> np.ndarray:
        """Items whose score for these distinct terms reaches ``min_score``, one for all or one for each."""
        if not len(terms):
            return np.zeros(0, np.int64)
        min_score = np.broadcast_to(min_score, len(self.parts)) - 1e-9
        at = self._ranges(self.block_starts, terms)
        bounds = np.bincount(self.block_of[at], self.block_max[at], self.blocks)
        alive = bounds >= np.minimum.reduceat(min_score, np.arange(0, len(self.parts), ITEMS_PER_BLOCK))
        if not alive.any():
            return np.zeros(0, np.int64)
        at = self._ranges(self.starts, terms)
        at = at[alive[self.items[at] // ITEMS_PER_BLOCK]]
        return np.flatnonzero(np.bincount(self.items[at], self.weights[at], len(self.parts)) >= min_score)

    def _passages(self, item: int, ids: np.ndarray, start: int, stop: int) -> Iterator[tuple[float, int, int]]:
        """``(score, from, to)`` of the item's passages that begin in a section and reach its threshold.

        A passage begins at each multiple of the item's length and is somewhat
        longer than two items, since words added to an item push its end away.
        ``ids`` are the text's words from ``start`` on.
        """
        step, terms = int(self.lengths[item]), self.item_terms[item]
        size = passage_words(step)
        order = np.argsort(terms)
        where = np.flatnonzero(np.isin(ids, terms))
        place = np.tile(order[np.searchsorted(terms, ids[where], sorter=order)], 3)
        where = np.tile(where + start, 3)
        passage = where // step - np.repeat([0, 1, 2], len(where) // 3)
        inside = (passage * step >= start) & (passage * step < stop) & (where < passage * step + size)
        pairs = np.unique(passage[inside] * len(terms) + place[inside])
        numbers, first = np.unique(pairs // len(terms), return_index=True)
        scores = np.add.reduceat(self.item_weights[item][pairs % len(terms)], first) if len(pairs) else ()
        for p, score in zip(numbers.tolist(), scores):
            if score >= self.thresholds[item] - 1e-9:
                yield float(score), p * step, p * step + size

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, float, float, float]]:
        """``(item_id, score, question overlap, answer overlap)`` of the items that a text's words hold."""
        ids = np.fromiter(map(self.terms.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        section, best = 8 * self.longest, {}
        for start in range(0, len(words), section):
            part = ids[start:start + section + passage_words(self.longest)]
            seen = np.unique(part)
            for item in self.retrieve(seen[seen >= 0], self.thresholds).tolist():
                _, question, answer = self.parts[item]
                for score, a, b in self._passages(item, part, start, start + section):
                    passage = words[a:b]
                    if holds(passage, question, answer, self.min_overlap):
                        found = score, overlap(question, passage), overlap(answer, passage)
                        best[item] = max(found, best.get(item, found))
        for item, found in best.items():
            yield (self.parts[item][0], *found)


def passage_words(item_words: int) -> int:
    return 2 * item_words + item_words // 4 + 1


def build_indexes(items: list[tuple[int, str]], min_overlap: float = MIN_OVERLAP) -> list[ItemIndex]:
    """One index for each range of lengths.

    An item shorter than a shingle is one run of words, without an answer of its own.
    """
    ranges: dict[int, list] = {}
    for item_id, text in items:
        question, answer = question_and_answer(text)
        if len(question) + len(answer) < SHINGLE_WORDS:
            question, answer = question + answer, []
        longest = SHORT_ITEM
        while longest < len(question) + len(answer):
            longest *= 8
        if question or answer:
            ranges.setdefault(longest, []).append((item_id, question, answer))
    return [ItemIndex(parts, longest, min_overlap) for longest, parts in sorted(ranges.items())]


def _item_sets(benchmark: DataFrame) -> tuple[int, Iterator[list[tuple[int, str]]]]:
    """The number of sets that the items form, and each set when its turn comes.

    A set is bounded in items and characters, so the driver and each task hold
    one bounded index however large the benchmark is.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).where(
        F.col("text").isNotNull()).distinct()
    rows, characters = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    # Hashing fills sets unevenly, so they are planned half full.
    sets = max(1, math.ceil(2 * rows / ITEMS_PER_INDEX), math.ceil(2 * characters / INDEX_CHARACTERS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(sets))
    return sets, (sorted((tuple(r) for r in items.where(part == k).collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
                  for k in range(sets))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """One row for each document and the benchmark item that it holds.

    Question and answer must both reach ``min_overlap``, or the whole item must
    and each of them lacks a few words at most. An item of fewer than five words
    must stand there word for word. Null and empty texts match nothing, repeated
    items count once, and rows that repeat a document each get their rows. A
    benchmark of several sets of items takes one pass over the documents for each.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    sets, items = _item_sets(benchmark)

    def find(indexes: list[ItemIndex]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                    words = plain_words(text)
                    rows += [(doc_id, *match) for index in indexes for match in index.matches(words)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.float64()] * 3))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.mapInArrow(run, SCHEMA)

    if sets == 1:
        return find(build_indexes(next(items), min_overlap))
    checkpoint_dir(docs.sparkSession)
    return reduce(DataFrame.union, (find(build_indexes(part, min_overlap)).checkpoint() for part in items))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    sets, items = _item_sets(benchmark)

    def clean(indexes: list[ItemIndex]):
        @F.arrow_udf("boolean")
        def run(column: pa.Array) -> pa.Array:
            every = map(plain_words, texts(column))
            return pa.array([not any(True for index in indexes for _ in index.matches(words)) for words in every], pa.bool_())

        return run("text")

    if sets == 1:
        return docs.where(clean(build_indexes(next(items), min_overlap)))
    checkpoint_dir(docs.sparkSession)
    for part in items:
        docs = docs.where(clean(build_indexes(part, min_overlap))).checkpoint()
    return docs
