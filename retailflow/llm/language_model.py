"""Score texts with a log-bilinear language model.

The model predicts a token from the two before it: each context token's vector,
scaled by its position, is added up and multiplied with the vectors of all
outputs. It is trained by noise-contrastive estimation. The training tokens are
dealt by their content to shards, whose number follows from the number of tokens,
never from how the table is stored or how many tasks run. In each round every shard
learns from its next portion, and all shards go on from the average of what they
learnt. So the same documents give the same model on any cluster.

Outputs are the most frequent words and, for all others, a few classes by
spelling (the first character outside ASCII), which tell languages apart. Within
a class a word has its share of the class's training tokens, with one more for
each word and one for all words never seen. The sum over all outputs factors into
a product of matrices, so one multiplication gives the normaliser of every
possible context, and the log-probability of each token is exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.words import lower_words, texts
from retailflow.session import checkpoint_dir

END = b""  # follows each text and counts as a token
OUTPUTS = 1024
CLASSES = 16
DIMENSIONS = 16
KNOWN_WORDS = 100_000  # the most frequent ones, which tasks look up without a join
NOISE = 32
BATCH = 1024
RATE = 0.3
PARTIAL_COUNTS = 400_000
SHARD_TOKENS = 4_000_000
SHARD_GROWTH = 0.8  # of the number of shards, as a power of the tokens; shards themselves grow with the rest
ROUNDS = 4
PIECE = 4096  # tokens; longer texts are dealt in pieces
FOLDS, HELD_OUT = 7, 2


def is_held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str("" if doc_id is None else doc_id).encode()) % FOLDS == HELD_OUT


def spelling(word: bytes) -> int:
    """A word's class: 0 for ASCII, else by its first other character."""
    if word.isascii():
        return 0
    first = next(c for c in word.decode("utf-8", "replace") if ord(c) > 127)
    return 1 + ord(first) % (CLASSES - 1)


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(word, class, n)`` over the training documents; the end of a text is the empty word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = list(counts)
            out = pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array(map(spelling, words), pa.int32()), pa.array(counts.values(), pa.int64())],
                ["word", "class", "n"])
            counts.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                if not is_held_out(doc_id):
                    counts.update(lower_words(text))
                    counts[END] += 1
                    if len(counts) > PARTIAL_COUNTS:
                        yield flush()
        yield flush()

    return docs.mapInArrow(run, "word binary, class int, n bigint").groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, and the mass of each class of the others."""

    words: list[bytes]  # most frequent first, END among them
    counts: np.ndarray
    tokens: int
    distinct: int
    mass: np.ndarray  # of the words that aren't outputs, by class

    def __post_init__(self):
        self.n_outputs = min(OUTPUTS - CLASSES, len(self.words))
        self.classes = np.fromiter(map(spelling, self.words), dtype=np.int64, count=len(self.words))
        self.output = self.n_outputs + self.classes
        self.output[:self.n_outputs] = np.arange(self.n_outputs)
        self.end = self.words.index(END)

    @classmethod
    def collect(cls, counts: DataFrame, known_words: int = KNOWN_WORDS) -> Vocabulary:
        by_class = counts.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect()
        mass, tokens, distinct = np.ones(CLASSES), 0, 0
        for k, n, words in by_class:
            mass[k] += n + words
            tokens, distinct = tokens + n, distinct + words
        # Whole bands of equally frequent words are taken from the top, as many as fit, so that
        # the driver gets no more than the known words however many tasks hold the counts.
        band = F.floor(F.log("n") * 50)
        lowest, fit = None, 1
        for row in counts.groupBy(band.alias("band")).count().orderBy(F.desc("band")).collect():
            fit += row[1]
            if fit > known_words:
                break
            lowest = row[0]
        known = (F.length("word") == 0) | (F.lit(False) if lowest is None else band >= lowest)
        # The end of a text comes first, so that it is always an output.
        top = sorted(counts.where(known).collect(), key=lambda r: (len(r[0]) > 0, -r[2], bytes(r[0])))
        words, n = [bytes(r[0]) for r in top] or [END], np.array([r[2] for r in top] or [0], dtype=np.int64)
        out = cls(words, n, tokens, distinct, mass)
        np.subtract.at(out.mass, out.classes[:out.n_outputs], n[:out.n_outputs] + (len(top) > 0))
        return out

    def index(self) -> dict[bytes, int]:
        return {w: k for k, w in enumerate(self.words)}

    def noise(self) -> np.ndarray:
        """Log-probabilities of the outputs without any context."""
        p = np.concatenate([self.counts[:self.n_outputs] + 1.0, self.mass])
        return np.log(p / p.sum())


def _outputs(words: list[bytes], place: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The output of each word, given its place in the vocabulary or -1."""
    out = vocabulary.output[place]
    missing = np.flatnonzero(place < 0)
    out[missing] = [vocabulary.n_outputs + spelling(words[i]) for i in missing]
    return out


def _contexts(outputs: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The tokens one and two before each; texts begin after two ends."""
    one, two = np.roll(outputs, 1), np.roll(outputs, 2)
    one[starts] = two[starts] = end
    second = starts + 1
    two[second[second < len(two)]] = end
    return one, two


class Model:
    """Vectors of contexts and outputs, scales of both positions, and biases."""

    def __init__(self, noise: np.ndarray, packed: np.ndarray | None = None, squares: np.ndarray | None = None):
        rng, n = np.random.default_rng(3), len(noise)
        self.log_noise = noise
        if packed is None:
            vectors = rng.standard_normal((2 * n, DIMENSIONS)) * 0.3
            packed = np.concatenate([vectors.ravel(), np.ones(2 * DIMENSIONS), noise]).astype(np.float32)
        cut = np.cumsum([n * DIMENSIONS, n * DIMENSIONS, 2 * DIMENSIONS])
        context, output, scale, self.bias = np.split(packed, cut)
        self.packed = packed
        self.context, self.output = context.reshape(n, -1), output.reshape(n, -1)
        self.scale = scale.reshape(2, -1)
        self.squares = np.full(len(packed), 1e-2, dtype=np.float32) if squares is None else squares

    def step(self, word: np.ndarray, one: np.ndarray, two: np.ndarray, rng: np.random.Generator, rate: float = RATE) -> None:
        """One step of noise-contrastive estimation; a batch shares its noise words."""
        n = len(self.bias)
        noise = np.searchsorted(self.cumulative, rng.random(NOISE)).clip(max=n - 1)
        h1, h2 = self.context[one], self.context[two]
        h = h1 * self.scale[0] + h2 * self.scale[1]
        offset = self.bias - self.log_noise - np.log(NOISE)
        offset = offset.astype(np.float32)
        target = self.output[word]
        data = 1 / (1 + np.exp(np.minimum(np.einsum("ij,ij->i", h, target) + offset[word], 30)))
        false = -1 / (1 + np.exp(np.minimum(-(h @ self.output[noise].T + offset[noise]), 30)))
        to_h = data[:, None] * target + false @ self.output[noise]
        slope = np.zeros_like(self.packed)
        cut = np.cumsum([n * DIMENSIONS, n * DIMENSIONS, 2 * DIMENSIONS])
        context, output, scale, bias = np.split(slope, cut)
        context, output, scale = context.reshape(n, -1), output.reshape(n, -1), scale.reshape(2, -1)
        places = np.concatenate([one, two])
        to_context = np.concatenate([to_h * self.scale[0], to_h * self.scale[1]]).T.astype(np.float64, order="C")
        to_word = (data[:, None] * h).T.astype(np.float64, order="C")
        for d in range(DIMENSIONS):
            context[:, d] = np.bincount(places, to_context[d], n)
            output[:, d] = np.bincount(word, to_word[d], n)
        np.add.at(output, noise, false.T @ h)
        scale[0], scale[1] = (to_h * h1).sum(axis=0), (to_h * h2).sum(axis=0)
        bias += np.bincount(word, data, n)
        np.add.at(bias, noise, false.sum(axis=0))
        slope /= len(word)
        self.squares += slope * slope
        self.packed += rate * slope / np.sqrt(self.squares)

    def learn(self, outputs: np.ndarray, one: np.ndarray, two: np.ndarray, rng: np.random.Generator) -> None:
        self.cumulative = np.cumsum(np.exp(self.log_noise))
        for start in range(0, len(outputs), BATCH):
            part = slice(start, start + BATCH)
            self.step(outputs[part], one[part], two[part], rng)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each output after each context token, by position, and the normalisers of all contexts."""
        first = (self.context * self.scale[0]) @ self.output.T + self.bias
        second = (self.context * self.scale[1]) @ self.output.T
        top = first.max(axis=1), second.max(axis=1)
        sums = np.exp(first - top[0][:, None]) @ np.exp(second - top[1][:, None]).T
        return first, second, np.log(sums) + top[0][:, None] + top[1]


def _encoded(batch: pa.RecordBatch, index: dict[bytes, int], vocabulary: Vocabulary, only_training: bool):
    """Ids, words, places and starts of a batch's texts, one after another with their ends."""
    ids, words, starts = [], [], []
    for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
        if not (only_training and is_held_out(doc_id)):
            ids.append(doc_id)
            starts.append(len(words))
            words += lower_words(text)
            words.append(END)
    place = np.fromiter(map(index.get, words, repeat(-1)), dtype=np.int64, count=len(words))
    return ids, words, place, np.array(starts, dtype=np.int64)


def training_pieces(docs: DataFrame, vocabulary: Vocabulary, shards: int, rounds: int) -> DataFrame:
    """``(portion, tokens)``: outputs of the training texts, two tokens of context first; one partition for each shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, end = vocabulary.index(), vocabulary.output[vocabulary.end]
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, len(b), 1000)):
            _, words, place, starts = _encoded(batch, index, vocabulary, True)
            pieces = []
            for text in np.split(_outputs(words, place, vocabulary), starts[1:]) if words else ():
                text = np.concatenate([[end, end], text]).astype(np.uint16)
                pieces += [text[k:k + PIECE + 2].tobytes() for k in range(0, len(text) - 2, PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["tokens"])

    return (docs.mapInArrow(run, "tokens binary").withColumn("key", F.xxhash64("tokens"))
            .repartitionById(shards, F.pmod("key", F.lit(shards)).cast("int"))
            .withColumn("portion", F.pmod(F.shiftright("key", 32), F.lit(rounds)))
            .sortWithinPartitions("portion", "key").select("portion", "tokens").checkpoint())


def _positions(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token of the pieces with the tokens one and two before it."""
    flat = np.frombuffer(b"".join(pieces.to_pylist()), dtype=np.uint16).astype(np.int64)
    sizes = np.array([len(piece.as_buffer()) // 2 for piece in pieces])
    starts = np.cumsum(sizes) - sizes
    at = np.delete(np.arange(len(flat)), np.concatenate([starts, starts + 1]))
    return flat[at], flat[at - 1], flat[at - 2]


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, sums = 0, 0.0
    for batch in batches:
        for k, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            n, sums = n + k, sums + np.frombuffer(part)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([sums.tobytes()])], ["n", "sums"])


def train(docs: DataFrame, vocabulary: Vocabulary, shard_tokens: int = SHARD_TOKENS, rounds: int = ROUNDS) -> Model:
    """Learn from all training documents, in rounds that start from the average of all shards."""
    noise = vocabulary.noise()
    model = Model(noise)
    shards = max(1, math.ceil((vocabulary.tokens / shard_tokens) ** SHARD_GROWTH))
    pieces = training_pieces(docs, vocabulary, shards, rounds)
    for portion in range(rounds):
        packed, squares = model.packed, model.squares

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Model(noise, packed.copy(), squares.copy()), 0
            rng = np.random.default_rng([portion, TaskContext.get().partitionId()])
            for batch in batches:
                if len(batch):
                    word, one, two = _positions(batch.column(0))
                    own.learn(word, one, two, rng)
                    seen += len(word)
            if seen:
                state = np.concatenate([own.packed, own.squares]).astype(np.float64) * seen
                yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([state.tobytes()])], ["n", "sums"])

        schema = "n bigint, sums binary"
        learnt = pieces.where(F.col("portion") == portion).select("tokens").mapInArrow(run, schema)
        if shards > 1:
            learnt = learnt.repartition(math.isqrt(shards)).mapInArrow(_add, schema).repartition(1).mapInArrow(_add, schema)
        for n, sums in learnt.collect():
            model = Model(noise, *np.split((np.frombuffer(sums) / n).astype(np.float32), 2))
    return model


def score(docs: DataFrame) -> DataFrame:
    """Log10-probabilities of every text under the model and under word frequencies.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)`` for each row. Documents whose checksum leaves a remainder of 2 are
    held out, and counts and model learn from all others. ``base_score`` adds up
    smoothed frequencies. A null text is empty and holds its end only; rows that
    repeat an id are separate documents, and a null id is never held out.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    counts = count_tokens(docs).checkpoint()
    vocabulary = Vocabulary.collect(counts)
    model = train(docs, vocabulary)
    packed, noise = model.packed, model.log_noise
    total = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, normaliser = Model(noise, packed).tables()
        index, row = vocabulary.index(), TaskContext.get().partitionId() << 40
        frequency = np.log10(vocabulary.counts + 1.0)
        in_class = np.where(np.arange(len(frequency)) < vocabulary.n_outputs, 0.0, frequency)
        mass = np.concatenate([np.zeros(vocabulary.n_outputs), np.log10(vocabulary.mass)])
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, len(b), 1000)):
            ids, words, place, starts = _encoded(batch, index, vocabulary, False)
            if not words:
                continue
            outputs = _outputs(words, place, vocabulary)
            one, two = _contexts(outputs, starts, vocabulary.output[vocabulary.end])
            known = place >= 0
            logs = (first[one, outputs] + second[two, outputs] - normaliser[one, two]) / np.log(10) - mass[outputs]
            logs += np.where(known, in_class[place], 0.0)
            sizes = np.diff(np.r_[starts, len(words)])
            # Rarer words get their counts by a join; here they are listed for each text.
            missing = np.flatnonzero(~known)
            cuts = np.searchsorted(missing, np.r_[starts, len(words)]).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(cuts), pa.array([words[i] for i in missing], pa.binary()))
            seen = known & (vocabulary.counts[place] > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(ids))), pa.array(ids, pa.int64()), pa.array([is_held_out(i) for i in ids]),
                 pa.array(sizes), pa.array(np.add.reduceat(seen.astype(np.int64), starts)),
                 pa.array(np.add.reduceat(np.where(known, frequency[place], 0.0), starts) - sizes * total),
                 pa.array(np.add.reduceat(logs, starts)), rare],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += len(ids)

    scored = docs.mapInArrow(run, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                  "base_score double, score double, rare array<binary>").checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    more = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
