"""Find personal data: email addresses, IP addresses, card and phone numbers.

Patterns find the fields that are written out in full. A skip-chain conditional
random field then adds those that only their surroundings give away, such as a
phone number without its country code that follows a word like "call", or one that
stands elsewhere in the document in full.

The field's nodes are the words that hold a digit or an ``@``. Neighbouring nodes
share a chain potential. Nodes that repeat or resemble each other (the same last
seven digits, or the same name in an address) share skip potentials, however far
apart they are. Each is linked to one node that a pattern covers, or to the next
one if none is covered, so the number of edges stays in proportion to the text and
the label of a full field reaches every repeat directly, without fading on the way.
Covered nodes keep their label, and loopy belief propagation carries it along the
edges until the beliefs settle.

What a word itself says is learnt from words that no pattern covers, since only
those are in question. Phone numbers of the corpus serve as examples: they are put
back without their country codes, and as many made-up numbers of the same form are
put at other places. So the form alone decides nothing, and the words around it do.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
TRAINING_ROWS = 5000
MIN_PROBABILITY = 0.9
CERTAIN = 1e9  # for covered nodes; more than all their repeats together can say against it
SETTLED = 1e-4
MOST_STEPS = 500  # loops may swing for ever
SHAPES = 512
NEIGHBOURS = 4096  # hash values of the words around a node
NEAR = 64  # characters on each side in which these words are sought
FEATURES = 5
TRAINING_CHARACTERS = 20_000  # longer texts aren't used for training, so that the sample stays bounded
TEXTS = 1000  # searched together
CHAIN, SAME, SIMILAR = 0, 1, 2

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CUE = re.compile(r"[0-9@]")
SPACE = re.compile(r"[ \t-\r]")
OTHER_DIGITS = str.maketrans("0123456789", "3456789012")
EDGE_SIGNS = ".,;:!?\"'()[]{}<>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards so that long words stay cheap."""
    free = 0
    at = text.find("@")
    while at >= 0:
        name = text[free:at]
        start = at - (len(name) - len(name.rstrip(LOCAL)))
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text)) if text.isascii() else re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the fields that the patterns find, in that order."""
    found = [(0, a, b) for a, b in _emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _links(nodes: list[int], labels: list[int]) -> Iterator[tuple[int, int]]:
    """Edges among nodes that resemble each other: to the last labelled one, or the first if none came yet."""
    last = next((node for node in nodes if labels[node]), None)
    if last is None:
        yield from zip(nodes, nodes[1:])
        return
    for node in nodes:
        if node != last:
            yield last, node
        if labels[node]:
            last = node


@dataclass
class Graph:
    """Nodes and edges of one or more documents; label 0 is no personal data."""

    spans: list = field(default_factory=list)  # (document, start, end)
    labels: list = field(default_factory=list)
    features: list = field(default_factory=list)
    edges: list = field(default_factory=list)  # (node, node, kind of edge)

    def add(self, document: int, text: str, known: list[tuple[int, int, int]]) -> None:
        alike: dict[tuple, list[int]] = {}
        known = sorted(known, key=lambda s: s[1])
        first, end, before = 0, 0, -1
        cue = CUE.search(text)
        while cue:
            start = max(text.rfind(c, end, cue.start()) for c in " \t\n\v\f\r") + 1 or end
            stop = SPACE.search(text, cue.end())
            stop = stop.start() if stop else len(text)
            while first < len(known) and known[first][2] <= start:
                first += 1
            inside = takewhile(lambda s: s[1] < stop, islice(known, first, None))
            label = next((k + 1 for k, _, b in inside if b > start), 0)
            node = len(self.labels)
            word = text[start:stop]
            self.spans.append((document, start, stop))
            self.labels.append(label)
            self.features.append(_features(word, text[max(0, start - NEAR):start].split(), text[stop:stop + NEAR].split()))
            if before == node - 1 and node and text[end:start].isspace():
                self.edges.append((before, node, CHAIN))
            for key in _keys(word):
                alike.setdefault(key, []).append(node)
            before, end = node, stop
            cue = CUE.search(text, stop)
        for key, nodes in alike.items():
            self.edges += [(a, b, key[0]) for a, b in _links(nodes, self.labels)]


def _features(word: str, before: list[str], after: list[str]) -> tuple[int, ...]:
    """The word's number of digits and outline, and the two words before and the one after it."""
    outline = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "d", word.strip(EDGE_SIGNS)))
    near = [*([""] * 2 + before)[-2:], after[0] if after else ""]
    near = [zlib.crc32(w.strip(EDGE_SIGNS).lower().encode("utf-8", "replace")) % NEIGHBOURS + k * NEIGHBOURS for k, w in enumerate(near)]
    return min(len(_digits(word)), 31), 32 + zlib.crc32(outline.encode("utf-8", "replace")) % SHAPES, *(32 + SHAPES + k for k in near)


def shortened_phones(text: str, known: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]]]:
    """The text with phone numbers cut short and made-up ones of their form elsewhere, and where both are."""
    changes = []
    for kind, start, end in known:
        if KINDS[kind] == "phone":
            rest = text[start:end].partition(" ")[2] or text[start + 2:end]
            if zlib.crc32(rest.encode()) % 2:  # half of them without their area code too
                rest = rest.partition(" ")[2] or rest
            changes.append((start, end, rest, True))
            place = text.find(" ", (start + len(text) // 2) % len(text))
            if place >= 0 and not any(a <= place < b for _, a, b in known):
                changes.append((place, place, " " + rest.translate(OTHER_DIGITS), False))
    parts, size, end, places = [], 0, 0, ([], [])
    for start, stop, new, real in sorted(changes):
        if start >= end:
            parts += [text[end:start], new]
            size += start - end + len(new)
            places[not real].append((size - len(new.lstrip()), size))
            end = stop
    return "".join(parts) + text[end:], *places


def examples(text: str) -> tuple[Graph, list[bool]]:
    """A text's nodes with those of its shortened numbers, and which of them teach what a word says."""
    graph, known = Graph(), pattern_spans(text)
    graph.add(0, text, known)
    teaches = [label == 0 for label in graph.labels]
    short, real, made_up = shortened_phones(text, known)
    if real:
        graph.add(1, short, [(KINDS.index("phone"), *place) for place in real] + pattern_spans(short))
        teaches += [any(a < end and b > start for a, b in real + made_up) for _, start, end in graph.spans[len(teaches):]]
    return graph, teaches


def _keys(word: str) -> list[tuple[int, str]]:
    core = word.strip(EDGE_SIGNS).lower()
    digits = _digits(core)
    if "@" in core:
        return [(SAME, core), (SIMILAR, core.split("@")[0])]
    if any(map(str.isalpha, core)):
        return [(SAME, core), (SIMILAR, core)]
    return [(SAME, digits)] * (len(digits) >= 3) + [(SIMILAR, digits[-7:])] * (len(digits) >= 7)


@dataclass
class Model:
    words: np.ndarray  # feature x label
    chain: np.ndarray  # label x label
    skip: np.ndarray  # strength of agreement by kind of edge

    def pair(self, kinds: np.ndarray) -> np.ndarray:
        """The potential of each edge, label x label."""
        agree = np.eye(len(self.chain))
        return np.where((kinds == CHAIN)[:, None, None], self.chain, self.skip[kinds][:, None, None] * agree)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _gather(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(at, values[:, k], n) for k in range(values.shape[1])], axis=1)


def train(labels: np.ndarray, features: np.ndarray, edges: np.ndarray, teaches: np.ndarray, steps: int = 300) -> Model:
    """Fit the potentials by pseudo-likelihood to the labels of the nodes that teach.

    The skip strengths start from, and are drawn to, clear agreement, since few
    documents repeat a field. A word that no pattern covers but that resembles a
    known field has no certain label, and nothing is learnt from it.
    """
    n = len(KINDS) + 1
    model = Model(np.zeros((32 + SHAPES + 3 * NEIGHBOURS, n)), np.zeros((n, n)), np.array([0.0, 9.0, 7.0]))
    if not len(labels):
        return model
    unsure = np.zeros(len(labels), dtype=bool)
    for a, b in edges[edges[:, 2] != CHAIN][:, :2]:
        unsure[[a, b]] |= (labels[[a, b]] == 0) & (labels[[b, a]] > 0)
    edges = edges[~unsure[edges[:, 0]] & ~unsure[edges[:, 1]]]
    prior = model.skip.copy()
    one = np.eye(n)[labels]
    a, b, kind = np.concatenate([edges, edges[:, [1, 0, 2]]]).T if len(edges) else np.zeros((3, 0), np.int64)
    chain = kind == CHAIN
    # Ordinary numbers and fields count alike in all, however rare fields are.
    weight = np.zeros(len(labels))
    for group in (labels == 0, labels > 0):
        group = group & teaches & ~unsure
        weight[group] = 0.5 / max(group.sum(), 1)
    for _ in range(steps):
        score = model.words[features].sum(axis=1)
        score += _gather(a, np.where(chain[:, None], model.chain[labels[b]], model.skip[kind][:, None] * one[b]), len(labels))
        slope = (one - _softmax(score)) * weight[:, None]
        rate = 8.0
        for column in features.T:
            model.words += rate * _gather(column, slope, len(model.words))
        step = np.stack([slope[a[chain]][labels[b[chain]] == k].sum(axis=0) for k in range(n)])
        model.chain += rate * (step + step.T) / 2
        agreement = (slope[a] * one[b]).sum(axis=1)
        model.skip[1:] += rate * np.bincount(kind, agreement, 3)[1:] - 0.05 * (model.skip - prior)[1:]
        model.words *= 0.9995
    return model


def beliefs(model: Model, graph: Graph) -> np.ndarray:
    """Label probabilities of each node by loopy belief propagation."""
    labels = np.array(graph.labels, dtype=np.int64)
    score = model.words[np.array(graph.features)].sum(axis=1)
    score[labels > 0] += CERTAIN * np.eye(score.shape[1])[labels[labels > 0]]
    if not graph.edges:
        return _softmax(score)
    a, b, kind = np.array(graph.edges).T
    sender, receiver = np.concatenate([a, b]), np.concatenate([b, a])
    pair = model.pair(np.concatenate([kind, kind]))
    opposite = np.r_[len(a):2 * len(a), 0:len(a)]
    message = np.zeros((len(sender), score.shape[1]))
    for _ in range(MOST_STEPS):
        inbox = score + _gather(receiver, message, len(score))
        outgoing = (inbox[sender] - message[opposite])[:, :, None] + pair
        top = outgoing.max(axis=1)
        new = top + np.log(np.exp(outgoing - top[:, None]).sum(axis=1))
        change = (new - new.max(axis=1, keepdims=True) - message) / 2
        message += change
        if np.abs(change).max() < SETTLED:
            break
    return _softmax(score + _gather(receiver, message, len(score)))


def _complete(kind: int, value: str) -> bool:
    """Whether a field that the model found could be one: enough digits, or a name."""
    digits = len(_digits(value))
    return (digits <= 15 and len(value) >= 4, digits >= 4, digits >= 13, 7 <= digits <= 15)[kind]


def find(texts: list[str], model: Model, min_probability: float = MIN_PROBABILITY
         ) -> list[tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]]:
    """For each text the spans of the patterns, and all spans with those that the model adds."""
    if len(texts) > TEXTS:
        return [found for k in range(0, len(texts), TEXTS) for found in find(texts[k:k + TEXTS], model, min_probability)]
    graph, known = Graph(), [pattern_spans(t) for t in texts]
    for k, (text, spans) in enumerate(zip(texts, known)):
        graph.add(k, text, spans)
    found = [list(spans) for spans in known]
    if graph.labels:
        p = beliefs(model, graph)
        label = p.argmax(axis=1)
        new = (np.array(graph.labels) == 0) & (label > 0) & (p.max(axis=1) >= min_probability)
        chained = {b for a, b, kind in graph.edges if kind == CHAIN}
        start = None
        for node in np.flatnonzero(new):
            document, begin, end = graph.spans[node]
            start = start if start is not None and node in chained and new[node - 1] and label[node - 1] == label[node] else begin
            if node + 1 < len(new) and node + 1 in chained and new[node + 1] and label[node + 1] == label[node]:
                continue
            value = texts[document][start:end]
            start += len(value) - len(value.lstrip(EDGE_SIGNS.replace("(", "")))
            end -= len(value) - len(value.rstrip(EDGE_SIGNS))
            if _complete(label[node] - 1, texts[document][start:end]):
                found[document].append((int(label[node] - 1), start, end))
            start = None
    return [(base, sorted(every)) for base, every in zip(known, found)]


def fit(docs: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Train on the documents whose ids hash lowest, ``rows`` at most, none over ``TRAINING_CHARACTERS`` long."""
    docs = docs.where(F.length("text") <= TRAINING_CHARACTERS)
    ids = [r[0] for r in docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).collect()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(0).to_pylist():
                graph, teaches = examples(text)
                if graph.labels:
                    out.append((graph.labels, [x for f in graph.features for x in f], [x for e in graph.edges for x in e],
                                list(map(int, teaches))))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.list_(pa.int64())) for c in columns],
                                             ["labels", "features", "edges", "teaches"])

    sample = docs.where(F.col("doc_id").isin(ids)).select("text").mapInArrow(
        encode, "labels array<bigint>, features array<bigint>, edges array<bigint>, teaches array<bigint>").collect()
    sample.sort()  # the fit doesn't depend on the order in which tasks end
    labels, features, edges, teaches, n = [], [], [], [], 0
    for r in sample:
        edges += [np.array(r["edges"], dtype=np.int64).reshape(-1, 3) + [n, n, 0]]
        labels += r["labels"]
        features += r["features"]
        teaches += r["teaches"]
        n = len(labels)
    return train(np.array(labels, dtype=np.int64), np.array(features, dtype=np.int64).reshape(-1, FEATURES),
                 np.concatenate(edges) if edges else np.zeros((0, 3), np.int64), np.array(teaches, dtype=bool))


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """One row for each document: counts by kind, and where its fields are.

    The counts and ``base_sha256`` describe what the patterns find; ``spans`` has
    all fields as ``kind:start:end`` in code points, by kind and start. A null or
    empty text has no fields. Rows that repeat an id each get their row.
    """
    model = model or fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find([t or "" for t in batch.column(1).to_pylist()], model)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in range(4)]
            digests = [hashlib.sha256(_written(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests, pa.string()), pa.array([_written(s) for _, s in found], pa.string())],
                ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def redacted(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """The documents with each field replaced by its kind, as in ``[EMAIL]``; all columns stay.

    Fields that overlap are replaced together, named after the first. A null
    text stays null.
    """
    model = model or fit(docs)

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        out = []
        for text, (_, spans) in zip(texts, find([t or "" for t in texts], model)):
            parts, end = [], 0
            for kind, start, stop in sorted(spans, key=lambda s: s[1:]):
                if start >= end:
                    parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
                end = max(end, stop)
            out.append("".join(parts) + text[end:] if spans else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", mask("text"))
