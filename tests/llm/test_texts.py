"""Personal data, benchmark items, token counts and language-model scores."""

import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import contamination, language_model, personal_data, token_counts

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


# The texts, names and numbers in this file are made up for the tests.
@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1.@-%é +2", max_size=40))
def test_patterns_match_their_plain_form(text):
    spans = personal_data.pattern_spans(text)
    assert [s[1:] for s in spans if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)]
    assert [s[1:] for s in spans if s[0] == 1] == [
        m.span() for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]


def test_long_words_take_linear_time():
    assert personal_data.pattern_spans("a" * 2_000_000 + " " + "@" * 200_000 + "1" * 500_000) == []


ROWS = [
    (1, "Call +1 (988) 555-2485 now. Later call 555-2485, in 2020."),
    (2, "Mail jo.42@mail.example.com or card 4111 1111 1111 1111 from 10.0.0.255, not 10.0.0.256"),
    (3, None), (4, ""), (5, "In 2020 we sold 5552 of 555-2485 pieces"),
]


def test_fields_and_their_repeats_are_found(frame):
    docs = frame(ROWS * 8, "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert got[1].spans == "phone:5:22,phone:39:47"
    assert got[2].spans == "email:5:27,ip:61:71,card:36:55"
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in (got[1], got[2])] == [(0, 0, 0, 1), (1, 1, 1, 0)]
    assert got[3].spans == got[4].spans == got[5].spans == ""


def test_every_repeat_of_a_number_is_masked(frame):
    repeats = "or 555-2485 again " * 60
    docs = frame([*ROWS * 8, (9, f"{repeats}Call +1 (988) 555-2485 now {repeats}")], "doc_id long, text string")
    text = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}[9]
    assert "555-2485" not in text and text.count("[PHONE]") == 121


def test_redaction_keeps_other_text_and_columns(frame):
    docs = frame([(*r, "x") for r in ROWS], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data.redacted(docs).collect()}
    assert got[2].text == "Mail [EMAIL] or card [CARD] from [IP], not 10.0.0.256"
    assert got[3].text is None and got[5].text == ROWS[4][1] and got[1].spans == "x"


def test_a_number_that_never_appears_in_full_is_found_by_its_surroundings(frame):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "ru", "te") for b in ("la", "ne", "so", "vi", "du")]

    def text(cue, number):
        return " ".join([*rng.choice(words, 15), cue, number, *rng.choice(words, 15)])

    def digits():
        return f"555-{rng.integers(1000, 9999)}"

    docs = [(i, text(("call", "phone", "telephone")[i % 3], f"+1 ({rng.integers(100, 999)}) {digits()}")) for i in range(300)]
    docs += [(300 + i, text(("in", "sold")[i % 2], str(rng.integers(1900, 2100)))) for i in range(300)]
    asked = [(1000 + i, text("Call", digits())) for i in range(20)] + [(2000 + i, text("sold", digits())) for i in range(20)]
    model = personal_data.fit(frame(docs, "doc_id long, text string"))
    got = {r.doc_id: r for r in personal_data.personal_data(frame(docs + asked, "doc_id long, text string"), model).collect()}
    where = {i: f"phone:{t.index('555-')}:{t.index('555-') + 8}" for i, t in asked}
    assert sum(got[i].spans == where[i] for i in range(1000, 1020)) >= 19
    assert all(got[i].spans == "" for i in [*range(300, 600), *range(2000, 2020)])


def test_beliefs_equal_sums_over_all_labellings_of_a_tree():
    rng = np.random.default_rng(6)
    n = len(personal_data.KINDS) + 1
    model = personal_data.Model(rng.normal(size=(40, n)), rng.normal(size=(n, n)), np.array([0.0, 1.5, 0.7]))
    model.chain = (model.chain + model.chain.T) / 2
    graph = personal_data.Graph(labels=[0, 0, 2, 0, 0], features=[tuple(rng.integers(0, 40, 5)) for _ in range(5)],
                                edges=[(0, 1, 0), (1, 2, 1), (1, 3, 2), (3, 4, 0)])
    score = model.words[np.array(graph.features)].sum(axis=1)
    sums = np.zeros((5, n))
    for labels in itertools.product(range(n), repeat=5):
        if labels[2] == 2:
            weight = sum(score[k, label] for k, label in enumerate(labels) if k != 2)
            for a, b, kind in graph.edges:
                weight += model.chain[labels[a], labels[b]] if kind == 0 else model.skip[kind] * (labels[a] == labels[b])
            sums[range(5), labels] += np.exp(weight)
    assert np.allclose(personal_data.beliefs(model, graph), sums / sums.sum(axis=1, keepdims=True), atol=1e-3)


ITEMS = [(1, "Which river flows through the old town of Example? The wide blue river Sample flows there."),
         (2, "one two three four five six seven eight nine ten"), (3, None), (4, "too short"),
         (2, "one two three four five six seven eight nine ten")]


def test_benchmark_items_are_found_in_whole_texts(frame):
    filler = " ".join(f"word{i % 97}" for i in range(5000))
    question, answer = ITEMS[0][1].split("? ")
    docs = [(1, f"{filler} {ITEMS[0][1].upper()} {filler}"), (2, f"{question}? {filler}"), (3, f"{filler} {answer}"),
            (4, "ten nine eight seven six five four three two one"), (5, None), (6, ""), (7, f"x {ITEMS[1][1]}"),
            (8, "one two three four five six seven eight nine x"), (9, "one two three four x five six seven eight nine ten")]
    items = frame(ITEMS, "item_id long, text string")
    found = contamination.benchmark_matches(frame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (7, 2), (8, 2)]
    kept = contamination.without_benchmark(frame([(*d, 1.0) for d in docs], "doc_id long, text string, score double"), items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5, 6, 9]
    assert contamination.without_benchmark(frame(docs, "doc_id long, text string"), items.limit(0)).count() == len(docs)


def test_items_are_found_despite_signs_and_a_differing_word_in_a_short_answer(frame):
    question = "In which of the old northern towns does the wide river Example meet the long and narrow river Sample at last?"
    items = frame([(1, f"{question} In little Placeholder.")], "item_id long, text string")
    docs = [(1, f"x {question} In little Placeholder.%%% y"), (2, f"x {question} In tiny Placeholder. y"),
            (3, f"x \u201c{question}\u201d \u2013 in little Placeholder\u2026 y"), (4, f"x {question} Nobody here knows that. y"),
            (5, "In little Placeholder. " * 9)]
    found = contamination.benchmark_matches(frame(docs, "doc_id long, text string"), items).collect()
    assert sorted(r.doc_id for r in found) == [1, 2, 3]


def test_block_maxima_skip_no_item():
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(100)]
    index, = contamination.build_indexes(items)
    for _ in range(200):
        terms = np.unique(rng.integers(0, len(index.terms), 120))
        scores = [sum(w for t, w in zip(index.item_terms[i], index.item_weights[i]) if t in set(terms)) for i in range(100)]
        assert index.retrieve(terms, 0.5).tolist() == [i for i, s in enumerate(scores) if s >= 0.5 - 1e-9]


def _held_items(words, index):
    """All items of an index that some passage holds, without any search by weight."""
    return sorted(item_id for item_id, q, a in index.parts if any(
        contamination.holds(words[k:k + contamination.passage_words(len(q + a))], q, a, 0.8) for k in range(0, len(words), len(q + a))))


def test_search_equals_comparing_every_item_with_every_passage():
    rng = np.random.default_rng(5)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(400)]
    # Questions that differ in one or two rare words, very short items and a long one.
    stem = "what is the name of the person who in the year given wrote the book about"
    items = [(i, f"{stem} {rare[i]} at last? It was {' '.join(rng.choice(rare, i % 5 + 1))}.") for i in range(60)]
    items += [(100 + i, " ".join(rng.choice(common, i % 12 + 1))) for i in range(36)] + [(200, " ".join(rng.choice(rare, 150))), (201, "")]
    indexes = contamination.build_indexes(items)
    assert [len(i.parts) for i in indexes] == [96, 1]
    found = 0
    for _ in range(150):
        words = []
        for _ in range(rng.integers(1, 8)):
            words += rng.choice(common + rare, rng.integers(0, 200)).tolist()
            copy = items[rng.integers(len(items))][1].split()
            for _ in range(rng.integers(0, 1 + len(copy) // 6 + 1)):
                if copy:
                    copy[rng.integers(len(copy))] = "other"
            words += copy
        words = contamination.plain_words(" ".join(words).encode())
        for index in indexes:
            got = sorted(m[0] for m in index.matches(words))
            assert got == _held_items(words, index)
            found += len(got)
    assert found > 500


def test_a_benchmark_of_several_sets_gives_the_same_matches(frame, monkeypatch):
    items = frame([(i, f"item{i} asks for one thing and gets reply{i}") for i in range(30)] + [(99, "plain words")], "item_id long, text string")
    docs = frame([(i, f"x item{i} asks for one thing and gets reply{i} y") for i in range(0, 40, 3)] + [(50, "Plain words."), (51, "words plain")],
                 "doc_id long, text string")
    monkeypatch.setattr(contamination, "ITEMS_PER_INDEX", 20)
    found = contamination.benchmark_matches(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(0, 30, 3)] + [(50, 99)]
    assert sorted(r.doc_id for r in contamination.without_benchmark(docs, items).collect()) == [30, 33, 36, 39, 51]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 7))
def test_token_counts_across_blocks(spark, tokens, size):
    data = np.array(tokens, dtype=np.uint16)
    rows = [("f", k, bytearray(data[i:i + size].tobytes())) for k, i in enumerate(range(0, len(data), size))]
    rows += [(None, 0, None), ("g", 0, bytearray(np.array([5, 0, 0], np.uint16).tobytes()))]
    got = sorted(tuple(r) for r in token_counts.count_tokens(
        spark.createDataFrame(rows + rows[:1], "file string, block long, tokens binary"), separator=0).collect())
    lengths = [len(part) for part in "".join(map(str, tokens)).split("0")]
    lengths = lengths if lengths[-1] else lengths[:-1]
    assert got == [("f", k, n) for k, n in enumerate(lengths)] + [("g", 0, 1), ("g", 1, 0)]


def test_flat_files_are_read_in_blocks(spark, tmp_path):
    np.array([4, 4, 0, 4, 0, 4, 4, 4], dtype=np.uint16).tofile(tmp_path / "a.bin")
    blocks = token_counts.read_token_files(spark, f"file://{tmp_path}", block_tokens=3)
    assert [r.n_tokens for r in token_counts.count_tokens(blocks, 0).orderBy("document").collect()] == [2, 1, 3]


def test_language_model_scores(frame):
    german, english = "der Hund und die Katze für über Öl".split(), "the dog and a cat for over oil".split()
    rng = np.random.default_rng(0)
    docs = [(i, " ".join(rng.choice(german if i % 2 else english, 200))) for i in range(400)] + [(1000, None), (1001, "neverseen")]
    got = {r.doc_id: r for r in language_model.score(frame(docs, "doc_id long, text string")).collect()}
    words = {i: [*(t or "").lower().split(), ""] for i, t in docs}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    n, distinct = sum(counts.values()), len(counts)
    for i, ws in words.items():
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 7 == 2)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + distinct + 1)) for w in ws), abs_tol=1e-6)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_model_probabilities_add_up_to_one():
    model = language_model.Model(np.log(np.full(20, 0.05)))
    first, second, normaliser = model.tables()
    assert np.allclose(np.exp(first[3] + second[7] - normaliser[3, 7]).sum(), 1)


def test_what_the_model_learns_does_not_depend_on_tasks(frame):
    rng = np.random.default_rng(2)
    docs = frame([(i, " ".join(rng.choice([f"w{k}" for k in range(50)], 80))) for i in range(300)] + [(400, "long " * 9000)],
                 "doc_id long, text string")
    vocabulary = language_model.Vocabulary.collect(language_model.count_tokens(docs))
    few, many = (language_model.train(docs.repartition(n), vocabulary, shard_tokens=4000, rounds=2).packed for n in (1, 9))
    assert np.allclose(few, many, atol=1e-5) and not np.allclose(few, language_model.Model(vocabulary.noise()).packed, atol=0.01)
