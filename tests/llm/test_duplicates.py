"""SimHash and embedding groups against brute-force versions."""

import random

import numpy as np
import xxhash

from retailflow.llm import simhash, vectors

WORDS = "the quick brown fox jumps over a lazy dog while seven small birds sing in old trees near Zürich".split()


def fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        {9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_groups_equal_all_pairs(frame):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(30)]
    for _ in range(60):  # copies with one word changed, of which some stay within the limit
        words = rng.choice(texts[:10]).split()
        words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words))
    texts += [None, "", "  \t\n", "one", "One ", "two words", texts[0], texts[0].upper(), "ä " * 700]
    rows = [(i * 3 + 1, t, "clash", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(
        frame(rows, "doc_id long, text string, fingerprint string, cell int")).collect()}
    prints = {i: fingerprint(t) for i, t, *_ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    want = components(list(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_grid_finds_every_pair_within_three_bits(frame):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for base in list(prints):
        for bits in (1, 2, 3, 4):
            changed = base
            for b in rng.sample(range(64), bits):
                changed ^= 1 << b
            prints.append(changed)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    got = {tuple(sorted(r)) for r in simhash.close_pairs(
        frame(list(zip(signed, range(len(signed)))), "fingerprint long, representative long")).collect()}
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
            if bin(prints[i] ^ prints[j]).count("1") <= 3}
    assert got == want


def test_one_document_of_each_group_stays(frame):
    rows = [(1, "a b c d", "x"), (2, "a b c d", "y"), (5, "entirely other words here", None), (5, "entirely other words here", None)]
    kept = simhash.first_of_each_group(frame(rows, "doc_id long, text string, component_id string"))
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], rows[2]]


def test_no_documents(frame):
    assert simhash.near_duplicates(frame([], "doc_id long, text string")).collect() == []


def near_vectors():
    rng = np.random.default_rng(2)
    rows = []
    for label in (1, 2, None):
        base = rng.standard_normal((12, 20))
        for spread in (0.0, 0.12, 0.2, 0.25):
            rows += [(v + spread * rng.standard_normal(20), label) for v in base]
    return [(i, v.tolist(), label) for i, (v, label) in enumerate(rows)]


def brute_force(rows):
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}

    def linked(a, b):
        return a != b and labels[a] is not None and labels[a] == labels[b] and units[a] @ units[b] >= 0.98

    return {i: sum(linked(i, j) for j in units) for i in units}, components(list(units), linked)


def test_embedding_links_equal_all_pairs(frame, monkeypatch):
    rows = near_vectors()
    links, groups = brute_force(rows)
    assert sum(links.values()) > 50
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [float("nan")] * 20, 1), (903, [None] * 20, 1), (904, [], 1),
           (905, [float("inf")] * 20, 1), (906, [1.0, 2.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    for tile in (vectors.TILE_ROWS, 8):  # with small tiles every cell is cut
        monkeypatch.setattr(vectors, "TILE_ROWS", tile)
        got = {r.vec_id: r for r in vectors.near_duplicates(frame(rows + odd, schema)).collect()}
        assert {i: got[i].n_links for i in links} == links
        assert {i: got[i].component_id for i in groups} == groups
        assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_equal_vectors_and_repeated_ids(frame):
    rows = [(3, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (7, [0.0, 1.0], 1)]
    got = sorted(tuple(r) for r in vectors.near_duplicates(frame(rows, "vec_id long, embedding array<float>, label int")).collect())
    assert got == [(2, 2, 2, True), (2, 2, 2, True), (3, 2, 2, False), (7, 0, 7, True)]
