"""Centroid clustering against plain integer arithmetic."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailflow.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, distance string"


def plain(rows, clusters=8, rounds=10):
    """``vec_id -> (cluster, distance, cluster inertia, inertia, digest)`` in Python's own integers."""
    kept = [(i, [int(np.floor(float(np.float32(x)) * 1024)) for x in v]) for i, v, *_ in rows]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centres = [v for _, v in first]

    def assign():
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres] for _, v in kept]
        return [(min(d), d.index(min(d))) for d in apart]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            if members:
                centres[k] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (d, c) in zip(kept, found)}


def vectors(n, seed=0, size=1.0):
    rng = np.random.default_rng(seed)
    middle = rng.standard_normal((5, 64))
    return [(i, ((middle[i % 5] + rng.standard_normal(64) * 0.7) * size).tolist(), "x") for i in range(n)]


@pytest.mark.parametrize("rows", [vectors(200), vectors(5), vectors(60, 1, 900.0), [(i, [0.25] * 64, "x") for i in range(20)]])
def test_clusters_equal_plain_arithmetic(frame, rows):
    got = {r.vec_id: tuple(r)[1:] for r in centroids.cluster(frame(rows, SCHEMA)).collect()}
    assert got == plain(rows)


def test_unusable_vectors_are_left_out(frame):
    odd = [(900, None, "x"), (901, [1.0] * 63, "x"), (902, [None] + [1.0] * 63, "x"), (903, [float("nan")] + [1.0] * 63, "x"),
           (904, [float("-inf")] + [1.0] * 63, "x"), (905, [], "x")]
    rows = vectors(30)
    got = {r.vec_id: tuple(r)[1:] for r in centroids.cluster(frame(rows + odd, SCHEMA)).collect()}
    assert got == plain(rows)
    assert centroids.cluster(frame(odd, SCHEMA)).collect() == []


def test_repeated_ids_and_huge_components(frame):
    rows = [*vectors(10), *vectors(10), (None, [3e38] * 64, "x"), (77, [-3e38] * 64, "x")]
    got = centroids.cluster(frame(rows, SCHEMA)).collect()
    assert len(got) == 22 and {r.vec_id for r in got} == {None, 77, *range(10)} and all(r.distance >= 0 for r in got)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(-centroids.LARGEST - 1, centroids.LARGEST), min_size=64, max_size=64), min_size=2, max_size=4))
def test_bit_planes_give_exact_products_and_sums(rows):
    integers = np.array(rows, dtype=np.int64)
    planes = centroids.to_planes(integers, centroids._n_planes(integers))
    centre = centroids.to_planes(integers[:1], centroids._n_planes(integers[:1]))[0]
    assert centroids.dots(planes, centre).tolist() == (integers @ integers[0]).tolist()
    assert centroids.component_sums(planes).tolist() == integers.sum(axis=0).tolist()
