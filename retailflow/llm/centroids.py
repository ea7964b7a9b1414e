"""Cluster vectors around centroids with exact integer arithmetic on bit planes.

Components become integers, stored by bit planes: plane p packs bit p of all 64
components into one 64-bit word, in two's complement, so the top plane counts
negative. The dot product of a vector and a centroid is then the sum over pairs
of planes of the number of common bits times the planes' weights. This takes a
few bytes for each component and gives the same distances on every machine.

Every round assigns all vectors in parallel and adds up each cluster's components
plane by plane; only the sums, one row a cluster, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
LARGEST = (1 << 27) - 1  # beyond it a squared distance might not fit 64 bits
ROWS = 4096  # compared at a time


def _n_planes(integers: np.ndarray) -> int:
    """Planes that hold the integers, the sign's included."""
    top = int(max(integers.max(initial=0), -1 - integers.min(initial=0)))
    return top.bit_length() + 1


def to_planes(integers: np.ndarray, n_planes: int) -> np.ndarray:
    """``(rows, planes)`` words whose bit j belongs to component j."""
    bits = integers[:, None, :] >> np.arange(n_planes)[:, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def plane_weights(n_planes: int) -> np.ndarray:
    weights = 1 << np.arange(n_planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dots(planes: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact dot products of packed vectors with one packed centroid."""
    common = np.zeros(len(planes), dtype=np.int64)
    weights = plane_weights(planes.shape[1])
    for word, weight in zip(centre, plane_weights(len(centre))):
        if word:
            common += np.bitwise_count(planes & word).astype(np.int64) @ weights * weight
    return common


def nearest(planes: np.ndarray, norms: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    packed = to_planes(centres, _n_planes(centres))
    distances = np.stack([norms - 2 * dots(planes, p) + int(c @ c) for p, c in zip(packed, centres)], axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of each component over packed vectors."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.reshape(len(planes), planes.shape[1], COMPONENTS).sum(axis=0, dtype=np.int64)


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with equally many planes each: their rows, planes and squared lengths."""
    widths = batch.column("n_planes").to_numpy()
    for width in np.unique(widths):
        same = batch.filter(pa.array(widths == width))
        for start in range(0, len(same), ROWS):
            part = same.slice(start, ROWS)
            planes = np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(len(part), width)
            yield part, planes, part.column("norm").to_numpy()


def pack(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, n_planes, planes, norm)`` of the vectors with 64 finite components; all others are left out."""
    # A finite float or double is one that keeps its value below infinity; NaN counts as larger than any.
    v = F.col(vector_col)
    usable = (F.size(v) == COMPONENTS) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, COMPONENTS)
                limit = LARGEST / SCALE
                integers = np.floor(np.clip(values, -limit, limit) * SCALE).astype(np.int64)
                n_planes = _n_planes(integers)
                planes = to_planes(integers, n_planes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.full(len(part), n_planes), pa.int32()), pa.array([p.tobytes() for p in planes], pa.binary()),
                     pa.array((integers * integers).sum(axis=1))], ["vec_id", "n_planes", "planes", "norm"])

    rows = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id_col).cast("bigint").alias("vec_id"), v.cast("array<double>").alias("v"))
    return rows.mapInArrow(run, "vec_id bigint, n_planes int, planes binary, norm bigint")


def _first_centres(packed: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids hash lowest, in that order; of rows that repeat an id, the lowest components come first."""
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.withColumn("hash", name).orderBy("hash", "n_planes", "norm", "planes").limit(clusters).collect()
    planes = [np.frombuffer(r["planes"], "<u8")[None] for r in first]
    return np.array([component_sums(p) for p in planes], dtype=np.int64).reshape(-1, COMPONENTS)


def _moved(packed: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; an empty cluster keeps its own."""
    names = [f"c{j}" for j in range(COMPONENTS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(centres), COMPONENTS), np.int64), np.zeros(len(centres), np.int64)
        for batch in batches:
            for _, planes, norms in _unpacked(batch):
                cluster, _ = nearest(planes, norms, centres)
                counts += np.bincount(cluster, minlength=len(centres))
                for k in np.unique(cluster):
                    sums[k] += component_sums(planes[cluster == k])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres))), pa.array(counts), *map(pa.array, sums.T)], ["cluster", "n", *names])

    schema = ", ".join(f"{c} bigint" for c in ["cluster", "n", *names])
    moved = centres.copy()
    for cluster, n, *total in packed.mapInArrow(run, schema).groupBy("cluster").agg(*[F.sum(c) for c in ["n", *names]]).collect():
        if n:
            moved[cluster] = [t // n for t in total]
    return moved


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
            rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of each vector with 64 finite components.

    Components count in units of 1/1024, rounded down; those beyond 131,072 count
    as that. ``distance`` is squared, and both inertias add it up over the cluster
    and over all (null if the sum doesn't fit 64 bits). Ties go to the smaller
    cluster. Vectors that are null, of another length, or hold a null, NaN or
    infinity are left out. Fewer vectors than clusters give as many clusters as
    vectors; none give an empty result. Rows that repeat an id are separate vectors.
    """
    checkpoint_dir(vectors.sparkSession)
    packed = pack(vectors, id_col, vector_col).checkpoint()
    centres = _first_centres(packed, clusters, seed)
    for _ in range(rounds if len(centres) else 0):
        moved = _moved(packed, centres)
        if (moved == centres).all():  # no later round would change anything
            break
        centres = moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, planes, norms in _unpacked(batch):
                found, distance = nearest(planes, norms, centres)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(found, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = packed.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")
    total = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {k: int(s) for k, s in assigned.groupBy("cluster").agg(total).collect()}
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]

    def long(value: int):
        return F.lit(value if value < 1 << 63 else None).cast("bigint")

    def by_cluster(values: list):
        return F.element_at(F.array(*values), F.col("cluster") + 1) if values else F.lit(None)

    return assigned.select("vec_id", "cluster", "distance",
                           by_cluster([long(inertia.get(k, 0)) for k in range(len(centres))]).cast("bigint").alias("cluster_inertia"),
                           long(sum(inertia.values())).alias("inertia"),
                           by_cluster([F.lit(n) for n in names]).cast("string").alias("centroid_sha256"))
