"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors are turned by a fixed random rotation, which spreads their length
evenly, and cut into blocks of 8 dimensions. The squared distance of two vectors
is the sum over their blocks, so a pair within the total budget is within an
equal share of it in at least one block.

Each block is range-joined on a grid whose cells are the signs of the block's
coordinates. A vector lies in its own cell and visits every cell that its share
of the budget reaches; a pair of vectors in different cells meets where one of
them visits the other, decided by the first coordinate whose sign differs.
Vectors that meet are compared exactly, in double precision. A pair counts only
in the first block in which it is within the budget.

Cells of many vectors are cut into tiles of bounded size, and a tile returns
counts of links and a spanning forest of them, never all pairs. Equal vectors are
one class before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.graph import component_labels
from retailflow.session import checkpoint_dir

MIN_COSINE = 0.98
BLOCK = 8
TILE_ROWS = 1024
SEED = 5
SLACK = 1e-9  # so that rounding never hides a pair from its cell

_MASKS = (np.arange(1 << BLOCK)[:, None] >> np.arange(BLOCK) & 1).astype(bool)
_FIRST = np.argmax(_MASKS, axis=1)


def _rotation(dimensions: int) -> np.ndarray:
    """A fixed orthogonal matrix whose number of columns is a multiple of the block."""
    wide = -(-dimensions // BLOCK) * BLOCK
    q, _ = np.linalg.qr(np.random.default_rng(SEED).standard_normal((wide, wide)))
    return q[:dimensions]


def _units(vectors: np.ndarray) -> np.ndarray:
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # squares of very long or short vectors stay finite
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def _share(min_cosine: float, dimensions: int) -> float:
    """What one block may have of the squared distance 2 - 2 cos."""
    return (2 - 2 * min_cosine) / -(-dimensions // BLOCK) + SLACK


def _visits(batch: pa.RecordBatch, kind: np.dtype, min_cosine: float) -> pa.RecordBatch:
    """A row for each class, block and cell that the class lies in or visits."""
    width = batch.column(0)[0].as_py()
    vectors = np.frombuffer(b"".join(batch.column(4).to_pylist()), dtype=kind).reshape(-1, width)
    turned = _units(vectors) @ _rotation(width)
    rows, blocks, cells, own = [], [], [], []
    for block in range(turned.shape[1] // BLOCK):
        x = turned[:, block * BLOCK:(block + 1) * BLOCK]
        home = (x >= 0) @ (1 << np.arange(BLOCK))
        reach = (x * x) @ _MASKS.T <= _share(min_cosine, width)
        reach[:, 1:] &= x[:, _FIRST[1:]] < 0  # of two cells, the one with the negative first difference visits
        row, mask = np.nonzero(reach)
        rows.append(row)
        blocks.append(np.full(len(row), block))
        cells.append(home[row] ^ mask)
        own.append(mask == 0)
    row = np.concatenate(rows)
    taken = batch.take(pa.array(row))
    return pa.RecordBatch.from_arrays(
        [*taken.columns, pa.array(np.concatenate(blocks), pa.int32()), pa.array(np.concatenate(cells), pa.int32()),
         pa.array(np.concatenate(own))], [*batch.schema.names, "block", "cell", "own"])


def _compare(ids: np.ndarray, copies: np.ndarray, own: np.ndarray, half: np.ndarray, vectors: np.ndarray,
             block: int, same: bool, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row of a tile, copies included, and the smallest id that its links reach."""
    units = _units(vectors)
    cosine = units @ units.T
    linked = cosine >= min_cosine
    linked &= own[:, None] | own[None, :]
    linked &= (half[:, None] != half[None, :]) | same
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(np.triu(linked))
    if len(a):
        turned = units @ _rotation(vectors.shape[1])
        share, first = _share(min_cosine, vectors.shape[1]), np.ones(len(a), dtype=bool)
        for before in range(block):
            part = turned[:, before * BLOCK:(before + 1) * BLOCK]
            first &= ((part[a] - part[b]) ** 2).sum(axis=1) > share
        part = turned[:, block * BLOCK:(block + 1) * BLOCK]
        first &= ((part[a] - part[b]) ** 2).sum(axis=1) <= share
        a, b = a[first], b[first]
    n = len(ids)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    label = ids.copy()
    while len(a):
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        if (new == label).all():
            break
        label = new
    return links.astype(np.int64), label


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row for each vector.

    Vectors link if their labels are equal and their cosine is at least
    ``min_cosine``; ``n_links`` counts the other vectors linked directly and
    ``component_id`` is the smallest id that links reach. A vector that is null,
    zero or holds a null or a number that isn't finite links with nothing, as do
    those without a label and those of different lengths. Rows that repeat an id
    are separate vectors.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine lies above 0 and at 1 at most")
    checkpoint_dir(vectors.sparkSession)
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kind = np.dtype(np.float32 if single else np.float64)  # how vectors travel; they are compared in double precision
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, dtype=kind) + kind.type(0) for v in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(v) for v in packed], pa.int32()), *batch.columns[:2], pa.array([v.tobytes() for v in packed], pa.binary())],
                ["width", "vec_id", "label", "v"])

    packed = rows.where(usable).mapInArrow(pack, "width int, vec_id bigint, label string, v binary").checkpoint()
    group = ["width", "label", "v"]
    classes = packed.groupBy(*group).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    classes = classes.select("width", "label", "id", "copies", "v").checkpoint()

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(0).to_numpy()
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                for start in range(0, len(some), 2000):
                    yield _visits(some.slice(start, 2000), kind, min_cosine)

    at = ["width", "label", "block", "cell"]
    visits = classes.mapInArrow(visit, "width int, label string, id bigint, copies bigint, v binary, "
                                       "block int, cell int, own boolean")
    # Rows of a large cell are dealt into parts, and each pair of parts is a tile.
    large = visits.groupBy(*at).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE_ROWS).select(
        *at, F.ceil(F.col("n") * 2 / TILE_ROWS).cast("int").alias("parts")).checkpoint()
    parts = F.coalesce("parts", F.lit(1))
    dealt = visits.join(large, at, "left").withColumn("half", F.pmod(F.xxhash64("id"), parts).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    tiles = dealt.groupBy(*at, F.least("half", "other").alias("p"), F.greatest("half", "other").alias("q")).agg(
        F.collect_list(F.struct("id", "copies", "own", "half", "v")).alias("rows")).where(F.size("rows") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                tile = batch.slice(k, 1)
                width, block, p, q = (tile.column(c)[0].as_py() for c in range(4))
                rows = tile.column(4).flatten()
                ids, copies, half = (rows.field(c).to_numpy() for c in ("id", "copies", "half"))
                own = rows.field("own").to_numpy(zero_copy_only=False)
                v = np.frombuffer(b"".join(rows.field("v").to_pylist()), dtype=kind).reshape(-1, width)
                links, label = _compare(ids, copies, own, half, v, block, p == q, min_cosine)
                found = links > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found]), pa.array(label[found])],
                                                 ["id", "links", "reached"])

    found = tiles.select("width", "block", "p", "q", "rows").mapInArrow(
        compare, "id bigint, links bigint, reached bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "id", "left")
             .join(component_labels(found, "id", "reached"), "id", "left")
             .select(*group, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    result = packed.join(named, group).select("vec_id", "n_links", "component_id")
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return result.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
