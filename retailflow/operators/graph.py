"""Connected components of linked records.

Edges are turned into stars by alternating two steps. The first links every
neighbour with a larger id to the smallest id around a node; the second does
the same for the neighbours with a smaller id. The number of rounds grows with
the logarithm of the longest chain of links. A node's smallest neighbour is an
aggregate that combines before the shuffle, and it is checkpointed before it
meets the edges again, so Spark may split a node that holds a large share of
them. Each round's edges are checkpointed to the shared checkpoint folder, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir


def _around(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, a table of its own."""
    return edges.groupBy("node").agg(F.min("other").alias("least")).checkpoint()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` of every node that an edge links to another node.

    ``component`` is the smallest id that can be reached. Edges with a null end,
    loops and repeated edges add nothing; without edges the result is empty.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_around(both), "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("node", "least").alias("other"))
                  .distinct().checkpoint())
        least = _around(larger)
        smaller = (larger.join(least, "node").where(F.col("other") > F.col("least"))
                   .select(F.col("other").alias("node"), F.col("least").alias("other")))
        edges = (smaller.unionByName(least.select("node", F.col("least").alias("other")))
                 .distinct().checkpoint())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("other").alias("id")).distinct()
    return (edges.select(F.col("node").alias("id"), F.col("other").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))


def connected_components(ids: DataFrame, links: DataFrame, id_col: str = "id",
                         link_col: str = "link") -> DataFrame:
    """``(id, component)`` with ``component`` the smallest id of its component.

    ``ids`` lists the records; ``links`` holds ``(id, link)`` memberships. Each
    record is linked to the smallest id of its link value, so no pairs are
    emitted within a value that many records share. Records with no link are
    their own component.
    """
    checkpoint_dir(ids.sparkSession)
    members = links.where(F.col(link_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(link_col).alias("link")).distinct()
    first = members.groupBy("link").agg(F.min("id").alias("first")).checkpoint()
    labels = component_labels(members.join(first, "link"), "id", "first")
    return (ids.select(F.col(id_col).alias("id")).distinct().join(labels, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("component")))
