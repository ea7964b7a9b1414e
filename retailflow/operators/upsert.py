"""Keyed upserts and change capture as DataFrame operations.

Keys match null-safely: a null currency matches a null currency, so a
refresh never inserts a second row for the same group. Spark plans the
null-safe equality as an ordinary equi-join key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.operators.dedupe import desc, keep_one

CHANGE_TYPE = "_change_type"
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
CURRENT_CHANGE_TYPES = (INSERT, POSTIMAGE)


def null_safe_match(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                    right_keys: Sequence[str] | None = None) -> Column:
    right_keys = list(left_keys) if right_keys is None else list(right_keys)
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        term = left[lk].eqNullSafe(right[rk])
        cond = term if cond is None else cond & term
    return cond


def _keys_of(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    return batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()


def match_keys(target: DataFrame, batch: DataFrame, keys: Sequence[str]):
    """Split target rows into those whose key the batch carries and the rest."""
    bk = _keys_of(batch, keys)
    cond = null_safe_match(target, bk, keys, [f"_k_{k}" for k in keys])
    matched = target.join(bk, cond, "left_semi")
    unmatched = target.join(bk, cond, "left_anti")
    return matched, unmatched


def apply_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched rows take all the batch's columns; other batch rows are inserted.

    Nothing is deleted. The batch must hold one row per key.
    """
    _, untouched = match_keys(target, batch, keys)
    return untouched.unionByName(batch, allowMissingColumns=True)


def current_changes(changes: DataFrame) -> DataFrame:
    """Rows that describe a key's new state: inserts and post-images."""
    return changes.where(F.col(CHANGE_TYPE).isin(*CURRENT_CHANGE_TYPES))


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, bool]:
    """Each key's newest state in a change log, and whether the rows lie as they were logged.

    A batch logs one current row a key, so versions only compete when several batches are read together.
    """
    current = current_changes(changes)
    if len(current.select("_batch_id").distinct().limit(2).collect()) < 2:
        return current, True
    return keep_one(current, keys, [desc("_batch_id")]), False
