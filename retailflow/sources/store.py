"""Layer tables stored as Parquet folders under one root.

Snapshots are replaced whole (keeping columns of earlier snapshots), bronze
appends land in one sub-folder per batch id (so replaying a batch rewrites
its own folder), and keyed tables are maintained by upserts.

An upsert first writes the batch's change set (inserts and pre- and
post-images, tagged with the batch id) and only then rewrites the target
partitions the batch touches. Matches are looked for only in partitions whose
key filter, stored beside the table, may hold a key of the batch. Nothing is looked for when the batch is
the change set of another table with the same keys and partitions. A replay of the same batch id finds its
change set complete and reapplies it, so a failure between the two writes
neither loses nor doubles changes. Tables are partitioned by a column the
caller derives (order month for facts); other partitions are never rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators import key_filter
from retailflow.operators import upsert as u
from retailflow.operators.curve import curve_place
from retailflow.operators.dedupe import By, asc, full_order
from retailflow.session import bounded_reads

PART = "_part"
NULL_PART = "__null__"
CODEC = "zstd"


def month_partition(date_col: str) -> Column:
    """Partition value for facts: ``yyyy-MM`` of a date, a fixed label when null."""
    return F.coalesce(F.concat(F.lit("m"), F.date_format(F.col(date_col), "yyyy-MM")),
                      F.lit(NULL_PART))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is there yet, not for any other reason."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass
class TableStore:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _has_success(self, path: str) -> bool:
        try:
            self.spark.read.text(f"{path}/_SUCCESS")
            return True
        except AnalysisException as error:
            if is_missing(error):
                return False
            raise

    def exists(self, name: str) -> bool:
        try:
            # Any schema will do: only the files are listed, none is opened.
            return bool(self.spark.read.schema("a int").parquet(self.path(name)).inputFiles())
        except AnalysisException as error:
            if is_missing(error):
                return False
            raise

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.drop(PART, "_batch") if PART in df.columns or "_batch" in df.columns else df

    def read_raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def _stored(self, name: str) -> DataFrame | None:
        """A table's rows as they lie now; None if there is no such table yet."""
        try:
            return self.read_raw(name)
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise

    def read_months(self, name: str, first_day: dt.date) -> DataFrame:
        """Rows of the month partitions from ``first_day``'s month on (see ``month_partition``)."""
        return self.read_raw(name).where(F.col(PART) >= f"m{first_day:%Y-%m}").drop(PART)

    # Snapshots ----------------------------------------------------------------
    def write_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Replace all rows; columns of earlier snapshots stay, null in new rows."""
        if self.exists(name):
            old = self.spark.read.parquet(self.path(name)).schema
            empty = self.spark.createDataFrame([], old)
            df = df.unionByName(empty, allowMissingColumns=True)
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def write_clustered(self, name: str, df: DataFrame, cols: Sequence[str]) -> DataFrame:
        """Replace a table laid out by ``cols``, so Parquet min/max statistics let readers skip files.

        Rows are sorted by a single column. By several, they follow a space-filling
        curve, so that a filter on any of them reads a small share of the files.
        """
        if len(cols) > 1:
            # The row's hash splits a place on the curve that holds a large share of the rows.
            placed = df.withColumn("_place", curve_place(df, cols)).withColumn("_row", F.xxhash64(*df.columns))
            laid = placed.repartitionByRange("_place", "_row").sortWithinPartitions("_place", *cols).drop("_place", "_row")
        else:
            laid = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
        laid.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    # Appends ------------------------------------------------------------------
    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write one batch into its own folder; a replay overwrites only that folder."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/_batch={batch_id}")

    # Upserts ------------------------------------------------------------------
    def replace(self, name: str, rows: DataFrame, partition: Column, laid_out: bool = False) -> DataFrame:
        """Replace a keyed table whole, laid out as later upserts need it.

        ``laid_out`` says that ``rows`` come from a table with the same partitions, so that they needn't be shuffled again.
        """
        # Filters of the old rows must not be asked about the new ones; the next upsert builds new filters.
        self._write_filters(name, None)
        with bounded_reads(self.spark):
            (self._by_part(rows.withColumn(PART, partition), laid_out).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").option("compression", CODEC).partitionBy(PART).parquet(self.path(name)))
        return self.read(name)

    @staticmethod
    def _by_part(rows: DataFrame, laid_out: bool) -> DataFrame:
        return rows if laid_out else rows.hint("rebalance", PART)

    # Key filters ----------------------------------------------------------------
    def _filters(self, name: str) -> DataFrame | None:
        """The key filters of a table's partitions; null if there are none yet."""
        try:
            filters = self.spark.read.schema(f"{key_filter.SCHEMA}, {PART} string").parquet(f"{self.path(name)}__filters")
        except AnalysisException as error:
            if is_missing(error):
                return None
            raise
        return filters if filters.inputFiles() else None

    def _write_filters(self, name: str, rows: DataFrame | None, keys: Sequence[str] = (), whole: bool = True) -> None:
        """Store the filters of the partitions in ``rows``, in place of all or of these partitions' own; None voids all."""
        if rows is None:
            filters = self.spark.createDataFrame([], f"{key_filter.SCHEMA}, {PART} string")
        else:
            filters = key_filter.build(rows, keys, PART).hint("rebalance", PART)
        (filters.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
         .partitionBy(PART).parquet(f"{self.path(name)}__filters"))

    def parts_with_keys(self, name: str, batch: DataFrame, keys: Sequence[str]) -> list[str] | None:
        """The partitions that may hold a key of ``batch``; None if only reading all keys can tell.

        A table's first load leaves its filters to the first call, as many tables are never upserted again.
        """
        filters = self._filters(name)
        if filters is None and not self._has_success(f"{self.path(name)}__filters"):
            self._write_filters(name, self.read_raw(name), keys)
            filters = self._filters(name)
        return None if filters is None else key_filter.possible_parts(filters, batch, keys, PART)

    def changes_path(self, name: str, batch_id: int) -> str:
        return f"{self.path(name)}__changes/_batch_id={batch_id}"

    def read_changes(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path(name)}__changes")

    def upsert(
        self,
        name: str,
        batch: DataFrame,
        keys: Sequence[str],
        batch_id: int,
        partition: Column,
        survivor: Sequence[By] | None = None,
        keep_existing: bool = False,
        laid_out: bool = False,
        logged: bool = False,
    ) -> DataFrame:
        """Upsert ``batch`` (one row per key) into ``name``; returns the change set.

        Without ``survivor`` batch rows replace matched rows. With it, the
        stored and incoming row of a key compete under that order, so the
        result is the same however rows are split across batches; a stored
        row that wins yields no change. With ``keep_existing`` a stored key
        is never changed (first arrival wins) and only new keys are inserted.
        ``laid_out`` says that the batch comes from rows with the same
        partitions, which a first load then keeps without a shuffle.
        ``logged`` says that ``batch`` is itself a change set, with change types, of a
        table that this one follows row by row, so that it needn't be worked out again.
        """
        changes_dir = self.changes_path(name, batch_id)
        stored = self._stored(name)
        if not self._has_success(changes_dir):
            staged = batch.withColumn(PART, partition)
            if logged:
                changes = self._by_part(staged, laid_out)
            elif stored is not None:
                target = stored
                if "_batch" in target.columns:
                    target = target.drop("_batch")
                # The batch is read several times below, mostly its keys alone.
                staged = self._kept(f"{self.path(name)}__batches/_batch_id={batch_id}", staged)
                parts = self.parts_with_keys(name, staged, keys)
                if parts is not None:
                    target = target.where(F.col(PART).isin(parts))
                if keep_existing:
                    tk = target.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
                    cond = u.null_safe_match(staged, tk, keys, [f"_k_{k}" for k in keys])
                    changes = staged.join(tk, cond, "left_anti").withColumn(
                        u.CHANGE_TYPE, F.lit(u.INSERT))
                else:
                    changes = self._changes(target, staged, keys, survivor)
            else:
                # The table is written from this change set as it lies.
                changes = self._by_part(staged.withColumn(u.CHANGE_TYPE, F.lit(u.INSERT)), laid_out)
            changes.write.mode("overwrite").option("compression", CODEC).parquet(changes_dir)
        changes = self.spark.read.parquet(changes_dir).withColumn(
            "_batch_id", F.lit(batch_id).cast("bigint"))
        with bounded_reads(self.spark):
            self._apply(name, changes, keys, batch_id, stored, logged)
        return changes.drop(PART)

    def _kept(self, path: str, rows: DataFrame) -> DataFrame:
        """Rows as stored once under ``path``, so that what reads them doesn't compute them again."""
        rows.write.mode("overwrite").option("compression", CODEC).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _changes(self, target, staged, keys, survivor):
        bk = staged.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        # Only keys are read at first; whole rows come from the partitions with a match.
        stored_keys = target.select(PART, *keys)
        held = stored_keys.join(bk, u.null_safe_match(stored_keys, bk, keys, [f"_k_{k}" for k in keys]),
                                "left_semi").select(PART).distinct().collect()
        target = target.where(F.col(PART).isin([r[0] for r in held]))
        cond = u.null_safe_match(target, bk, keys, [f"_k_{k}" for k in keys])
        matched = target.join(bk, cond, "left_semi")
        both = matched.select(*staged.columns, F.lit(True).alias("_stored")).unionByName(
            staged.withColumn("_stored", F.lit(False)))
        # A key has its new row and at most one stored row; the first in order wins.
        group = Window.partitionBy(*keys)
        first = F.row_number().over(group.orderBy(*full_order(both, keys, survivor or [asc("_stored")]))) == 1
        kind = (F.when(~F.col("_stored") & F.col("_first"), F.when(F.col("_rows") == 1, u.INSERT).otherwise(u.POSTIMAGE))
                .when(F.col("_stored") & ~F.col("_first"), u.PREIMAGE))
        ranked = both.withColumn("_first", first).withColumn("_rows", F.count(F.lit(1)).over(group))
        return ranked.select(*staged.columns, kind.alias(u.CHANGE_TYPE)).where(F.col(u.CHANGE_TYPE).isNotNull())

    def _apply(self, name, changes, keys, batch_id, stored, logged):
        """Rewrite only the partitions the change set touches."""
        current = changes.where(F.col(u.CHANGE_TYPE).isin(*u.CURRENT_CHANGE_TYPES)).drop(
            u.CHANGE_TYPE, "_batch_id")
        if stored is None:
            current.write.mode("overwrite").option("compression", CODEC).partitionBy(PART).parquet(self.path(name))
            return
        touched = [r[0] for r in changes.select(PART).distinct().collect()]
        if not touched:
            return
        target = stored.where(F.col(PART).isin(touched))
        # Every key the change set names leaves its old row, so reapplying a
        # change set (a replay after a crash) gives the same table.
        gk = changes.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
        cond = u.null_safe_match(target, gk, keys, [f"_k_{k}" for k in keys])
        kept = target.join(gk, cond, "left_anti")
        merged = kept.unionByName(current.select(*target.columns))
        # Each batch has its own folder, replaced whole whatever the session's overwrite mode.
        staging = f"{self.path(name)}__staging/_batch_id={batch_id}"
        (self._by_part(merged, False).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("compression", CODEC).partitionBy(PART).parquet(staging))
        restaged = self.spark.read.schema(merged.schema).parquet(staging)
        # Filters come first: after a crash they may name keys that aren't there yet, but never lack one.
        filters = self._filters(name)
        if logged:
            # Such a table is seldom searched for keys: the next search reads them all.
            if filters is not None:
                self._write_filters(name, None)
        elif filters is None:
            others = stored.where(~F.col(PART).isin(touched)).select(PART, *keys)
            self._write_filters(name, others.unionByName(restaged.select(PART, *keys)), keys)
        else:
            self._write_filters(name, restaged, keys, whole=False)
        (restaged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
         .partitionBy(PART).parquet(self.path(name)))
        emptied = set(touched) - {r[0] for r in restaged.select(PART).distinct().collect()}
        schema = T.StructType([f for f in restaged.schema.fields if f.name != PART])
        for part in emptied:
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(
                f"{self.path(name)}/{PART}={part}")


def materialize_sql(store: TableStore, name: str, sql: str,
                    views: dict[str, DataFrame]) -> DataFrame:
    """Run SQL over named DataFrames (registered as temporary views) and replace a table.

    Catalyst inlines the views and any common table expressions, so the SQL
    plans exactly like the equivalent DataFrame code.
    """
    for view, df in views.items():
        df.createOrReplaceTempView(view)
    return store.write_snapshot(name, store.spark.sql(sql))
