"""Continuously maintained results over landing order-line files.

* ``run_daily_sales`` keeps the daily summary current as files land: each
  micro-batch deduplicates first-wins against silver, prices the new lines
  and appends its per-group totals to a delta table keyed by batch id, so
  a replayed batch rewrites its own delta and nothing is counted twice.
* ``run_first_orders`` tracks each customer's earliest order.
* ``run_unshipped_alerts`` names orders that haven't shipped 48 hours after they came in.
* ``run_hourly_units`` keeps hourly units and drops lines that come more than
  48 hours behind, which it counts.
* ``hourly_units_replay`` computes the same lateness rule over a stored
  table, treating each landing time as one micro-batch, for backfills and
  audits.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.functions import parsing as p
from retailflow.plans import facts, summary
from retailflow.session import bounded_reads
from retailflow.sources.bronze import ORDER_ITEMS_BRONZE, type_with_rescue
from retailflow.sources.store import TableStore, month_partition
from retailflow.streaming.ingest import DEFAULT_MAX_FILES, read_landing_stream

LATENESS_LIMIT_HOURS = 48
log = logging.getLogger(__name__)


def _drain(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    with bounded_reads(spark):
        query = (stream_writer.option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()


# Daily sales -------------------------------------------------------------------

def summary_from_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("date_id", "currency").agg(
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        *[F.sum(c).cast(a.TOTAL).alias(c) for c in summary.SUMMARY_COLUMNS[3:]])


def run_daily_sales(spark: SparkSession, landing_dir: str, root: str,
                    max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Process newly landed order-line files; returns the current daily summary."""
    store = TableStore(spark, f"{root.rstrip('/')}/tables")

    def apply(batch: DataFrame, batch_id: int) -> None:
        bronze = type_with_rescue(batch, ORDER_ITEMS_BRONZE, keep=("file_time",))
        silver = facts.silver_order_items(bronze.withColumnRenamed("file_time", "arrival"),
                                          "first", keep_arrival=True)
        changes = store.upsert("slv_order_items", silver, facts.ORDER_ITEM_KEYS, batch_id,
                               month_partition("dt"), keep_existing=True)
        new_lines = facts.gold_fact_order_items(changes.where(F.col("_change_type") == "insert"))
        store.append("summary_deltas", summary.daily_totals(new_lines), batch_id)

    stream = read_landing_stream(spark, landing_dir, "order_items", max_files)
    _drain(spark, stream.writeStream.foreachBatch(apply), f"{root.rstrip('/')}/checkpoints/daily_sales")
    return summary_from_deltas(store.read("summary_deltas"))


# First orders ------------------------------------------------------------------

def order_sightings(lines: DataFrame) -> DataFrame:
    """The first landing of each customer's order and order time.

    Lines without a customer or a readable order time are ignored.
    """
    timed = lines.select("customer_id", "order_id", p.as_timestamp("order_ts").alias("order_ts"), "file_time")
    return timed.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull()).groupBy(
        "customer_id", "order_id", "order_ts").agg(F.min("file_time").alias("landed_at"))


def first_orders(sightings: DataFrame) -> DataFrame:
    """Earliest order per customer: time, smallest id at that time, and when that id first landed.

    An id counts as landed with its first line, whoever the line names as customer.
    """
    # A null order id sorts after every id: the smallest id is a real one when there is one.
    best = sightings.groupBy("customer_id").agg(
        F.min(F.struct("order_ts", F.col("order_id").isNull().alias("no_id"), "order_id")).alias("_first"))
    best = best.select("customer_id", F.col("_first.order_id").alias("first_order_id"),
                       F.col("_first.order_ts").alias("first_order_ts"))
    landed = sightings.groupBy("order_id").agg(F.min("landed_at").alias("first_landed_at"))
    return best.join(landed, F.col("first_order_id").eqNullSafe(F.col("order_id"))).drop("order_id")


def run_first_orders(spark: SparkSession, landing_dir: str, root: str,
                     max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Process newly landed order-line files; returns each customer's first order so far.

    Each batch appends its sightings, so an earlier order that arrives late
    takes over without a rewrite of stored rows.
    """
    store = TableStore(spark, f"{root.rstrip('/')}/tables")

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.append("order_sightings", order_sightings(batch), batch_id)

    stream = read_landing_stream(spark, landing_dir, "order_items", max_files)
    _drain(spark, stream.writeStream.foreachBatch(apply), f"{root.rstrip('/')}/checkpoints/first_orders")
    return first_orders(store.read("order_sightings"))


# Orders that don't ship in time ---------------------------------------------------

SHIPPING_LIMIT_HOURS = 48


def unshipped_alerts(landings: DataFrame, shipments: DataFrame, limit_hours: int = SHIPPING_LIMIT_HOURS) -> DataFrame:
    """Orders without a shipment ``limit_hours`` after their first line landed.

    Both tables hold ``(order_id, at)``, any number of rows an order; the earliest
    counts. Time is the latest landing of either, and an alert is due once its time is past.
    """
    now = landings.select("at").union(shipments.select("at")).agg(F.max("at").alias("now"))
    orders = landings.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("at").alias("landed_at"))
    shipped = shipments.where("order_id IS NOT NULL").groupBy("order_id").agg(F.min("at").alias("shipped_at"))
    alert_at = F.col("landed_at") + F.expr(f"INTERVAL {limit_hours} HOURS")
    due = orders.join(shipped, "order_id", "left").withColumn("alert_at", alert_at).where(
        F.col("shipped_at").isNull() | (F.col("shipped_at") > F.col("alert_at")))
    return due.join(F.broadcast(now), F.col("alert_at") < F.col("now")).select("order_id", "landed_at", "alert_at")  # one row


def run_unshipped_alerts(spark: SparkSession, orders_dir: str, shipments_dir: str, root: str,
                         max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Process newly landed order lines and shipments; returns the alerts so far.

    Each batch appends when its orders landed or shipped, one row an order, so the
    result doesn't depend on which of the two streams is ahead or how it is split.
    """
    store = TableStore(spark, f"{root.rstrip('/')}/tables")
    for feed, landing_dir in (("order_items", orders_dir), ("order_shipments", shipments_dir)):
        def apply(batch: DataFrame, batch_id: int, name: str = f"{feed}_seen") -> None:
            store.append(name, batch.groupBy("order_id").agg(F.min("file_time").alias("at")), batch_id)

        stream = read_landing_stream(spark, landing_dir, feed, max_files)
        _drain(spark, stream.writeStream.foreachBatch(apply), f"{root.rstrip('/')}/checkpoints/unshipped_{feed}")
    return unshipped_alerts(store.read("order_items_seen"), store.read("order_shipments_seen"))


# Hourly units under a lateness limit --------------------------------------------

def _timed(lines: DataFrame) -> DataFrame:
    return lines.select("file_time", "unit_price_currency", p.parse_quantity("quantity").alias("quantity"),
                        p.as_timestamp("order_ts").alias("ts")).where(F.col("ts").isNotNull())


def _landing_times(timed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``(file_time, latest, before)``: the latest order time up to each landing time, and before it."""
    own = timed.groupBy("file_time").agg(F.max("ts").alias("latest"))
    if known is not None:
        own = own.unionByName(known.select("file_time", "latest")).groupBy("file_time").agg(
            F.max("latest").alias("latest"))
    # One row per landing time, not per line.
    so_far = Window.orderBy("file_time")
    return own.select("file_time", F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("latest"),
                      F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))


def _hourly(timed: DataFrame, landing_times: DataFrame, limit_hours: int) -> DataFrame:
    """Accepted lines, their units and the number of dropped lines per hour and currency."""
    late = F.coalesce(F.col("ts") < F.col("before") - F.expr(f"INTERVAL {limit_hours} HOURS"), F.lit(False))
    return timed.join(landing_times, "file_time").groupBy(
        F.date_trunc("hour", "ts").alias("window_start"), F.col("unit_price_currency").alias("currency"),
    ).agg(F.count_if(~late).alias("lines"),
          F.sum(F.when(~late, F.col("quantity"))).cast("bigint").alias("units"),
          F.count_if(late).alias("dropped"))


def hourly_units_replay(lines: DataFrame, limit_hours: int = LATENESS_LIMIT_HOURS) -> DataFrame:
    """``(window_start, currency, lines, units, dropped)`` over a stored table.

    Each distinct landing time is one batch. A line is dropped when its order
    time is more than ``limit_hours`` before the latest order time of all
    earlier batches. An hour of which every line was dropped has 0 lines.
    """
    timed = _timed(lines)
    return _hourly(timed, _landing_times(timed), limit_hours)


def run_hourly_units(spark: SparkSession, landing_dir: str, root: str,
                     limit_hours: int = LATENESS_LIMIT_HOURS,
                     max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Process newly landed files; returns the columns of :func:`hourly_units_replay` so far.

    The rule is the same however files are split into micro-batches, as long
    as they are taken in landing order: a batch needs only the last two
    landing times of the one before, the state that is carried on. (Spark's
    own watermark would judge late lines by the micro-batch before.)
    """
    store = TableStore(spark, f"{root.rstrip('/')}/tables")
    times = store.path("landing_times")

    def apply(batch: DataFrame, batch_id: int) -> None:
        timed, known = _timed(batch), None
        if batch_id:
            known = spark.read.parquet(f"{times}/_batch={batch_id - 1}").orderBy(F.desc("file_time")).limit(2)
        store.append("landing_times", _landing_times(timed, known), batch_id)
        store.append("hourly_units", _hourly(
            timed, spark.read.parquet(f"{times}/_batch={batch_id}"), limit_hours), batch_id)

    stream = read_landing_stream(spark, landing_dir, "order_items", max_files)
    _drain(spark, stream.writeStream.foreachBatch(apply), f"{root.rstrip('/')}/checkpoints/hourly_units")
    return store.read("hourly_units").groupBy("window_start", "currency").agg(
        *[F.sum(c).alias(c) for c in ("lines", "units", "dropped")])


def accepted_hours(hourly: DataFrame) -> DataFrame:
    """The hours with accepted lines; the number of dropped lines goes to the log."""
    dropped = hourly.agg(F.sum("dropped")).first()[0] or 0
    if dropped:
        log.warning("%d lines came more than the limit behind and were dropped", dropped)
    return hourly.where("lines > 0").drop("dropped")
