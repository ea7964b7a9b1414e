"""retailflow: a retail medallion pipeline on stock Apache Spark.

Raw e-commerce feeds (brands, categories, calendar days, products, customers,
order lines, returns and shipments) are refined through bronze (typed, with
lineage and rescue), silver (cleansed, deduplicated, upserted) and gold (star
schema facts and dimensions, a rolling daily summary and dashboard measures).

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst can push filters and prune columns, and the
same code serves batch runs and Structured Streaming micro-batches.
"""

from retailflow.session import ensure_utc, scratch_root

__all__ = ["ensure_utc", "scratch_root"]
