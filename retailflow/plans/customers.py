"""Customer analytics: lifetime value, cohorts, RFM scores and new versus returning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.functions import amounts as a
from retailflow.operators.ranking import positions
from retailflow.session import checkpoint_dir


def _currency():
    return F.col("unit_price_currency").alias("currency")


def customer_lifetime_value(items: DataFrame) -> DataFrame:
    return items.where(F.col("customer_id").isNotNull()).groupBy("customer_id", _currency()).agg(
        F.min("transaction_date").alias("first_order_date"),
        F.max("transaction_date").alias("last_order_date"),
        F.count_distinct("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        a.money_sum("net_amount").alias("net_total"),
    )


def _customer_months(items: DataFrame) -> DataFrame:
    """Distinct (customer, first day of month) pairs with activity."""
    return (items.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("customer_id", F.trunc("transaction_date", "month").alias("month"))
            .distinct())


def _first_months(active: DataFrame) -> DataFrame:
    return active.groupBy("customer_id").agg(F.min("month").alias("first_month"))


def cohort_retention(items: DataFrame) -> DataFrame:
    """Active customers of each first-order cohort in each later month."""
    active = _customer_months(items)
    first = _first_months(active)
    joined = active.join(first, "customer_id")
    since = F.months_between("month", "first_month").cast("int")
    activity = joined.groupBy(F.date_format("first_month", "yyyy-MM").alias("cohort_month"),
                              since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy(F.date_format("first_month", "yyyy-MM").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size")


def new_vs_returning_customers(items: DataFrame) -> DataFrame:
    active = _customer_months(items)
    joined = active.join(_first_months(active), "customer_id")
    is_new = F.col("month") == F.col("first_month")
    return joined.groupBy(F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
    )


def rfm_scores(items: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintile scores per currency (5 is best).

    Positions within a currency are computed by a distributed range sort,
    so a currency with most customers is not ranked inside one task.
    """
    valid = items.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
                        & F.col("net_amount").isNotNull())
    # Three scores and the latest date read the per-customer measures;
    # computing them once and checkpointing to the shared folder keeps the
    # fact chain from running several times.
    checkpoint_dir(items.sparkSession)
    per = valid.groupBy("customer_id", _currency()).agg(
        F.max("transaction_date").alias("_last"),
        F.count_distinct("transaction_id").alias("frequency"),
        a.money_sum("net_amount").alias("monetary"),
    ).checkpoint()
    latest = per.agg(F.max("_last")).first()[0]
    base = per.select("customer_id", "currency",
                      F.datediff(F.lit(latest), "_last").alias("recency_days"),
                      "frequency", "monetary")

    def score(df, name, order):
        ranked = positions(df, ["currency"], order + [F.asc("customer_id")], "_p", "_n")
        quintile = (F.floor(F.lit(5) * (F.col("_p") - 1) / F.col("_n")) + 1).cast("int")
        return ranked.withColumn(name, quintile).drop("_p", "_n")

    r = score(base, "r_score", [F.desc("recency_days")])
    f = score(base.select("customer_id", "currency", "frequency"), "f_score",
              [F.asc("frequency")]).drop("frequency")
    m = score(base.select("customer_id", "currency", "monetary"), "m_score",
              [F.asc("monetary")]).drop("monetary")
    keys = ["customer_id", "currency"]
    cond_f = [r[k].eqNullSafe(f[k]) for k in keys]
    rf = r.join(f, cond_f).select(r["*"], f["f_score"])
    cond_m = [rf[k].eqNullSafe(m[k]) for k in keys]
    out = rf.join(m, cond_m).select(rf["*"], m["m_score"])
    return out.select("customer_id", "currency", F.col("recency_days").cast("int"),
                      "frequency", "monetary", "r_score", "f_score", "m_score")
