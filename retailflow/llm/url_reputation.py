"""Judge web addresses by rules and by the reputation of their hosts.

A host's share of good pages is estimated by empirical Bayes. Labelled pages are
counted by suffix, registered domain and host. Each level's estimate is the prior
of the next one: a beta distribution whose mean is the estimate of the level above
and whose strength comes from how much the shares at that level really differ. A
host with few labelled pages stays close to its domain, one without any takes the
domain's estimate, and a domain without any that of its suffix.

A page without a rule is blocked if the upper bound of its host's share of good
pages is below the share asked for, so doubt counts for the host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.session import checkpoint_dir

MIN_GOOD_SHARE = 0.5
DEVIATIONS = 1.645  # one-sided bound of 95%
WEAKEST, STRONGEST = 2.0, 1000.0  # limits of a prior's strength, in pages
LEVELS = ("suffix", "domain", "host")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, ``host/path``) that fits, as a struct; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    longest = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    fits = []
    for verdict, rule in longest:
        name, slash, start = rule.partition("/")
        here = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append(F.when(here & F.startswith(path, F.lit(slash + start)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def reputations(hosts: DataFrame) -> DataFrame:
    """Add the posterior ``mean`` and ``pages`` (its weight) to each host.

    ``hosts`` has one row for each ``host`` with its number of labelled pages and
    of good ones, both 0 if it has none.
    """
    counts = hosts.withColumn("suffix", _last_labels(F.col("host"), 1)).withColumn("domain", _last_labels(F.col("host"), 2))
    good, labelled = F.sum("good"), F.sum("labelled")
    overall = counts.agg(((good + 1) / (labelled + 2)).alias("above"))
    known = overall.select("above", F.lit(None).cast("string").alias("up"))
    for level, up in zip(LEVELS, (None, "suffix", "domain")):
        keys = [level, up] if up else [level]
        shares = counts.groupBy(*keys).agg(good.alias("good"), labelled.alias("labelled"))
        joined = shares.crossJoin(F.broadcast(overall)) if up is None else shares.join(
            known.select(F.col("up").alias(up), "above"), up)
        # How far shares lie from the estimate above them, beyond what chance alone gives.
        chance = F.col("above") * (1 - F.col("above"))
        apart = F.pow(F.col("good") - F.col("labelled") * F.col("above"), 2) - F.col("labelled") * chance
        pairs = F.col("labelled") * (F.col("labelled") - 1)
        strength = joined.agg((F.sum(chance * pairs) / F.sum(apart)).alias("ratio"), F.sum(apart).alias("apart")).select(
            F.when(F.col("apart") > 0, F.greatest(F.lit(WEAKEST), F.least(F.lit(STRONGEST), F.col("ratio") - 1)))
            .otherwise(STRONGEST).alias("strength"))
        # One row, whatever the data: the strength of this level's prior.
        posterior = joined.crossJoin(F.broadcast(strength)).withColumn("pages", F.col("strength") + F.col("labelled"))
        known = posterior.select(F.col(level).alias("up"), "pages", (
            (F.col("strength") * F.col("above") + F.col("good")) / F.col("pages")).alias("above")).checkpoint()
    return known.select(F.col("up").alias("host"), F.col("above").alias("mean"), "pages")


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = (),
          min_good_share: float = MIN_GOOD_SHARE) -> DataFrame:
    """``(page_id, host, path, rule, verdict, good_share, upper_bound)`` of every page.

    ``outcomes`` has ``(page_id, good)`` for some pages; a null ``good`` counts as
    no label and repeated labels of a page as one, the worst. A null address or
    one without ``://`` has an empty host and path, which is a host like any other.
    """
    checkpoint_dir(pages.sparkSession)
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labels = outcomes.where(F.col("good").isNotNull()).groupBy("page_id").agg(F.min(F.col("good").cast("int")).alias("good"))
    hosts = parts.join(labels, "page_id", "left").groupBy("host").agg(
        F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("good").alias("labelled")).checkpoint()
    mean = F.col("mean")
    bound = F.least(F.lit(1.0), mean + DEVIATIONS * F.sqrt(mean * (1 - mean) / (F.col("pages") + 1)))
    # Reputations come from a checkpoint, so Spark may split a host that holds a large share of the pages.
    judged = parts.join(reputations(hosts), "host").withColumn("upper_bound", bound)
    rule = rule_of(F.col("host"), F.col("path"), rules)
    return judged.withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", F.when(F.col("upper_bound") < min_good_share, "block").otherwise("allow")).alias("verdict"),
        mean.alias("good_share"), "upper_bound")
