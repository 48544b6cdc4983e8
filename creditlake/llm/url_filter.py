"""Judge every capture of a page by the block lists as they stood when it was fetched.

List entries are dated: a domain is added on one day and may be removed on
another.  They become intervals of validity, and an as-of join gives each
capture the interval that holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.shared import stored


def host_of(url: Column) -> Column:
    """The lower-case host of an http(s) URL, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Dated entries (domain, changed_at, listed) as intervals (domain, since, until) in which a domain is listed.

    ``listed`` is false for a removal.  Of entries for one moment, a removal
    loses to an addition.  ``until`` is null while an interval is open; entries
    without a domain or date are ignored.
    """
    clean = (
        entries.select(F.lower(F.trim("domain")).alias("domain"), "changed_at", "listed")
        .filter("domain <> '' AND changed_at IS NOT NULL AND listed IS NOT NULL")
        .groupBy("domain", "changed_at").agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("domain").orderBy("changed_at")
    changes = clean.withColumn("before", F.lag("listed", 1, False).over(history)).filter("listed <> before")
    return changes.withColumn("until", F.lead("changed_at").over(history)).filter("listed").select(
        "domain", F.col("changed_at").alias("since"), "until"
    )


def host_intervals(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Disjoint intervals (host, since, until) in which a host, or any domain above it, is listed."""
    labels = F.split("host", r"\.")
    above = hosts.select(
        "host",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"),
    )
    end = F.coalesce("until", F.lit("9999-12-31").cast("timestamp"))
    listed = above.join(intervals, "domain").select("host", "since", end.alias("until"))
    ordered = Window.partitionBy("host").orderBy("since", "until")
    reach = F.max("until").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = listed.withColumn("opens", (reach.isNull() | (F.col("since") > reach)).cast("int"))
    return (
        opened.withColumn("island", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("host", "island").agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("island")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with ``host``, ``blocked`` and ``listed_since``.

    A capture is blocked if its host or a domain above it was listed at
    ``fetched_at``: from the moment of the addition to just before the removal.
    Captures without a host or fetch time are not blocked.  Repeated captures
    stay repeated.
    """
    hosted = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    hosts = hosted.filter("host IS NOT NULL").select("host").distinct()
    # Stored, so that the planner sees the size: a small list is broadcast and a large one shuffled.
    listed = stored(host_intervals(hosts, validity(entries)), "intervals").withColumnRenamed("host", "listed_host")
    active = (
        (F.col("host") == F.col("listed_host"))
        & (F.col("fetched_at") >= F.col("since"))
        & (F.col("fetched_at") < F.col("until"))
    )
    return hosted.join(listed, active, "left").select(
        "page_id", "url", "fetched_at", "host", F.col("since").isNotNull().alias("blocked"), F.col("since").alias("listed_since")
    )
