"""Which record versions a daily load leaves out because they arrive too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.functions.time import utc_day
from creditlake.operators.feed_quality import LATE_AFTER_MICROS, FeedRules


def dropped_versions(rows: DataFrame, rules: FeedRules) -> DataFrame:
    """(record_id, version_time, first_arrival) of each version that loads of one UTC day each leave out.

    A load forgets versions that are a day or more older than the newest one of the days
    before it.  Versions without a time are never left out.
    """
    valid = rows.filter(rules.reason().isNull() & F.col(rules.version).isNotNull())
    versions = valid.groupBy(F.col(rules.key).alias("record_id"), F.col(rules.version).alias("version_time")).agg(
        F.min(rules.arrival).alias("first_arrival")).withColumn("day", utc_day("first_arrival"))
    # The newest version that a day brings is among those that arrive on it for the first time, or came earlier.
    newest = F.max("newest").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    before = versions.groupBy("day").agg(F.max(F.unix_micros("version_time")).alias("newest")).select("day", newest.alias("newest"))
    late = F.unix_micros("version_time") <= F.col("newest") - LATE_AFTER_MICROS
    return versions.join(before, "day").filter(late).select("record_id", "version_time", "first_arrival")
