"""What became of the rows that a feed delivered: rejected, repeated, late or new."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.functions.time import utc_day

LATE_AFTER_MICROS = 86_400_000_000


@dataclass(frozen=True)
class FeedRules:
    """Which columns of a feed tell its key, version and arrival, and which amount must be above zero."""

    name: str
    key: str
    version: str
    arrival: str
    positive: str | None = None

    def reason(self) -> Column:
        """Why a row is rejected; null for a valid one."""
        reason = F.when(F.col(self.key).isNull(), F.lit(f"no {self.key}"))
        if self.positive:
            reason = reason.when(F.coalesce(F.col(self.positive) <= 0, F.lit(True)), F.lit(f"{self.positive} is not above 0"))
        return reason


def daily_quality(rows: DataFrame, rules: FeedRules) -> DataFrame:
    """One row per UTC day of arrival, whose rejected, new and repeated rows add up to the landed ones.

    A version is new on the day of its first valid row.  Only one row per version and
    map task is shuffled, and a version without a time is one version.
    """
    day = utc_day(rules.arrival).alias("arrival_day")
    valid, micros = rules.reason().isNull(), F.unix_micros(rules.arrival) - F.unix_micros(rules.version)
    landed = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid & (micros > LATE_AFTER_MICROS)).alias("late_rows"),
    )
    first = rows.filter(valid).groupBy(rules.key, rules.version).agg(F.min(utc_day(rules.arrival)).alias("arrival_day"))
    new = first.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("new_versions"))
    versions = F.coalesce("new_versions", F.lit(0))
    return landed.join(new, "arrival_day", "left").select(
        F.lit(rules.name).alias("feed"), "arrival_day", "landed_rows", "rejected_rows", versions.alias("new_versions"),
        (F.col("landed_rows") - F.col("rejected_rows") - versions).alias("repeated_rows"), "late_rows")


def rejected_rows(rows: DataFrame, rules: FeedRules) -> DataFrame:
    """(feed, reason, arrived_at, row): each rejected row as JSON text that keeps nulls and microseconds."""
    text = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return rows.select(F.lit(rules.name).alias("feed"), rules.reason().alias("reason"),
                       F.col(rules.arrival).alias("arrived_at"), text.alias("row")).filter("reason IS NOT NULL")
