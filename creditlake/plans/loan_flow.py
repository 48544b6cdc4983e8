"""How loan applications move through their statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.operators.quantiles import exact_quantiles, same_keys
from creditlake.sources.files import read_table

_HOUR = 3_600_000_000


def status_stays(updates: DataFrame) -> DataFrame:
    """(application_id, loan_type, status, next_status, micros): each time that an application stayed in one status.

    Versions that repeat the status belong to the same stay.  The last stay of an
    application has no next status and no duration yet.
    """
    known = updates.filter("application_id IS NOT NULL AND last_updated_at IS NOT NULL AND application_status IS NOT NULL")
    # The last to land counts among versions of the same time; the rest of the order only makes ties repeatable.
    version = F.max(F.struct("landed_at", F.lower(F.trim("application_status")).alias("status"), "loan_type"))
    versions = known.groupBy("application_id", F.unix_micros("last_updated_at").alias("at")).agg(version.alias("v")).select("application_id", "at", "v.*")
    history = Window.partitionBy("application_id").orderBy("at")
    starts = versions.withColumn("before", F.lag("status").over(history)).filter("before IS NULL OR before <> status")
    return starts.select(
        "application_id", "loan_type", "status", F.lead("status").over(history).alias("next_status"),
        (F.lead("at").over(history) - F.col("at")).alias("micros"),
    )


def loan_processing_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loan type, how long applications stay in each status before they move on to the next."""
    keys = ["loan_type", "status", "next_status"]
    # Each stay is counted by its duration; null is the duration of those that last.
    stays = status_stays(read_table(spark, source_dir, "loan_updates"))
    quantiles = exact_quantiles(stays, keys, "micros", {"median": 50, "p90": 90}, width=_HOUR)
    counts = stays.groupBy(*keys).agg(F.count(F.lit(1)).alias("stays"))
    return counts.alias("s").join(quantiles.alias("q"), same_keys(keys, "s", "q"), "left").select(
        "s.*", (F.col("median") / _HOUR).alias("median_hours"), (F.col("p90") / _HOUR).alias("p90_hours"))


# Reference SQL (DuckDB dialect): the same with one sort per group.
LOAN_PROCESSING_TIMES_SQL = """
WITH v AS (
  SELECT application_id, last_updated_at AS since, lower(trim(application_status)) AS status, loan_type FROM loan_updates
  WHERE application_id IS NOT NULL AND last_updated_at IS NOT NULL AND application_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, last_updated_at
                             ORDER BY landed_at DESC, status DESC, loan_type DESC NULLS LAST) = 1),
s AS (SELECT * FROM v QUALIFY coalesce(lag(status) OVER (PARTITION BY application_id ORDER BY since) <> status, true)),
d AS (SELECT loan_type, status, lead(status) OVER w AS next_status, epoch_us(lead(since) OVER w) - epoch_us(since) AS micros
      FROM s WINDOW w AS (PARTITION BY application_id ORDER BY since))
SELECT loan_type, status, next_status, count(*) AS stays, quantile_disc(micros, 0.5) / 3.6e9 AS median_hours,
       quantile_disc(micros, 0.9) / 3.6e9 AS p90_hours
FROM d GROUP BY ALL
"""
