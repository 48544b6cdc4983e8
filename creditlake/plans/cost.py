"""Cost-monitoring jobs over the compute usage and table storage logs.

Each job reads the raw log folder (``source_dir``) and returns the report
or alert rows; ``as_of`` fixes "today" for alerts (default: now, UTC).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.operators import monitoring
from creditlake.operators.overlap import shared_time
from creditlake.sources.files import read_table


def _usage(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "billing_usage")


def daily_dbu_spike_alert(spark: SparkSession, source_dir: str, as_of=None, threshold: float = 100.0) -> DataFrame:
    """Today's total compute usage when it exceeds the threshold."""
    return monitoring.daily_spike_alert(_usage(spark, source_dir), as_of, threshold)


def user_dbu_alert(spark: SparkSession, source_dir: str, as_of=None, threshold: float = 50.0) -> DataFrame:
    """Users whose compute usage since midnight exceeds the per-user threshold."""
    return monitoring.user_usage_alert(_usage(spark, source_dir), as_of, threshold)


def dbu_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total compute usage per user, largest first."""
    return monitoring.usage_by_user(_usage(spark, source_dir))


def dbu_by_cluster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total compute usage per cluster name and type, largest first."""
    return monitoring.usage_by_cluster(_usage(spark, source_dir))


def dbu_over_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily compute usage, oldest day first."""
    return monitoring.usage_by_day(_usage(spark, source_dir))


def alert_rule_evaluation(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Both cost alert rules evaluated in one pass."""
    return monitoring.evaluate_alerts(_usage(spark, source_dir), as_of)


def largest_tables(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten largest tables by stored size in gigabytes."""
    return monitoring.largest_tables(read_table(spark, source_dir, "storage_metrics"), k)


def usage_cost_by_queried_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute usage charged to the tables that its user queried while it accrued.

    A usage record is divided among the queries that ran during it by the time they share.
    Usage without a query goes to the row without a table.
    """
    def span(start: str, end: str) -> list:
        return [F.unix_micros(start).alias("since"), F.unix_micros(end).alias("until")]

    records = _usage(spark, source_dir).dropDuplicates(["record_id"]).select(
        "record_id", "user_name", "dbu_usage", *span("usage_start_time", "usage_end_time"))
    queries = read_table(spark, source_dir, "query_history").select("query_id", "user_name", "object_name", *span("start_time", "end_time"))
    queried = shared_time(records.select("record_id", "user_name", "since", "until"), queries.withColumn("queried", F.lit(1)), "user_name", ["queried"])
    usage = records.join(queried.drop("user_name"), "record_id", "left")
    # What a record charges for each microsecond of each query that runs during it.
    charging = usage.filter("queried > 0").withColumn("dbu", F.col("dbu_usage") / F.col("queried")).withColumn("records", F.lit(1))
    charged = shared_time(queries, charging, "user_name", ["dbu", "records"]).filter("records > 0")
    unqueried = usage.filter("queried IS NULL OR queried = 0").select(F.lit(None).cast("string").alias("object_name"), F.col("dbu_usage").alias("dbu"))
    return charged.select("object_name", "query_id", "dbu").unionByName(unqueried, allowMissingColumns=True).groupBy("object_name").agg(
        F.count("query_id").alias("query_count"), F.sum("dbu").alias("total_dbu"))


# Reference SQL (DuckDB dialect) stating what each report returns, over the
# raw tables registered as views under their own names.
USAGE_BY_USER_SQL = """
SELECT user_name, CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS total_dbu
FROM billing_usage GROUP BY user_name ORDER BY total_dbu DESC
"""

USAGE_BY_CLUSTER_SQL = """
SELECT cluster_name, cluster_type,
       CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS total_dbu
FROM billing_usage GROUP BY cluster_name, cluster_type ORDER BY total_dbu DESC
"""

USAGE_BY_DAY_SQL = """
SELECT CAST(date_trunc('day', usage_start_time AT TIME ZONE 'UTC') AS TIMESTAMP) AS usage_date,
       CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS daily_dbu
FROM billing_usage GROUP BY 1 ORDER BY 1
"""

DAILY_SPIKE_SQL = """
SELECT CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS check_date,
       CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS dbu_today
FROM billing_usage
WHERE usage_start_time >= CAST(CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
HAVING count(*) > 0 AND round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) > 100
"""

USER_ALERT_SQL = """
SELECT user_name, CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS total_dbu
FROM billing_usage
WHERE usage_start_time >= CAST(CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY user_name
HAVING round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) > 50
"""

ALERT_RULES_SQL = """
WITH today AS (
  SELECT * FROM billing_usage
  WHERE usage_start_time >= CAST(CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC'
), users AS (
  SELECT user_name FROM today GROUP BY user_name
  HAVING round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) > 50
), spike AS (
  SELECT coalesce(CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE), 0.0) AS v FROM today
)
SELECT 'daily_dbu_spike' AS rule, v AS observed, v > 100 AS fired FROM spike
UNION ALL
SELECT 'user_dbu_over_50', CAST(count(*) AS DOUBLE), count(*) > 0 FROM users
"""

LARGEST_TABLES_SQL = """
SELECT catalog_name, schema_name, table_name,
       ((total_size_bytes + 5000000) // 10000000) / 100e0 AS size_gb
FROM storage_metrics
ORDER BY size_gb DESC NULLS LAST, catalog_name, schema_name, table_name
LIMIT 10
"""

# Pairs every usage record with the queries that ran during it.
USAGE_BY_QUERIED_TABLE_SQL = """
WITH r AS (SELECT DISTINCT ON (record_id) * FROM billing_usage),
p AS (
  SELECT r.record_id, r.dbu_usage, q.query_id, q.object_name,
         epoch_us(least(q.end_time, r.usage_end_time)) - epoch_us(greatest(q.start_time, r.usage_start_time)) AS shared
  FROM r JOIN query_history q ON q.user_name = r.user_name AND q.start_time < r.usage_end_time AND r.usage_start_time < q.end_time
  WHERE least(q.end_time, r.usage_end_time) > greatest(q.start_time, r.usage_start_time)),
parts AS (
  SELECT object_name, query_id, dbu_usage * shared / sum(shared) OVER (PARTITION BY record_id) AS dbu FROM p
  UNION ALL
  SELECT NULL, NULL, dbu_usage FROM r WHERE record_id NOT IN (SELECT record_id FROM p))
SELECT object_name, count(DISTINCT query_id) AS query_count, sum(dbu) AS total_dbu FROM parts GROUP BY object_name
"""
