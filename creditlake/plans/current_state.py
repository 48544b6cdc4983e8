"""Current-state tables kept by merging each feed's newest versions.

A merge takes the union of the stored table and the new cleaned rows and
keeps the newest version per key (see ``operators.versions``), then
replaces the stored table.  Re-applying input, or applying it in pieces in
any order, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.lake import Lake
from creditlake.operators.portfolio import loan_pipeline_summary as summarise
from creditlake.operators.versions import latest_per_key, upsert_latest
from creditlake.plans import feeds


def merge_latest(lake: Lake, table: str, updates: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Merge ``updates`` into the current-state ``table`` and return the new table."""
    current = lake.read(table) if lake.current_path(table) else None
    return lake.replace(upsert_latest(current, updates, keys, ts_col), table)


def latest_customer_profile(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Newest profile version per customer."""
    lake = Lake.at(spark, lake_root, "customer-state")
    return merge_latest(lake, "gold.customer_profiles", feeds.customer_versions(spark, source_dir),
                        ["customer_id"], "last_updated_at")


def latest_loan_status(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Newest version per loan application."""
    lake = Lake.at(spark, lake_root, "loan-state")
    return merge_latest(lake, "gold.loan_status", feeds.loan_versions(spark, source_dir),
                        ["application_id"], "last_updated_at")


def latest_transaction_state(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Newest version per transaction."""
    lake = Lake.at(spark, lake_root, "transaction-state")
    return merge_latest(lake, "gold.transaction_state", feeds.transaction_versions(spark, source_dir),
                        ["transaction_id"], "last_updated_at")


def latest_customer_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Most recent risk observation per customer."""
    lake = Lake.at(spark, lake_root, "risk-state")
    return merge_latest(lake, "gold.customer_risk_scores", feeds.risk_versions(spark, source_dir),
                        ["customer_id"], "risk_score_timestamp")


def loan_pipeline_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications and amounts per loan type and current status, for the lending dashboard."""
    current = latest_per_key(feeds.loan_versions(spark, source_dir), ["application_id"], "last_updated_at")
    return summarise(current)


# Reference SQL (DuckDB dialect) for the current-state tables.
LATEST_LOAN_STATUS_SQL = """
SELECT application_id, customer_id, loan_amount, loan_type, application_status, last_updated_at, created_at
FROM loan_updates WHERE application_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY last_updated_at DESC NULLS LAST) = 1
"""

LATEST_TRANSACTION_STATE_SQL = """
SELECT transaction_id, customer_id, amount, currency, "timestamp", status, last_updated_at
FROM transaction_updates WHERE transaction_id IS NOT NULL AND amount > 0
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_at DESC NULLS LAST) = 1
"""

LATEST_CUSTOMER_RISK_SQL = """
SELECT customer_id, risk_score, risk_category, risk_score_timestamp
FROM risk_scores WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY risk_score_timestamp DESC NULLS LAST) = 1
"""

LATEST_CUSTOMER_PROFILE_SQL = """
SELECT customer_id, first_name, last_name, email, phone_number, address, date_of_birth,
       created_at, last_updated_at, gender, age
FROM customer_updates WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated_at DESC NULLS LAST) = 1
"""

LOAN_PIPELINE_SUMMARY_SQL = """
WITH cur AS (
  SELECT * FROM loan_updates WHERE application_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY last_updated_at DESC NULLS LAST) = 1
)
SELECT coalesce(loan_type, 'unknown') AS loan_type,
       coalesce(lower(trim(application_status)), 'unknown') AS application_status,
       count(*) AS applications,
       CAST(round(sum(CAST(loan_amount AS DECIMAL(38,8))), 2) AS DOUBLE) AS total_amount,
       CAST(round(CAST(sum(CAST(loan_amount AS DECIMAL(38,8))) / count(loan_amount) AS DECIMAL(38,8)), 2) AS DOUBLE) AS avg_amount
FROM cur GROUP BY 1, 2 ORDER BY 1, 2
"""
