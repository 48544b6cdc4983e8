"""Cleaned snapshots of the incremental feeds, as batch frames.

The streaming loads (``creditlake.streaming.feeds``) maintain the cleaned
tables continuously.  Downstream batch jobs that need "the cleaned table
read as one snapshot" apply the very same rules to a snapshot of the raw
feed: with every row in one batch nothing is late, so the result is every
distinct version, exactly what the streaming table holds once caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake import schemas
from creditlake.operators import cleansing
from creditlake.operators.versions import latest_per_key
from creditlake.sources.files import read_table


def loan_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "loan_updates", schemas.LOAN_UPDATE)
    return cleansing.clean_loan_updates(raw)


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "customer_updates", schemas.CUSTOMER_UPDATE)
    return cleansing.clean_customer_updates(raw)


def transaction_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "transaction_updates", schemas.TRANSACTION_UPDATE)
    return cleansing.clean_transaction_updates(raw)


def risk_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_table(spark, source_dir, "risk_scores", schemas.RISK)
    return cleansing.clean_risk_updates(raw)


def current_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each transaction."""
    return latest_per_key(transaction_versions(spark, source_dir), ["transaction_id"], "last_updated_at")
