"""Validation rules for raw feeds.

Each rule is a ``DataFrame -> DataFrame`` function that works unchanged on
batch and streaming input, so one definition serves the backfill and the
incremental load.  Rules drop failing rows silently, as a raw-to-clean
layer does; the raw tables keep every row for inspection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Loan statuses accepted by the historic load (case and spaces matter).
LOAN_STATUSES = ["approved", "pending", "rejected"]
# Transaction statuses accepted by the historic replay (case matters).
TRANSACTION_STATUSES = ["completed", "pending", "failed"]

DEFAULT_LATENESS = "1 day"


def require_not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Keep rows where every named column is non-null."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def require_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is greater than zero (null, zero and negatives fail)."""
    return df.filter(F.col(col) > 0)


def require_in(df: DataFrame, col: str, allowed: list[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed`` (null fails)."""
    return df.filter(F.col(col).isin(list(allowed)))


def dedup_versions(
    df: DataFrame, keys: list[str], event_time: str, delay: str = DEFAULT_LATENESS
) -> DataFrame:
    """One row per distinct (keys, event_time) version.

    On a stream, the watermark drops rows whose event time is at or behind
    the largest event time of earlier micro-batches minus ``delay``, and lets
    the dedup state of old versions be evicted.  On a batch frame the
    watermark has no effect and every distinct version is kept.  Rows with
    a null event time form one version per key.
    """
    return df.withWatermark(event_time, delay).dropDuplicates(list(keys) + [event_time])


def clean_loan_applications(df: DataFrame) -> DataFrame:
    """Historic loans: one row per application_id, then valid amount and status.

    The dedup runs first, so an application whose surviving row is invalid
    disappears even when another of its rows was valid.
    """
    deduped = df.dropDuplicates(["application_id"])
    return require_in(require_positive(deduped, "loan_amount"), "status", LOAN_STATUSES)


def clean_customer_profiles(df: DataFrame) -> DataFrame:
    """Historic customers: non-null customer_id, one row per id; soft deletes stay."""
    return require_not_null(df, "customer_id").dropDuplicates(["customer_id"])


def clean_transaction_replay(df: DataFrame) -> DataFrame:
    """Replayed transactions: valid amount and status first, then one row per id.

    No watermark is used: a transaction id is remembered for the whole
    replay, so the dedup state grows with the number of distinct ids.
    """
    valid = require_in(require_positive(df, "amount"), "status", TRANSACTION_STATUSES)
    return valid.dropDuplicates(["transaction_id"])


def clean_loan_updates(df: DataFrame, delay: str = DEFAULT_LATENESS) -> DataFrame:
    """Loan change feed: non-null application_id, each version once."""
    return dedup_versions(
        require_not_null(df, "application_id"), ["application_id"], "last_updated_at", delay
    )


def clean_customer_updates(df: DataFrame, delay: str = DEFAULT_LATENESS) -> DataFrame:
    """Customer profile feed: non-null customer_id, each version once."""
    return dedup_versions(
        require_not_null(df, "customer_id"), ["customer_id"], "last_updated_at", delay
    )


def clean_transaction_updates(df: DataFrame, delay: str = DEFAULT_LATENESS) -> DataFrame:
    """Transaction feed: non-null id and positive amount, each version once."""
    valid = require_positive(require_not_null(df, "transaction_id"), "amount")
    return dedup_versions(valid, ["transaction_id"], "last_updated_at", delay)


def clean_risk_updates(df: DataFrame, delay: str = DEFAULT_LATENESS) -> DataFrame:
    """Risk feed: non-null customer_id, each (customer, score time) once."""
    return dedup_versions(
        require_not_null(df, "customer_id"), ["customer_id"], "risk_score_timestamp", delay
    )
