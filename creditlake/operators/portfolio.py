"""Loan pipeline reporting over the current state of each application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.money import exact_sum, round_half_up


def loan_pipeline_summary(current_loans: DataFrame) -> DataFrame:
    """Applications and amounts per loan type and current status.

    Status is compared after trimming and lower-casing (the feed mixes
    cases); a missing status or type is reported as 'unknown'.  Amounts are
    exact sums of the non-null loan amounts, rounded half-up to cents.
    """
    status = F.coalesce(F.lower(F.trim("application_status")), F.lit("unknown"))
    loan_type = F.coalesce(F.col("loan_type"), F.lit("unknown"))
    agg = current_loans.groupBy(loan_type.alias("loan_type"), status.alias("application_status")).agg(
        F.count(F.lit(1)).alias("applications"),
        exact_sum("loan_amount").alias("_total"),
        F.count("loan_amount").alias("_with_amount"),
    )
    return agg.select(
        "loan_type",
        "application_status",
        "applications",
        round_half_up(F.col("_total")).alias("total_amount"),
        round_half_up(F.col("_total") / F.col("_with_amount")).alias("avg_amount"),
    ).orderBy("loan_type", "application_status")
