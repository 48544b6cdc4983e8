"""Turning risk scores into binary high-risk labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores strictly above this value count as high risk.
HIGH_RISK_THRESHOLD = 0.7


def training_label(score: str | Column, threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """1 when the score is strictly above the threshold, else 0 (null gives 0)."""
    c = F.col(score) if isinstance(score, str) else score
    return F.when(c > F.lit(threshold), 1).otherwise(0).cast("int")


def threshold_label(score: str | Column, threshold: float = HIGH_RISK_THRESHOLD) -> Column:
    """1 above the threshold, 0 at or below it, null for a null score."""
    c = F.col(score) if isinstance(score, str) else score
    return (c > F.lit(threshold)).cast("int")
