"""Customer lifetime value (CLV) metrics and revenue segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.money import exact_sum
from creditlake.operators.tiles import global_ntile

SEGMENT_NAMES = {1: "High", 2: "Medium"}  # any other tile is "Low"
QUANTILE_ACCURACY = 10_000  # rank error at most N / 10,000


def clv_metrics(transactions: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Per customer_id (null is one group): count, revenue, average and latest time.

    Revenue is an exact decimal sum of ``amount`` (currencies are added as
    plain numbers); the average is that sum over the row count.  The
    aggregation is partial before the shuffle, so a customer holding a
    large share of all transactions still ships one row per map task.
    """
    agg = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        exact_sum("amount").alias("_revenue"),
        F.max(ts_col).alias("last_transaction_ts"),
    )
    return agg.select(
        "customer_id",
        "total_transactions",
        F.col("_revenue").cast("double").alias("total_revenue"),
        (F.col("_revenue").cast("double") / F.col("total_transactions")).alias("avg_transaction_value"),
        "last_transaction_ts",
    )


def segment_name(tile) -> F.Column:
    return F.when(tile == 1, F.lit(SEGMENT_NAMES[1])).when(tile == 2, F.lit(SEGMENT_NAMES[2])).otherwise(F.lit("Low"))


def clv_segments(transactions: DataFrame, ts_col: str = "timestamp", partitions: int | None = None) -> DataFrame:
    """CLV metrics plus segment_rank (equal-count revenue tertile) and cltv_segment.

    Tile 1 holds the highest revenues.  Ties in revenue are broken by
    customer_id, so the cut is reproducible.
    """
    metrics = clv_metrics(transactions, ts_col)
    tiled = global_ntile(
        metrics,
        3,
        [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_first()],
        name="segment_rank",
        partitions=partitions,
    )
    return tiled.select(
        "customer_id", "total_transactions", "total_revenue", "avg_transaction_value",
        "last_transaction_ts", "segment_rank", segment_name(F.col("segment_rank")).alias("cltv_segment"),
    )


def clv_percentile_segments(transactions: DataFrame, ts_col: str = "timestamp", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """CLV metrics segmented at approximate revenue tertiles, without a global sort.

    The 1/3 and 2/3 quantiles come from one mergeable quantile sketch
    (rank error at most N / accuracy) computed as a scalar subquery; every
    customer is then labelled against the two cutoffs in place.
    """
    metrics = clv_metrics(transactions, ts_col)
    cuts = metrics.select(
        F.percentile_approx("total_revenue", [1.0 / 3.0, 2.0 / 3.0], accuracy).alias("q")
    ).scalar()
    q_low, q_high = cuts[0], cuts[1]
    return metrics.select(
        "*",
        q_low.alias("q_low"),
        q_high.alias("q_high"),
    ).withColumn(
        "cltv_segment",
        F.when(F.col("total_revenue") > F.col("q_high"), "High")
        .when(F.col("total_revenue") > F.col("q_low"), "Medium")
        .otherwise("Low"),
    )
