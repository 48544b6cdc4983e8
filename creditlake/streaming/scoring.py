"""Near real-time credit-risk scoring of customers as their data changes.

The cleaned profile, transaction and risk tables are read as one stream of
customer events.  A stateful aggregation keeps what the model needs about
each customer, and every micro-batch scores the customers that it touched:
a new transaction is enough, and no batch reads the history again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.money import exact_sum
from creditlake.lake import Lake, path_exists
from creditlake.ml.scoring import score
from creditlake.streaming import feeds

SCORES_TABLE = "gold.streaming_risk_predictions"

_PROFILE = "struct<last_updated_at: timestamp, gender: string, age: int>"
_RISK = "struct<risk_score_timestamp: timestamp, risk_score: double, risk_category: string>"


def customer_events(profiles: DataFrame, transactions: DataFrame, risks: DataFrame) -> DataFrame:
    """(customer_id, amount, profile, risk): one row per event, with only its own part filled."""
    none = {"amount": "double", "profile": _PROFILE, "risk": _RISK}

    def events(feed: DataFrame, part: str, value: F.Column) -> DataFrame:
        columns = [(value if c == part else F.lit(None)).cast(kind).alias(c) for c, kind in none.items()]
        return feed.filter("customer_id IS NOT NULL").select("customer_id", *columns)

    return (
        events(profiles, "profile", F.struct("last_updated_at", "gender", "age"))
        .union(events(transactions, "amount", F.col("amount")))
        .union(events(risks.filter("risk_score IS NOT NULL"), "risk",
                      F.struct("risk_score_timestamp", "risk_score", "risk_category")))
    )


def customer_state(events: DataFrame) -> DataFrame:
    """Per customer: the newest profile and risk observation, and the transaction features of the training table."""
    state = events.groupBy("customer_id").agg(
        F.max("profile").alias("profile"), F.max("risk").alias("risk"),
        F.count("amount").alias("txn_count"), exact_sum("amount").alias("total"), F.max("amount").alias("max_txn_amount"),
    )
    average = F.when(F.col("txn_count") > 0, F.col("total").cast("double") / F.col("txn_count"))
    return state.select(
        "customer_id", "profile.gender", "profile.age", "txn_count", average.alias("avg_txn_amount"), "max_txn_amount",
        "risk.risk_score", "risk.risk_category", "risk.risk_score_timestamp",
        F.col("profile").isNotNull().alias("known"),
    )


def score_changed_customers(lake: Lake, model: PipelineModel) -> DataFrame:
    """Score customers changed since the last call; return every score so far.

    ``scored_batch`` grows with time, so a customer's current score is the one
    with the highest.  Customers are scored once they have a profile, whether
    or not they have transactions or a risk observation.  Each batch writes to
    its own folder, so a retried batch replaces its rows.
    """
    feeds.prefer_disk_backed_state(lake.spark)
    path = lake.append_path(SCORES_TABLE)
    streams = [lake.stream(feed.clean_table, feed.schema) for feed in (feeds.CUSTOMERS, feeds.TRANSACTIONS, feeds.RISK)]

    def score_batch(changed: DataFrame, batch_id: int) -> None:
        scored = score(changed.filter("known").drop("known"), model)
        scored.withColumn("scored_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    query = (
        customer_state(customer_events(*streams))
        .writeStream.outputMode("update")
        .foreachBatch(score_batch)
        .option("checkpointLocation", lake.checkpoint(f"{SCORES_TABLE}.customers"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(lake.spark, path):
        return lake.spark.createDataFrame([], "customer_id string")
    return lake.spark.read.parquet(path).drop("batch")
