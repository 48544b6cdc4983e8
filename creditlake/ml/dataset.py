"""The credit-risk training table and its reproducible train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.labels import training_label
from creditlake.functions.money import exact_sum

TRAINING_COLUMNS = [
    "customer_id", "gender", "age", "txn_count", "avg_txn_amount", "max_txn_amount",
    "risk_score", "risk_category", "risk_score_timestamp", "is_high_risk",
]


def transaction_features(transactions: DataFrame) -> DataFrame:
    """Per customer_id: txn_count, avg_txn_amount and max_txn_amount.

    The mean is an exact decimal sum over the count of non-null amounts,
    so it does not depend on partitioning.  Partial aggregation keeps a
    customer with a large share of all transactions from skewing the shuffle.
    """
    agg = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        exact_sum("amount").alias("_sum"),
        F.count("amount").alias("_n"),
        F.max("amount").alias("max_txn_amount"),
    )
    avg = F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
    return agg.select("customer_id", "txn_count", avg.alias("avg_txn_amount"), "max_txn_amount")


def training_dataset(customers: DataFrame, transactions: DataFrame, risks: DataFrame) -> DataFrame:
    """Customer versions with transaction features, paired with every scored risk row.

    Customers without transactions keep null features (not 0).  Each
    customer row pairs with every risk row of the same customer; rows
    without a score are dropped.  is_high_risk is 1 above 0.7.
    """
    feats = transaction_features(transactions)
    scored = risks.filter(F.col("risk_score").isNotNull()).select(
        "customer_id", "risk_score", "risk_category", "risk_score_timestamp"
    )
    # Every profile version pairs with every risk row of its customer.  Adaptive execution splits a
    # customer with very many of them, here even if the next join then needs a shuffle of its own.
    customers.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    paired = scored.join(customers.select("customer_id", "gender", "age"), "customer_id").join(feats, "customer_id", "left")
    return paired.withColumn("is_high_risk", training_label("risk_score")).select(*TRAINING_COLUMNS)


def split_column(key: str = "customer_id", seed: int = 42, test_size: float = 0.2) -> F.Column:
    """'test' or 'train' from a hash of the key, so a customer stays on one side.

    A row is 'test' when the first 8 hex digits of md5('<seed>:<key>') sort
    below ``test_size * 16**8``; null keys are 'train'.  The result does not
    depend on row order or partitioning.
    """
    cut = format(int(test_size * 16**8), "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))), 1, 8)
    return F.when(F.col(key).isNull(), F.lit("train")).when(digest < F.lit(cut), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "customer_id", seed: int = 42, test_size: float = 0.2) -> DataFrame:
    """``df`` plus a ``split`` column (see ``split_column``)."""
    return df.withColumn("split", split_column(key, seed, test_size))
