"""The scheduled refresh: raw feeds to cleaned, current-state and gold tables.

``refresh`` is what a scheduler runs periodically against one persistent
lake.  Every step resumes where the previous run stopped:

1. incremental loads append newly landed rows to the raw and cleaned tables
   (stream checkpoints);
2. current-state tables merge the newly cleaned versions (stream checkpoints);
3. the gold CLV table is recomputed from all cleaned transactions;
4. the training table is rebuilt, every row is scored with the model staged
   as Production, and the predictions table is replaced and clustered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.ml import dataset, scoring
from creditlake.operators import segments
from creditlake.plans import clv, modelling
from creditlake.sources import risk_pulls
from creditlake.sources.files import read_table, table_path
from creditlake.streaming import feeds
from creditlake.streaming.current_state import maintain_latest

CURRENT_STATE = [
    (feeds.CUSTOMERS, "gold.customer_profiles", ["customer_id"], "last_updated_at"),
    (feeds.LOANS, "gold.loan_status", ["application_id"], "last_updated_at"),
    (feeds.TRANSACTIONS, "gold.transaction_state", ["transaction_id"], "last_updated_at"),
    (feeds.RISK, "gold.customer_risk_scores", ["customer_id"], "risk_score_timestamp"),
]


def refresh(spark: SparkSession, source_dir: str, lake_root: str) -> dict[str, DataFrame]:
    """Run one refresh of every table into the lake at ``lake_root``; returns them by name."""
    lake = Lake(spark, lake_root)
    cleaned = {}
    for feed in (feeds.LOANS, feeds.CUSTOMERS, feeds.TRANSACTIONS):
        cleaned[feed.name] = feeds.load_feed(spark, lake, feed, table_path(source_dir, feed.name), fmt="parquet")
    records = read_table(spark, source_dir, "risk_scores", schemas.with_fields(schemas.RISK, *schemas.PULL))
    risk_pulls.land_pulls(spark, records, lake.landing("risk"), lake.state("risk_cursor"))
    cleaned[feeds.RISK.name] = feeds.load_feed(spark, lake, feeds.RISK, lake.landing("risk"), fmt="json")

    tables = {}
    for feed, table, keys, ts_col in CURRENT_STATE:
        tables[table] = maintain_latest(lake, feed, table, keys, ts_col)

    transactions = cleaned[feeds.TRANSACTIONS.name]
    tables[clv.CLV_TABLE] = lake.replace(
        segments.clv_segments(transactions), clv.CLV_TABLE, comment=clv.CLV_COMMENT
    )
    lake.publish(clv.CLV_TABLE)
    training = lake.replace(
        dataset.training_dataset(cleaned[feeds.CUSTOMERS.name], transactions, cleaned[feeds.RISK.name]),
        modelling.TRAINING_TABLE,
    )
    tables[modelling.TRAINING_TABLE] = training
    model = modelling.production_model(spark, source_dir)
    lake.replace(scoring.score(training, model), modelling.PREDICTIONS_TABLE)
    tables[modelling.PREDICTIONS_TABLE] = modelling.cluster_predictions(lake)
    return tables
