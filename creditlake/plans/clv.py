"""Customer lifetime value jobs: the gold segment table and the 360 view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake.lake import Lake
from creditlake.operators import segments
from creditlake.operators.versions import latest_per_key
from creditlake.plans import feeds

CLV_TABLE = "gold.customer_clv_segment"
CLV_COMMENT = "Customer lifetime value segmented into equal-count revenue tertiles"


def clv_segments(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Recompute the gold CLV segment table from every cleaned transaction version.

    The table is fully recomputed and replaced on each refresh and can
    be queried by its name; the returned frame is the stored table.
    """
    lake = Lake.at(spark, lake_root, "clv")
    result = segments.clv_segments(feeds.transaction_versions(spark, source_dir))
    lake.replace(result, CLV_TABLE, comment=CLV_COMMENT)
    lake.publish(CLV_TABLE)
    return lake.read(CLV_TABLE)


def clv_segments_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """CLV segments counting only the latest version of each transaction."""
    return segments.clv_segments(feeds.current_transactions(spark, source_dir))


def clv_percentile_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """CLV segments at approximate revenue tertiles (no global sort)."""
    return segments.clv_percentile_segments(feeds.transaction_versions(spark, source_dir))


def customer_360_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current customer profile with CLV metrics and latest risk."""
    profiles = latest_per_key(feeds.customer_versions(spark, source_dir), ["customer_id"], "last_updated_at")
    clv = segments.clv_segments(feeds.transaction_versions(spark, source_dir)).select(
        "customer_id", "total_transactions", "total_revenue", "cltv_segment"
    )
    risk = latest_per_key(feeds.risk_versions(spark, source_dir), ["customer_id"], "risk_score_timestamp").select(
        "customer_id", "risk_score", "risk_category", "risk_score_timestamp"
    )
    return (
        profiles.select("customer_id", "first_name", "last_name", "email")
        .join(clv, "customer_id", "left")
        .join(risk, "customer_id", "left")
        .select(
            "customer_id", "first_name", "last_name", "email", "total_transactions",
            "total_revenue", "cltv_segment", "risk_score", "risk_category", "risk_score_timestamp",
        )
    )



# Reference SQL (DuckDB dialect): the cleaned transaction versions, their
# CLV metrics and exact tertiles with the same revenue tie-break.
_CLEAN_TRANSACTIONS_SQL = """
  SELECT DISTINCT ON (transaction_id, last_updated_at) *
  FROM transaction_updates
  WHERE transaction_id IS NOT NULL AND amount > 0
"""

CLV_SEGMENTS_SQL = f"""
WITH tx AS ({_CLEAN_TRANSACTIONS_SQL}),
cltv AS (
  SELECT customer_id, count(*) AS total_transactions,
         CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) AS total_revenue,
         CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) / count(*) AS avg_transaction_value,
         max("timestamp") AS last_transaction_ts
  FROM tx GROUP BY customer_id
), ranked AS (
  SELECT *, CAST(ntile(3) OVER (ORDER BY total_revenue DESC, customer_id ASC NULLS FIRST) AS INTEGER) AS segment_rank
  FROM cltv
)
SELECT *, CASE segment_rank WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS cltv_segment
FROM ranked
"""

CLV_SEGMENTS_CURRENT_SQL = f"""
WITH tx AS ({_CLEAN_TRANSACTIONS_SQL}),
cur AS (
  SELECT * FROM tx
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY last_updated_at DESC NULLS LAST) = 1
), cltv AS (
  SELECT customer_id, count(*) AS total_transactions,
         CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) AS total_revenue,
         CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) / count(*) AS avg_transaction_value,
         max("timestamp") AS last_transaction_ts
  FROM cur GROUP BY customer_id
), ranked AS (
  SELECT *, CAST(ntile(3) OVER (ORDER BY total_revenue DESC, customer_id ASC NULLS FIRST) AS INTEGER) AS segment_rank
  FROM cltv
)
SELECT *, CASE segment_rank WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS cltv_segment
FROM ranked
"""

CUSTOMER_360_SQL = f"""
WITH tx AS ({_CLEAN_TRANSACTIONS_SQL}),
cltv AS (
  SELECT customer_id, count(*) AS total_transactions,
         CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) AS total_revenue
  FROM tx GROUP BY customer_id
), seg AS (
  SELECT *, CASE ntile(3) OVER (ORDER BY total_revenue DESC, customer_id ASC NULLS FIRST)
              WHEN 1 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS cltv_segment
  FROM cltv
), prof AS (
  SELECT customer_id, first_name, last_name, email FROM customer_updates
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_updated_at DESC NULLS LAST) = 1
), risk AS (
  SELECT customer_id, risk_score, risk_category, risk_score_timestamp FROM risk_scores
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY risk_score_timestamp DESC NULLS LAST) = 1
)
SELECT p.customer_id, p.first_name, p.last_name, p.email, s.total_transactions, s.total_revenue,
       s.cltv_segment, r.risk_score, r.risk_category, r.risk_score_timestamp
FROM prof p LEFT JOIN seg s ON s.customer_id = p.customer_id
LEFT JOIN risk r ON r.customer_id = p.customer_id
"""
