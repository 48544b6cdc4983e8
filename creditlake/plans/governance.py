"""Governance jobs: masked and filtered views, privilege state, audits and sharing."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import schemas
from creditlake.functions.masking import mask_email, register_sql_functions
from creditlake.lake import Lake
from creditlake.operators import access, governance
from creditlake.operators.segments import clv_segments
from creditlake.operators.versions import latest_per_key
from creditlake.plans import current_state, feeds
from creditlake.plans.modelling import scored_predictions
from creditlake.sources.files import read_table

# Share snapshots written at the same time.
EXPORTS_AT_ONCE = 4

# Session views the governance jobs publish.
MASKED_VIEW = "masked_customers"
FILTERED_RISK_VIEW = "customer_risk_scores_filtered"


def masked_customer_view(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cleaned customer profiles with email masked to its domain, exposed as a view.

    The cleaned table is stored once; the view applies the ``mask_email``
    SQL function at read time, so it is never a second copy of the data.
    """
    lake = Lake.at(spark, lake_root, "masked-customers")
    cleaned = lake.replace(feeds.customer_versions(spark, source_dir), "silver.customer_updates")
    source = "silver_customer_updates"
    cleaned.createOrReplaceTempView(source)
    mask, _ = register_sql_functions(spark, [])
    cols = [f"{mask}(email) AS email" if c == "email" else c for c in schemas.names(schemas.CUSTOMER_UPDATE)]
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {MASKED_VIEW} AS SELECT {', '.join(cols)} FROM {source}")
    return spark.table(MASKED_VIEW)


def risk_row_filter_view(
    spark: SparkSession,
    source_dir: str,
    allowed: list[str] | None = None,
    viewer: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """The current customer risk table, visible only to viewers on the allow-list.

    The filter is a SQL function evaluated when the view is read; it looks
    at the viewer (default: the session user), never at the rows.  Without an
    allow-list nobody sees any.
    """
    risk = current_state.latest_customer_risk(spark, source_dir, lake_root)
    source = "customer_risk_scores"
    risk.createOrReplaceTempView(source)
    # Each call gets its own filter function, so a frame returned earlier
    # keeps the allow-list and viewer it was built with.
    _, row_filter = register_sql_functions(spark, allowed or [], viewer,
                                           prefix=f"v{uuid.uuid4().hex[:8]}_")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {FILTERED_RISK_VIEW} AS SELECT * FROM {source} WHERE {row_filter}()")
    return spark.table(FILTERED_RISK_VIEW)


def _audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "audit_log")


def effective_privileges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Privileges each user currently holds, from grant, revoke and membership events."""
    return governance.effective_privileges(_audit(spark, source_dir))


def grant_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit events whose action name contains GRANT."""
    return governance.grant_audit(_audit(spark, source_dir))


def reads_without_grant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table reads by users who did not hold SELECT on the table at that moment."""
    return access.reads_without_grant(_audit(spark, source_dir))


def sensitive_query_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Queries on customer_profiles mentioning ssn in any case."""
    return governance.sensitive_queries(read_table(spark, source_dir, "query_history"))


def share_entitlements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which recipient identity may receive which table through which share."""
    return governance.share_entitlements(_audit(spark, source_dir))


def _shareable_tables(spark: SparkSession, source_dir: str) -> dict:
    """Builders of the tables a share can name."""

    def profiles():
        latest = latest_per_key(feeds.customer_versions(spark, source_dir), ["customer_id"], "last_updated_at")
        return latest.withColumn("email", mask_email("email"))

    def risk():
        return latest_per_key(feeds.risk_versions(spark, source_dir), ["customer_id"], "risk_score_timestamp")

    def predictions():
        return scored_predictions(spark, source_dir)

    return {
        "gold.customer_profiles": profiles,
        "gold.customer_risk_scores": risk,
        "gold.customer_clv_segment": lambda: clv_segments(feeds.transaction_versions(spark, source_dir)),
        "gold.customer_risk_predictions": predictions,
        "silver.transaction_data": lambda: feeds.transaction_versions(spark, source_dir),
    }


def partner_share_export(
    spark: SparkSession, source_dir: str, recipient: str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Write a snapshot of each table shared with a recipient and return the manifest.

    Without ``recipient`` every recipient with a standing grant is served.
    Each entitled table is written once, however many recipients receive it;
    the manifest has one row per (recipient, share, table) with the
    snapshot's location and row count.  A table is taken from ``lake_root`` if it
    is stored there, with emails masked, and is built from the feeds otherwise.
    A shared table that is neither stored nor known is an error.
    """
    lake = Lake.at(spark, lake_root, "share-export")
    ent = share_entitlements(spark, source_dir)
    if recipient is not None:
        ent = ent.filter(F.col("recipient_name") == recipient)
    # The entitlement list is share metadata (shares x recipients x tables),
    # not customer data, so it is read on the driver to plan the exports.
    wanted = sorted({r.table_name for r in ent.select("table_name").distinct().collect()})
    builders = _shareable_tables(spark, source_dir)

    stored = {name for name in wanted if lake.has(name)}
    if unknown := set(wanted) - stored - builders.keys():
        raise ValueError(f"shared tables that are not stored in {lake.root}: {sorted(unknown)}")

    def export(name: str) -> tuple:
        table = lake.read(name) if name in stored else builders[name]()
        if name in stored and "email" in table.columns:
            table = table.withColumn("email", mask_email("email"))
        snap = lake.replace(table, f"share.{name}")
        return (name, lake.current_path(f"share.{name}"), snap.count())

    # Snapshots are independent Spark jobs; submit them concurrently.
    with ThreadPoolExecutor(max_workers=EXPORTS_AT_ONCE) as pool:
        exported = list(pool.map(export, wanted))
    snapshots = spark.createDataFrame(exported, "table_name string, snapshot_path string, rows long")
    return ent.join(snapshots, "table_name", "left").select(
        "recipient_name", "identity", "share_name", "table_name", "snapshot_path", "rows"
    )


# Reference SQL (DuckDB dialect) for the audits and entitlements.
GRANT_AUDIT_SQL = """
SELECT "timestamp", user_email, action_name, object_name FROM audit_log WHERE action_name LIKE '%GRANT%'
"""

SENSITIVE_QUERY_SQL = """
SELECT * FROM query_history WHERE object_name = 'customer_profiles' AND lower(query_text) LIKE '%ssn%'
"""

SHARE_ENTITLEMENTS_SQL = """
WITH ok AS (SELECT * FROM audit_log WHERE response_status = 200),
contents AS (
  SELECT DISTINCT request_params.share_name AS share_name, object_name AS table_name
  FROM ok WHERE action_name = 'addTableToShare'
    AND request_params.share_name IS NOT NULL AND object_name IS NOT NULL
),
recipients AS (
  SELECT request_params.recipient_name AS recipient_name,
         arg_max(request_params."identity", ("timestamp", event_id)) AS "identity"
  FROM ok WHERE action_name = 'createRecipient' AND request_params.recipient_name IS NOT NULL
  GROUP BY 1
),
grants AS (
  SELECT request_params.share_name AS share_name, request_params.recipient_name AS recipient_name,
         arg_max(action_name = 'GRANT_SHARE', ("timestamp", event_id)) AS granted
  FROM ok WHERE action_name IN ('GRANT_SHARE', 'REVOKE_SHARE')
    AND request_params.share_name IS NOT NULL AND request_params.recipient_name IS NOT NULL
  GROUP BY 1, 2
)
SELECT g.share_name, g.recipient_name, r."identity", c.table_name
FROM grants g JOIN recipients r USING (recipient_name) JOIN contents c USING (share_name)
WHERE g.granted
"""

EFFECTIVE_PRIVILEGES_SQL = """
WITH ok AS (SELECT * FROM audit_log WHERE response_status = 200),
ev AS (
  SELECT request_params.principal AS principal, object_name,
         unnest(CASE WHEN p = 'ALL PRIVILEGES' THEN ['SELECT', 'USAGE', 'MODIFY'] ELSE [p] END) AS privilege,
         action_name <> 'REVOKE' AS is_grant, "timestamp", event_id
  FROM (SELECT *, CASE WHEN action_name = 'GRANT_SELECT' THEN 'SELECT' ELSE request_params.privilege END AS p
        FROM ok WHERE action_name IN ('GRANT', 'GRANT_SELECT', 'REVOKE'))
),
held AS (
  SELECT principal, object_name, privilege FROM ev
  WHERE principal IS NOT NULL AND object_name IS NOT NULL AND privilege IS NOT NULL
  GROUP BY ALL HAVING arg_max(is_grant, ("timestamp", event_id))
),
members AS (
  SELECT request_params.group_name AS group_name, request_params.principal AS member
  FROM ok WHERE action_name IN ('addPrincipalToGroup', 'removePrincipalFromGroup')
    AND request_params.group_name IS NOT NULL AND request_params.principal IS NOT NULL
  GROUP BY ALL HAVING arg_max(action_name = 'addPrincipalToGroup', ("timestamp", event_id))
),
users AS (
  SELECT DISTINCT request_params.principal AS user_name FROM ok
  WHERE action_name IN ('GRANT', 'GRANT_SELECT', 'REVOKE', 'addPrincipalToGroup', 'removePrincipalFromGroup')
    AND request_params.principal LIKE '%@%'
)
SELECT DISTINCT * FROM (
  SELECT h.principal AS user_name, object_name, privilege FROM held h JOIN users u ON u.user_name = h.principal
  UNION ALL
  SELECT m.member, h.object_name, h.privilege FROM members m JOIN users u ON u.user_name = m.member
    JOIN held h ON h.principal = m.group_name
  UNION ALL
  SELECT u.user_name, h.object_name, h.privilege FROM users u JOIN held h ON h.principal = 'PUBLIC'
)
"""

# Each read against the last change of every way to the privilege before it.
READS_WITHOUT_GRANT_SQL = """
WITH log AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", event_id) AS place FROM audit_log WHERE response_status = 200
), grants AS (
  SELECT request_params.principal AS principal, object_name, place, action_name <> 'REVOKE' AS held FROM log
  WHERE action_name = 'GRANT_SELECT'
     OR (action_name IN ('GRANT', 'REVOKE') AND request_params.privilege IN ('SELECT', 'ALL PRIVILEGES'))
), members AS (
  SELECT request_params.group_name AS principal, request_params.principal AS member, place,
         action_name = 'addPrincipalToGroup' AS held FROM log
  WHERE action_name IN ('addPrincipalToGroup', 'removePrincipalFromGroup')
), reads AS (
  SELECT * FROM log WHERE action_name = 'getTable' AND user_email IS NOT NULL AND object_name IS NOT NULL
), groups_then AS (
  SELECT r.place, m.principal FROM reads r JOIN members m ON m.member = r.user_email AND m.place < r.place
  GROUP BY r.place, m.principal HAVING arg_max(m.held, m.place)
), holders AS (
  SELECT place, user_email AS principal FROM reads UNION ALL SELECT place, 'PUBLIC' FROM reads UNION ALL SELECT * FROM groups_then
), excused AS (
  SELECT r.place FROM reads r JOIN holders h ON h.place = r.place
  JOIN grants g ON g.principal = h.principal AND g.object_name = r.object_name AND g.place < r.place
  GROUP BY r.place, h.principal HAVING arg_max(g.held, g.place)
)
SELECT event_id, "timestamp", user_email, object_name FROM reads WHERE place NOT IN (SELECT place FROM excused)
"""
