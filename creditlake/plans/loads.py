"""Loading jobs: historic backfills and incremental streaming loads.

Every job writes its tables into a lake (a fresh one under the session's
checkpoint folder unless ``lake_root`` names an existing one, in which case
streams resume from their checkpoints) and returns the cleaned table.

Feeds are read from ``<source_dir>/<feed>.parquet``, or from the folder
``files`` of landed feed files in format ``fmt``.  Jobs over partner APIs take
the options of the live source as ``api``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators import cleansing
from creditlake.sources import partner_api, risk_pulls
from creditlake.sources.files import read_files, read_table, stream_table, table_path
from creditlake.sources.messages import decode_messages, read_topic, stream_message_log
from creditlake.sources.score_pages import score_entries
from creditlake.streaming import alerts, feeds, replay


def _historic(spark: SparkSession, source_dir: str, name: str, schema, files: str | None, fmt: str) -> DataFrame:
    return read_files(spark, files, schema, fmt) if files else read_table(spark, source_dir, name, schema)


def historic_loan_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, files: str | None = None, fmt: str = "json"
) -> DataFrame:
    """Raw and cleaned historic loan applications (declared schema, no inference)."""
    lake = Lake.at(spark, lake_root, "historic-loans")
    raw = lake.replace(_historic(spark, source_dir, "loan_applications", schemas.LOAN_HISTORIC, files, fmt),
                       "bronze.loan_applications")
    return lake.replace(cleansing.clean_loan_applications(raw), "silver.loan_applications")


def historic_customer_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, files: str | None = None, fmt: str = "json"
) -> DataFrame:
    """Raw and cleaned historic customer profiles, one per customer id."""
    lake = Lake.at(spark, lake_root, "historic-customers")
    raw = lake.replace(_historic(spark, source_dir, "customer_profiles", schemas.CUSTOMER_HISTORIC, files, fmt),
                       "bronze.customer_profiles")
    return lake.replace(cleansing.clean_customer_profiles(raw), "silver.customer_profiles")


def decode_transaction_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed transaction columns for every replayed message."""
    return decode_messages(read_table(spark, source_dir, "transaction_messages", schemas.MESSAGE_LOG))


def historic_transaction_replay(
    spark: SparkSession,
    source_dir: str,
    lake_root: str | None = None,
    kafka_servers: str | None = None,
    topic: str = "transactions",
) -> DataFrame:
    """Replay the transaction topic from its first offset into cleaned transactions.

    Reads the stored copy of the topic in ``source_dir``, or the live topic
    when ``kafka_servers`` is given (needs the Kafka connector).
    """
    lake = Lake.at(spark, lake_root, "transaction-replay")
    messages = (
        read_topic(spark, kafka_servers, topic, starting="earliest")
        if kafka_servers
        else stream_message_log(spark, source_dir)
    )
    return replay.replay_transactions(lake, messages)


def historic_score_backfill(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, api: dict[str, str] | None = None
) -> DataFrame:
    """Every score entry of the paged score API, stored as a JSON snapshot that replaces the last.

    Reads the stored response log, or the live API with the options ``api``.  What the
    live API sent is stored as it came, and the snapshot ends at its first empty page.
    """
    lake = Lake.at(spark, lake_root, "score-backfill")
    if api:
        partner_api.register(spark)
        received = lake.replace(spark.read.format("paged_api").options(**api).load(), "bronze.credit_score_pages")
        entries = partner_api.before_first_empty_page(received)
    else:
        entries = score_entries(read_table(spark, source_dir, "score_pages", schemas.SCORE_PAGE_RESPONSE))
    return lake.replace(entries, "bronze.credit_scores", fmt="json")


def _incremental(
    spark: SparkSession, source_dir: str, feed: feeds.Feed, lake_root: str | None, files: str | None, fmt: str
) -> DataFrame:
    lake = Lake.at(spark, lake_root, f"incremental-{feed.name}")
    if files:
        return feeds.load_feed(spark, lake, feed, files, fmt)
    return feeds.load_feed(spark, lake, feed, table_path(source_dir, feed.name), fmt="parquet")


def incremental_loan_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, files: str | None = None, fmt: str = "json"
) -> DataFrame:
    """Stream landed loan changes into raw and cleaned (versioned) tables."""
    return _incremental(spark, source_dir, feeds.LOANS, lake_root, files, fmt)


def incremental_customer_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, files: str | None = None, fmt: str = "json"
) -> DataFrame:
    """Stream landed customer profile changes into raw and cleaned tables."""
    return _incremental(spark, source_dir, feeds.CUSTOMERS, lake_root, files, fmt)


def incremental_transaction_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, files: str | None = None, fmt: str = "json"
) -> DataFrame:
    """Stream landed transactions into raw and cleaned tables."""
    return _incremental(spark, source_dir, feeds.TRANSACTIONS, lake_root, files, fmt)


def incremental_risk_load(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, api: dict[str, str] | None = None
) -> DataFrame:
    """Land risk pulls made since the stored cursor, then stream them into raw and cleaned tables.

    With the options ``api``, each run pulls the changes from the live risk API and
    lands them in the same way before they are loaded.
    """
    lake = Lake.at(spark, lake_root, "incremental-risk")
    if api:
        partner_api.register(spark)
        landing = lake.landing("risk_api")
        changes = spark.readStream.format("api_changes").options(**api).load()
        risk_pulls.land_changes(changes, landing, lake.checkpoint("risk_api.pulls"))
        return feeds.load_feed(spark, lake, feeds.RISK, landing, fmt="json")
    records = read_table(spark, source_dir, "risk_scores",
                         schemas.with_fields(schemas.RISK, *schemas.PULL))
    landing = lake.landing("risk")
    risk_pulls.land_pulls(spark, records, landing, lake.state("risk_cursor"))
    return feeds.load_feed(spark, lake, feeds.RISK, landing, fmt="json")


def streaming_high_risk_alerts(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Alerts for new risk observations scoring above 0.7."""
    lake = Lake.at(spark, lake_root, "risk-alerts")
    stream = stream_table(spark, source_dir, "risk_scores", schemas.RISK)
    return alerts.high_risk_alerts(lake, stream)


def daily_user_dbu_stream(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Per-user daily compute usage maintained from the usage stream."""
    lake = Lake.at(spark, lake_root, "user-daily-usage")
    stream = stream_table(spark, source_dir, "billing_usage", schemas.BILLING_USAGE)
    return alerts.daily_user_usage(lake, stream)


# Reference SQL (DuckDB dialect): each feed's cleaned table read as one
# snapshot holds every distinct version once.
INCREMENTAL_LOAN_SQL = """
SELECT DISTINCT ON (application_id, last_updated_at) application_id, customer_id, loan_amount, loan_type,
       application_status, last_updated_at, created_at
FROM loan_updates WHERE application_id IS NOT NULL
"""

INCREMENTAL_TRANSACTION_SQL = """
SELECT DISTINCT ON (transaction_id, last_updated_at) transaction_id, customer_id, amount, currency,
       "timestamp", status, last_updated_at
FROM transaction_updates WHERE transaction_id IS NOT NULL AND amount > 0
"""

INCREMENTAL_RISK_SQL = """
SELECT DISTINCT ON (customer_id, risk_score_timestamp) customer_id, risk_score, risk_category, risk_score_timestamp
FROM risk_scores WHERE customer_id IS NOT NULL
"""

HIGH_RISK_ALERTS_SQL = f"""
SELECT * FROM ({INCREMENTAL_RISK_SQL}) WHERE risk_score > 0.7
"""

DAILY_USER_DBU_SQL = """
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_day, user_name,
       CAST(round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) AS DOUBLE) AS total_dbu,
       round(sum(CAST(dbu_usage AS DECIMAL(38,8))), 2) > 50 AS over_limit
FROM billing_usage GROUP BY 1, 2
"""


# Reference SQL (DuckDB dialect) decoding each message with DuckDB's own
# JSON functions: a field keeps its value only when it has the expected
# JSON type, and a value that is not one JSON object gives all nulls.
DECODE_MESSAGES_SQL = """
WITH p AS (
  SELECT "partition", "offset",
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM transaction_messages
)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(j, '$.transaction_id') END
    AS transaction_id,
  CASE WHEN json_type(j, '$.customer_id') = 'VARCHAR' THEN json_extract_string(j, '$.customer_id') END AS customer_id,
  CASE WHEN json_type(j, '$.amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END
    AS amount,
  CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN json_extract_string(j, '$.currency') END AS currency,
  CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END
    AS "timestamp",
  CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN json_extract_string(j, '$.status') END AS status
FROM p
"""

# Reference SQL (DuckDB dialect) for the paged score backfill: the earliest
# successful, non-empty response of each page, read up to the first page
# that has none.
SCORE_BACKFILL_SQL = """
WITH ok AS (
  SELECT page, attempt, body FROM score_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.scores') = 'ARRAY'
    AND json_array_length(body, '$.scores') > 0
), first_ok AS (
  SELECT page, arg_min(body, attempt) AS body FROM ok GROUP BY page
), stop AS (
  SELECT min(c) AS end_page FROM (SELECT 1 AS c UNION ALL SELECT page + 1 FROM first_ok)
  WHERE c NOT IN (SELECT page FROM first_ok)
), entries AS (
  SELECT page, unnest(range(CAST(json_array_length(body, '$.scores') AS BIGINT))) AS position, body
  FROM first_ok WHERE page < (SELECT end_page FROM stop)
), items AS (
  SELECT page, position, json_extract(body, '$.scores[' || position || ']') AS e FROM entries
)
SELECT page, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(e, '$.customer_id') = 'VARCHAR' THEN json_extract_string(e, '$.customer_id') END AS customer_id,
  CASE WHEN json_type(e, '$.score') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(e, '$.score') AS BIGINT) END AS score,
  CASE WHEN json_type(e, '$.bureau') = 'VARCHAR' THEN json_extract_string(e, '$.bureau') END AS bureau,
  CASE WHEN json_type(e, '$.as_of') = 'VARCHAR' THEN TRY_CAST(json_extract_string(e, '$.as_of') AS DATE) END AS as_of
FROM items
"""
