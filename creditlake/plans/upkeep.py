"""Jobs that keep the lake sound: feed quality, erasure of customers, and rebuilding tables from files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators.feed_quality import FeedRules, daily_quality, rejected_rows
from creditlake.operators.late_versions import dropped_versions
from creditlake.operators.segments import clv_segments
from creditlake.plans import loads
from creditlake.plans.clv import CLV_COMMENT
from creditlake.sources.files import read_files, read_table
from creditlake.streaming import feeds

QUARANTINE_TABLE = "quarantine.rejected_rows"
FEED_RULES = [
    (feeds.LOANS, FeedRules("loan_updates", "application_id", "last_updated_at", "landed_at")),
    (feeds.CUSTOMERS, FeedRules("customer_updates", "customer_id", "last_updated_at", "landed_at")),
    (feeds.TRANSACTIONS, FeedRules("transaction_updates", "transaction_id", "last_updated_at", "landed_at", positive="amount")),
    (feeds.RISK, FeedRules("risk_scores", "customer_id", "risk_score_timestamp", "pulled_at")),
]

# Tables that hold rows of customers, and the values that mark a profile as deleted.
CUSTOMER_TABLES = ["loan_applications", "loan_updates", "customer_profiles", "customer_updates", "transaction_updates", "risk_scores"]
DELETED = ["true", "1"]

# Feed, its name in the named tables, and what it holds.
NAMED_FEEDS = [
    (feeds.LOANS, "loan_applications", "loan application changes"),
    (feeds.CUSTOMERS, "customer_profile", "customer profile changes"),
    (feeds.TRANSACTIONS, "transaction_data", "transaction changes"),
    (feeds.RISK, "customer_risk", "customer risk scores"),
]
HISTORIC_DATABASE = "historic"


def feed_quality_report(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Per feed and day of arrival, how many rows were rejected, repeated, late or new.

    Rejected rows go to the quarantine table, with the reason.
    """
    lake = Lake.at(spark, lake_root, "feed-quality")
    landed = [(read_table(spark, source_dir, feed.name, feed.raw_schema), rules) for feed, rules in FEED_RULES]
    lake.replace(reduce(DataFrame.unionByName, [rejected_rows(rows, rules) for rows, rules in landed]), QUARANTINE_TABLE)
    return reduce(DataFrame.unionByName, [daily_quality(rows, rules) for rows, rules in landed])


def restore_late_versions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Versions that daily loads left out because they arrived late, added to a complete copy of each cleaned table.

    The copies, ``complete.<feed>``, start from the cleaned tables in ``lake_root``, or from what
    daily loads would have kept where there is none.  They are a table of their own because the
    streams go on appending to the cleaned ones.  Restoring again gives the same tables.
    """
    lake = Lake.at(spark, lake_root, "restored")
    complete, dropped = {}, []
    for feed, rules in FEED_RULES:
        rows = read_table(spark, source_dir, feed.name, feed.raw_schema)
        late = lake.replace(dropped_versions(rows, rules), f"restored.{feed.name}")
        version = [F.col(rules.key) == F.col("record_id"), F.col(rules.version) == F.col("version_time")]
        versions = feed.clean(rows.select(*schemas.names(feed.schema)))
        loaded = lake.has(feed.clean_table)
        kept = lake.snapshot(feed.clean_table, feed.schema) if loaded else versions.join(late, version, "left_anti")
        restored = versions.join(late, version, "left_semi")
        if loaded:
            restored = restored.join(kept.select(rules.key, rules.version), [rules.key, rules.version], "left_anti").select(*kept.columns)
        complete[f"complete.{feed.name}"] = kept.unionByName(restored)
        dropped.append(late.select(F.lit(rules.name).alias("feed"), "*"))
    lake.replace_together(complete)
    return reduce(DataFrame.unionByName, dropped)


def purge_deleted_customers(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write every customer table without the customers that any profile marks as deleted, and count what went.

    Tables purged earlier in ``lake_root`` are purged again from there.  They are all
    switched to their new copies after the last copy is complete.
    """
    lake = Lake.at(spark, lake_root, "purged")
    tables = {name: f"customers.{name}" for name in CUSTOMER_TABLES}
    before = {name: lake.read(table) if lake.has(table) else read_table(spark, source_dir, name) for name, table in tables.items()}
    marked = F.lower(F.trim("is_deleted")).isin(DELETED)
    deleted = before["customer_profiles"].filter(marked & F.col("customer_id").isNotNull()).select("customer_id").distinct()
    counts = {name: rows.count() for name, rows in before.items()}
    after = lake.replace_together({tables[name]: rows.join(deleted, "customer_id", "left_anti").select(*rows.columns)
                                   for name, rows in before.items()})
    left = {name: after[table].count() for name, table in tables.items()}
    return spark.createDataFrame(
        [(name, counts[name], counts[name] - left[name], left[name]) for name in tables],
        "table_name string, rows_before long, rows_removed long, rows_after long",
    )


def _row_counts(spark: SparkSession, names: list[str], database: str = "default") -> DataFrame:
    """(table_name, row_count) as found under each table's name."""
    return spark.createDataFrame([(name, spark.table(f"{database}.{name}").count()) for name in names],
                                 "table_name string, row_count long")


def rebuild_lake_from_files(spark: SparkSession, landed: dict[str, str], lake_root: str | None = None) -> DataFrame:
    """Raw, cleaned and lifetime-value tables from folders of landed JSON files, as named tables with comments.

    ``landed`` gives the folder of each feed by the feed's name.  Rebuilding again
    replaces the tables.
    """
    lake = Lake.at(spark, lake_root, "rebuilt")
    names = []
    for feed, name, holds in NAMED_FEEDS:
        raw = lake.replace(read_files(spark, landed[feed.name], feed.schema), f"default.bronze_{name}", comment=f"All {holds} as landed")
        lake.replace(feed.clean(raw), f"default.silver_{name}", comment=f"Each valid version once: {holds}")
        names += [f"bronze_{name}", f"silver_{name}"]
    lake.replace(clv_segments(lake.read("default.silver_transaction_data")), "default.customer_clv_segment", comment=CLV_COMMENT)
    for name in [*names, "customer_clv_segment"]:
        lake.publish(f"default.{name}")
    return _row_counts(spark, names)


def historic_lake_tables(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """The whole historic load as named tables with comments, in a database of their own."""
    lake = Lake.at(spark, lake_root, "historic")
    source = {
        "silver_loan_applications": (loads.historic_loan_load, "Valid historic loan applications, each once"),
        "silver_customer_profiles": (loads.historic_customer_load, "Historic customer profiles, one per customer"),
        "silver_transactions": (loads.historic_transaction_replay, "Valid replayed transactions, each once"),
        "credit_scores": (loads.historic_score_backfill, "Every entry of the historic credit-score pages"),
    }
    tables = {name: (load(spark, source_dir, f"{lake.root}/{name}"), comment) for name, (load, comment) in source.items()}
    tables |= {
        "bronze_loan_applications": (read_table(spark, source_dir, "loan_applications", schemas.LOAN_HISTORIC), "Historic loan applications as delivered"),
        "bronze_customer_profiles": (read_table(spark, source_dir, "customer_profiles", schemas.CUSTOMER_HISTORIC), "Historic customer profiles as delivered"),
        "bronze_transactions": (loads.decode_transaction_messages(spark, source_dir).drop("partition", "offset"), "Every replayed transaction message, decoded"),
    }
    for name, (rows, comment) in tables.items():
        lake.replace(rows, f"{HISTORIC_DATABASE}.{name}", comment=comment)
        lake.publish(f"{HISTORIC_DATABASE}.{name}")
    return _row_counts(spark, sorted(tables), HISTORIC_DATABASE)


# Reference SQL (DuckDB dialect): each version held against all rows of earlier days.
_LATE_VERSIONS = """
SELECT '{feed}' AS feed, v.* FROM (
  SELECT {key} AS record_id, {version} AS version_time, min({arrival}) AS first_arrival FROM {feed}
  WHERE {key} IS NOT NULL AND {version} IS NOT NULL AND {valid} GROUP BY ALL) v
WHERE version_time <= (SELECT max({version}) FROM {feed} WHERE {key} IS NOT NULL AND {valid}
                       AND date_trunc('day', {arrival}) < date_trunc('day', first_arrival)) - INTERVAL 24 HOUR
"""
LATE_VERSIONS_SQL = " UNION ALL ".join(
    _LATE_VERSIONS.format(feed=rules.name, key=rules.key, version=rules.version, arrival=rules.arrival,
                          valid=f"{rules.positive} > 0" if rules.positive else "true")
    for _, rules in FEED_RULES
)
