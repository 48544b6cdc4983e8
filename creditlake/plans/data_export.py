"""Copies of everything the platform holds about a customer, for requests for access to personal data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.lake import Lake
from creditlake.plans.loads import decode_transaction_messages
from creditlake.plans.upkeep import CUSTOMER_TABLES
from creditlake.schemas import SCORE_PAGE_RESPONSE
from creditlake.sources.files import read_table
from creditlake.sources.score_pages import score_entries

EXPORTED = [*CUSTOMER_TABLES, "transaction_messages", "score_pages"]


def _customer_rows(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows of a source with a customer, messages and score pages as what they contain."""
    if name == "transaction_messages":
        rows = decode_transaction_messages(spark, source_dir)
    elif name == "score_pages":
        rows = score_entries(read_table(spark, source_dir, name, SCORE_PAGE_RESPONSE))
    else:
        rows = read_table(spark, source_dir, name)
    return rows.filter("customer_id IS NOT NULL")


def customer_data_export(
    spark: SparkSession, source_dir: str, lake_root: str | None = None, customer_ids: list[str] | None = None
) -> DataFrame:
    """Store the data of the customers who asked, or of all, and count each one's rows per source.

    Rows keep all columns and values, and repeated rows stay.  They are stored in order of the
    customer, so ``customer_copy`` reads few files to take out one customer's data.
    """
    lake = Lake.at(spark, lake_root, "data-export")
    copies = {}
    for name in EXPORTED:
        rows = _customer_rows(spark, source_dir, name)
        if customer_ids is not None:
            rows = rows.join(spark.createDataFrame([(i,) for i in set(customer_ids)], "customer_id string"), "customer_id", "left_semi").select(*rows.columns)
        # A customer with very many rows is spread over several files by a hash of the row.
        copies[f"export.{name}"] = rows.repartitionByRange("customer_id", F.xxhash64(*rows.columns)).sortWithinPartitions("customer_id")
    written = lake.replace_together(copies)
    counts = [written[f"export.{name}"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count")).select(
        "customer_id", F.lit(name).alias("source_table"), "row_count") for name in EXPORTED]
    return reduce(DataFrame.unionByName, counts)


def customer_copy(spark: SparkSession, lake_root: str, customer_id: str) -> dict[str, DataFrame]:
    """One customer's exported rows by source, and nobody else's; sources without any are empty."""
    lake = Lake(spark, lake_root)
    return {name: lake.read(f"export.{name}").filter(F.col("customer_id") == customer_id) for name in EXPORTED}


# Reference SQL (DuckDB dialect) for the six sources that are exported as stored.
STORED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT customer_id, '{name}' AS source_table, count(*) AS row_count FROM {name} WHERE customer_id IS NOT NULL GROUP BY customer_id"
    for name in CUSTOMER_TABLES
)
