"""Incremental feed loads: landed files -> raw table -> cleaned table.

Each feed runs as two checkpointed streaming queries.  The first appends
every landed row to the raw table; the second reads the raw table as a
stream, applies the feed's cleansing rules (including the one-day lateness
limit on the event time) and appends each distinct version once to the
cleaned table.  Both use ``availableNow`` triggers, so a scheduled run
processes what has arrived and stops; the next run resumes from the
checkpoints without repeating or losing rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators import cleansing
from creditlake.sources.files import stream_files

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keep dedup state in RocksDB unless the session chose a provider.

    Dedup state grows with the number of distinct keys inside the lateness
    window (and without bound for the historic replay); RocksDB keeps it on
    local disk instead of the executor heap.  Its rows are not counted unless
    the session asks for it, as that looks up every key once more when it is
    written and again when it is evicted.
    """
    for name, preferred in ((STATE_STORE, ROCKSDB), (COUNT_STATE_ROWS, "false")):
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, preferred)


@dataclass(frozen=True)
class Feed:
    """How one incremental feed is read, stored and cleaned."""

    name: str
    schema: T.StructType  # declared feed columns, kept in the cleaned table
    clean: Callable[[DataFrame], DataFrame]
    raw_extra: tuple = schemas.LANDING  # arrival metadata, kept in the raw table only

    @property
    def raw_schema(self) -> T.StructType:
        return schemas.with_fields(self.schema, *self.raw_extra)

    @property
    def raw_table(self) -> str:
        return f"bronze.{self.name}"

    @property
    def clean_table(self) -> str:
        return f"silver.{self.name}"


LOANS = Feed("loan_updates", schemas.LOAN_UPDATE, cleansing.clean_loan_updates)
CUSTOMERS = Feed("customer_updates", schemas.CUSTOMER_UPDATE, cleansing.clean_customer_updates)
TRANSACTIONS = Feed("transaction_updates", schemas.TRANSACTION_UPDATE, cleansing.clean_transaction_updates)
RISK = Feed("risk_scores", schemas.RISK, cleansing.clean_risk_updates, raw_extra=schemas.PULL)


def land_raw(spark: SparkSession, lake: Lake, feed: Feed, path: str, fmt: str = "json",
             max_files_per_trigger: int | None = None) -> None:
    """Append every newly landed row of the feed to its raw table."""
    stream = stream_files(spark, path, feed.raw_schema, fmt=fmt, max_files_per_trigger=max_files_per_trigger)
    lake.append_stream(stream, feed.raw_table, query=f"{feed.raw_table}.ingest")


def refresh_clean(lake: Lake, feed: Feed, max_files_per_trigger: int | None = None) -> None:
    """Append new distinct versions from the raw table to the cleaned table."""
    prefer_disk_backed_state(lake.spark)
    raw = lake.spark.readStream.schema(feed.raw_schema)
    if max_files_per_trigger:
        raw = raw.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = raw.parquet(lake.append_path(feed.raw_table))
    cleaned = feed.clean(raw.select(*schemas.names(feed.schema)))
    lake.append_stream(cleaned, feed.clean_table, query=f"{feed.clean_table}.clean")


def load_feed(spark: SparkSession, lake: Lake, feed: Feed, path: str, fmt: str = "json",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both queries of a feed once and return the cleaned table."""
    land_raw(spark, lake, feed, path, fmt, max_files_per_trigger)
    refresh_clean(lake, feed, max_files_per_trigger)
    return lake.snapshot(feed.clean_table, feed.schema)
