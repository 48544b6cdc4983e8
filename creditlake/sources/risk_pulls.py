"""Pulls from the partner risk API, landed as files for the risk stream.

Each pull returns the records changed since a cursor.  A pull is landed
under its own timestamped folder (earlier pulls are kept), and the cursor
is stored next to the stream checkpoints and moves only after the landing
write has committed, so a failed pull is repeated rather than lost.

The records of every pull are processed by Spark: one partitioned write
lands all new pulls at once, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.lake import read_text, write_text

PULL_STAMP = "yyyyMMdd_HHmmss"
_ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_cursor(spark: SparkSession, cursor_path: str) -> str | None:
    text = read_text(spark, cursor_path)
    return text.strip() if text else None


def changes_since(records: DataFrame, cursor: str | None, pulled_col: str = "pulled_at") -> DataFrame:
    """Records of pulls made after the cursor (all records when there is none)."""
    if cursor is None:
        return records
    return records.filter(F.col(pulled_col) > F.lit(cursor).cast("timestamp"))


def pull_name(pulled_at: F.Column) -> F.Column:
    """``risk_data_YYYYMMDD_HHMMSS`` for a pull time."""
    return F.concat(F.lit("risk_data_"), F.date_format(pulled_at, PULL_STAMP))


def land_changes(changes: DataFrame, landing_dir: str, checkpoint: str) -> None:
    """Pull what a stream of changes has now, and land it as JSON under the pull's own timestamped name.

    The pull time is that of the micro-batch, which the checkpoint keeps.  A pull
    that failed half-way is repeated under its name, and readers of the folder see its
    files once.
    """
    pulled = changes.withColumn("pulled_at", F.current_timestamp()).withColumns(
        {"batch_file": F.concat(pull_name(F.col("pulled_at")), F.lit(".json")), "pull": pull_name(F.col("pulled_at"))}
    )
    query = (
        pulled.writeStream.format("json").partitionBy("pull").option("timestampFormat", _ISO)
        .option("path", landing_dir).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def land_pulls(
    spark: SparkSession,
    records: DataFrame,
    landing_dir: str,
    cursor_path: str,
    pulled_col: str = "pulled_at",
) -> int:
    """Land the pulls made since the stored cursor and advance the cursor.

    Returns the number of records landed.  Each pull becomes a folder
    ``pull=risk_data_<stamp>`` of JSON files under ``landing_dir``.
    """
    cursor = read_cursor(spark, cursor_path)
    new = changes_since(records, cursor, pulled_col)
    stats = new.agg(F.count(F.lit(1)).alias("n"), F.date_format(F.max(pulled_col), _ISO).alias("last")).first()
    if not stats["n"]:
        return 0
    # Range partitioning on the pull time keeps each pull in one task (one
    # file) in the usual case, while the extra columns let a pull holding a
    # large share of all records be split over several tasks.  The explicit
    # task count keeps adaptive execution from folding the landing into one.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [pulled_col] + [c for c in ("customer_id", "risk_score_timestamp") if c in new.columns]
    (
        new.withColumn("pull", pull_name(F.col(pulled_col)))
        .repartitionByRange(tasks, *order)
        .write.mode("append")
        .partitionBy("pull")
        .option("timestampFormat", _ISO)
        .json(landing_dir)
    )
    write_text(spark, cursor_path, stats["last"])
    return int(stats["n"])
