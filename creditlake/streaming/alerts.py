"""Continuous alerts: high-risk observations and per-user daily compute usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.labels import HIGH_RISK_THRESHOLD
from creditlake.functions.money import exact_sum, round_half_up
from creditlake.functions.time import utc_day
from creditlake.lake import Lake
from creditlake.operators.cleansing import clean_risk_updates
from creditlake.streaming.current_state import merge_batch
from creditlake.streaming.feeds import prefer_disk_backed_state

ALERTS_TABLE = "gold.high_risk_alerts"
USER_DAY_TABLE = "gold.user_daily_usage"
FINAL_USER_DAY_TABLE = "gold.user_daily_usage_final"


def high_risk_alerts(lake: Lake, risk_stream: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Append each new, deduplicated risk observation scoring above the threshold.

    Dedup (with the one-day lateness limit) runs before the score filter,
    so a key alerts at most once; the checkpoint makes a restart continue
    without re-emitting earlier alerts.
    """
    prefer_disk_backed_state(lake.spark)
    cleaned = clean_risk_updates(risk_stream)
    alerts = cleaned.filter(F.col("risk_score") > F.lit(threshold))
    lake.append_stream(alerts, ALERTS_TABLE, query=f"{ALERTS_TABLE}.emit")
    return lake.snapshot(ALERTS_TABLE, risk_stream.schema)


def start_high_risk_alerts(
    lake: Lake, risk_stream: DataFrame, every: str = "1 minute", threshold: float = HIGH_RISK_THRESHOLD
):
    """Keep emitting high-risk alerts as risk rows arrive; returns the running query.

    Same rules as ``high_risk_alerts``, with a micro-batch started ``every``
    interval instead of a catch-up run.  Stop it with ``query.stop()``; a
    restart continues from the checkpoint.
    """
    prefer_disk_backed_state(lake.spark)
    alerts = clean_risk_updates(risk_stream).filter(F.col("risk_score") > F.lit(threshold))
    return lake.append_stream(alerts, ALERTS_TABLE, query=f"{ALERTS_TABLE}.emit", available_now=False, every=every)


def daily_user_usage(
    lake: Lake, usage_stream: DataFrame, limit: float = 50.0, delay: str = "1 day"
) -> DataFrame:
    """Maintain per-user daily usage from a usage stream and return the current table.

    Usage is summed per (UTC day, user) in event time.  Each micro-batch
    merges the user-days it changed into the current table, newest batch
    winning (an idempotent merge, so a retried batch changes nothing).  Once the
    stream's event time passes the end of a day plus ``delay`` the day is
    final: its state is dropped and later rows for it are not counted, and
    it is appended once to the finalized table.  The current table (the
    result) is the newest row per (usage_day, user_name).
    """
    totals = (
        usage_stream.withWatermark("usage_start_time", delay)
        .groupBy(F.window("usage_start_time", "1 day"), "user_name")
        .agg(exact_sum("dbu_usage").alias("_total"))
        .select(
            utc_day(F.col("window.start")).alias("usage_day"),
            "user_name",
            round_half_up(F.col("_total")).alias("total_dbu"),
        )
        .withColumn("over_limit", F.col("total_dbu") > F.lit(limit))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Kept, as looking for rows and merging them would run the aggregation twice.
        batch = batch.persist()
        # Batches that only advance the watermark change no user-day.
        if not batch.isEmpty():
            # Newer micro-batches win; merging the same batch again changes nothing.
            versioned = batch.withColumn("batch", F.lit(batch_id).cast("long"))
            merge_batch(lake, USER_DAY_TABLE, versioned, ["usage_day", "user_name"], "batch")
        batch.unpersist()

    prefer_disk_backed_state(lake.spark)
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", lake.checkpoint(f"{USER_DAY_TABLE}.aggregate"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Finalized user-days are also appended, once each, by an append-mode
    # query over the same aggregation: a day is emitted when the watermark
    # passes its end, and never changes afterwards.
    lake.append_stream(totals, FINAL_USER_DAY_TABLE, query=f"{FINAL_USER_DAY_TABLE}.append")
    return current_user_days(lake)


def current_user_days(lake: Lake) -> DataFrame:
    """The current (usage_day, user_name) totals."""
    if lake.current_path(USER_DAY_TABLE) is None:
        return lake.spark.createDataFrame([], "usage_day date, user_name string, total_dbu double, over_limit boolean")
    return lake.read(USER_DAY_TABLE).select("usage_day", "user_name", "total_dbu", "over_limit")
