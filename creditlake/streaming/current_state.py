"""Current-state tables kept up to date from a cleaned feed's stream.

Each micro-batch of new cleaned versions is merged into the stored
current-state table (newest version per key wins).  It rewrites only the parts
of the table that its keys fall into.  The merge is idempotent, so a
micro-batch replayed after a failure leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlake.lake import Lake
from creditlake.operators.versions import upsert_latest
from creditlake.streaming.feeds import Feed


def merge_batch(lake: Lake, table: str, updates: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Merge one batch of versions into ``table`` (created on first use)."""
    return lake.merge(updates, table, keys, lambda current, new: upsert_latest(current, new, keys, ts_col))


def maintain_latest(lake: Lake, feed: Feed, table: str, keys: list[str], ts_col: str) -> DataFrame:
    """Merge the feed's newly cleaned versions into ``table``; returns the table."""
    stream = lake.stream(feed.clean_table, feed.schema)
    query = (
        stream.writeStream.foreachBatch(lambda batch, _id: merge_batch(lake, table, batch, keys, ts_col))
        .option("checkpointLocation", lake.checkpoint(f"{table}.merge"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if lake.current_path(table) is None:
        return lake.spark.createDataFrame([], feed.schema)
    return lake.read(table)
