"""Replay of the historic transaction topic into raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators.cleansing import clean_transaction_replay
from creditlake.sources.messages import decode_messages
from creditlake.streaming.feeds import prefer_disk_backed_state

RAW_TABLE = "bronze.transaction_messages"
CLEAN_TABLE = "silver.transactions_historic"
_RAW_SCHEMA = schemas.with_fields(
    schemas.struct_of(("partition", schemas.I), ("offset", schemas.L)),
    *[(f.name, f.dataType) for f in schemas.TRANSACTION_MESSAGE.fields],
)


def replay_transactions(lake: Lake, messages: DataFrame) -> DataFrame:
    """Decode a message stream into the raw table, then clean it into the silver table.

    ``messages`` is a streaming frame with the message log columns (from
    Kafka or a stored log).  The cleaned query keeps valid rows first and
    then one row per transaction id over the whole replay; its dedup state
    is kept for the life of the checkpoint.
    """
    lake.append_stream(decode_messages(messages), RAW_TABLE, query=f"{RAW_TABLE}.decode")
    prefer_disk_backed_state(lake.spark)
    raw = lake.stream(RAW_TABLE, _RAW_SCHEMA).select(*schemas.names(schemas.TRANSACTION_MESSAGE))
    lake.append_stream(clean_transaction_replay(raw), CLEAN_TABLE, query=f"{CLEAN_TABLE}.clean")
    return lake.snapshot(CLEAN_TABLE, schemas.TRANSACTION_MESSAGE)
