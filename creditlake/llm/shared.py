"""Small helpers that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlake.lake import checkpoint_root


def small_batches(spark: SparkSession) -> None:
    """Hand Python 500 rows at a time: texts are long, and several workers share an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table, for jobs that read its texts in Python."""
    small_batches(spark)
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts lineage so that a lost executor costs a file read and not a
    recomputation, and lets the planner see the table's real size when it
    chooses between a broadcast and a shuffle.
    """
    path = f"{checkpoint_root(df.sparkSession)}/creditlake/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode().split()


class Memo(dict):
    """Results of ``compute`` by argument; keeps the first ``limit``, which hold the most common arguments."""

    def __init__(self, compute, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit:
            self[key] = value
        return value


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
