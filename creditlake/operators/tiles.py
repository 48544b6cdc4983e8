"""Exact equal-count tiles over a whole table, without a single-task sort.

``ntile(n) OVER (ORDER BY ...)`` with no partition sends every row to one
task.  Here the rows are range-partitioned on the sort order instead, each
partition is sorted locally, and a row's global rank is its position in its
partition plus the number of rows in all earlier partitions.  Only one
count per partition travels to the driver side (a broadcast of
``#partitions`` rows, a bound fixed by configuration, not by data).

The range-partitioned data is checkpointed to the shared checkpoint folder
before ranks are assigned, so partition boundaries, and therefore ranks,
stay fixed even if an executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlake.lake import checkpoint_root

_ROW = "_tile_row_id"
_PART = "_tile_part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None, name: str = "rank") -> DataFrame:
    """Add a zero-based global rank in ``order`` (which must be a total order).

    Also adds ``_tile_total``, the number of rows.  Both are exact.
    """
    spark = df.sparkSession
    checkpoint_root(spark)  # make sure a reliable checkpoint folder is set
    n_parts = _partitions(df, partitions)
    ordered = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn(_ROW, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col(_ROW), _LOCAL_BITS)
    local = F.col(_ROW).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ordered.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(F.lit(0))).alias("_tile_total"),
    )
    ranked = ordered.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    return ranked.withColumn(name, F.col("_offset") + local).drop(_ROW, _PART, "_offset")


def ntile_of_rank(rank: Column, total: Column, n: int) -> Column:
    """``ntile(n)`` from a zero-based rank and a row count.

    With ``q, m = divmod(total, n)`` the first ``m`` tiles hold ``q + 1``
    rows and the rest ``q`` rows, as SQL's ``ntile`` does.
    """
    q = F.floor(total / F.lit(n)).cast("long")
    m = (total - q * F.lit(n)).cast("long")
    big = m * (q + 1)
    first = F.floor(rank / (q + 1)).cast("long") + 1
    later = m + F.floor((rank - big) / F.greatest(q, F.lit(1))).cast("long") + 1
    return F.when(rank < big, first).otherwise(later).cast("int")


def global_ntile(
    df: DataFrame, n: int, order: list[Column], name: str = "ntile", partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = ``ntile(n)`` over the whole table in ``order``.

    ``order`` must be total (end it with a unique key) for the result to be
    reproducible; rows that tie on the leading columns may fall either side
    of a cut.
    """
    ranked = global_rank(df, order, partitions, name="_tile_rank")
    return ranked.withColumn(name, ntile_of_rank(F.col("_tile_rank"), F.col("_tile_total"), n)).drop(
        "_tile_rank", "_tile_total"
    )
