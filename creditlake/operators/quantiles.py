"""Exact quantiles per group, also where a few groups hold most of the rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.lake import checkpoint_root


def same_keys(keys: list[str], left: str, right: str):
    """Join condition on ``keys`` under which nulls are equal."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def exact_quantiles(df: DataFrame, keys: list[str], value: str, percents: dict[str, int], width: int) -> DataFrame:
    """Per group, the smallest values that at least so many percent of its values do not exceed.

    ``percents`` gives the percentage for each new column.  ``value`` is a whole
    number; nulls are left out, and a group without values gives no row.  Values are
    first counted in ranges of ``width``, which tells in which range each quantile
    lies; only the values of those ranges are then put in order.  So no task ever
    sorts a whole group, as long as ``width`` cuts the values into many ranges.
    """
    checkpoint_root(df.sparkSession)  # make sure a reliable checkpoint folder is set
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    group = Window.partitionBy(*keys)
    ranges = counted.groupBy(*keys, F.floor(F.col("value") / width).alias("range")).agg(F.sum("n").alias("n")).select(
        "*", F.sum("n").over(group).alias("total"), F.sum("n").over(group.orderBy("range")).alias("upto"))
    ranks = [F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * percent / F.lit(100)).alias("rank")) for name, percent in percents.items()]
    wanted = ranges.select(*keys, "range", "upto", "n", F.explode(F.array(*ranks)).alias("q")).filter(
        "q.rank <= upto AND q.rank > upto - n").select(*keys, "range", "q.name", (F.col("q.rank") - F.col("upto") + F.col("n")).alias("rank"))

    inside = counted.alias("c").join(
        wanted.alias("w"), same_keys(keys, "c", "w") & (F.floor(F.col("c.value") / width) == F.col("w.range"))
    ).select("c.*", "w.name", "w.rank")
    upto = F.sum("n").over(Window.partitionBy(*keys, "name").orderBy("value"))
    found = inside.withColumn("upto", upto).filter("rank <= upto AND rank > upto - n")
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents])
