"""How much of something went on during a span of time, without pairing spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def _edges(spans: DataFrame, width: int) -> DataFrame:
    """Two rows for each piece of a span that lies in one range of ``width``: its start (sign 1) and its end (sign -1)."""
    piece = F.explode(F.sequence(F.floor(F.col("since") / width), F.floor((F.col("until") - 1) / width))).alias("range")
    first = F.greatest(F.col("since") - F.col("range") * width, F.lit(0))
    last = F.least(F.col("until") - F.col("range") * width, F.lit(width))
    edge = F.explode(F.array(F.struct(first.alias("at"), F.lit(1).alias("sign")), F.struct(last.alias("at"), F.lit(-1).alias("sign"))))
    return spans.filter("since < until").select("*", piece).select("*", edge.alias("edge")).select("*", "edge.*").drop("edge", "since", "until")


def shared_time(spans: DataFrame, active: DataFrame, owner: str, measures: list[str], width: int = HOUR) -> DataFrame:
    """``spans`` that have a length, with the total of each measure over the rows of ``active`` that share time with them.

    A row counts with its measure times the microseconds that it shares with the span.
    Both tables have ``owner``, which must be equal and not null, and ``since`` and ``until`` in
    microseconds.  Time is cut into ranges of ``width``, and in each range running totals
    give the measure between start and end of a span.  The work grows with the number of
    rows, not of pairs, and an owner with very many rows is spread over ranges.
    """
    spans, active = spans.filter(F.col(owner).isNotNull()), active.filter(F.col(owner).isNotNull())
    columns = [c for c in spans.columns if c not in ("since", "until")]
    changes = _edges(active.select(owner, "since", "until", *measures), width).select(
        owner, "range", "at", *[(F.col(m) * F.col("sign")).alias(m) for m in measures])
    asked = _edges(spans, width).withColumnRenamed("sign", "_sign")
    line = asked.unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy(owner, "range").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    until_now = [(F.col("at") * F.sum(m).over(so_far) - F.sum(F.col(m) * F.col("at")).over(so_far)).alias(m) for m in measures]
    totals = line.select(*columns, "_sign", *until_now).filter("_sign IS NOT NULL")
    return totals.groupBy(*columns).agg(*[F.coalesce(F.sum(-F.col("_sign") * F.col(m)), F.lit(0)).alias(m) for m in measures])
