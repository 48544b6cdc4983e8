"""Arrange a table's files so that readers can skip most of them (Z-order).

Each clustering column is cut into ranges with about equally many rows, and
the bits of a row's range numbers, taken from all columns in turn, say which cell
of the table it belongs to.  Cells are halved, first by one column and then
by the next, until each holds no more rows than one file should.  A file
thus covers a narrow range of every clustering column, and Parquet's minima
and maxima let a lookup on any of them skip most files.  Rows are never
changed, only their placement.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ranges per column for each file asked for, and at most.
RANGES_PER_FILE, MAX_RANGES = 4, 1024
# Sampled values for each range.
SAMPLED = 20


def _bounds(df: DataFrame, col: str, rows: int, ranges: int) -> list:
    """Where the ranges of ``col`` start: each value of a column with few, else sampled quantiles."""
    share = min(1.0, SAMPLED * ranges / max(rows, 1))
    values = sorted(row[0] for row in df.select(col).filter(F.col(col).isNotNull()).sample(share, seed=0).collect())
    different = sorted(set(values))
    if len(different) < ranges:
        return different
    return sorted({values[i * len(values) // ranges] for i in range(1, ranges)})


def _range_number(value: Column, bounds: list) -> Column:
    """How many ``bounds`` are not above ``value``; 0 for null.  Looks at groups of bounds first, then into one."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds) - 1) + 1
    groups = [F.array(*[F.lit(b) for b in bounds[i:i + step]]) for i in range(0, len(bounds), step)]

    def not_above(found: Column) -> Column:
        return F.size(F.filter(found, lambda bound: bound <= value))

    group = not_above(F.array(*[F.lit(b) for b in bounds[::step]]))
    return F.when(group > 0, (group - 1) * step + not_above(F.get(F.array(*groups), group - 1))).otherwise(0)


def _interleaved(numbers: list[Column], widths: list[int]) -> Column:
    """The bits of ``numbers``, the highest of each first."""
    cell = F.lit(0).cast("long")
    for place in range(max(widths)):
        for number, width in zip(numbers, widths):
            if place < width:
                bit = F.shiftright(number, width - 1 - place).bitwiseAND(F.lit(1))
                cell = F.shiftleft(cell, 1).bitwiseOR(bit.cast("long"))
    return cell


def _files(counts: dict[int, int], bits: int, fixed: int, most: float) -> list[tuple[int, int, int]]:
    """(cell, first file, files) for each cell: only cells that agree in their first ``fixed`` bits may share a file."""
    placed, used = [], 0
    open_parts = [(bits, sorted(counts))]
    while open_parts:
        level, cells = open_parts.pop()
        rows = sum(counts[cell] for cell in cells)
        if level and (rows > most or level > bits - fixed):
            halves = [[cell for cell in cells if cell >> (level - 1) & 1 == half] for half in (1, 0)]
            open_parts += [(level - 1, half) for half in halves if half]
            continue
        files = max(1, math.ceil(rows / most))
        placed += [(cell, used, files) for cell in cells]
        used += files
    return placed


def clustered(df: DataFrame, cols: list[str], files: int | None = None) -> DataFrame:
    """Rows of ``df`` in about ``files`` partitions, each with a narrow range of every column in ``cols``.

    Without ``files``, there are about as many as the session has shuffle partitions.
    A value that alone fills several files is spread over them by a hash of the row.
    ``df`` is read three times, so it should be a stored table.  The driver sees a
    bounded sample of the clustering columns and one count per cell.
    """
    spark = df.sparkSession
    asked = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.count()
    if not rows:
        return df
    ranges = min(MAX_RANGES, 1 << (RANGES_PER_FILE * asked - 1).bit_length())
    bounds = [_bounds(df, col, rows, ranges) for col in cols]
    widths = [len(found).bit_length() for found in bounds]
    if not any(widths):
        return df
    cell = _interleaved([_range_number(F.col(col), found) for col, found in zip(cols, bounds)], widths)
    counts = {row[0]: row[1] for row in df.groupBy(cell).count().collect()}
    # However few rows a value of one column has, its files have a part of the other columns' values each.
    halvings = asked.bit_length() // len(cols)
    placed = _files(counts, sum(widths), sum(min(width, halvings) for width in widths), rows / asked)
    places = spark.createDataFrame(placed, "_cell long, _first int, _files int")
    file = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_files")).cast("int")
    return (
        df.withColumn("_cell", cell).join(F.broadcast(places), "_cell")
        .repartitionById(max(first + n for _, first, n in placed), file)
        .sortWithinPartitions(*cols).select(*df.columns)
    )
