"""Current state from versioned rows: dedup, latest version and upsert.

A current-state table keeps one row per key: the version with the latest
change time.  Upserting is expressed as "latest version over the union of
the current table and the new rows", which makes it idempotent and
independent of the order in which pieces of input are applied: a newer
version always replaces an older one and never the reverse.  Rows with the
same key and time are ordered by a hash of their remaining columns, so the
survivor is the same whatever order the pieces arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_version_rank"


def _order(df: DataFrame, keys: list[str], ts_col: str | None) -> list[Column]:
    first = [F.col(ts_col).desc_nulls_last()] if ts_col else []
    # Rows with the same key and time are ordered by a 64-bit hash of their
    # remaining columns: deterministic whatever order rows arrive in, and
    # cheap to compare even when the rows carry long text.  Maps, which the
    # hash does not accept, are hashed through their JSON text.
    rest = []
    for field in df.schema.fields:
        if field.name in keys or field.name == ts_col:
            continue
        is_map = field.dataType.typeName() == "map"
        rest.append(F.to_json(F.col(field.name)) if is_map else F.col(field.name))
    return first + ([F.xxhash64(*rest).asc()] if rest else [])


def latest_per_key(df: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """One row per key: the row with the latest ``ts_col`` (null counts as earliest).

    Planned as a shuffle on the key and a per-key top-1 window; Spark pushes
    a partial top-1 below the shuffle, so each key ships at most one row per
    map task.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(df, keys, ts_col))
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[Column] | None = None) -> DataFrame:
    """One row per key.

    Without ``order_by`` any one row of a key survives (whole rows are kept,
    never a mix of columns from different rows); with it, the first row in
    that order survives.
    """
    if not order_by:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def upsert_latest(current: DataFrame | None, updates: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """The current-state table after merging ``updates`` into ``current``."""
    merged = updates if current is None else current.unionByName(updates.select(*current.columns))
    return latest_per_key(merged, keys, ts_col)
