"""A join that stays balanced when one key fans out to a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fewest join tasks that share the rows of each key.
SALTS = 8


def spread_join(many: DataFrame, few: DataFrame, keys: list[str], salts: int | None = None, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` that spreads every key of ``many`` over ``salts`` tasks.

    Rows of ``many`` get a salt from a hash of the whole row, and ``few`` is
    copied once per salt, so it should be the smaller side.  Without ``salts``, there
    are a few times the root of the session's shuffle partitions, so that copies grow slower than tasks.  The result equals
    the plain join.  ``how`` may be "inner" or "left" (rows of ``many`` without
    a match kept).
    """
    if salts is None:
        salts = max(SALTS, 4 * math.isqrt(int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int"))
    copies = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
