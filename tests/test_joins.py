from pyspark.sql import functions as F

from creditlake.operators.joins import spread_join


def _sides(spark):
    # One hot key holding most rows, a few ordinary keys, a null key and an unmatched key.
    many = spark.range(500).select(
        F.when(F.col("id") < 400, F.lit("hot")).when(F.col("id") < 480, (F.col("id") % 4).cast("string"))
        .when(F.col("id") < 490, F.lit(None)).otherwise(F.lit("lonely")).alias("k"),
        F.col("id").alias("m"),
    )
    few = spark.createDataFrame([("hot", 1), ("hot", 2), ("0", 3), ("1", 4), ("9", 5), (None, 6)], "k string, f int")
    return many, few


def test_salted_join_equals_plain_join(spark):
    many, few = _sides(spark)
    for how in ("inner", "left"):
        plain = many.join(few, "k", how)
        salted = spread_join(many, few, ["k"], salts=5, how=how)
        assert sorted(salted.select("k", "m", "f").collect(), key=str) == \
            sorted(plain.select("k", "m", "f").collect(), key=str)
