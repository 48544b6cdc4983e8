import datetime

from creditlake.functions.labels import threshold_label, training_label
from creditlake.functions.money import rounded_total


def test_labels_at_the_threshold(spark):
    df = spark.createDataFrame([(0.7,), (0.71,), (None,), (float("nan"),)], "s double")
    rows = df.select(training_label("s").alias("t"), threshold_label("s").alias("p")).collect()
    assert [(r.t, r.p) for r in rows] == [(0, 0), (1, 1), (0, None), (1, 1)]


def test_rounded_total_is_exact_half_up(spark):
    df = spark.createDataFrame([(1.0025,), (1.0,), (-0.0025,)], "v double")
    assert df.agg(rounded_total("v").alias("t")).first().t == 2.0
    df = spark.createDataFrame([(0.105,), (0.0,)], "v double")
    assert df.agg(rounded_total("v").alias("t")).first().t == 0.11
