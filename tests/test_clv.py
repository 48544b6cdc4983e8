from pyspark.sql import functions as F

from creditlake.operators.segments import clv_segments
from creditlake.operators.tiles import global_ntile
from creditlake.plans import clv
from tests.oracle import assert_same


def test_clv_segments_match_reference_sql(spark, sf):
    assert_same(clv.clv_segments(spark, sf), sf, clv.CLV_SEGMENTS_SQL)


def test_clv_segments_current_match_reference_sql(spark, sf):
    assert_same(clv.clv_segments_current(spark, sf), sf, clv.CLV_SEGMENTS_CURRENT_SQL)


def test_customer_360_matches_reference_sql(spark, sf):
    assert_same(clv.customer_360_view(spark, sf), sf, clv.CUSTOMER_360_SQL,
                columns=["customer_id", "total_transactions", "total_revenue", "cltv_segment",
                         "risk_score", "risk_category", "risk_score_timestamp"])


def test_gold_table_is_commented_and_recomputed(spark, sf, scratch_dir):
    from creditlake.lake import Lake
    first = clv.clv_segments(spark, sf, lake_root=scratch_dir)
    again = clv.clv_segments(spark, sf, lake_root=scratch_dir)
    assert first.count() == again.count()
    assert "lifetime value" in Lake(spark, scratch_dir).comment(clv.CLV_TABLE)


def test_ntile_sizes_match_sql_ntile(spark):
    for n_rows in [1, 2, 3, 8, 999, 1000]:
        df = spark.range(n_rows).withColumn("v", (F.col("id") * 7919) % 101)
        ours = global_ntile(df, 3, [F.col("v").desc(), F.col("id")], name="t", partitions=4)
        ours.createOrReplaceTempView("ours")
        df.createOrReplaceTempView("src")
        expect = spark.sql("SELECT id, ntile(3) OVER (ORDER BY v DESC, id) AS t FROM src")
        assert sorted(ours.select("id", "t").collect()) == sorted(expect.collect())


def test_eight_customers_split_three_three_two(spark):
    rows = [(f"c{i}", float(i + 1), None) for i in range(8)]
    tx = spark.createDataFrame(rows, "customer_id string, amount double, timestamp timestamp")
    sizes = {r.cltv_segment: r["count"] for r in clv_segments(tx).groupBy("cltv_segment").count().collect()}
    assert sizes == {"High": 3, "Medium": 3, "Low": 2}


def test_percentile_segments_are_near_exact_tertiles(spark, sf):
    approx = clv.clv_percentile_segments(spark, sf)
    exact = clv.clv_segments(spark, sf)
    n = exact.count()
    ranks = exact.select("customer_id", "cltv_segment", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc("total_revenue"), "customer_id")).alias("r"))
    joined = approx.select("customer_id", F.col("cltv_segment").alias("a")).join(ranks, "customer_id")
    cut1, cut2 = n / 3, 2 * n / 3
    bad = joined.filter(
        (F.col("a") != F.col("cltv_segment"))
        & (F.abs(F.col("r") - F.lit(cut1)) > 0.01 * n + 1)
        & (F.abs(F.col("r") - F.lit(cut2)) > 0.01 * n + 1)
    )
    assert bad.count() == 0
    assert approx.select("q_low", "q_high").distinct().count() == 1
