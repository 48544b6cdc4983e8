"""Properties checked on generated rows, and brute-force checks of the stream rules."""

import datetime
import os

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditlake.lake import Lake
from creditlake.ml.dataset import train_test_split
from creditlake.operators import cleansing
from creditlake.operators.layout import clustered
from creditlake.operators.tiles import global_ntile
from creditlake.operators.versions import latest_per_key
from creditlake.streaming import feeds

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

ids = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
amounts = st.one_of(st.none(), st.floats(min_value=-5, max_value=5, allow_nan=False), st.just(0.0))
times = st.one_of(st.none(), st.integers(min_value=0, max_value=5).map(lambda h: datetime.datetime(2024, 1, 1, h)))
rows = st.lists(st.tuples(ids, amounts, times), min_size=0, max_size=25)
TX = "transaction_id string, amount double, last_updated_at timestamp"


@SETTINGS
@given(rows)
def test_cleansing_is_idempotent(spark, data):
    df = spark.createDataFrame(data, TX)
    once = cleansing.clean_transaction_updates(df)
    twice = cleansing.clean_transaction_updates(once)
    assert sorted(once.collect()) == sorted(twice.collect())


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=0, max_size=40), st.integers(1, 5))
def test_tiles_equal_sql_ntile(spark, values, n):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long")
    ours = global_ntile(df, n, [F.col("v").desc(), F.col("id")], name="t", partitions=3)
    df.createOrReplaceTempView("gen")
    expect = spark.sql(f"SELECT id, v, ntile({n}) OVER (ORDER BY v DESC, id) AS t FROM gen")
    assert sorted(ours.collect()) == sorted(expect.collect())


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="CU0123456789", min_size=1, max_size=8)), max_size=30),
       st.integers(1, 6))
def test_split_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame([(k,) for k in keys], "customer_id string")
    a = sorted(train_test_split(df).collect(), key=str)
    b = sorted(train_test_split(df.repartition(parts)).collect(), key=str)
    assert a == b


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.text(alphabet="ab", max_size=4)), min_size=1, max_size=40))
def test_clustering_preserves_rows(spark, data):
    df = spark.createDataFrame(data, "label int, cid string")
    out = clustered(df, ["label", "cid"], files=3)
    assert sorted(out.collect()) == sorted(df.collect())


@SETTINGS
@given(rows)
def test_latest_is_order_independent(spark, data):
    df = spark.createDataFrame(data, TX)
    a = latest_per_key(df, ["transaction_id"], "last_updated_at")
    b = latest_per_key(df.repartition(3).orderBy(F.rand(7)), ["transaction_id"], "last_updated_at")
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def _brute_force_versions(batches, key, ts, delay):
    """Expected cleaned keys when each list in ``batches`` arrives as one micro-batch."""
    seen, max_time = set(), None
    for batch in batches:
        watermark = None if max_time is None else max_time - delay
        for row in batch:
            if row[key] is None:
                continue
            t = row[ts]
            if watermark is not None and t is not None and t <= watermark:
                continue
            seen.add((row[key], t))
        times = [r[ts] for r in batch if r[ts] is not None and r[key] is not None]
        if times:
            max_time = max([max_time] + times) if max_time else max(times)
    return seen


def test_lateness_rule_on_landed_files_in_arrival_order(spark, tiny, scratch_dir):
    """Deliver the loan feed in five arrival-ordered pieces and compare with the rule applied by hand."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = con.execute(
        f"SELECT application_id, last_updated_at, landed_at FROM read_parquet('{tiny}/loan_updates.parquet') "
        "ORDER BY landed_at, landing_file").fetchall()
    pieces = 5
    size = -(-len(rows) // pieces)
    batches = [rows[i:i + size] for i in range(0, len(rows), size)]
    raw = spark.read.parquet(os.path.join(tiny, "loan_updates.parquet"))
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    landing = os.path.join(scratch_dir, "landing")
    cutoffs = [b[-1][2] for b in batches]
    start = None
    for i, end in enumerate(cutoffs):
        piece = raw.filter(F.col("landed_at") <= F.lit(end))
        if start is not None:
            piece = piece.filter(F.col("landed_at") > F.lit(start))
        piece.write.parquet(os.path.join(landing, f"piece={i}"))
        start = end
        out = feeds.load_feed(spark, lake, feeds.LOANS, landing + "/*", fmt="parquet")
    def naive(t):
        return None if t is None else t.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    expected = _brute_force_versions(
        [[{"k": r[0], "t": naive(r[1])} for r in b] for b in batches], "k", "t", datetime.timedelta(days=1))
    got = {(r.application_id, r.last_updated_at) for r in out.collect()}
    assert got == expected
    assert out.count() == len(expected)


def test_no_python_udf_in_hot_plans(spark, sf):
    from creditlake.plans import clv, current_state, feeds as snap
    from creditlake.ml.dataset import training_dataset
    plans = [
        clv.customer_360_view(spark, sf),
        current_state.latest_customer_profile(spark, sf),
        training_dataset(snap.customer_versions(spark, sf), snap.transaction_versions(spark, sf),
                         snap.risk_versions(spark, sf)),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_tiles_never_sort_customers_in_one_task(spark, sf):
    from creditlake.plans import feeds as snap
    from creditlake.operators.segments import clv_metrics
    metrics = clv_metrics(snap.transaction_versions(spark, sf))
    ranked = global_ntile(metrics, 3, [F.col("total_revenue").desc(), F.col("customer_id")], name="t")
    text = ranked._jdf.queryExecution().executedPlan().toString()
    # The only un-partitioned window runs over one count per partition.
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
