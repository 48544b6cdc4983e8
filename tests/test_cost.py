import datetime
import random

import pytest
from pyspark.sql import functions as F

from creditlake.operators import monitoring
from creditlake.operators.overlap import shared_time
from creditlake.plans import cost
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (cost.dbu_by_user, cost.USAGE_BY_USER_SQL),
        (cost.dbu_by_cluster, cost.USAGE_BY_CLUSTER_SQL),
        (cost.dbu_over_time, cost.USAGE_BY_DAY_SQL),
        (cost.largest_tables, cost.LARGEST_TABLES_SQL),
        (cost.alert_rule_evaluation, cost.ALERT_RULES_SQL),
        (cost.daily_dbu_spike_alert, cost.DAILY_SPIKE_SQL),
        (cost.user_dbu_alert, cost.USER_ALERT_SQL),
    ],
)
def test_reports_match_reference_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_reports_are_ordered(spark, sf):
    totals = [r.total_dbu for r in cost.dbu_by_user(spark, sf).collect()]
    assert totals == sorted(totals, reverse=True)
    days = [r.usage_date for r in cost.dbu_over_time(spark, sf).collect()]
    assert days == sorted(days)


def _usage(spark, rows):
    return spark.createDataFrame(
        rows, "usage_start_time timestamp, user_name string, cluster_name string, cluster_type string, dbu_usage double"
    )


def test_spike_alert_compares_rounded_total(spark):
    day = datetime.datetime(2024, 3, 1, 8, 0)
    usage = _usage(spark, [(day, "a", "c", "job", 60.002), (day, "b", "c", "job", 40.002)])
    assert monitoring.daily_spike_alert(usage, as_of="2024-03-01 12:00:00").count() == 0
    usage = _usage(spark, [(day, "a", "c", "job", 60.003), (day, "b", "c", "job", 40.002)])
    rows = monitoring.daily_spike_alert(usage, as_of="2024-03-01 12:00:00").collect()
    assert [(r.check_date, r.dbu_today) for r in rows] == [(datetime.date(2024, 3, 1), 100.01)]


def test_spike_alert_without_rows_is_empty(spark):
    usage = _usage(spark, [])
    assert monitoring.daily_spike_alert(usage, as_of="2024-03-01 12:00:00").count() == 0
    rules = {r.rule: (r.observed, r.fired) for r in monitoring.evaluate_alerts(usage, as_of="2024-03-01").collect()}
    assert rules == {"daily_dbu_spike": (0.0, False), "user_dbu_over_50": (0.0, False)}


def test_alerts_count_repeats_and_null_user_group(spark):
    day = datetime.datetime(2024, 3, 1, 1, 0)
    usage = _usage(spark, [(day, None, "c", "job", 30.0), (day, None, "c", "job", 30.0),
                           (day, "x", "c", "job", 50.0), (day - datetime.timedelta(days=1), "y", "c", "job", 99.0)])
    users = {r.user_name: r.total_dbu for r in monitoring.user_usage_alert(usage, as_of="2024-03-01 23:00:00").collect()}
    assert users == {None: 60.0}
    rules = {r.rule: (r.observed, r.fired) for r in monitoring.evaluate_alerts(usage, as_of="2024-03-01").collect()}
    assert rules == {"daily_dbu_spike": (110.0, True), "user_dbu_over_50": (1.0, True)}


def test_half_up_rounding_of_sizes(spark):
    storage = spark.createDataFrame(
        [("c", "s", "t1", 1_005_000_000), ("c", "s", "t2", None), ("c", "s", "t0", 1_004_999_999)],
        "catalog_name string, schema_name string, table_name string, total_size_bytes long",
    )
    rows = [(r.table_name, r.size_gb) for r in monitoring.largest_tables(storage, k=3).collect()]
    assert rows == [("t1", 1.01), ("t0", 1.0), ("t2", None)]


def test_alert_filter_reaches_the_scan(spark, sf):
    plan = cost.user_dbu_alert(spark, sf, as_of="2024-03-01 10:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(usage_start_time" in plan
    assert "cluster_name" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_usage_is_charged_to_queried_tables(spark, sf):
    found = cost.usage_cost_by_queried_table(spark, sf)
    assert_same(found, sf, cost.USAGE_BY_QUERIED_TABLE_SQL)
    assert found.filter("object_name IS NOT NULL AND total_dbu > 0").count() > 0


def test_shared_time_counts_every_pair_once(spark):
    rng = random.Random(4)

    def spans(n):
        made = [(rng.choice(["a", "b", None]), start := rng.randrange(200), start + rng.randrange(60), i) for i in range(n)]
        return made, spark.createDataFrame(made, "owner string, since long, until long, id long")

    (asked, left), (active, right) = spans(60), spans(80)
    found = {r.id: r.weight for r in shared_time(left, right.select("owner", "since", "until", F.col("id").alias("weight")), "owner", ["weight"], width=25).collect()}
    for owner, since, until, i in asked:
        total = sum(w * max(0, min(until, e) - max(since, s)) for o, s, e, w in active if o == owner and o is not None)
        assert owner is None or found.get(i, 0) == total
