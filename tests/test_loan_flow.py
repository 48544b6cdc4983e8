import datetime

import pytest
from pyspark.sql import functions as F

from creditlake.operators.quantiles import exact_quantiles
from creditlake.plans import loan_flow
from tests.oracle import assert_same


def test_processing_times_match_reference_sql(spark, sf):
    found = loan_flow.loan_processing_times(spark, sf)
    assert_same(found, sf, loan_flow.LOAN_PROCESSING_TIMES_SQL)
    assert found.filter("median_hours > 0").count() > 0


def test_repeated_statuses_are_one_stay(spark):
    # Made-up versions of one application: the second repeats the status, the third is redelivered.
    start = datetime.datetime(2024, 1, 1)
    steps = [(0, " Submitted", "car"), (5, "submitted", None), (24, "approved", "home"), (24, "approved", "home")]
    rows = [("LA1", start + datetime.timedelta(hours=h), status, kind, start) for h, status, kind in steps]
    rows += [(None, start, "approved", "car", start), ("LA2", None, "approved", "car", start), ("LA3", start, None, "car", start)]
    frame = spark.createDataFrame(rows, "application_id string, last_updated_at timestamp, application_status string, loan_type string, landed_at timestamp")
    found = {tuple(r)[1:] for r in loan_flow.status_stays(frame).collect()}
    assert found == {("car", "submitted", "approved", 24 * 3_600_000_000), ("home", "approved", None, None)}


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_quantiles_match_a_sort(spark, width):
    values = {"a": [i * i % 97 for i in range(500)], None: [5], "c": [3, 1, 2, 2], "none": [None]}
    frame = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long")
    found = {r.k: (r.p50, r.p90) for r in exact_quantiles(frame, ["k"], "v", {"p50": 50, "p90": 90}, width).collect()}
    expected = {k: tuple(sorted(vs)[-(-len(vs) * p // 100) - 1] for p in (50, 90)) for k, vs in values.items() if vs != [None]}
    assert found == expected
    assert exact_quantiles(frame.filter(F.lit(False)), ["k"], "v", {"p50": 50}, width).count() == 0
