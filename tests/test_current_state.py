import datetime

import pytest

from creditlake.lake import Lake
from creditlake.operators.versions import latest_per_key, upsert_latest
from creditlake.plans import current_state
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (current_state.latest_loan_status, current_state.LATEST_LOAN_STATUS_SQL),
        (current_state.latest_transaction_state, current_state.LATEST_TRANSACTION_STATE_SQL),
        (current_state.latest_customer_risk, current_state.LATEST_CUSTOMER_RISK_SQL),
        (current_state.loan_pipeline_summary, current_state.LOAN_PIPELINE_SUMMARY_SQL),
    ],
)
def test_matches_reference_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_customer_profile_keys_match(spark, sf):
    # Versions with the same time may differ (in address); any one of them may survive.
    assert_same(current_state.latest_customer_profile(spark, sf), sf, current_state.LATEST_CUSTOMER_PROFILE_SQL,
                columns=["customer_id", "last_updated_at", "first_name", "email"])


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, ts timestamp, v string")


def test_merge_in_pieces_any_order_is_idempotent(spark, scratch_dir):
    t = datetime.datetime(2024, 1, 1)
    pieces = [
        [("a", t, "a1"), ("b", None, "b0")],
        [("a", t + datetime.timedelta(days=1), "a2"), ("b", t, "b1")],
        [("a", None, "a0"), ("c", t, "c1"), ("c", t, "c2")],
    ]
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1, 2]):
        lake = Lake(spark, f"{scratch_dir}/{'-'.join(map(str, order))}")
        out = None
        for i in order:
            out = current_state.merge_latest(lake, "gold.x", _rows(spark, pieces[i]), ["id"], "ts")
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    assert [r[2] for r in results[0]][:2] == ["a2", "b1"]
    assert results[0][2][2] in ("c1", "c2")


def test_null_time_counts_as_earliest(spark):
    df = _rows(spark, [("a", None, "old"), ("a", datetime.datetime(2020, 1, 1), "new"), ("b", None, "only")])
    got = {r.id: r.v for r in latest_per_key(df, ["id"], "ts").collect()}
    assert got == {"a": "new", "b": "only"}


def test_older_update_never_replaces_newer(spark):
    t = datetime.datetime(2024, 1, 1)
    cur = latest_per_key(_rows(spark, [("a", t, "new")]), ["id"], "ts")
    out = upsert_latest(cur, _rows(spark, [("a", t - datetime.timedelta(days=1), "old")]), ["id"], "ts")
    assert [r.v for r in out.collect()] == ["new"]
