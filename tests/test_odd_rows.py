"""The SQL-checked jobs over the copy of the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from creditlake.plans import clv, cost, current_state, governance, loads
from tests.oracle import assert_same

CASES = [
    (cost.dbu_by_user, cost.USAGE_BY_USER_SQL),
    (cost.dbu_by_cluster, cost.USAGE_BY_CLUSTER_SQL),
    (cost.dbu_over_time, cost.USAGE_BY_DAY_SQL),
    (cost.largest_tables, cost.LARGEST_TABLES_SQL),
    (cost.alert_rule_evaluation, cost.ALERT_RULES_SQL),
    (clv.clv_segments, clv.CLV_SEGMENTS_SQL),
    (clv.clv_segments_current, clv.CLV_SEGMENTS_CURRENT_SQL),
    (clv.customer_360_view, clv.CUSTOMER_360_SQL),
    (current_state.latest_loan_status, current_state.LATEST_LOAN_STATUS_SQL),
    (current_state.latest_transaction_state, current_state.LATEST_TRANSACTION_STATE_SQL),
    (current_state.latest_customer_risk, current_state.LATEST_CUSTOMER_RISK_SQL),
    (current_state.loan_pipeline_summary, current_state.LOAN_PIPELINE_SUMMARY_SQL),
    (governance.grant_audit, governance.GRANT_AUDIT_SQL),
    (governance.sensitive_query_audit, governance.SENSITIVE_QUERY_SQL),
    (governance.share_entitlements, governance.SHARE_ENTITLEMENTS_SQL),
    (governance.effective_privileges, governance.EFFECTIVE_PRIVILEGES_SQL),
    (loads.decode_transaction_messages, loads.DECODE_MESSAGES_SQL),
    (loads.historic_score_backfill, loads.SCORE_BACKFILL_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_reference_sql(spark, odd, fn, sql):
    assert_same(fn(spark, odd), odd, sql)
