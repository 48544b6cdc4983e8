import datetime

import pytest
from pyspark.sql import functions as F

from creditlake.functions.masking import mask_email, viewer_allowed
from creditlake.operators import governance as gov
from creditlake.plans import governance
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "fn,sql",
    [
        (governance.grant_audit, governance.GRANT_AUDIT_SQL),
        (governance.sensitive_query_audit, governance.SENSITIVE_QUERY_SQL),
        (governance.share_entitlements, governance.SHARE_ENTITLEMENTS_SQL),
        (governance.effective_privileges, governance.EFFECTIVE_PRIVILEGES_SQL),
    ],
)
def test_matches_reference_sql(spark, sf, fn, sql):
    assert_same(fn(spark, sf), sf, sql)


def test_mask_email_cases(spark):
    df = spark.createDataFrame([("a@b.c",), ("a",), ("a@b@c",), ("a@",), (None,), (" A@B.C ",)], "email string")
    got = [r.m for r in df.select(mask_email("email").alias("m")).collect()]
    assert got == ["***@b.c", None, "***@b", "***@", None, "***@B.C "]


def test_masked_view_is_a_view_with_masked_email(spark, sf):
    view = governance.masked_customer_view(spark, sf)
    plan = view._jdf.queryExecution().analyzed().toString()
    assert "View" in plan or "SubqueryAlias" in plan
    emails = [r.email for r in view.select("email").collect()]
    assert all(e is None or e.startswith("***@") for e in emails)


def test_row_filter_depends_only_on_viewer(spark, sf):
    allowed = governance.risk_row_filter_view(spark, sf, allowed=["analyst@corp.example"], viewer="analyst@corp.example")
    denied = governance.risk_row_filter_view(spark, sf, allowed=["analyst@corp.example"], viewer="Analyst@corp.example")
    assert allowed.count() > 0
    assert denied.count() == 0


def test_viewer_allowed_column(spark):
    df = spark.range(1)
    assert df.select(viewer_allowed(["x"], "x")).first()[0] is True
    assert df.select(viewer_allowed(["x"], "X")).first()[0] is False


def _audit(spark, rows):
    schema = (
        "event_id long, timestamp timestamp, user_email string, action_name string, object_name string, "
        "request_params struct<privilege:string, securable_type:string, principal:string, group_name:string, "
        "share_name:string, recipient_name:string, identity:string>, response_status int"
    )
    t0 = datetime.datetime(2024, 1, 1)
    full = []
    for i, (action, obj, params, status) in enumerate(rows):
        p = {k: None for k in ["privilege", "securable_type", "principal", "group_name", "share_name",
                               "recipient_name", "identity"]}
        p.update(params)
        full.append((i, t0 + datetime.timedelta(hours=i), "admin@corp.example", action, obj, p, status))
    return spark.createDataFrame(full, schema)


def test_privileges_latest_event_wins_and_groups_and_public(spark):
    # Made-up audit events for the test.
    audit = _audit(spark, [
        ("GRANT", "gold.t", {"privilege": "ALL PRIVILEGES", "principal": "ana@corp.example"}, 200),
        ("REVOKE", "gold.t", {"privilege": "MODIFY", "principal": "ana@corp.example"}, 200),
        ("GRANT", "gold.u", {"privilege": "SELECT", "principal": "team"}, 200),
        ("addPrincipalToGroup", None, {"group_name": "team", "principal": "bo@corp.example"}, 200),
        ("addPrincipalToGroup", None, {"group_name": "team", "principal": "cy@corp.example"}, 200),
        ("removePrincipalFromGroup", None, {"group_name": "team", "principal": "cy@corp.example"}, 200),
        ("GRANT_SELECT", "gold.p", {"principal": "PUBLIC"}, 200),
        ("GRANT", "gold.v", {"privilege": "SELECT", "principal": "ana@corp.example"}, 403),
        ("GRANT", "gold", {"privilege": "USAGE", "principal": "bo@corp.example"}, 200),
    ])
    got = {tuple(r) for r in gov.effective_privileges(audit).collect()}
    assert got == {
        ("ana@corp.example", "gold.t", "SELECT"), ("ana@corp.example", "gold.t", "USAGE"),
        ("bo@corp.example", "gold.u", "SELECT"), ("bo@corp.example", "gold", "USAGE"),
        ("ana@corp.example", "gold.p", "SELECT"), ("bo@corp.example", "gold.p", "SELECT"),
        ("cy@corp.example", "gold.p", "SELECT"),
    }


def test_share_grant_to_unknown_recipient_gives_nothing(spark):
    # Made-up sharing events for the test.
    audit = _audit(spark, [
        ("addTableToShare", "gold.r", {"share_name": "s"}, 200),
        ("createRecipient", None, {"recipient_name": "known", "identity": "old@p.example"}, 200),
        ("createRecipient", None, {"recipient_name": "known", "identity": "new@p.example"}, 200),
        ("GRANT_SHARE", None, {"share_name": "s", "recipient_name": "known"}, 200),
        ("GRANT_SHARE", None, {"share_name": "s", "recipient_name": "ghost"}, 200),
        ("GRANT_SHARE", None, {"share_name": "s", "recipient_name": "late"}, 200),
        ("createRecipient", None, {"recipient_name": "late", "identity": "late@p.example"}, 200),
        ("REVOKE_SHARE", None, {"share_name": "s", "recipient_name": "late"}, 200),
    ])
    got = {tuple(r) for r in gov.share_entitlements(audit).collect()}
    assert got == {("s", "known", "new@p.example", "gold.r")}


def test_grant_audit_is_case_sensitive(spark):
    audit = _audit(spark, [("GRANT", "x", {}, 403), ("grant_preview", "x", {}, 200), ("REVOKE_SHARE", None, {}, 200),
                           ("GRANT_SHARE", None, {}, 200)])
    assert sorted(r.action_name for r in gov.grant_audit(audit).collect()) == ["GRANT", "GRANT_SHARE"]


def test_sensitive_queries_substring_any_case(spark):
    hist = spark.createDataFrame(
        [(1, "customer_profiles", "select customer_ssn"), (2, "customer_profiles", "SELECT SSN"),
         (3, "Customer_Profiles", "ssn"), (4, "customer_profiles", None), (5, "customer_profiles", "last_SsN_check"),
         (6, None, "ssn")],
        "query_id long, object_name string, query_text string",
    )
    assert sorted(r.query_id for r in gov.sensitive_queries(hist).collect()) == [1, 2, 5]


def test_share_export_writes_snapshots(spark, sf, scratch_dir):
    manifest = governance.partner_share_export(spark, sf, lake_root=scratch_dir)
    rows = manifest.collect()
    assert rows
    for r in rows:
        if r.snapshot_path is not None:
            assert spark.read.parquet(r.snapshot_path).count() == r.rows


def test_apply_masks_and_row_filter(spark):
    df = spark.createDataFrame([("a@b.c", 1), ("x", 2)], "email string, n int")
    masked = gov.apply_masks(df, {"email": mask_email})
    assert [tuple(r) for r in masked.collect()] == [("***@b.c", 1), (None, 2)]
    assert gov.apply_row_filter(df, viewer_allowed(["u"], "u")).count() == 2
    assert gov.apply_row_filter(df, viewer_allowed(["u"], "v")).count() == 0


def test_views_are_published_under_stable_names(spark, sf):
    governance.masked_customer_view(spark, sf)
    governance.risk_row_filter_view(spark, sf, allowed=["a@corp.example"], viewer="a@corp.example")
    assert spark.table(governance.MASKED_VIEW).filter(~F.col("email").startswith("***@")).count() == 0
    assert spark.sql(f"SELECT count(*) FROM {governance.FILTERED_RISK_VIEW}").first()[0] > 0
