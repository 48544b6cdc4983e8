import collections
import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators import access
from creditlake.plans import feeds, governance, loads, upkeep
from creditlake.sources.files import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reads_without_grant_match_reference_sql(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(source, "audit_log.parquet")):
        pytest.skip(f"no tables in {folder}")
    found = governance.reads_without_grant(spark, source)
    assert_same(found, source, governance.READS_WITHOUT_GRANT_SQL)
    assert 0 < found.count() < read_table(spark, source, "audit_log").filter("action_name = 'getTable'").count()


def test_only_grants_before_a_read_excuse_it(spark, scratch_dir):
    # Made-up events: u@x joins the group g after it got SELECT, and leaves it again.
    events = [
        ("getTable", "u@x", "t", None), ("GRANT", "a@x", "t", ("ALL PRIVILEGES", "g", None)), ("getTable", "u@x", "t", None),
        ("addPrincipalToGroup", "a@x", None, (None, "u@x", "g")), ("getTable", "u@x", "t", None), ("getTable", "u@x", "T", None),
        ("removePrincipalFromGroup", "a@x", None, (None, "u@x", "g")), ("getTable", "u@x", "t", None),
        ("GRANT_SELECT", "a@x", "t", (None, "PUBLIC", None)), ("getTable", "new@x", "t", None),
        ("REVOKE", "a@x", "t", ("SELECT", "PUBLIC", None)), ("getTable", "new@x", "t", None),
    ]
    rows = [(i, datetime.datetime(2024, 1, 1), user, action, table, params, 200) for i, (action, user, table, params) in enumerate(events)]
    spark.createDataFrame(rows, "event_id long, timestamp timestamp, user_email string, action_name string, object_name string, "
                          "request_params struct<privilege: string, principal: string, group_name: string>, response_status int"
                          ).write.parquet(f"{scratch_dir}/audit_log.parquet")
    assert sorted(r.event_id for r in governance.reads_without_grant(spark, scratch_dir).collect()) == [0, 2, 5, 7, 11]


def _shuffled_bytes(frame):
    """Bytes that all exchanges of ``frame`` have written, after running it."""
    frame.collect()
    todo, total = [frame._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            total += node.metrics().apply("dataSize").value()
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
    return total


def test_read_audit_grows_with_the_log(spark):
    def audit(n):
        # Made-up events: n users read a table whose grant to everyone changes 4 n times, over several days.
        at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 100)
        change, user = F.col("id") % 2 == 0, F.concat(F.lit("u"), (F.col("id") % n).cast("string"), F.lit("@x"))
        action = F.when(~change, "getTable").when(F.col("id") % 4 == 0, "GRANT_SELECT").otherwise("REVOKE")
        params = F.struct(F.lit("SELECT").alias("privilege"), F.when(change, "PUBLIC").alias("principal"), F.lit(None).cast("string").alias("group_name"))
        return spark.range(8 * n).select(
            F.col("id").alias("event_id"), at.alias("timestamp"), user.alias("user_email"), action.alias("action_name"),
            F.lit("t").alias("object_name"), params.alias("request_params"), F.lit(200).alias("response_status"))

    small, large = (access.reads_without_grant(audit(n)) for n in (151, 601))
    assert _shuffled_bytes(large) < 6 * _shuffled_bytes(small)
    assert {r.event_id for r in small.collect()} == set(range(3, 8 * 151, 4))


def _expected_quality(rows, rules):
    days, first = collections.defaultdict(collections.Counter), {}
    for row in rows:
        day = row[rules.arrival].date()
        days[day]["landed"] += 1
        if row[rules.key] is None or (rules.positive and not (row[rules.positive] or 0) > 0):
            days[day]["rejected"] += 1
            continue
        version = row[rules.version]
        days[day]["late"] += version is not None and row[rules.arrival] - version > datetime.timedelta(days=1)
        first[row[rules.key], version] = min(day, first.get((row[rules.key], version), day))
    for day in first.values():
        days[day]["new"] += 1
    return {(rules.name, day, n["landed"], n["rejected"], n["new"], n["landed"] - n["rejected"] - n["new"], n["late"]) for day, n in days.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_quality_matches_a_plain_count(spark, data_root, scratch_dir, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"no tables in {folder}")
    found = upkeep.feed_quality_report(spark, source, lake_root=scratch_dir).collect()
    expected = set()
    for feed, rules in upkeep.FEED_RULES:
        expected |= _expected_quality(read_table(spark, source, feed.name, feed.raw_schema).collect(), rules)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    cleaned = {"loan_updates": feeds.loan_versions, "customer_updates": feeds.customer_versions,
               "transaction_updates": feeds.transaction_versions, "risk_scores": feeds.risk_versions}
    for name, versions in cleaned.items():
        assert sum(row.new_versions for row in found if row.feed == name) == versions(spark, source).count()
    kept = Lake(spark, scratch_dir).read(upkeep.QUARANTINE_TABLE).collect()
    assert collections.Counter(row.feed for row in kept) == +collections.Counter({name: sum(r.rejected_rows for r in found if r.feed == name) for name in cleaned})
    assert all(row.reason and "landing_file" in json.loads(row.row) for row in kept if row.feed == "loan_updates")


def test_purged_customers_are_gone_from_every_table(spark, sf, scratch_dir):
    report = {row.table_name: row for row in upkeep.purge_deleted_customers(spark, sf, lake_root=scratch_dir).collect()}
    deleted = {row.customer_id for row in read_table(spark, sf, "customer_profiles").collect()
               if row.customer_id is not None and (row.is_deleted or "").strip(" ").lower() in ("true", "1")}
    lake = Lake(spark, scratch_dir)
    assert deleted and list(report) == upkeep.CUSTOMER_TABLES
    for name, row in report.items():
        before, after = read_table(spark, sf, name), lake.read(f"customers.{name}")
        kept = before.filter(F.col("customer_id").isNull() | ~F.col("customer_id").isin(list(deleted)))
        assert after.schema == before.schema and after.exceptAll(kept).count() == kept.exceptAll(after).count() == 0
        assert (row.rows_before, row.rows_after) == (before.count(), after.count()) and row.rows_removed == row.rows_before - row.rows_after
    assert all(row.rows_removed == 0 for row in upkeep.purge_deleted_customers(spark, sf, lake_root=scratch_dir).collect())


def test_a_crash_before_the_last_copy_switches_no_table(spark, scratch_dir, monkeypatch):
    lake = Lake(spark, scratch_dir)
    lake.replace_together({"lab.a": spark.range(3), "lab.b": spark.range(4)})
    broken = spark.range(9).select(F.raise_error(F.lit("disk full")).cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        lake.replace_together({"lab.a": spark.range(7), "lab.b": broken})
    assert (lake.read("lab.a").count(), lake.read("lab.b").count()) == (3, 4)


def test_rebuilt_tables_keep_every_value(spark, sf, scratch_dir):
    landed = {}
    for feed, *_ in upkeep.NAMED_FEEDS:
        landed[feed.name] = os.path.join(scratch_dir, feed.name)
        rows = read_table(spark, sf, feed.name, feed.schema)
        nothing = spark.createDataFrame([(None,) * len(feed.schema)], feed.schema)
        rows.unionByName(nothing).write.json(landed[feed.name], timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    for _ in range(2):
        counts = {row.table_name: row.row_count for row in upkeep.rebuild_lake_from_files(spark, landed).collect()}
        assert len(counts) == 8
        for feed, name, _ in upkeep.NAMED_FEEDS:
            raw, source = spark.table(f"bronze_{name}"), read_table(spark, sf, feed.name, feed.schema)
            assert raw.exceptAll(source).count() == 1 and source.exceptAll(raw).count() == 0
            assert counts[f"bronze_{name}"] == source.count() + 1
            assert spark.catalog.getTable(f"silver_{name}").description
        assert counts["silver_transaction_data"] == feeds.transaction_versions(spark, sf).count()
    assert spark.table("customer_clv_segment").count() > 0


def test_historic_tables_can_be_queried_by_name(spark, tiny):
    counts = {row.table_name: row.row_count for row in upkeep.historic_lake_tables(spark, tiny).collect()}
    assert len(counts) == 7 and counts["bronze_transactions"] == read_table(spark, tiny, "transaction_messages").count()
    assert counts["credit_scores"] == loads.historic_score_backfill(spark, tiny).count()
    raw, cleaned = spark.table("historic.bronze_loan_applications"), spark.table("historic.silver_loan_applications")
    assert cleaned.count() == counts["silver_loan_applications"] > 0 and cleaned.exceptAll(raw).count() == 0
    assert raw.columns == schemas.names(schemas.LOAN_HISTORIC)


@pytest.mark.parametrize("loaded", [False, True])
def test_late_versions_are_restored_once(spark, sf, scratch_dir, loaded):
    if loaded:
        loads.incremental_loan_load(spark, sf, lake_root=scratch_dir)
    found = upkeep.restore_late_versions(spark, sf, lake_root=scratch_dir)
    assert_same(found, sf, upkeep.LATE_VERSIONS_SQL)
    assert {row.feed for row in found.select("feed").distinct().collect()} == {rules.name for _, rules in upkeep.FEED_RULES}
    upkeep.restore_late_versions(spark, sf, lake_root=scratch_dir)
    cleaned = {"loan_updates": feeds.loan_versions, "customer_updates": feeds.customer_versions,
               "transaction_updates": feeds.transaction_versions, "risk_scores": feeds.risk_versions}
    for _, rules in upkeep.FEED_RULES:
        table = Lake(spark, scratch_dir).read(f"complete.{rules.name}").select(rules.key, rules.version)
        expected = cleaned[rules.name](spark, sf).select(rules.key, rules.version)
        assert table.exceptAll(expected).count() == expected.exceptAll(table).count() == 0
