import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from creditlake import schemas
from creditlake.lake import Lake
from creditlake.operators import cleansing
from creditlake.plans import loads
from creditlake.sources.files import stream_table
from creditlake.sources.messages import decode_messages
from creditlake.sources.score_pages import score_entries
from creditlake.streaming import feeds
from tests.oracle import assert_same, duck

CLEAN_SQL = {
    "incremental_loan_load": loads.INCREMENTAL_LOAN_SQL,
    "incremental_transaction_load": loads.INCREMENTAL_TRANSACTION_SQL,
    "incremental_risk_load": loads.INCREMENTAL_RISK_SQL,
    "streaming_high_risk_alerts": loads.HIGH_RISK_ALERTS_SQL,
    "daily_user_dbu_stream": loads.DAILY_USER_DBU_SQL,
    "decode_transaction_messages": loads.DECODE_MESSAGES_SQL,
    "historic_score_backfill": loads.SCORE_BACKFILL_SQL,
}


@pytest.mark.parametrize("name", sorted(CLEAN_SQL))
def test_snapshot_loads_match_reference_sql(spark, sf, name):
    assert_same(getattr(loads, name)(spark, sf), sf, CLEAN_SQL[name])


def test_stream_state_looks_up_each_row_once(spark, sf, scratch_dir):
    feeds.prefer_disk_backed_state(spark)
    stream = stream_table(spark, sf, "risk_scores", schemas.RISK)
    query = Lake(spark, scratch_dir).append_stream(cleansing.clean_risk_updates(stream), feeds.RISK.clean_table)
    lookups = sum(state.customMetrics["rocksdbGetCount"] for batch in query.recentProgress for state in batch.stateOperators)
    assert 0 < lookups <= spark.read.parquet(f"{sf}/risk_scores.parquet").count()


def test_customer_load_keeps_every_version(spark, sf):
    got = loads.incremental_customer_load(spark, sf)
    _, rows = duck(sf, "SELECT count(*) FROM (SELECT DISTINCT customer_id, last_updated_at FROM customer_updates "
                       "WHERE customer_id IS NOT NULL)")
    assert got.count() == rows[0][0]
    assert got.select("customer_id", "last_updated_at").distinct().count() == rows[0][0]


def test_historic_loan_load_rules(spark, sf):
    out = loads.historic_loan_load(spark, sf)
    assert out.groupBy("application_id").count().filter("count > 1").count() == 0
    assert out.filter(~F.col("status").isin("approved", "pending", "rejected") | (F.col("loan_amount") <= 0)).count() == 0
    raw = spark.read.parquet(os.path.join(sf, "loan_applications.parquet"))
    assert out.subtract(raw.select(*out.columns)).count() == 0


def test_dedup_before_filter_can_drop_a_key(spark):
    rows = [("L1", "C", -5.0, "approved", None, "web")] * 3 + [("L2", "C", 5.0, "pending", None, "web")]
    df = spark.createDataFrame(rows, schemas.LOAN_HISTORIC)
    got = {r.application_id for r in cleansing.clean_loan_applications(df).collect()}
    assert got == {"L2"}


def test_historic_customer_load_keeps_soft_deleted(spark, sf):
    out = loads.historic_customer_load(spark, sf)
    _, ids = duck(sf, "SELECT count(DISTINCT customer_id) FROM customer_profiles")
    assert out.count() == ids[0][0]
    assert out.filter(F.col("is_deleted") != "false").count() > 0


def test_decode_malformed_and_wrong_types(spark):
    # Made-up messages for the test, including truncated and wrongly typed ones.
    values = [
        b'{"transaction_id":"T1","customer_id":"C1","amount":2.5,"currency":"USD","timestamp":"2023-01-01T00:00:00.123Z","status":"completed"}',
        b'{"transaction_id":"T2","amount":"2.5","status":"Completed","extra":1}',
        b'{"transaction_id":"T3","amount":1',
        None,
    ]
    msgs = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value binary")
    got = {r.offset: r for r in decode_messages(msgs).collect()}
    assert got[0].amount == 2.5 and got[0].timestamp == datetime.datetime(2023, 1, 1, 0, 0, 0, 123000)
    assert got[1].transaction_id == "T2" and got[1].amount is None and got[1].status == "Completed"
    assert all(getattr(got[2], f) is None for f in ("transaction_id", "amount", "status"))
    assert all(getattr(got[3], f) is None for f in ("transaction_id", "amount", "status"))


def test_decode_one_row_per_message(spark, sf):
    out = loads.decode_transaction_messages(spark, sf)
    _, n = duck(sf, "SELECT count(*) FROM transaction_messages")
    assert out.count() == n[0][0]


def test_replay_filters_before_dedup_and_restarts(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    schema = schemas.MESSAGE_LOG

    def write(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(log, name))

    def msg(tid, amount, status):
        return json.dumps({"transaction_id": tid, "customer_id": "C", "amount": amount, "currency": "USD",
                           "timestamp": "2023-01-01T00:00:00Z", "status": status}).encode()

    ts = datetime.datetime(2023, 1, 1)
    write("a", [(None, msg("T1", 0.0, "completed"), "t", 0, 0, ts, 0), (None, msg("T1", 3.0, "completed"), "t", 0, 1, ts, 0),
                (None, msg("T2", 1.0, "Completed"), "t", 0, 2, ts, 0)])
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    from creditlake.streaming.replay import replay_transactions
    def stream():
        return spark.readStream.schema(schema).parquet(log + "/*")

    first = replay_transactions(lake, stream())
    assert [(r.transaction_id, r.amount) for r in first.collect()] == [("T1", 3.0)]
    write("b", [(None, msg("T1", 4.0, "pending"), "t", 0, 3, ts, 0), (None, msg("T2", 2.0, "failed"), "t", 0, 4, ts, 0)])
    again = replay_transactions(lake, stream())
    assert sorted((r.transaction_id, r.amount) for r in again.collect()) == [("T1", 3.0), ("T2", 2.0)]


def d(day, h=0):
    return datetime.datetime(2024, 1, day, h)


def _feed_file(spark, folder, rows):
    spark.createDataFrame(rows, "k string, t timestamp, v int").coalesce(1).write.json(folder)


def test_watermark_sequence_one_run_per_file(spark, scratch_dir):
    # Three deliveries of made-up versions; one-day lateness on t.
    files = [
        [("a", d(10), 1), ("a", d(10), 1)],
        [("a", d(10), 2), ("a", d(9, 12), 3), ("b", d(5), 4), ("c", d(9), 5), ("d", None, 6)],
        [("e", d(5), 7), ("d", None, 8)],
    ]
    feed = feeds.Feed("kv", schemas.struct_of(("k", schemas.S), ("t", schemas.TS), ("v", schemas.I)),
                      lambda df: cleansing.dedup_versions(df, ["k"], "t"), raw_extra=())
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    landing = os.path.join(scratch_dir, "landing")
    for i, rows in enumerate(files):
        _feed_file(spark, os.path.join(landing, f"f{i}"), rows)
        out = feeds.load_feed(spark, lake, feed, landing + "/*", fmt="json")
    assert sorted(r.v for r in out.collect()) == [1, 3, 6]


def test_watermark_all_in_one_batch_keeps_everything(spark, scratch_dir):
    rows = [("a", d(10), 1), ("a", d(10), 1), ("a", d(9, 12), 3), ("b", d(5), 4), ("c", d(9), 5), ("d", None, 6),
            ("e", d(5), 7), ("d", None, 8)]
    feed = feeds.Feed("kv", schemas.struct_of(("k", schemas.S), ("t", schemas.TS), ("v", schemas.I)),
                      lambda df: cleansing.dedup_versions(df, ["k"], "t"), raw_extra=())
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    _feed_file(spark, os.path.join(scratch_dir, "landing", "f0"), rows)
    out = feeds.load_feed(spark, lake, feed, os.path.join(scratch_dir, "landing") + "/*", fmt="json")
    assert out.count() == 6


def test_incremental_load_restart_does_not_repeat(spark, sf, scratch_dir):
    first = loads.incremental_loan_load(spark, sf, lake_root=scratch_dir).count()
    again = loads.incremental_loan_load(spark, sf, lake_root=scratch_dir).count()
    assert first == again


def test_risk_pulls_land_once_and_move_cursor(spark, sf, scratch_dir):
    first = loads.incremental_risk_load(spark, sf, lake_root=scratch_dir).count()
    again = loads.incremental_risk_load(spark, sf, lake_root=scratch_dir).count()
    assert first == again
    landed = [p for p in os.listdir(os.path.join(scratch_dir, "landing", "risk")) if p.startswith("pull=")]
    assert landed and all(p.startswith("pull=risk_data_") for p in landed)


def test_score_pages_retry_and_stop(spark):
    # Made-up API responses: page 2 fails once, page 4 never succeeds.
    def body(page, n):
        return json.dumps({"page": page, "page_size": 2, "scores": [
            {"customer_id": f"C{page}{i}", "score": 700 + i, "bureau": "North", "as_of": "2023-10-01"} for i in range(n)]})
    ts = datetime.datetime(2023, 12, 1)
    rows = [(1, 1, 200, ts, body(1, 2)), (2, 1, 503, ts, ""), (2, 2, 200, ts, body(2, 1)), (3, 1, 200, ts, body(3, 2)),
            (4, 1, 500, ts, None), (5, 1, 200, ts, body(5, 2))]
    responses = spark.createDataFrame(rows, schemas.SCORE_PAGE_RESPONSE)
    got = sorted((r.page, r.position, r.customer_id, r.score) for r in score_entries(responses).collect())
    assert got == [(1, 0, "C10", 700), (1, 1, "C11", 701), (2, 0, "C20", 700), (3, 0, "C30", 700), (3, 1, "C31", 701)]


def test_score_backfill_reads_every_page(spark, sf, scratch_dir):
    out = loads.historic_score_backfill(spark, sf, lake_root=scratch_dir)
    _, n = duck(sf, """SELECT sum(json_array_length(body, '$.scores')) FROM score_pages WHERE http_status = 200""")
    assert out.count() == n[0][0]
    stored = os.listdir(Lake(spark, scratch_dir).current_path("bronze.credit_scores"))
    assert any(name.endswith(".json") for name in stored)


def test_inferred_schema_is_kept_for_restarts(spark, scratch_dir):
    from creditlake.sources.files import infer_schema
    feed = os.path.join(scratch_dir, "feed")
    # Made-up landed records for the test.
    spark.createDataFrame([("C1", 1, "2024-01-01T00:00:00Z")], "customer_id string, n long, ts string") \
        .write.json(os.path.join(feed, "a"))
    first = infer_schema(spark, feed + "/*", os.path.join(scratch_dir, "schema"))
    assert {f.name: f.dataType.simpleString() for f in first.fields} == \
        {"customer_id": "string", "n": "bigint", "ts": "timestamp"}
    spark.createDataFrame([("C2", "x", "later")], "customer_id string, n string, ts string") \
        .write.json(os.path.join(feed, "b"))
    again = infer_schema(spark, feed + "/*", os.path.join(scratch_dir, "schema"))
    assert again == first


def test_daily_usage_counts_open_days_and_drops_final_ones(spark, scratch_dir):
    from creditlake.streaming.alerts import daily_user_usage
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    landing = os.path.join(scratch_dir, "land")

    def at(day, hour):
        return datetime.datetime(2024, 1, day, hour)

    def deliver(i, rows):
        # Made-up usage records for the test.
        spark.createDataFrame([("r", t, t, "u", "c", "job", v) for t, v in rows], schemas.BILLING_USAGE) \
            .coalesce(1).write.json(os.path.join(landing, f"f{i}"))

    def run():
        stream = spark.readStream.schema(schemas.BILLING_USAGE).json(landing + "/*")
        return {(r.usage_day.day, r.total_dbu) for r in daily_user_usage(lake, stream).collect()}

    deliver(0, [(at(1, 10), 1.0), (at(5, 10), 2.0)])
    assert run() == {(1, 1.0), (5, 2.0)}
    # Jan 2 ended more than a day before the latest event (Jan 5 10:00): final, so its row is dropped.
    # Jan 4 is still open, so both of its rows count, even the one older than the watermark.
    deliver(1, [(at(2, 12), 5.0), (at(4, 8), 7.0), (at(4, 12), 11.0)])
    assert run() == {(1, 1.0), (4, 18.0), (5, 2.0)}
    from creditlake.streaming.alerts import FINAL_USER_DAY_TABLE
    final = {(r.usage_day.day, r.total_dbu) for r in lake.snapshot(FINAL_USER_DAY_TABLE).collect()}
    assert final == {(1, 1.0)}


def test_high_risk_alerts_restart_without_repeating(spark, sf, scratch_dir):
    first = loads.streaming_high_risk_alerts(spark, sf, lake_root=scratch_dir)
    n = first.count()
    assert first.filter(F.col("risk_score") <= 0.7).count() == 0
    again = loads.streaming_high_risk_alerts(spark, sf, lake_root=scratch_dir)
    assert again.count() == n


def test_read_files_accepts_a_top_level_json_array(spark, scratch_dir):
    from creditlake.sources.files import read_files
    path = os.path.join(scratch_dir, "array.json")
    with open(path, "w") as f:
        f.write('[{"application_id": "L1", "loan_amount": 5.0}, {"application_id": "L2"}]')
    rows = read_files(spark, path, schemas.LOAN_HISTORIC, multiLine="true").collect()
    assert sorted(r.application_id for r in rows) == ["L1", "L2"]


def test_historic_loans_brute_force_on_made_up_rows(spark):
    # Made-up application rows: repeats, a null id group, conflicting rows and invalid values.
    rows = [
        ("L1", "C1", 10.0, "approved", None, "web"), ("L1", "C1", 10.0, "approved", None, "web"),
        ("L2", "C2", 0.0, "pending", None, "web"), ("L3", "C3", 5.0, "Approved", None, "web"),
        ("L4", "C4", 5.0, " pending", None, "web"), ("L5", "C5", None, "rejected", None, None),
        ("L6", None, 7.0, None, None, "branch"), (None, "C7", 3.0, "pending", None, "web"),
        (None, "C8", 4.0, "rejected", None, "web"), ("L9", "C9", 9.0, "rejected", None, "broker"),
        ("L9", "C9", -9.0, "rejected", None, "broker"),
    ]
    df = spark.createDataFrame(rows, schemas.LOAN_HISTORIC)
    out = cleansing.clean_loan_applications(df).collect()
    ids = [r.application_id for r in out]
    assert len(ids) == len(set(ids))
    assert {"L1"} <= set(ids) <= {"L1", None, "L9"}
    for r in out:
        assert tuple(r) in {tuple(x) for x in rows}
        assert r.loan_amount > 0 and r.status in ("approved", "pending", "rejected")


def test_historic_customers_brute_force_on_made_up_rows(spark):
    # Made-up profiles: a null id, identical repeats, a soft delete and conflicting emails.
    rows = [
        (None, "N", "n@x", "1", None, None, "false"), ("C1", " Ana ", "ANA@X", "1", None, None, "TRUE"),
        ("C1", " Ana ", "ANA@X", "1", None, None, "TRUE"), ("C2", "Bo", "bo@x", "2", None, None, "1"),
        ("C2", "Bo", "bo@y", "2", None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.CUSTOMER_HISTORIC)
    out = cleansing.clean_customer_profiles(df).collect()
    assert sorted(r.customer_id for r in out) == ["C1", "C2"]
    assert all(tuple(r) in {tuple(x) for x in rows} for r in out)
    assert [r for r in out if r.customer_id == "C1"][0].name == " Ana "


def test_replay_keeps_one_row_per_valid_transaction(spark, sf):
    out = loads.historic_transaction_replay(spark, sf)
    _, n = duck(sf, f"""SELECT count(DISTINCT coalesce(transaction_id, '<null>')) FROM ({loads.DECODE_MESSAGES_SQL})
                        WHERE amount > 0 AND status IN ('completed', 'pending', 'failed')""")
    assert out.count() == n[0][0]
    assert out.filter((F.col("amount") <= 0) | ~F.col("status").isin("completed", "pending", "failed")).count() == 0


def test_continuous_alerts_emit_while_running(spark, scratch_dir):
    from creditlake.streaming.alerts import ALERTS_TABLE, start_high_risk_alerts
    landing = os.path.join(scratch_dir, "risk")
    # Made-up risk observations for the test.
    spark.createDataFrame([("C1", 0.9, "high", datetime.datetime(2024, 1, 2)), ("C2", 0.7, "high", datetime.datetime(2024, 1, 2)),
                           ("C1", 0.9, "high", datetime.datetime(2024, 1, 2))], schemas.RISK).write.json(os.path.join(landing, "a"))
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    query = start_high_risk_alerts(lake, spark.readStream.schema(schemas.RISK).json(landing + "/*"), every="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([("C3", 1.25, "HIGH", datetime.datetime(2024, 1, 3))], schemas.RISK) \
            .write.json(os.path.join(landing, "b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.customer_id for r in lake.snapshot(ALERTS_TABLE).collect()) == ["C1", "C3"]


def test_stream_with_kept_inferred_schema(spark, scratch_dir):
    from creditlake.sources.files import stream_inferred
    feed = os.path.join(scratch_dir, "feed")
    # Made-up landed records for the test.
    spark.createDataFrame([("C1", 0.5)], "customer_id string, risk_score double").write.json(os.path.join(feed, "a"))
    stream = stream_inferred(spark, feed + "/*", os.path.join(scratch_dir, "schema"))
    out = os.path.join(scratch_dir, "out")
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", os.path.join(scratch_dir, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert [(r.customer_id, r.risk_score) for r in rows] == [("C1", 0.5)]


def test_decoding_rejects_trailing_text_and_wrong_kinds(spark):
    # Made-up messages: one whole, the others not one complete object or with values of the wrong kind.
    whole = '{"transaction_id": "T1", "amount": 2.5, "timestamp": "2023-01-01T00:00:00Z", "other": 1}'
    values = [whole, whole + " trailing", whole + whole, whole + "," + whole, "[1]", None,
              '{"transaction_id": 123, "amount": "NaN", "timestamp": 5, "status": "ok"}']
    frame = spark.createDataFrame([(0, i, None if v is None else v.encode()) for i, v in enumerate(values)],
                                  "partition int, offset long, value binary")
    rows = {r["offset"]: r for r in decode_messages(frame).collect()}
    assert (rows[0]["transaction_id"], rows[0]["amount"]) == ("T1", 2.5) and rows[0]["timestamp"] is not None
    for i in range(1, 6):
        assert set(rows[i][2:]) == {None}
    assert rows[6]["status"] == "ok"
    assert rows[6]["transaction_id"] is rows[6]["amount"] is rows[6]["timestamp"] is None
