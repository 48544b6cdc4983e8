import os

import pytest
from pyspark.sql import functions as F

from creditlake.functions.money import exact_sum
from creditlake.lake import Lake
from creditlake.operators.versions import upsert_latest
from creditlake.plans import clv, governance, loads
from creditlake.sources.files import read_table


def _versions(lake, table):
    return [name for name in os.listdir(lake.table_dir(table)) if name.startswith("v-")]


def test_a_run_deletes_only_its_own_superseded_versions(spark, scratch_dir):
    Lake(spark, scratch_dir).replace(spark.range(1), "gold.t")
    earlier = _versions(Lake(spark, scratch_dir), "gold.t")
    lake = Lake(spark, scratch_dir)
    for n in range(2, 7):
        before = lake.replace(spark.range(n), "gold.t")
    assert before.count() == 6
    assert len(_versions(lake, "gold.t")) == 3 and set(earlier) < set(_versions(lake, "gold.t"))


def _newest(current, new):
    return upsert_latest(current, new, ["id"], "version")


def test_a_merge_of_few_keys_rewrites_few_parts(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    rows = spark.range(500).select("id", F.lit(1).alias("version"), F.concat(F.lit("v"), "id").alias("text"))
    assert lake.merge(rows, "gold.t", ["id"], _newest, parts=16).count() == 500
    before = set(lake.current_folders("gold.t"))
    few = spark.createDataFrame([(3, 2, "new"), (4, 0, "old"), (1000, 1, None)], "id long, version int, text string")
    for _ in range(2):  # Merging again changes nothing.
        merged = Lake(spark, scratch_dir).merge(few, "gold.t", ["id"], _newest)
        found = {row.id: row.text for row in merged.collect()}
        assert found == {i: f"v{i}" for i in range(500)} | {3: "new", 1000: None}
    after = set(lake.current_folders("gold.t"))
    assert len(before) == len(after) == 16 and 1 <= len(after - before) <= 3
    # Nothing is deleted that an earlier run wrote; what no table names any more is listed.
    assert before - after <= set(lake.superseded("gold.t", older_than_days=0)) and not lake.superseded("gold.t")
    assert not after & set(lake.superseded("gold.t", older_than_days=0))
    assert all(os.path.isdir(folder) for folder in before)


def test_merging_into_a_replaced_or_an_empty_table(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    rows = spark.range(5).select("id", F.lit(1).alias("version"))
    lake.replace(rows, "gold.whole")
    assert lake.merge(rows.selectExpr("id + 3 AS id", "version"), "gold.whole", ["id"], _newest).count() == 8
    assert lake.merge(rows.limit(0), "gold.none", ["id"], _newest).count() == 0
    assert lake.merge(rows, "gold.none", ["id"], _newest).count() == 5


def test_a_published_table_has_a_name_and_a_comment(spark, tiny):
    stored = clv.clv_segments(spark, tiny)
    again = clv.clv_segments(spark, tiny)
    assert spark.sql("SELECT count(*) FROM gold.customer_clv_segment").first()[0] == stored.count() == again.count()
    assert spark.catalog.getTable("gold.customer_clv_segment").description == clv.CLV_COMMENT


def test_publishing_leaves_a_managed_table_alone(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    lake.replace(spark.range(3), "lab.taken")
    spark.sql(f"CREATE DATABASE lab LOCATION '{scratch_dir}/lab'")
    spark.range(5).write.saveAsTable("lab.taken")
    with pytest.raises(ValueError, match="did not publish"):
        lake.publish("lab.taken")
    assert spark.table("lab.taken").count() == 5


@pytest.mark.parametrize("job, table, keys", [
    (loads.historic_loan_load, "loan_applications", ["application_id"]),
    (loads.historic_customer_load, "customer_profiles", ["customer_id"]),
    (loads.incremental_loan_load, "loan_updates", ["application_id", "last_updated_at"]),
    (loads.incremental_customer_load, "customer_updates", ["customer_id", "last_updated_at"]),
    (loads.incremental_transaction_load, "transaction_updates", ["transaction_id", "last_updated_at"]),
])
def test_load_jobs_read_json_folders(spark, tiny, scratch_dir, job, table, keys):
    folder = os.path.join(scratch_dir, "landed")
    read_table(spark, tiny, table).write.json(folder, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    from_json, from_parquet = job(spark, tiny, files=folder), job(spark, tiny)
    assert from_json.schema == from_parquet.schema
    # Which of several conflicting versions stays is open, so keys and times are compared.
    rows = sorted(from_json.select(keys).collect(), key=str)
    assert rows and rows == sorted(from_parquet.select(keys).collect(), key=str)


def test_infinite_amounts_are_errors(spark):
    amounts = spark.createDataFrame([(1.0,), (None,)], "amount double")
    assert amounts.agg(exact_sum("amount")).first()[0] == 1
    for odd in (float("inf"), float("-inf"), float("nan")):
        with pytest.raises(Exception, match="not finite"):
            amounts.union(spark.createDataFrame([(odd,)], "amount double")).agg(exact_sum("amount")).collect()


def test_shared_tables_come_from_the_lake_with_masked_emails(spark, sf, scratch_dir):
    lake = Lake(spark, scratch_dir)
    for name in ("customer_risk_scores", "customer_clv_segment", "customer_risk_predictions"):
        lake.replace(spark.range(7), f"gold.{name}")
    lake.replace(spark.createDataFrame([("a@b.c",)], "email string"), "gold.customer_profiles")
    rows = governance.partner_share_export(spark, sf, lake_root=scratch_dir).collect()
    assert rows
    for row in rows:
        exported = spark.read.parquet(row.snapshot_path)
        assert row.rows == exported.count() == (1 if "email" in exported.columns else 7)
        assert "email" not in exported.columns or exported.first().email == "***@b.c"


def test_an_unknown_shared_table_is_an_error(spark, sf, scratch_dir):
    audit = read_table(spark, sf, "audit_log")
    renamed = F.when(F.col("action_name") == "addTableToShare", F.lit("gold.unheard_of")).otherwise(F.col("object_name"))
    audit.withColumn("object_name", renamed).write.parquet(f"{scratch_dir}/audit_log.parquet")
    with pytest.raises(ValueError, match="gold.unheard_of"):
        governance.partner_share_export(spark, scratch_dir)
