from pyspark.sql import functions as F

from creditlake.plans import data_export, loads
from creditlake.sources.files import read_table
from tests.oracle import assert_same


def test_manifest_counts_every_row_with_a_customer(spark, sf, scratch_dir):
    found = data_export.customer_data_export(spark, sf, lake_root=scratch_dir)
    assert_same(found.filter(F.col("source_table").isin(data_export.CUSTOMER_TABLES)), sf, data_export.STORED_ROWS_SQL)
    total = {r.source_table: r.n for r in found.groupBy("source_table").agg(F.sum("row_count").alias("n")).collect()}
    for name, rows in {"transaction_messages": loads.decode_transaction_messages(spark, sf), "score_pages": loads.historic_score_backfill(spark, sf)}.items():
        assert total[name] == rows.filter("customer_id IS NOT NULL").count() > 0


def test_a_copy_holds_one_customer_whoever_else_asked(spark, tiny, scratch_dir):
    everyone = data_export.customer_data_export(spark, tiny, lake_root=scratch_dir + "/all")
    one, other = [r.customer_id for r in everyone.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(2).collect()]
    asked = data_export.customer_data_export(spark, tiny, lake_root=scratch_dir + "/some", customer_ids=[one, other, other, "nobody"])
    assert {r.customer_id for r in asked.collect()} == {one, other}
    for name in data_export.EXPORTED:
        whole, some = (data_export.customer_copy(spark, f"{scratch_dir}/{run}", one)[name] for run in ("all", "some"))
        assert whole.exceptAll(some).count() == some.exceptAll(whole).count() == 0
        if name in data_export.CUSTOMER_TABLES:
            source = read_table(spark, tiny, name).filter(F.col("customer_id") == one)
            assert whole.schema == source.schema and whole.exceptAll(source).count() == source.exceptAll(whole).count() == 0
    assert data_export.customer_data_export(spark, tiny, customer_ids=[]).count() == 0
