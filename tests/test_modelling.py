import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from creditlake.lake import Lake
from creditlake.ml import dataset
from creditlake.ml.dataset import train_test_split
from creditlake.ml.scoring import probability_udf, score, with_udf_score
from creditlake.operators.layout import clustered
from creditlake.plans import feeds, modelling
from creditlake.streaming.feeds import CUSTOMERS, RISK, TRANSACTIONS, load_feed
from creditlake.streaming.scoring import score_changed_customers
from tests.oracle import duck

TRAINING_SQL = modelling.TRAIN_TEST_SPLIT_SQL


def test_training_split_matches_reference_sql(spark, sf):
    from tests.oracle import assert_same
    assert_same(modelling.risk_train_test_split(spark, sf), sf, TRAINING_SQL,
                columns=["customer_id", "age", "txn_count", "avg_txn_amount", "max_txn_amount", "risk_score",
                         "risk_score_timestamp", "is_high_risk", "split"])


def test_split_keeps_customer_on_one_side_and_ignores_partitioning(spark, sf):
    split = modelling.risk_train_test_split(spark, sf)
    assert split.groupBy("customer_id").agg(F.countDistinct("split").alias("n")).filter("n > 1").count() == 0
    again = dataset.train_test_split(modelling.build_training(spark, sf).repartition(3, "risk_score"))
    assert sorted(split.select("customer_id", "split").distinct().collect()) == \
        sorted(again.select("customer_id", "split").distinct().collect())
    share = split.filter("split = 'test'").select("customer_id").distinct().count() / \
        split.select("customer_id").distinct().count()
    assert 0.15 < share < 0.25


def test_null_customer_is_train(spark):
    df = spark.createDataFrame([(None,), ("x",)], "customer_id string")
    assert dataset.train_test_split(df).filter(F.col("customer_id").isNull()).first().split == "train"


def test_customer_without_transactions_keeps_null_features(spark):
    customers = spark.createDataFrame([("a", "F", 30), ("a", "F", 31), ("b", None, None)], "customer_id string, gender string, age int")
    tx = spark.createDataFrame([("b", 5.0)], "customer_id string, amount double")
    risks = spark.createDataFrame(
        [("a", 0.7, "high", None), ("a", 0.71, "high", None), ("a", None, None, None), ("b", 0.1, "low", None)],
        "customer_id string, risk_score double, risk_category string, risk_score_timestamp timestamp")
    out = dataset.training_dataset(customers, tx, risks).collect()
    a_rows = [r for r in out if r.customer_id == "a"]
    assert len(a_rows) == 4 and all(r.txn_count is None for r in a_rows)
    assert sorted(r.is_high_risk for r in a_rows) == [0, 0, 1, 1]


def test_feature_matrix_rules(spark, sf):
    fm = modelling.risk_feature_matrix(spark, sf)
    assert fm.filter(F.col("gender_f") + F.col("gender_m") + F.col("gender_unknown") != 1).count() == 0
    assert fm.filter(F.col("age").isNull() | F.col("txn_count").isNull()).count() == 0
    _, rows = duck(sf, f"SELECT avg(age) FROM ({TRAINING_SQL}) WHERE split = 'train'")
    nulls = modelling.risk_train_test_split(spark, sf).filter("age IS NULL").count()
    assert nulls > 0
    assert fm.filter(F.abs(F.col("age") - F.lit(rows[0][0])) < 1e-6).count() >= nulls


def test_logistic_refit_is_stable(spark, sf, scratch_dir):
    first = sorted(r.probability for r in modelling.train_logistic_risk(spark, sf, lake_root=scratch_dir).collect())
    again = sorted(r.probability for r in modelling.train_logistic_risk(spark, sf, lake_root=scratch_dir).collect())
    assert len(first) == len(again)
    assert max(abs(a - b) for a, b in zip(first, again)) < 1e-3


def test_svm_probability_increases_with_margin(spark, sf):
    out = modelling.train_svm_risk(spark, sf)
    rows = out.select("probability", "prediction").collect()
    positive = [r.probability for r in rows if r.prediction == 1]
    negative = [r.probability for r in rows if r.prediction == 0]
    if positive and negative:
        assert min(positive) >= max(negative) - 1e-9


def test_training_dataset_matches_reference_sql(spark, sf):
    from tests.oracle import assert_same
    assert_same(modelling.risk_training_dataset(spark, sf), sf, modelling.TRAINING_DATASET_SQL,
                columns=["customer_id", "gender", "age", "txn_count", "avg_txn_amount", "max_txn_amount",
                         "risk_score", "risk_category", "risk_score_timestamp", "is_high_risk"])


def test_feature_matrix_matches_reference_sql(spark, sf):
    from tests.oracle import assert_same
    assert_same(modelling.risk_feature_matrix(spark, sf), sf, modelling.FEATURE_MATRIX_SQL)


def test_naive_bayes_matches_reference_sql(spark, sf):
    from tests.oracle import assert_same
    assert_same(modelling.naive_bayes_risk_fit(spark, sf), sf, modelling.NAIVE_BAYES_SQL)


def test_naive_bayes_parameters_match_reference_sql(spark, sf):
    nb = {(r.label, r.feature): r for r in modelling.naive_bayes_risk_fit(spark, sf).collect()}
    _, rows = duck(sf, f"""
        WITH s AS ({TRAINING_SQL}), tr AS (SELECT * FROM s WHERE split = 'train')
        SELECT is_high_risk, count(*) / (SELECT count(*) FROM tr), avg(coalesce(txn_count, 0)),
               var_pop(coalesce(txn_count, 0)), avg(coalesce(max_txn_amount, 0))
        FROM tr GROUP BY 1""")
    for label, prior, mean_n, var_n, mean_max in rows:
        assert abs(nb[(label, "txn_count")].prior - prior) < 1e-9
        assert abs(nb[(label, "txn_count")].mean - mean_n) < 1e-9
        assert abs(nb[(label, "txn_count")].variance - var_n) < 1e-6
        assert abs(nb[(label, "max_txn_amount")].mean - mean_max) < 1e-6


def test_model_comparison_records_runs(spark, sf, scratch_dir):
    runs = modelling.risk_model_comparison(spark, sf, lake_root=scratch_dir).collect()
    assert sorted(r.model for r in runs) == ["BoostedTrees", "LogisticRegression", "NaiveBayes", "RandomForest", "SVM"]
    for r in runs:
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.precision, r.recall, r.f1_score))
        assert os.path.isdir(r.model_path)
    stored = spark.read.parquet(Lake(spark, scratch_dir).append_path("ml.model_runs"))
    assert stored.filter(F.col("experiment") == "/CustomerRiskModeling").count() == 5


def test_scoring_keeps_rows_and_labels_follow_scores(spark, sf, scratch_dir):
    scored = modelling.risk_scoring(spark, sf, lake_root=scratch_dir)
    training = modelling.build_training(spark, sf)
    assert scored.drop("predicted_risk_score", "predicted_risk_label").exceptAll(training).count() == 0
    assert scored.count() == training.count()
    bad = scored.filter(F.col("predicted_risk_label") != (F.col("predicted_risk_score") > 0.7).cast("int"))
    assert bad.count() == 0


def _file_ranges(path, columns):
    """(minimum, maximum) of each column, as each file's footer tells it."""
    for name in sorted(os.listdir(path)):
        if name.endswith(".parquet"):
            meta = pq.ParquetFile(os.path.join(path, name)).metadata
            names = [meta.schema.column(i).name for i in range(meta.num_columns)]
            found = [meta.row_group(0).column(names.index(c)).statistics for c in columns] if meta.num_rows else []
            yield [(stats.min, stats.max) for stats in found]


def test_every_clustered_file_has_a_narrow_range_of_both_columns(spark, sf, scratch_dir):
    lake = Lake(spark, scratch_dir)
    modelling.risk_scoring(spark, sf, lake_root=scratch_dir)
    before = lake.read(modelling.PREDICTIONS_TABLE)
    # Scores of this small table hardly reach the threshold, so a fifth of the customers get the other label here.
    mixed = before.withColumn("predicted_risk_label", (F.crc32("customer_id") % 5 == 0).cast("int"))
    before = lake.replace(mixed, modelling.PREDICTIONS_TABLE)
    out = modelling.cluster_predictions(lake, files=16)
    assert out.exceptAll(before).count() == 0 and before.exceptAll(out).count() == 0
    customers = sorted(row[0] for row in before.select("customer_id").distinct().collect())
    place = {customer: i for i, customer in enumerate(customers)}
    ranges = [found for found in _file_ranges(lake.current_path(modelling.PREDICTIONS_TABLE), modelling.CLUSTER_COLUMNS) if found]
    assert 8 <= len(ranges) <= 40
    for labels, ids in ranges:
        assert labels[0] == labels[1]
        assert place[ids[1]] - place[ids[0]] < 0.35 * len(customers)


def test_a_value_that_fills_several_files_is_spread(spark, scratch_dir):
    rows = spark.range(4000).select("id", F.when(F.col("id") < 3000, "hot").otherwise(F.col("id").cast("string")).alias("customer"))
    stored = Lake(spark, scratch_dir).replace(rows, "lab.rows")
    sizes = clustered(stored, ["customer"], files=8).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row[1] for row in sizes) == 4000 and max(row[1] for row in sizes) < 800


def test_layout_preserves_rows(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 2).alias("flag"), F.concat(F.lit("CU"), F.col("id")).alias("cid"))
    out = clustered(df, ["flag", "cid"], files=4)
    assert out.exceptAll(df).count() == 0 and df.exceptAll(out).count() == 0


class _FixedModel:
    """A fixed-coefficient model with ``predict_proba``, standing in for a library model."""

    def predict_proba(self, x):
        import numpy as np
        p = 1 / (1 + np.exp(-(x[:, 0] - 5.0)))
        return np.column_stack([1 - p, p])


def test_probability_udf_scores_in_batches(spark):
    df = spark.createDataFrame([(3.0,), (5.0,), (9.0,)], "txn_count double")
    out = with_udf_score(df, probability_udf(spark, _FixedModel()), ["txn_count"]).collect()
    assert [round(r.predicted_risk_score, 4) for r in out] == [0.1192, 0.5, 0.982]
    assert [r.predicted_risk_label for r in out] == [0, 0, 1]


def test_comparison_metrics_follow_from_saved_models(spark, sf, scratch_dir):
    runs = modelling.risk_model_comparison(spark, sf, lake_root=scratch_dir).collect()
    split = Lake(spark, scratch_dir).read(modelling.SPLIT_TABLE)
    test = split.filter("split = 'test'")
    for run in runs:
        preds = PipelineModel.load(run.model_path).transform(test).select("is_high_risk", "prediction").collect()
        tp = sum(1 for r in preds if r.is_high_risk == 1 and r.prediction == 1)
        fp = sum(1 for r in preds if r.is_high_risk == 0 and r.prediction == 1)
        fn = sum(1 for r in preds if r.is_high_risk == 1 and r.prediction == 0)
        correct = sum(1 for r in preds if r.is_high_risk == r.prediction)
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        assert run.accuracy == pytest.approx(correct / len(preds))
        assert (run.precision, run.recall, run.f1_score) == pytest.approx((precision, recall, f1))


def test_streaming_scoring_laws(spark, sf, scratch_dir):
    out = modelling.streaming_risk_scoring(spark, sf, lake_root=scratch_dir)
    versions = feeds.customer_versions(spark, sf)
    assert out.count() >= versions.select("customer_id").distinct().count() == out.select("customer_id").distinct().count()
    assert out.filter((F.col("predicted_risk_score") < 0) | (F.col("predicted_risk_score") > 1)).count() == 0
    assert out.filter(F.col("predicted_risk_label") != (F.col("predicted_risk_score") > 0.7).cast("int")).count() == 0
    last = out.groupBy("customer_id").agg(F.max_by("txn_count", "scored_batch").alias("n"))
    counts = feeds.transaction_versions(spark, sf).groupBy("customer_id").count()
    assert last.join(counts, "customer_id").filter("n <> count").count() == 0
    again = modelling.streaming_risk_scoring(spark, sf, lake_root=scratch_dir)
    assert again.count() == out.count()


def test_a_new_transaction_alone_gives_a_new_score(spark, sf, scratch_dir):
    model, lake = modelling.production_model(spark, sf), Lake(spark, scratch_dir)

    def land(feed, row):
        spark.createDataFrame([row], "customer_id string, transaction_id string, amount double, gender string, age int, "
                              "risk_score double, at timestamp").withColumns(
            {c: F.col("at") for c in ("last_updated_at", "timestamp", "risk_score_timestamp")}
        ).write.mode("append").json(f"{scratch_dir}/in/{feed.name}")
        load_feed(spark, lake, feed, f"{scratch_dir}/in/{feed.name}")

    day = lambda n: datetime.datetime(2024, 1, n)
    land(CUSTOMERS, ("a", None, None, "F", 40, None, day(1)))
    land(RISK, ("a", None, None, None, None, 0.4, day(1)))
    land(TRANSACTIONS, ("a", "t1", 10.0, None, None, None, day(1)))
    first = score_changed_customers(lake, model).collect()
    assert [(r.customer_id, r.age, r.txn_count, r.avg_txn_amount, r.risk_score) for r in first] == [("a", 40, 1, 10.0, 0.4)]
    land(TRANSACTIONS, ("a", "t2", 30.0, None, None, None, day(2)))
    both = score_changed_customers(lake, model).orderBy("scored_batch").collect()
    assert [(r.txn_count, r.avg_txn_amount, r.max_txn_amount) for r in both] == [(1, 10.0, 10.0), (2, 20.0, 30.0)]


def test_crash_while_switching_versions_keeps_the_table(spark, scratch_dir, monkeypatch):
    table = Lake(spark, scratch_dir)
    table.replace(spark.range(3), "gold.kept")
    with monkeypatch.context() as broken:
        broken.setattr("creditlake.lake._newest", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.replace(spark.range(5), "gold.kept")
    assert table.read("gold.kept").count() == 3
    assert table.replace(spark.range(7), "gold.kept").count() == 7


def test_kept_lake_follows_new_rows(spark, tiny, sf, scratch_dir):
    first = modelling.risk_feature_matrix(spark, tiny, lake_root=scratch_dir).count()
    second = modelling.risk_feature_matrix(spark, sf, lake_root=scratch_dir).count()
    assert first < second == modelling.risk_feature_matrix(spark, sf).count()
