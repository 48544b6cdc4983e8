"""Credit-risk modelling jobs: dataset, split, features, models, scoring, layout.

The training table and its split are written to the lake once and read
back, so the several fits and predictions of a job reuse stored rows
instead of recomputing the joins (and so executor loss never forces a
recompute from the raw feeds).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake import __version__
from creditlake.lake import Lake, checkpoint_root
from creditlake.ml import dataset, features, models, registry, scoring
from creditlake.operators.layout import clustered
from creditlake.plans import feeds, loads
from creditlake.streaming.scoring import score_changed_customers

EXPERIMENT = "/CustomerRiskModeling"
DEFAULT_EXPERIMENT = f"{EXPERIMENT}/default"
MODEL_NAME = "customer_risk_classifier"
TRAINING_TABLE = "silver.ml_dataset"
SPLIT_TABLE = "silver.ml_dataset_split"
PREDICTIONS_TABLE = "gold.customer_risk_predictions"
CLUSTER_COLUMNS = ["predicted_risk_label", "customer_id"]
OUTPUT_KEYS = ["customer_id", "risk_score_timestamp"]
# What a classifier of another library is given, in this order.
EXTERNAL_FEATURES = ["txn_count", "avg_txn_amount", "max_txn_amount"]


def build_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training rows computed from the cleaned feed snapshots (not stored)."""
    return dataset.training_dataset(
        feeds.customer_versions(spark, source_dir),
        feeds.transaction_versions(spark, source_dir),
        feeds.risk_versions(spark, source_dir),
    )


def risk_training_dataset(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write and return the credit-risk training table."""
    lake = Lake.at(spark, lake_root, "training")
    return lake.replace(build_training(spark, source_dir), TRAINING_TABLE)


def _split_table(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """The current training rows with their split, stored so that a fit reads them once."""
    return lake.replace(dataset.train_test_split(build_training(spark, source_dir)), SPLIT_TABLE)


def risk_train_test_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table with a reproducible, customer-grouped 80/20 split."""
    return dataset.train_test_split(build_training(spark, source_dir))


def risk_feature_matrix(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Numeric model features for every split row (age imputed from train rows)."""
    lake = Lake.at(spark, lake_root, "features")
    split = _split_table(spark, source_dir, lake)
    prep = features.fit_preparation(split.filter(F.col("split") == "train"))
    return features.feature_matrix(prep.transform(split))


def _fit_and_predict(spark: SparkSession, source_dir: str, name: str, lake_root: str | None,
                     by_threshold: bool) -> DataFrame:
    lake = Lake.at(spark, lake_root, f"train-{name}")
    split = _split_table(spark, source_dir, lake)
    model = models.fit(name, split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    out = models.predict(model, test, keep=OUTPUT_KEYS + [F.col(models.LABEL).cast("int").alias("label")])
    if by_threshold:
        out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return out


def train_logistic_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Logistic regression (at most 1000 iterations) fitted on train rows, predicting test rows."""
    return _fit_and_predict(spark, source_dir, "LogisticRegression", lake_root, by_threshold=True)


def train_random_forest_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """100-tree random forest fitted on train rows, predicting test rows."""
    return _fit_and_predict(spark, source_dir, "RandomForest", lake_root, by_threshold=False)


def train_boosted_trees_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gradient-boosted trees fitted on train rows, predicting test rows."""
    return _fit_and_predict(spark, source_dir, "BoostedTrees", lake_root, by_threshold=True)


def train_svm_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Linear SVM with Platt-calibrated probabilities, predicting test rows."""
    return _fit_and_predict(spark, source_dir, "SVM", lake_root, by_threshold=False)


def train_kernel_svm_risk(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """SVM with a curved boundary and calibrated probabilities, predicting test rows."""
    return _fit_and_predict(spark, source_dir, models.KERNEL_SVM, lake_root, by_threshold=False)


def naive_bayes_risk_fit(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Gaussian naive Bayes parameters: class priors, per-feature means and population variances.

    One aggregation per label over the train rows of the feature matrix,
    then unpivoted to one row per (label, feature).
    """
    matrix = risk_feature_matrix(spark, source_dir, lake_root)
    train = matrix.filter(F.col("split") == "train")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name in features.FEATURES:
        aggs += [F.avg(F.col(name).cast("double")).alias(f"m_{name}"),
                 F.var_pop(F.col(name).cast("double")).alias(f"v_{name}")]
    per_label = train.groupBy("label").agg(*aggs)
    total = train.agg(F.count(F.lit(1))).scalar()
    params = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"m_{name}").alias("mean"), F.col(f"v_{name}").alias("variance"))
        for name in features.FEATURES
    ])).alias("p")
    return per_label.select("label", (F.col("_n") / total).alias("prior"), params).select(
        "label", "p.feature", "prior", "p.mean", "p.variance"
    )


def risk_model_comparison(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fit all five classifiers on one split, evaluate on the holdout, save and record each."""
    lake = Lake.at(spark, lake_root, "model-comparison")
    split = _split_table(spark, source_dir, lake)
    runs = registry.compare_models(
        lake, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"),
        experiment=EXPERIMENT,
    )
    return runs.select("experiment", "model", "accuracy", "precision", "recall", "f1_score", "model_path")


def registry_lake(spark: SparkSession, source_dir: str) -> Lake:
    """The long-lived model registry for the data in ``source_dir``.

    Stages outlive single job runs, as a model registry does: every job
    that scores with the Production model finds the one staged earlier.
    """
    key = hashlib.sha1(f"{source_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:16]
    return Lake(spark, f"{checkpoint_root(spark)}/creditlake/registry-{key}")


def production_model(spark: SparkSession, source_dir: str, lake: Lake | None = None, stage: str = "Production"):
    """The model staged for ``stage``; when none is, fit and stage the logistic model."""
    reg = lake or registry_lake(spark, source_dir)
    model = registry.load_stage(reg, MODEL_NAME, stage)
    if model is not None:
        return model
    split = _split_table(spark, source_dir, reg)
    runs = registry.compare_models(
        reg, split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"),
        names=["LogisticRegression"], experiment=DEFAULT_EXPERIMENT,
    )
    registry.promote(reg, MODEL_NAME, stage, runs.first().model_path)
    return registry.load_stage(reg, MODEL_NAME, stage)


def scored_predictions(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Every training row scored by the production model (not yet stored)."""
    lake = lake or Lake.fresh(spark, "scoring")
    model = production_model(spark, source_dir)
    training = lake.replace(build_training(spark, source_dir), TRAINING_TABLE)
    return scoring.score(training, model)


def risk_scoring(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish the gold predictions table, replaced and clustered for data skipping."""
    lake = Lake.at(spark, lake_root, "scoring")
    lake.replace(scored_predictions(spark, source_dir, lake), PREDICTIONS_TABLE)
    return cluster_predictions(lake)


def cluster_predictions(lake: Lake, files: int | None = None) -> DataFrame:
    """Rewrite the predictions table clustered on (predicted label, customer id).

    The new files are written to a new version; the table switches to them
    only after the rewrite has committed, and SQL can query it by name.
    """
    current = lake.read(PREDICTIONS_TABLE)
    lake.replace(clustered(current, CLUSTER_COLUMNS, files), PREDICTIONS_TABLE)
    lake.publish(PREDICTIONS_TABLE)
    return lake.read(PREDICTIONS_TABLE)


def cluster_risk_predictions(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Cluster a freshly published predictions table (rows unchanged)."""
    lake = Lake.at(spark, lake_root, "clustering")
    lake.replace(scored_predictions(spark, source_dir, lake), PREDICTIONS_TABLE)
    return cluster_predictions(lake)


def risk_model_promotion(
    spark: SparkSession, source_dir: str, model: str | None = None, lake_root: str | None = None
) -> DataFrame:
    """Put a compared model into production: ``model``, or the one with the highest f1_score.

    Takes the last comparison recorded in ``lake_root``, or in the registry of
    ``source_dir``, and compares the models only if there is none.  A name that was
    not compared is an error and leaves the stages as they were.
    """
    lake = Lake(spark, lake_root) if lake_root else registry_lake(spark, source_dir)
    compared = registry.last_comparison(lake, EXPERIMENT)
    if compared is None:
        compared = risk_model_comparison(spark, source_dir, lake.root)
    runs = compared.orderBy(F.desc("f1_score"), "model").collect()
    chosen = next((run for run in runs if model in (None, run.model)), None)
    if chosen is None:
        raise ValueError(f"no compared model is named {model!r}")
    registry.promote(registry_lake(spark, source_dir), MODEL_NAME, "Production", chosen.model_path)
    return spark.createDataFrame(
        [(MODEL_NAME, run.model, run.f1_score, run.model_path, "Production" if run is chosen else None) for run in runs],
        "registered_model string, model string, f1_score double, model_path string, stage string",
    )


def external_model_scoring(spark: SparkSession, source_dir: str, model_file: str) -> DataFrame:
    """Every training row scored by a classifier of another library, as it was pickled to ``model_file``.

    The file must be trusted, as unpickling runs code.  The classifier gets
    transaction count, average and maximum amount, and is not trained.
    """
    saved = spark.read.format("binaryFile").load(model_file).select("content").first()
    udf = scoring.probability_udf(spark, bytes(saved.content))
    return scoring.with_udf_score(build_training(spark, source_dir), udf, EXTERNAL_FEATURES)


def streaming_risk_scoring(spark: SparkSession, source_dir: str, lake_root: str | None = None) -> DataFrame:
    """Load newly landed profiles, transactions and risk scores, and score the customers they concern."""
    lake = Lake.at(spark, lake_root, "streaming-scoring")
    model = production_model(spark, source_dir)
    for load in (loads.incremental_customer_load, loads.incremental_transaction_load, loads.incremental_risk_load):
        load(spark, source_dir, lake.root)
    return score_changed_customers(lake, model)


# Reference SQL (DuckDB dialect) for the training table, its split and the
# naive Bayes parameters.
TRAINING_DATASET_SQL = """
WITH c AS (SELECT DISTINCT ON (customer_id, last_updated_at) * FROM customer_updates WHERE customer_id IS NOT NULL),
t AS (SELECT DISTINCT ON (transaction_id, last_updated_at) * FROM transaction_updates
      WHERE transaction_id IS NOT NULL AND amount > 0),
r AS (SELECT DISTINCT ON (customer_id, risk_score_timestamp) * FROM risk_scores WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, count(*) AS n,
             CAST(sum(CAST(amount AS DECIMAL(38,8))) AS DOUBLE) / count(amount) AS a, max(amount) AS m
      FROM t GROUP BY 1)
SELECT c.customer_id, c.gender, c.age, f.n AS txn_count, f.a AS avg_txn_amount, f.m AS max_txn_amount,
       r.risk_score, r.risk_category, r.risk_score_timestamp,
       CASE WHEN r.risk_score > 0.7 THEN 1 ELSE 0 END AS is_high_risk
FROM c LEFT JOIN f USING (customer_id) JOIN r USING (customer_id)
WHERE r.risk_score IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT *, CASE WHEN customer_id IS NOT NULL AND substr(md5('42:' || customer_id), 1, 8) < '33333333'
               THEN 'test' ELSE 'train' END AS split
FROM ({TRAINING_DATASET_SQL})
"""

NAIVE_BAYES_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}),
tr AS (
  SELECT is_high_risk AS label,
         CAST(coalesce(txn_count, 0) AS DOUBLE) AS txn_count,
         coalesce(avg_txn_amount, 0) AS avg_txn_amount,
         coalesce(max_txn_amount, 0) AS max_txn_amount,
         coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM s WHERE split = 'train')) AS age,
         CAST(coalesce(upper(trim(gender)) = 'F', false) AS DOUBLE) AS gender_f,
         CAST(coalesce(upper(trim(gender)) = 'M', false) AS DOUBLE) AS gender_m,
         CAST(coalesce(upper(trim(gender)) NOT IN ('F', 'M'), true) AS DOUBLE) AS gender_unknown
  FROM s WHERE split = 'train'
),
long AS (UNPIVOT tr ON txn_count, avg_txn_amount, max_txn_amount, age, gender_f, gender_m, gender_unknown
         INTO NAME feature VALUE v)
SELECT CAST(label AS INTEGER) AS label, feature,
       count(*) / (SELECT count(*) FROM tr) AS prior, avg(v) AS mean, var_pop(v) AS variance
FROM long GROUP BY label, feature
"""

FEATURE_MATRIX_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL})
SELECT customer_id, risk_score_timestamp, split,
       CAST(coalesce(txn_count, 0) AS DOUBLE) AS txn_count,
       coalesce(avg_txn_amount, 0) AS avg_txn_amount,
       coalesce(max_txn_amount, 0) AS max_txn_amount,
       coalesce(CAST(age AS DOUBLE), (SELECT avg(age) FROM s WHERE split = 'train')) AS age,
       CAST(coalesce(upper(trim(gender)) = 'F', false) AS INTEGER) AS gender_f,
       CAST(coalesce(upper(trim(gender)) = 'M', false) AS INTEGER) AS gender_m,
       CAST(coalesce(upper(trim(gender)) NOT IN ('F', 'M'), true) AS INTEGER) AS gender_unknown,
       is_high_risk AS label
FROM s
"""
