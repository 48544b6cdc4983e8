"""Scoring rows with a fitted credit-risk model.

Spark pipelines score inside the JVM.  ``probability_udf`` covers models
from other libraries that expose ``predict_proba``: the model is broadcast
once and applied to Arrow batches by a vectorised pandas UDF.
"""

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions.labels import HIGH_RISK_THRESHOLD, threshold_label
from creditlake.ml.models import positive_probability


def score(rows: DataFrame, model: PipelineModel, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Input rows unchanged plus predicted_risk_score and predicted_risk_label.

    The label is 1 above the threshold, 0 at or below it, null when the
    score is null.
    """
    scored = model.transform(rows)
    prob = positive_probability(scored)
    return scored.select(
        *[F.col(c) for c in rows.columns],
        prob.alias("predicted_risk_score"),
    ).withColumn("predicted_risk_label", threshold_label("predicted_risk_score", threshold))


def probability_udf(spark: SparkSession, model) -> Callable[..., Column]:
    """A function of feature columns that gives the model's probability of high risk.

    ``model`` has ``predict_proba``, as classifiers of many Python libraries
    do, or is such a classifier as it was pickled.  A task unpacks it once and
    then feeds it batch after batch.
    """
    packed = spark.sparkContext.broadcast(model if isinstance(model, bytes) else cloudpickle.dumps(model))

    @F.pandas_udf("double")
    def high_risk(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        classifier = pickle.loads(packed.value)
        for features in batches:
            yield pd.Series(classifier.predict_proba(np.column_stack(features))[:, 1])

    return high_risk


def with_udf_score(rows: DataFrame, udf, features: list[str], threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Score rows with a ``probability_udf`` over the named feature columns, missing features as 0.

    Score and label are null where the model gives no number.
    """
    cols: list[Column] = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
    return rows.withColumn("predicted_risk_score", F.nullif(udf(*cols), F.lit(math.nan))).withColumn(
        "predicted_risk_label", threshold_label("predicted_risk_score", threshold)
    )
