"""Feature preparation stages shared by every credit-risk model.

The stages are part of each saved pipeline, so a model prepares its own
features from raw training-table rows when it scores.  Input columns are
never replaced; prepared values go to ``f_*`` columns and the ``features``
vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["txn_count", "avg_txn_amount", "max_txn_amount", "age", "gender_f", "gender_m", "gender_unknown"]
PREPARED = [f"f_{name}" for name in FEATURES]

_PREPARE_SQL = """
SELECT *,
  CAST(coalesce(txn_count, 0) AS DOUBLE) AS f_txn_count,
  coalesce(CAST(avg_txn_amount AS DOUBLE), 0D) AS f_avg_txn_amount,
  coalesce(CAST(max_txn_amount AS DOUBLE), 0D) AS f_max_txn_amount,
  CAST(age AS DOUBLE) AS f_age_raw,
  CAST(coalesce(upper(trim(gender)) = 'F', false) AS INT) AS f_gender_f,
  CAST(coalesce(upper(trim(gender)) = 'M', false) AS INT) AS f_gender_m,
  CAST(coalesce(upper(trim(gender)) NOT IN ('F', 'M'), true) AS INT) AS f_gender_unknown
FROM __THIS__
"""


def preparation_stages() -> list:
    """Fill transaction features with 0, impute age with the training mean, one-hot gender."""
    return [
        SQLTransformer(statement=_PREPARE_SQL),
        Imputer(strategy="mean", inputCols=["f_age_raw"], outputCols=["f_age"]),
        VectorAssembler(inputCols=PREPARED, outputCol="features", handleInvalid="keep"),
    ]


def fit_preparation(train: DataFrame) -> PipelineModel:
    return Pipeline(stages=preparation_stages()).fit(train)


def feature_matrix(prepared: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Named numeric feature columns from prepared rows."""
    cols = [F.col(f"f_{n}").cast("double" if i < 4 else "int").alias(n) for i, n in enumerate(FEATURES)]
    return prepared.select(
        "customer_id", "risk_score_timestamp", "split", *cols, F.col(label).cast("int").alias("label")
    )
