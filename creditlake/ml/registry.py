"""Experiment runs and model stages, kept as lake tables.

``compare_models`` fits each candidate on the same split, evaluates it on
the holdout, saves the fitted pipeline (features included) and appends one
run record per model.  ``promote`` assigns a saved model to a stage such as
"Production"; ``load_stage`` loads the latest model of a stage.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.lake import Lake, path_exists
from creditlake.ml import features

RUNS_TABLE = "ml.model_runs"
REGISTRY_TABLE = "ml.model_registry"
PREPARED_TABLE = "ml.prepared_features"
RUN_COLUMNS = "experiment string, run_id string, model string, accuracy double, precision double, " \
              "recall double, f1_score double, model_path string, compared_at timestamp"


def last_comparison(lake: Lake, experiment: str) -> DataFrame | None:
    """The runs that the experiment recorded last, or None if it has none."""
    path = lake.append_path(RUNS_TABLE)
    if not path_exists(lake.spark, path):
        return None
    runs = lake.spark.read.parquet(path).filter(F.col("experiment") == experiment)
    last = runs.agg(F.max("compared_at")).first()[0]
    return None if last is None else runs.filter(F.col("compared_at") == F.lit(last))


def promote(lake: Lake, model_name: str, stage: str, model_path: str) -> None:
    """Assign a saved model to a stage (the latest assignment wins)."""
    row = lake.spark.createDataFrame(
        [(model_name, stage, model_path)], "model_name string, stage string, model_path string"
    ).withColumn("registered_at", F.current_timestamp())
    row.write.mode("append").parquet(lake.append_path(REGISTRY_TABLE))


def stage_path(lake: Lake, model_name: str, stage: str) -> str | None:
    path = lake.append_path(REGISTRY_TABLE)
    if not path_exists(lake.spark, path):
        return None
    latest = (
        lake.spark.read.parquet(path)
        .filter((F.col("model_name") == model_name) & (F.col("stage") == stage))
        .orderBy(F.col("registered_at").desc())
        .select("model_path")
        .first()
    )
    return None if latest is None else latest.model_path


def load_stage(lake: Lake, model_name: str, stage: str) -> PipelineModel | None:
    path = stage_path(lake, model_name, stage)
    return None if path is None else PipelineModel.load(path)
