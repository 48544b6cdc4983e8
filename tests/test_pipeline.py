from pyspark.sql import functions as F

from creditlake.plans import cost, pipeline
from creditlake.plans.current_state import latest_customer_profile, latest_customer_risk


def _snapshot(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()
            if name != "gold.customer_risk_predictions"}


def test_refresh_builds_every_table_and_is_idempotent(spark, tiny, scratch_dir):
    first = pipeline.refresh(spark, tiny, scratch_dir)
    assert set(first) == {"gold.customer_profiles", "gold.loan_status", "gold.transaction_state",
                          "gold.customer_risk_scores", "gold.customer_clv_segment", "silver.ml_dataset",
                          "gold.customer_risk_predictions"}
    assert first["gold.customer_profiles"].groupBy("customer_id").count().filter("count > 1").count() == 0
    expected = latest_customer_profile(spark, tiny).select("customer_id", "last_updated_at")
    got = first["gold.customer_profiles"].select("customer_id", "last_updated_at")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(first["gold.customer_risk_scores"].collect()) == sorted(latest_customer_risk(spark, tiny).collect())
    predictions = first["gold.customer_risk_predictions"]
    assert predictions.count() == first["silver.ml_dataset"].count()
    assert predictions.filter(F.col("predicted_risk_score").isNull()).count() == 0
    second = pipeline.refresh(spark, tiny, scratch_dir)
    assert _snapshot(first) == _snapshot(second)


def test_command_line_lists_and_runs_jobs(spark, tiny, scratch_dir, capsys):
    import os

    from creditlake.__main__ import JOBS, main
    assert {"clv_segments", "dbu_by_user", "risk_scoring", "incremental_risk_load"} <= set(JOBS)
    assert main(["list"]) == 0
    out = os.path.join(scratch_dir, "out")
    assert main(["run", "dbu_by_user", tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() == cost.dbu_by_user(spark, tiny).count()
