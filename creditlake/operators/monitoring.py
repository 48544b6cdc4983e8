"""Compute-usage and storage reports and cost alerts.

All totals are exact decimal sums rounded half-up to two decimals, so a
report does not depend on how rows were partitioned, and an alert compares
the rounded value (100.004 does not exceed 100).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.functions.money import EXACT, exact_sum, round_half_up
from creditlake.functions.time import midnight_of, utc_day, utc_midnight

DAILY_SPIKE_THRESHOLD = 100.0
USER_DAILY_THRESHOLD = 50.0


def usage_by_user(usage: DataFrame) -> DataFrame:
    """total_dbu per user_name (null is a group), largest first."""
    return (
        usage.groupBy("user_name")
        .agg(round_half_up(exact_sum("dbu_usage")).alias("total_dbu"))
        .orderBy(F.col("total_dbu").desc())
    )


def usage_by_cluster(usage: DataFrame) -> DataFrame:
    """total_dbu per (cluster_name, cluster_type), largest first."""
    return (
        usage.groupBy("cluster_name", "cluster_type")
        .agg(round_half_up(exact_sum("dbu_usage")).alias("total_dbu"))
        .orderBy(F.col("total_dbu").desc())
    )


def usage_by_day(usage: DataFrame) -> DataFrame:
    """daily_dbu per UTC day of usage_start_time, oldest first; empty days are absent."""
    return (
        usage.groupBy(utc_midnight("usage_start_time").alias("usage_date"))
        .agg(round_half_up(exact_sum("dbu_usage")).alias("daily_dbu"))
        .orderBy("usage_date")
    )


def _since_midnight(usage: DataFrame, as_of) -> DataFrame:
    return usage.filter(F.col("usage_start_time") >= midnight_of(as_of))


def daily_spike_alert(usage: DataFrame, as_of=None, threshold: float = DAILY_SPIKE_THRESHOLD) -> DataFrame:
    """One row (check_date, dbu_today) when today's rounded total exceeds the threshold.

    "Today" starts at midnight (UTC) of ``as_of`` (default: now) and has no
    upper bound.  No usage today gives no row.
    """
    today = _since_midnight(usage, as_of)
    check_date = utc_day(F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp"))
    return (
        today.agg(round_half_up(exact_sum("dbu_usage")).alias("dbu_today"))
        .filter(F.col("dbu_today") > F.lit(threshold))
        .select(check_date.alias("check_date"), "dbu_today")
    )


def user_usage_alert(usage: DataFrame, as_of=None, threshold: float = USER_DAILY_THRESHOLD) -> DataFrame:
    """(user_name, total_dbu) for users whose rounded usage today exceeds the threshold."""
    return (
        _since_midnight(usage, as_of)
        .groupBy("user_name")
        .agg(round_half_up(exact_sum("dbu_usage")).alias("total_dbu"))
        .filter(F.col("total_dbu") > F.lit(threshold))
    )


def evaluate_alerts(
    usage: DataFrame,
    as_of=None,
    daily_threshold: float = DAILY_SPIKE_THRESHOLD,
    user_threshold: float = USER_DAILY_THRESHOLD,
) -> DataFrame:
    """Both cost alert rules in one pass: (rule, observed, fired).

    ``daily_dbu_spike`` observes today's rounded total and fires above
    ``daily_threshold``; ``user_dbu_over_50`` observes how many users are
    over ``user_threshold`` today and fires when any is.  One aggregation
    per user feeds both rules, then a single-row global aggregate.
    """
    per_user = (
        _since_midnight(usage, as_of)
        .groupBy("user_name")
        .agg(exact_sum("dbu_usage").alias("_user_total"))
    )
    totals = per_user.agg(
        F.coalesce(F.sum("_user_total"), F.lit(0).cast(EXACT)).alias("_total"),
        F.count_if(F.round("_user_total", 2) > F.lit(user_threshold)).alias("_users_over"),
    )
    spike = round_half_up(F.col("_total"))
    rules = totals.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("daily_dbu_spike").alias("rule"),
                    spike.alias("observed"),
                    (spike > F.lit(daily_threshold)).alias("fired"),
                ),
                F.struct(
                    F.lit("user_dbu_over_50").alias("rule"),
                    F.col("_users_over").cast("double").alias("observed"),
                    (F.col("_users_over") > 0).alias("fired"),
                ),
            )
        ).alias("r")
    )
    return rules.select("r.rule", "r.observed", "r.fired")


def largest_tables(storage: DataFrame, k: int = 10) -> DataFrame:
    """The k largest tables by size_gb (bytes / 1e9, rounded half-up to 2 places).

    Ranked on the rounded size, then by name; null sizes last.  Planned as
    a top-k (per-partition top k, then a merge), never a full sort.
    """
    # decimal(20,0) / decimal(10,0) keeps 11 digits after the point, so the
    # quotient is exact before rounding (a wider operand type would make
    # Spark round the quotient to 6 places first and round twice).
    size_gb = F.round(
        F.col("total_size_bytes").cast("decimal(20,0)") / F.lit(1_000_000_000).cast("decimal(10,0)"), 2
    ).cast("double")
    return (
        storage.select("catalog_name", "schema_name", "table_name", size_gb.alias("size_gb"))
        .orderBy(
            F.col("size_gb").desc_nulls_last(),
            F.col("catalog_name").asc_nulls_last(),
            F.col("schema_name").asc_nulls_last(),
            F.col("table_name").asc_nulls_last(),
        )
        .limit(k)
    )
