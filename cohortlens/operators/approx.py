"""Sketch-based aggregates for dashboards over very large event logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.periods import explode_grains

# HyperLogLog++ relative standard deviation: 1% keeps essentially every
# estimate within 5% of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_active_users(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct users per (grain, period start, country)."""
    rows = explode_grains(staged.select("user_id", "event_date", "country"), "event_date")
    return rows.groupBy("period", "activity_date", "country").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_miles_percentiles(facts: DataFrame,
                             accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of the raw miles of each transaction."""
    tx = facts.where(F.col("is_transactional") & F.col("raw_miles_amount").isNotNull())
    q = F.percentile_approx("raw_miles_amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("event_month", "event_type", "transaction_category")
            .agg(q.alias("_q"))
            .select("event_month", "event_type", "transaction_category",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_utm_sources(staged: DataFrame, min_share: float = 0.01) -> DataFrame:
    """utm sources above ``min_share`` of a month's events, with their counts.

    Counts are exact: the aggregate combines map-side, so the shuffle carries
    one row per (task, month, source) and costs what a sketch would, without
    the sketch's error.
    """
    counts = staged.groupBy("event_month", "utm_source").agg(
        F.count(F.lit(1)).alias("approx_events"))
    totals = staged.groupBy("event_month").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(totals, "event_month")
            .where(F.col("approx_events") > F.col("_total") * min_share)
            .select("event_month", "utm_source", "approx_events"))
