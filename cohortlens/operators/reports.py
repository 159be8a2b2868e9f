"""Dashboard reports derived from growth states and event facts.

Weekly series use Monday weeks and the one-state-per-user growth table, so
that counts are users and the series of different reports line up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.periods import REPORT_GRAINS, explode_grains, step_by_label
from cohortlens.operators.facts import with_user_columns

STATES = ("New", "Retained", "Resurrected", "Churned")


def _state_counts() -> list:
    cls = F.col("user_classification")
    return [F.count_if(cls == "New").alias("new_users"),
            F.count_if(cls == "Retained").alias("retained_users"),
            F.count_if(cls == "Resurrected").alias("resurrected_users"),
            F.count_if(cls == "Churned").alias("churned_users")]


def _active() -> F.Column:
    return F.col("new_users") + F.col("retained_users") + F.col("resurrected_users")


def growth_summary(states: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Users per lifecycle state per (period, activity_date[, by...])."""
    keys = ["period", "activity_date", *by]
    out = states.groupBy(*keys).agg(*_state_counts())
    cols = [*keys, "new_users", "retained_users", "resurrected_users",
            "churned_users", _active().alias("active_users")]
    if not by:
        cols.append((-F.col("churned_users")).alias("churned_negative"))
    return out.select(*cols)


def _quick_ratio() -> Column:
    return F.try_divide((F.col("new_users") + F.col("resurrected_users")).cast("double"),
                        F.col("churned_users").cast("double")).alias("quick_ratio")


def quick_ratio(summary: DataFrame) -> DataFrame:
    """(New + Resurrected) / Churned; NULL when nobody churned."""
    return summary.select("period", "activity_date", "new_users", "resurrected_users",
                          "churned_users", _quick_ratio())


def miles_trend(facts: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    rows = explode_grains(facts.select("event_date", "event_type", "miles_amount"),
                          "event_date", grains)
    earned = F.sum(F.when(F.col("event_type") == "miles_earned",
                          F.col("miles_amount")).otherwise(0.0))
    redeemed = F.sum(F.when(F.col("event_type") == "miles_redeemed",
                            F.col("miles_amount")).otherwise(0.0))
    return (rows.groupBy("period", "activity_date")
            .agg(earned.alias("miles_earned"), redeemed.alias("miles_redeemed"))
            .withColumn("net_miles", F.col("miles_earned") - F.col("miles_redeemed")))


def latest_full_periods(staged: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    """Per grain, the latest period whose last day is on or before the last
    event date: the period before the one containing the following day."""
    last = staged.agg(F.max("event_date").alias("d"))
    nxt = F.date_add(F.col("d"), 1)
    return last.select(F.inline(F.array(*[
        F.struct(F.lit(g.label).alias("period"),
                 g.step(g.truncate(nxt), -1).alias("activity_date"))
        for g in grains]))).where(F.col("activity_date").isNotNull())


def kpi_snapshot(staged: DataFrame, summary: DataFrame, trend: DataFrame) -> DataFrame:
    """Headline KPIs of the latest full period per grain.

    The period list has one row per grain, so both joins are against inputs
    of a few rows per period and need no broadcast of data-sized tables.
    """
    periods = latest_full_periods(staged)
    counts = ["new_users", "retained_users", "resurrected_users", "churned_users"]
    out = (periods.join(summary.select("period", "activity_date", *counts),
                        ["period", "activity_date"], "left")
           .join(trend.select("period", "activity_date", "miles_earned", "miles_redeemed"),
                 ["period", "activity_date"], "left"))
    return out.select(
        "period", "activity_date",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts],
        _quick_ratio(),
        F.coalesce("miles_earned", F.lit(0.0)).alias("miles_earned"),
        F.coalesce("miles_redeemed", F.lit(0.0)).alias("miles_redeemed"))


def category_breakdown(facts: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    tx = facts.where(F.col("is_transactional"))
    rows = explode_grains(tx.select("event_date", "user_id", "transaction_category",
                                    "event_type", "miles_amount"), "event_date", grains)
    return rows.groupBy("period", "activity_date", "transaction_category").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("user_id").alias("users"),
        F.sum(F.when(F.col("event_type") == "miles_earned", F.col("miles_amount"))
              .otherwise(0.0)).alias("miles_earned"),
        F.sum(F.when(F.col("event_type") == "miles_redeemed", F.col("miles_amount"))
              .otherwise(0.0)).alias("miles_redeemed"))


def event_type_distribution(facts: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    rows = explode_grains(facts.select("event_date", "event_type"), "event_date", grains)
    counts = rows.groupBy("period", "activity_date", "event_type").agg(
        F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("period", "activity_date"))
    return counts.withColumn("share", F.col("events") / total)


def user_segments(facts: DataFrame, users: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    """Distinct active users per period by channel, by country, by platform.

    Each event is expanded to its three (dimension, value) pairs. Those of one user
    and value meet in one task before they are repeated for the grains, so a task
    holds its share of the users only, and counts are all that is shuffled again.
    """
    joined = with_user_columns(facts, users, ["acquisition_channel"])
    dims = F.array(
        F.struct(F.lit("acquisition_channel").alias("dimension"),
                 F.col("acquisition_channel").alias("value")),
        F.struct(F.lit("country").alias("dimension"), F.col("country").alias("value")),
        F.struct(F.lit("platform").alias("dimension"), F.col("platform").alias("value")))
    dealt = joined.select("user_id", "event_date", F.inline(dims)).repartition("user_id", "dimension", "value")
    keys = ["period", "activity_date", "dimension", "value"]
    return (explode_grains(dealt, "event_date", grains).select(*keys, "user_id").distinct()
            .groupBy(*keys).agg(F.count("user_id").alias("users")))


def period_over_period_growth(summary: DataFrame) -> DataFrame:
    """Active users against the previous period (0 when absent)."""
    cur = summary.where(F.col("active_users") > 0).select(
        "period", "activity_date", "active_users")
    prev = summary.select(
        "period",
        step_by_label(F.col("period"), F.col("activity_date"), 1).alias("activity_date"),
        F.col("active_users").alias("previous_active"))
    out = cur.join(prev, ["period", "activity_date"], "left").withColumn(
        "previous_active", F.coalesce("previous_active", F.lit(0).cast("long")))
    change = F.col("active_users") - F.col("previous_active")
    return out.select("period", "activity_date", "active_users", "previous_active",
                      change.alias("change"),
                      F.try_divide(change.cast("double"),
                                   F.col("previous_active").cast("double")).alias("change_rate"))
