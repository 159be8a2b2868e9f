"""Active-user series over calendar days.

Distinct users over trailing windows are counted without expanding every
user-day into one row per covered day: each user-day covers the days from
itself up to the earlier of (day + window) and the user's next active day, so
the intervals of one user never overlap. Adding +1 at each interval start and
-1 at its end and taking a running sum over the calendar gives the exact
distinct count. The running sum runs over a table with one row per calendar
day, which is bounded by the time span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.users import EARN


def user_days(staged: DataFrame) -> DataFrame:
    return staged.select("user_id", "event_date").distinct()


def calendar(staged: DataFrame, col: str = "event_date") -> DataFrame:
    """Every date from the first to the last event date."""
    bounds = staged.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias(col))


def trailing_distinct_users(days: DataFrame, cal: DataFrame,
                            windows: dict[str, int]) -> DataFrame:
    """Distinct users with an active day within each trailing window (in days,
    ending on and including the calendar day)."""
    nxt = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    spans = days.withColumn("_next", nxt)
    deltas = []
    for name, width in windows.items():
        end = F.least(F.date_add("event_date", width),
                      F.coalesce("_next", F.date_add("event_date", width)))
        deltas.append(F.struct(F.lit(name).alias("_w"), F.col("event_date").alias("_d"),
                               F.lit(1).alias("_v")))
        deltas.append(F.struct(F.lit(name).alias("_w"), end.alias("_d"),
                               F.lit(-1).alias("_v")))
    per_day = (spans.select(F.inline(F.array(*deltas)))
               .groupBy("_d").pivot("_w", list(windows)).agg(F.sum("_v"))
               .withColumnRenamed("_d", "event_date"))
    # one row per calendar day: the running sum is bounded by the time span
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    out = cal.join(per_day, "event_date", "left")
    for name in windows:
        out = out.withColumn(name, F.sum(F.coalesce(F.col(name), F.lit(0))).over(running)
                             .cast("long"))
    return out


def active_user_counts(staged: DataFrame) -> DataFrame:
    """DAU, WAU (7 days), MAU (28 days) and stickiness for each date with events."""
    days = user_days(staged)
    dau = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    trailing = trailing_distinct_users(days, calendar(days), {"wau": 7, "mau": 28})
    return (dau.join(trailing, "event_date")
            .select("event_date", "dau", "wau", "mau",
                    (F.col("dau") / F.col("mau")).alias("stickiness")))


def rolling_active_users(staged: DataFrame) -> DataFrame:
    """Distinct users active in the trailing 7 and 28 days for every calendar day."""
    days = user_days(staged)
    return trailing_distinct_users(days, calendar(days), {"active_7d": 7, "active_28d": 28})


def metric_anomalies(staged: DataFrame, history: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose DAU or miles earned lie more than ``threshold`` population
    standard deviations from the mean of the ``history`` preceding days."""
    earned = F.when(F.col("event_type") == EARN, F.col("miles_amount"))
    daily = staged.groupBy("event_date").agg(
        F.countDistinct("user_id").alias("dau"),
        F.sum(earned).alias("miles_earned"))
    series = calendar(daily).join(daily, "event_date", "left").select(
        "event_date",
        F.coalesce(F.col("dau").cast("double"), F.lit(0.0)).alias("dau"),
        F.coalesce("miles_earned", F.lit(0.0)).alias("miles_earned"))
    metrics = series.select("event_date", F.inline(F.array(
        F.struct(F.lit("dau").alias("metric"), F.col("dau").alias("value")),
        F.struct(F.lit("miles_earned").alias("metric"), F.col("miles_earned").alias("value")))))
    order = Window.partitionBy("metric").orderBy("event_date")
    prior = order.rowsBetween(-history, -1)
    stats = metrics.select(
        "event_date", "metric", "value",
        F.count("value").over(prior).alias("_n"),
        F.avg("value").over(prior).alias("mean"),
        F.stddev_pop("value").over(prior).alias("stddev"))
    z = F.when(F.col("stddev") != 0, (F.col("value") - F.col("mean")) / F.col("stddev"))
    return (stats.where(F.col("_n") == history).withColumn("z", z)
            .where(F.abs(F.col("z")) > threshold)
            .select("event_date", "metric", "value", "mean", "stddev", "z"))
