"""Growth accounting: New / Retained / Resurrected / Churned per user and period.

Events are first reduced to user-periods, so the per-user windows that follow
see at most one row per period (times a few attribute variants): a user's
window is bounded by the calendar, not by how many events the user sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.periods import (
    DAY, MONTH, REPORT_GRAINS, WEEK, Grain)

GROWTH_COLUMNS = [
    "user_id", "activity_date", "first_period_date", "gender", "country",
    "prev_active_date", "user_classification", "period",
]


def _states(act: Column, first: Column, prev: Column, nxt: Column, step) -> Column:
    """The state of an active period, and the Churned one after it (NULL if the next period is active)."""
    label = (F.when(act == first, "New")
             .when(prev == step(act, -1), "Retained")
             .otherwise("Resurrected"))
    churn_needed = nxt.isNull() | (nxt != step(act, 1))
    active = F.struct(act.alias("activity_date"), prev.alias("prev_active_date"), label.alias("user_classification"))
    churn = F.struct(step(act, 1).alias("activity_date"),
                     act.alias("prev_active_date"),
                     F.lit("Churned").alias("user_classification"))
    return F.array(active, F.when(churn_needed, churn))


def _classify(rows: DataFrame, partition: list[str], order: list, step) -> DataFrame:
    """Label active rows and append one Churned row after each run end.

    ``rows`` holds one row per active (user, period[, attributes]) with
    ``activity_date`` and ``first_period_date``. ``step(col, n)`` moves a
    period start by n periods.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    prev = F.lag("activity_date").over(w)
    nxt = F.lead("activity_date").over(w)
    staged = rows.select("*", prev.alias("prev_active_date"), nxt.alias("_next"))
    both = _states(F.col("activity_date"), F.col("first_period_date"), F.col("prev_active_date"), F.col("_next"), step)
    keep = [c for c in staged.columns
            if c not in ("activity_date", "prev_active_date", "_next")]
    return staged.select(*keep, F.inline(F.filter(both, lambda s: s.isNotNull())))


def growth_states(staged: DataFrame, grain: Grain) -> DataFrame:
    """Growth states as the marts are coded.

    Rows are distinct (user, period, gender, country): a user seen with k
    attribute pairs in one period gets k active rows and k-1 extra Churned
    rows, all New in the first period. Within a user rows are ordered by
    (period, gender, country), NULLs last.
    """
    period_start = grain.truncate(F.col("event_date"))
    rows = (staged.select("user_id", period_start.alias("activity_date"),
                          "gender", "country")
            .distinct())
    rows = rows.withColumn(
        "first_period_date",
        F.min("activity_date").over(Window.partitionBy("user_id")))
    order = [F.col("activity_date").asc(), F.col("gender").asc_nulls_last(),
             F.col("country").asc_nulls_last()]
    out = _classify(rows, ["user_id"], order, grain.step)
    return out.select(*GROWTH_COLUMNS[:-1], F.lit(grain.label).alias("period"))


def growth_daily(staged: DataFrame) -> DataFrame:
    return growth_states(staged, DAY)


def growth_monthly(staged: DataFrame) -> DataFrame:
    return growth_states(staged, MONTH)


def growth_per_user(staged: DataFrame, grains=REPORT_GRAINS) -> DataFrame:
    """Exactly one state per user and period, for all grains in one pass.

    Events are reduced to user-days with the attributes of the day's latest event. A
    user's days, sorted once, tell the active periods of every grain: a period ends
    with the last day before the next period, and its attributes are those of that day.
    """
    days = (staged.groupBy("user_id", "event_date")
            .agg(F.max_by(F.struct("gender", "country"), "event_time").alias("a")))
    user = Window.partitionBy("user_id").orderBy("event_date")
    day = F.col("event_date")
    days = days.select("*", F.lag(day).over(user).alias("_before"), F.lead(day).over(user).alias("_after"),
                       F.first(day).over(user).alias("_first"))
    # the user's last day before the period that the row's day lies in
    days = days.select("*", *(F.last(F.when(F.col("_before") < g.truncate(day), F.col("_before")), ignorenulls=True)
                              .over(user).alias(f"_before_{g.name}") for g in grains))

    def states(g: Grain) -> Column:
        start, nxt = g.truncate(day), g.truncate(F.col("_after"))
        first = g.truncate(F.col("_first"))
        found = _states(start, first, g.truncate(F.col(f"_before_{g.name}")), nxt, g.step)
        named = F.transform(found, lambda s: F.when(s.isNotNull(), F.struct(
            F.lit(g.label).alias("period"), first.alias("first_period_date"), s["activity_date"].alias("activity_date"),
            s["prev_active_date"].alias("prev_active_date"), s["user_classification"].alias("user_classification"))))
        return F.when(nxt.isNull() | (nxt > start), named).otherwise(F.array())

    every = F.filter(F.concat(*(states(g) for g in grains)), lambda s: s.isNotNull())
    return (days.select("user_id", F.col("a.gender").alias("gender"), F.col("a.country").alias("country"), F.inline(every))
            .select(*GROWTH_COLUMNS))


__all__ = ["growth_states", "growth_daily", "growth_monthly", "growth_per_user",
           "WEEK", "GROWTH_COLUMNS"]
