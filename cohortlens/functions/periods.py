"""Calendar grains: how to truncate a date to its period, step one period and
count whole periods between two period starts.

Every grain is a small value object so that growth, cohort and report jobs can
be written once and run per grain. All functions return ``DateType`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Grain:
    name: str
    label: str

    def truncate(self, d: Column) -> Column:
        if self.name == "day":
            return d
        if self.name == "week":
            return F.trunc(d, "week")
        if self.name == "week_sunday":
            return F.date_sub(d, F.dayofweek(d) - 1)
        if self.name == "month":
            return F.trunc(d, "month")
        raise ValueError(self.name)

    def step(self, d: Column, n: int = 1) -> Column:
        """The period start ``n`` periods after ``d`` (``n`` may be negative)."""
        if self.name == "day":
            return F.date_add(d, n)
        if self.name in ("week", "week_sunday"):
            return F.date_add(d, 7 * n)
        if self.name == "month":
            return F.add_months(d, n)
        raise ValueError(self.name)

    def between(self, later: Column, earlier: Column) -> Column:
        """Whole periods from ``earlier`` to ``later``; both must be period starts."""
        if self.name == "day":
            return F.datediff(later, earlier).cast("long")
        if self.name in ("week", "week_sunday"):
            return (F.datediff(later, earlier) / 7).cast("long")
        if self.name == "month":
            return F.round(F.months_between(later, earlier)).cast("long")
        raise ValueError(self.name)


DAY = Grain("day", "Daily")
WEEK = Grain("week", "Weekly")  # weeks starting on Monday
WEEK_SUNDAY = Grain("week_sunday", "Weekly")  # weeks starting on Sunday
MONTH = Grain("month", "Monthly")

REPORT_GRAINS = (DAY, WEEK, MONTH)
COHORT_GRAINS = (WEEK, MONTH)


def explode_grains(df, date_col: str, grains=REPORT_GRAINS, period_col="period",
                   start_col="activity_date"):
    """Repeat each row once per grain with the grain label and its period start.

    Uses one ``inline`` over an array of structs so the input is read once
    instead of once per grain and unioned.
    """
    d = F.col(date_col)
    pairs = F.array(*[
        F.struct(F.lit(g.label).alias(period_col), g.truncate(d).alias(start_col))
        for g in grains
    ])
    return df.select("*", F.inline(pairs))


def grain_by_label(label: str, monday_weeks: bool = True) -> Grain:
    for g in (DAY, WEEK if monday_weeks else WEEK_SUNDAY, MONTH):
        if g.label == label:
            return g
    raise ValueError(label)


def step_by_label(label: Column, d: Column, n: int = 1,
                  monday_weeks: bool = True) -> Column:
    """Step ``d`` by ``n`` periods where the grain is given per row by its label.

    Lets one window over ``partitionBy(period, user)`` serve all grains at once.
    """
    return (F.when(label == DAY.label, DAY.step(d, n))
            .when(label == WEEK.label, WEEK.step(d, n))
            .when(label == MONTH.label, MONTH.step(d, n)))


def between_by_label(label: Column, later: Column, earlier: Column) -> Column:
    return (F.when(label == DAY.label, DAY.between(later, earlier))
            .when(label == WEEK.label, WEEK.between(later, earlier))
            .when(label == MONTH.label, MONTH.between(later, earlier)))
