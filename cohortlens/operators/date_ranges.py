"""Daily summaries that answer any range of days without the events.

Distinct users of a range cannot be added up from daily counts, but their first
visits in it can: a user counts on the one active day whose previous active day lies
before the range. So users are counted by day and previous active day. Miles are kept
as sketches that can be merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Accuracy of the sketches: ranks are off by about 0.2 % of the rows.
SKETCH_SIZE = 1600
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_visits(facts: DataFrame) -> DataFrame:
    """(country, event_date, previous_date, users): active users by their previous active day there, null if none."""
    days = facts.select("country", "user_id", "event_date").distinct()
    before = F.lag("event_date").over(Window.partitionBy("country", "user_id").orderBy("event_date"))
    return (days.withColumn("previous_date", before)
            .groupBy("country", "event_date", "previous_date").agg(F.count("*").alias("users")))


def daily_miles(facts: DataFrame) -> DataFrame:
    """(country, event_date, transactions, sketch): how many transactions have an amount, and a KLL sketch of the amounts."""
    amounts = facts.where(F.col("is_transactional") & F.col("raw_miles_amount").isNotNull())
    return amounts.groupBy("country", "event_date").agg(
        F.count("*").alias("transactions"), F.kll_sketch_agg_double("raw_miles_amount", SKETCH_SIZE).alias("sketch"))


def month_ranges(months: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """First and last day of every range from one month to the same or a later one."""
    def last_day(month: dt.date) -> dt.date:
        return (month + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)

    return [(a, last_day(b)) for a in months for b in months if a <= b]


def range_report(visits: DataFrame, miles: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Exact users, exact transactions and approximate percentiles of miles, by country for each range of days.

    ``visits`` and ``miles`` are the daily summaries. ``ranges`` name their first and
    last day. Countries without a user in a range have no row; percentiles are null
    without transactions. Days between the same bounds are summed before they are
    repeated for each range.
    """
    spans = F.array(*(F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in ranges))
    bounds = F.array(*map(F.lit, sorted({a for a, _ in ranges} | {b + dt.timedelta(days=1) for _, b in ranges})))

    def bound_before(day: str) -> Column:
        return F.array_max(F.filter(bounds, lambda b: b <= F.col(day))).alias(day)

    def spans_of(day: Column) -> Column:
        return F.filter(spans, lambda s: (s.range_start <= day) & (day <= s.range_end))

    # a visit before the first bound is before every range
    seen = visits.select("country", bound_before("event_date"), bound_before("previous_date"), "users").groupBy(
        "country", "event_date", "previous_date").agg(F.sum("users").alias("users"))
    previous = F.col("previous_date")
    new = F.filter(spans_of(F.col("event_date")), lambda s: previous.isNull() | (previous < s.range_start))
    users = (seen.select("country", "users", F.inline(new)).groupBy("range_start", "range_end", "country")
             .agg(F.sum("users").alias("users")))
    merged = [F.sum("transactions").alias("transactions"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")]
    amounts = (miles.select("country", bound_before("event_date"), "transactions", "sketch")
               .groupBy("country", "event_date").agg(*merged)
               .select("transactions", "sketch", F.col("country").alias("place"), F.inline(spans_of(F.col("event_date"))))
               .groupBy("range_start", "range_end", "place").agg(*merged))
    same = [users[c] == amounts[c] for c in ("range_start", "range_end")]
    return users.join(amounts, [*same, users.country.eqNullSafe(amounts.place)], "left").select(
        users.range_start, users.range_end, "country", "users",
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()))
