"""Monthly miles statements as known at the end of each month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.staging import clean_events, staged_events_sql, survivor_rank
from cohortlens.operators.users import EARN, REDEEM

STATEMENT_COLUMNS = ["statement_month", "user_id", "opening_balance", "earned", "redeemed", "adjustments", "closing_balance"]


def monthly_statements(raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One statement for each user and month from ``first`` to ``last``, from the user's first known event on.

    A month knows the rows that happened and were loaded before its end. Of several
    rows for one user and instant the staging rule picks the one that counts, and a
    row loaded later can take its place. So each row is booked in the month it becomes
    known: as that month's event, or as an adjustment if it happened earlier or
    replaces another. All months come from one pass over the rows.
    """
    month = F.greatest(F.trunc(F.greatest("event_date", F.to_date("loaded_at")), "month"), F.lit(first))
    instant = ["user_id", "event_month", "event_time"]
    known = (clean_events(raw, also=["loaded_at"]).withColumn("month", month).where(F.col("month") <= F.lit(last))
             .repartition("user_id", "event_month")  # serves all steps up to the sums of a user's month, so few of them are held and sent
             .groupBy(*instant, "month").agg(F.min(survivor_rank()).alias("row")))
    so_far = Window.partitionBy(*instant).orderBy("month")
    counted = known.withColumn("row", F.min("row").over(so_far)).withColumn("replaced", F.lag("row").over(so_far))

    def booked(event_type: str) -> Column:
        new, old = (F.when(F.col(f"{r}.event_type") == event_type, F.col(f"{r}.miles_amount")) for r in ("row", "replaced"))
        return F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))

    is_own = F.col("event_month") == F.col("month")
    bookings = counted.select("user_id", "month", *(
        amount.alias(name) for name, amount in {
            "earned": F.when(is_own, booked(EARN)).otherwise(0.0),
            "redeemed": F.when(is_own, booked(REDEEM)).otherwise(0.0),
            "adjustments": F.when(is_own, 0.0).otherwise(booked(EARN) - booked(REDEEM))}.items()))
    amounts = ["earned", "redeemed", "adjustments"]
    booked_months = bookings.groupBy("user_id", "month").agg(*(F.sum(c).alias(c) for c in amounts))
    change = F.col("earned") - F.col("redeemed") + F.col("adjustments")
    user = Window.partitionBy("user_id").orderBy("month")
    lines = booked_months.select("*", F.sum(change).over(user).alias("closing_balance"),
                                 F.coalesce(F.add_months(F.lead("month").over(user), -1), F.lit(last)).alias("until"))
    # months without bookings follow from the one before them, so they are added last
    lines = lines.select("*", F.explode(F.expr("sequence(month, until, INTERVAL 1 MONTH)")).alias("statement_month"))
    lines = lines.withColumns({c: F.when(F.col("statement_month") == F.col("month"), F.col(c)).otherwise(0.0) for c in amounts})
    return lines.withColumn("opening_balance", F.col("closing_balance") - change).select(*STATEMENT_COLUMNS)


_CUTOFFS = [(y, m) for y in (2024, 2025) for m in range(1, 13) if (y, m) <= (2025, 6)]


def _known_sql(year: int, month: int) -> str:
    end = f"TIMESTAMPTZ '{year + month // 12}-{month % 12 + 1:02}-01 00:00:00+00'"
    source = f"(SELECT * FROM event_stream WHERE event_time < {end} AND loaded_at < {end})"
    return f"""SELECT DATE '{year}-{month:02}-01' AS statement_month, user_id,
  sum(CASE event_type WHEN 'miles_earned' THEN miles_amount WHEN 'miles_redeemed' THEN -miles_amount END) AS closing,
  sum(miles_amount) FILTER (event_type = 'miles_earned' AND event_month = statement_month) AS earned,
  sum(miles_amount) FILTER (event_type = 'miles_redeemed' AND event_month = statement_month) AS redeemed
FROM ({staged_events_sql(source)}) GROUP BY ALL"""


#: Statements from January 2024 to June 2025, with every month staged on its own.
MONTHLY_STATEMENTS_SQL = f"""
WITH known AS ({" UNION ALL ".join(_known_sql(*c) for c in _CUTOFFS)}),
filled AS (SELECT statement_month, user_id, coalesce(closing, 0) AS closing_balance, coalesce(earned, 0) AS earned,
  coalesce(redeemed, 0) AS redeemed,
  coalesce(lag(closing_balance) OVER (PARTITION BY user_id ORDER BY statement_month), 0) AS opening_balance FROM known)
SELECT *, closing_balance - opening_balance - earned + redeemed AS adjustments FROM filled"""
