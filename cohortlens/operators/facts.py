"""Event facts: staged events enriched with user age and event-type flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.staging import DATED_COLUMNS, STAGED_COLUMNS, with_event_dates
from cohortlens.operators.users import EARN, LIKE, REDEEM, SEARCH, SHARE, TRANSACTION_TYPES

FACT_COLUMNS = [
    "event_id", "user_id", "event_time", "event_date", "event_week", "event_month",
    "first_event_date", "first_event_month", "first_touch_days", "first_touch_months",
    "event_type", "transaction_category", "miles_amount", "raw_miles_amount",
    "platform", "utm_source", "country", "gender", "is_transactional",
    "is_earning", "is_redemption", "is_social", "is_discovery",
]


def _flags() -> dict[str, Column]:
    et = F.col("event_type")
    return {"is_transactional": et.isin(*TRANSACTION_TYPES), "is_earning": et == EARN, "is_redemption": et == REDEEM,
            "is_social": et.isin(LIKE, SHARE), "is_discovery": et == SEARCH}


def flagged_events(staged: DataFrame) -> DataFrame:
    """Staged events with zero-filled miles and event-type flags: the facts that
    need nothing from the user, and so no join. All five flags are NULL when
    the event type is NULL."""
    return staged.select(
        "event_id", "user_id", "event_time", "event_date", "event_week", "event_month",
        "event_type", "transaction_category",
        F.coalesce("miles_amount", F.lit(0.0)).alias("miles_amount"),
        F.col("miles_amount").alias("raw_miles_amount"),
        "platform", "utm_source", "country", "gender",
        *(flag.alias(name) for name, flag in _flags().items()))


def event_facts(staged: DataFrame, users: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Flagged events joined to the user's first-seen dates and the columns of the user named by ``also``.

    The user side grows with the data, so the join strategy is left to AQE:
    a broadcast while the projected user table is small, a sort-merge join
    (with skew splitting for a hot user) beyond that. Gender, country and platform
    stay event-level.
    """
    firsts = users.select("user_id", "first_event_date", "first_event_month", *also)
    return with_fact_columns(staged.drop(*DATED_COLUMNS).withColumnRenamed("miles_amount", "raw_miles_amount")
                             .join(firsts, "user_id", "inner")).select(*FACT_COLUMNS, *also)


#: What ``with_fact_columns`` finds from the other columns of a fact.
DERIVED_COLUMNS = [*DATED_COLUMNS, "first_touch_days", "first_touch_months", "miles_amount", "is_transactional",
                   "is_earning", "is_redemption", "is_social", "is_discovery"]


def with_fact_columns(rows: DataFrame) -> DataFrame:
    """Events that know their user's first dates, with all that follows from a single row."""
    return with_event_dates(rows).withColumns({
        **_flags(), "miles_amount": F.coalesce("raw_miles_amount", F.lit(0.0)),
        "first_touch_days": F.datediff("event_date", "first_event_date").cast("long"),
        "first_touch_months": F.round(F.months_between("event_month", "first_event_month")).cast("long")})


def with_user_columns(facts: DataFrame, users: DataFrame, names: Sequence[str]) -> DataFrame:
    """``facts`` with the named columns of the user, joined only if they don't carry them yet."""
    missing = [c for c in names if c not in facts.columns]
    return facts.join(users.select("user_id", *missing), "user_id", "left") if missing else facts


def staged_columns(facts: DataFrame) -> DataFrame:
    """The staged events that a fact table was built from."""
    return facts.withColumn("miles_amount", F.col("raw_miles_amount")).select(*STAGED_COLUMNS)


def first_seen(staged: DataFrame) -> DataFrame:
    """Each user's first event date and month."""
    return staged.groupBy("user_id").agg(F.min("event_date").alias("first_event_date"),
                                         F.min("event_month").alias("first_event_month"))
