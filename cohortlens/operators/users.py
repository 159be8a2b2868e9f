"""The user dimension: first touch, latest touch, lifetime activity and tier.

All four parts are plain per-user aggregates, so ``user_dimension`` computes
them in a single ``groupBy("user_id")``: one shuffle of partial aggregates
(one row per user per map task) instead of two windows and two joins. A user
holding a third of all events costs no more than any other key because the
partial aggregation collapses its rows before the exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARN = "miles_earned"
REDEEM = "miles_redeemed"
SEARCH = "reward_search"
LIKE = "like"
SHARE = "share"
TRANSACTION_TYPES = (EARN, REDEEM)


@dataclass(frozen=True)
class TierRules:
    """Tier thresholds; the first matching rule wins."""

    gold_months: int = 2
    gold_events: int = 10
    silver_months: int = 2
    silver_events: int = 5
    bronze_events: int = 3


DEFAULT_TIERS = TierRules()


def tier_expr(total_events: Column, active_months: Column,
              rules: TierRules = DEFAULT_TIERS) -> Column:
    return (F.when((active_months >= rules.gold_months)
                   & (total_events >= rules.gold_events), "Gold")
            .when((active_months >= rules.silver_months)
                  & (total_events >= rules.silver_events), "Silver")
            .when(total_events >= rules.bronze_events, "Bronze")
            .otherwise("New"))


def _first(*cols: str) -> Column:
    return F.min_by(F.struct(*cols), "event_time")


def _last(*cols: str) -> Column:
    return F.max_by(F.struct(*cols), "event_time")


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def _activity_aggs() -> list[Column]:
    is_tx = F.col("event_type").isin(*TRANSACTION_TYPES)
    return [
        F.count(F.lit(1)).alias("total_events"),
        F.size(F.collect_set("event_date")).cast("long").alias("active_days"),
        F.size(F.collect_set("event_month")).cast("long").alias("active_months"),
        F.count_if(_is(EARN)).alias("earning_events"),
        F.count_if(_is(REDEEM)).alias("redemption_events"),
        F.count_if(_is(SEARCH)).alias("discovery_events"),
        F.count_if(_is(LIKE)).alias("like_events"),
        F.count_if(_is(SHARE)).alias("share_events"),
        F.sum(F.when(_is(EARN), F.col("miles_amount")).otherwise(F.lit(0.0))).alias("miles_earned"),
        F.sum(F.when(_is(REDEEM), F.col("miles_amount")).otherwise(F.lit(0.0))).alias("miles_redeemed"),
        F.min(F.when(is_tx, F.col("event_date"))).alias("first_transaction_date"),
    ]


def first_touch(staged: DataFrame) -> DataFrame:
    """Attributes of each user's earliest event (event_time is unique per user)."""
    return (staged.groupBy("user_id")
            .agg(_first("event_date", "event_month", "utm_source", "platform",
                        "gender", "country").alias("f"))
            .select("user_id",
                    F.col("f.event_date").alias("first_event_date"),
                    F.col("f.event_month").alias("first_event_month"),
                    F.col("f.utm_source").alias("acquisition_channel"),
                    F.col("f.platform").alias("acquisition_platform"),
                    F.col("f.gender").alias("first_gender"),
                    F.col("f.country").alias("first_country")))


def latest_touch(staged: DataFrame) -> DataFrame:
    """Attributes of each user's latest event (type-1 slowly changing)."""
    return (staged.groupBy("user_id")
            .agg(_last("event_date", "event_month", "gender", "country",
                       "platform", "utm_source").alias("l"))
            .select("user_id",
                    F.col("l.event_date").alias("last_event_date"),
                    F.col("l.event_month").alias("last_event_month"),
                    F.col("l.gender").alias("gender"),
                    F.col("l.country").alias("country"),
                    F.col("l.platform").alias("platform"),
                    F.col("l.utm_source").alias("latest_channel")))


def user_activity(staged: DataFrame) -> DataFrame:
    """Lifetime counts, active days and months, miles and first transaction.

    A miles sum adds 0 for other event types, so it is NULL only when every
    row of the user is of that type with a NULL amount.
    """
    return staged.groupBy("user_id").agg(*_activity_aggs())


def assign_tier(activity: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    return activity.select(
        "user_id", "total_events", "active_months",
        tier_expr(F.col("total_events"), F.col("active_months"), rules).alias("user_tier"))


USER_DIMENSION_COLUMNS = [
    "user_id", "first_event_date", "first_event_month", "acquisition_channel",
    "acquisition_platform", "gender", "country", "platform", "last_event_date",
    "user_lifespan_days", "first_transaction_date", "days_to_first_transaction",
    "is_transacting_user", "total_events", "active_days", "active_months",
    "earning_events", "redemption_events", "miles_earned", "miles_redeemed",
    "net_miles_balance", "discovery_events", "like_events", "share_events",
    "user_tier",
]


def user_dimension(staged: DataFrame, rules: TierRules = DEFAULT_TIERS) -> DataFrame:
    """One row per user: acquisition, latest attributes, activity, miles, tier."""
    agg = staged.groupBy("user_id").agg(
        _first("event_date", "event_month", "utm_source", "platform").alias("f"),
        _last("event_date", "gender", "country", "platform").alias("l"),
        *_activity_aggs())
    first_date = F.col("f.event_date")
    return agg.select(
        "user_id",
        first_date.alias("first_event_date"),
        F.col("f.event_month").alias("first_event_month"),
        F.col("f.utm_source").alias("acquisition_channel"),
        F.col("f.platform").alias("acquisition_platform"),
        F.col("l.gender").alias("gender"),
        F.col("l.country").alias("country"),
        F.col("l.platform").alias("platform"),
        F.col("l.event_date").alias("last_event_date"),
        F.datediff("l.event_date", first_date).cast("long").alias("user_lifespan_days"),
        "first_transaction_date",
        F.datediff("first_transaction_date", first_date).cast("long")
        .alias("days_to_first_transaction"),
        F.col("first_transaction_date").isNotNull().alias("is_transacting_user"),
        "total_events", "active_days", "active_months", "earning_events",
        "redemption_events", "miles_earned", "miles_redeemed",
        (F.col("miles_earned") - F.col("miles_redeemed")).alias("net_miles_balance"),
        "discovery_events", "like_events", "share_events",
        tier_expr(F.col("total_events"), F.col("active_months"), rules).alias("user_tier"),
    )
