"""Programme insights over facts and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.functions.periods import MONTH, between_by_label
from cohortlens.functions.ranking import global_position, ntile_of_position, top_k_with_ties
from cohortlens.operators.users import EARN, REDEEM


def _earned(col="miles_amount"):
    return F.when(F.col("event_type") == EARN, F.col(col)).otherwise(0.0)


def _redeemed(col="miles_amount"):
    return F.when(F.col("event_type") == REDEEM, F.col(col)).otherwise(0.0)


def miles_liability(facts: DataFrame) -> DataFrame:
    """Per event date: miles earned, redeemed and the outstanding balance to date."""
    daily = facts.groupBy("event_date").agg(F.sum(_earned()).alias("earned"),
                                            F.sum(_redeemed()).alias("redeemed"))
    # one row per date: the running sum is bounded by the time span
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("outstanding",
                            F.sum(F.col("earned") - F.col("redeemed")).over(running))


def cohort_miles_ltv(facts: DataFrame) -> DataFrame:
    """Cumulative net miles per monthly acquisition cohort and months since."""
    cells = facts.groupBy("first_event_month", "first_touch_months").agg(
        F.sum(_earned() - _redeemed()).alias("_net"))
    sizes = facts.groupBy("first_event_month").agg(
        F.countDistinct("user_id").alias("cohort_users"),
        F.max("first_touch_months").alias("_max"))
    grid = sizes.select("first_event_month", "cohort_users",
                        F.explode(F.sequence(F.lit(0).cast("long"), "_max")).alias("months_since"))
    out = grid.join(cells.withColumnRenamed("first_touch_months", "months_since"),
                    ["first_event_month", "months_since"], "left")
    running = (Window.partitionBy("first_event_month").orderBy("months_since")
               .rowsBetween(Window.unboundedPreceding, 0))
    cum = F.sum(F.coalesce("_net", F.lit(0.0))).over(running)
    return out.select(F.col("first_event_month").alias("cohort_month"), "months_since",
                      "cohort_users", cum.alias("cum_net_miles"),
                      (cum / F.col("cohort_users")).alias("net_per_user"))


def top_earners_monthly(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` earners per month by miles earned, ties kept."""
    sums = (facts.where(F.col("event_type") == EARN)
            .groupBy("event_month", "user_id")
            .agg(F.sum("miles_amount").alias("miles_earned")))
    return top_k_with_ties(sums, ["event_month"], "miles_earned", k).select(
        "event_month", "user_id", "miles_earned", "rank")


def category_share_by_country(facts: DataFrame) -> DataFrame:
    tx = facts.where(F.col("is_transactional"))
    cells = tx.groupBy("country", "transaction_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("miles_amount").alias("miles"))
    total = F.sum("transactions").over(Window.partitionBy("country"))
    return cells.withColumn("share", F.col("transactions") / total)


def rfm_scores(users: DataFrame, tiles: int = 5) -> DataFrame:
    """Recency, frequency and monetary quintiles (5 = best) as of the last day.

    Each score ranks users over the whole table with an exact distributed
    position, never a single-partition window; ties are split by user_id.

    The per-user rows are checkpointed once, and again after each ranking
    pass: a pass joins its rows with their partition offsets, so chaining
    three passes on a live lineage would re-run everything upstream of the
    user table eight times.
    """
    session.shared_root(users.sparkSession)
    picked = users.select("user_id", "last_event_date", "total_events",
                          F.coalesce("miles_earned", F.lit(0.0)).alias("monetary")).checkpoint()
    # two scalars reach the driver: the last active day and the user count
    as_of = picked.agg(F.max("last_event_date")).first()[0]
    n = F.lit(picked.count())
    out = picked.select(
        "user_id",
        F.datediff(F.lit(as_of), "last_event_date").cast("long").alias("recency_days"),
        F.col("total_events").alias("frequency"),
        "monetary")
    for name, order in (("r_score", F.col("recency_days").asc()),
                        ("f_score", F.col("frequency").desc()),
                        ("m_score", F.col("monetary").desc())):
        out = global_position(out, [order, F.col("user_id").asc()], "_pos")
        out = (out.withColumn(name, (tiles - ntile_of_position(F.col("_pos"), n, tiles))
                              .cast("long"))
               .drop("_pos")
               .checkpoint())
    return out.select("user_id", "recency_days", "frequency", "monetary",
                      "r_score", "f_score", "m_score")


def platform_switching(users: DataFrame, staged: DataFrame) -> DataFrame:
    platforms = staged.groupBy("user_id").agg(
        F.size(F.collect_set("platform")).alias("_platforms"))
    joined = users.select("user_id", "acquisition_platform", "platform").join(
        platforms, "user_id", "left")
    return joined.groupBy("acquisition_platform", "platform").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_platforms") > 1).alias("multi_platform_users"))


def resurrection_gaps(states: DataFrame) -> DataFrame:
    res = states.where(F.col("user_classification") == "Resurrected")
    gap = between_by_label(F.col("period"), F.col("activity_date"),
                           F.col("prev_active_date")) - 1
    return (res.select("period", gap.alias("gap_periods"))
            .groupBy("period", "gap_periods").agg(F.count(F.lit(1)).alias("resurrections")))


def churn_by_tier(states: DataFrame, tiers: DataFrame) -> DataFrame:
    churned = states.where((F.col("period") == MONTH.label)
                           & (F.col("user_classification") == "Churned"))
    return (churned.select("user_id", "activity_date")
            .join(tiers.select("user_id", "user_tier"), "user_id", "left")
            .groupBy("activity_date", "user_tier")
            .agg(F.count(F.lit(1)).alias("churned_users")))


def channel_performance(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Per acquisition channel: users, share transacting, mean miles earned and
    share with an event 28 to 34 days after their first day."""
    week4 = (facts.groupBy("user_id")
             .agg(F.max(F.col("first_touch_days").between(28, 34).cast("int")).alias("_w4")))
    joined = users.join(week4, "user_id", "left")
    n = F.count(F.lit(1))
    return joined.groupBy("acquisition_channel").agg(
        n.alias("users"),
        (F.count_if(F.col("is_transacting_user")) / n).alias("transacting_share"),
        F.avg("miles_earned").alias("avg_miles_earned"),
        (F.count_if(F.col("_w4") == 1) / n).alias("retained_week4"))


def time_to_first_transaction(users: DataFrame) -> DataFrame:
    return users.groupBy("first_event_month", "days_to_first_transaction").agg(
        F.count(F.lit(1)).alias("users"))


def new_user_activation(users: DataFrame, days: int = 7) -> DataFrame:
    activated = F.col("days_to_first_transaction").between(0, days - 1)
    out = users.groupBy(F.trunc("first_event_date", "week").alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("new_users"), F.count_if(activated).alias("activated"))
    return out.withColumn("activation_rate", F.col("activated") / F.col("new_users"))


def miles_aging(facts: DataFrame) -> DataFrame:
    """Earned miles per month, split into those redeemed since and those outstanding.

    A user's redemptions of any date use up the oldest earned miles first, so a
    month loses what the redemptions exceed all earlier months by, at most its own
    miles. Events are summed per user and month first; amounts that are not
    positive numbers do not count.
    """
    counted = facts.where((F.col("miles_amount") > 0) & ~F.isnan("miles_amount"))
    months = counted.groupBy("user_id", "event_month").agg(
        F.sum(F.when(F.col("is_earning"), F.col("miles_amount"))).alias("earned"),
        F.sum(F.when(F.col("is_redemption"), F.col("miles_amount"))).alias("spent"))
    user = Window.partitionBy("user_id")
    earlier = F.sum("earned").over(user.orderBy("event_month").rowsBetween(Window.unboundedPreceding, -1))
    left_to_spend = F.coalesce(F.sum("spent").over(user), F.lit(0.0)) - F.coalesce(earlier, F.lit(0.0))
    used = F.greatest(F.lit(0.0), F.least("earned", left_to_spend))
    return (months.withColumn("redeemed", used).where(F.col("earned").isNotNull())
            .groupBy("event_month").agg(F.sum("earned").alias("earned"), F.sum("redeemed").alias("redeemed"))
            .withColumn("outstanding", F.col("earned") - F.col("redeemed")))
