"""Crediting transactions to marketing sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def touch_attribution(facts: DataFrame) -> DataFrame:
    """Transactions per month, acquisition channel and last known marketing source.

    The last source is that of the user's latest event with a known source, the
    transaction itself included. It is carried in two steps, within an hour and
    from hour to hour, so that no task needs all events of one user.
    """
    known = F.when(~F.col("utm_source").isin(UNKNOWN, ""), F.col("utm_source"))
    events = facts.select("user_id", "event_time", "event_month", "utm_source", "is_transactional", "is_earning",
                          "miles_amount", F.date_trunc("hour", "event_time").alias("_hour"), known.alias("_known"))
    in_order = Window.partitionBy("user_id").orderBy("_hour")
    hours = (events.groupBy("user_id", "_hour")
             .agg(F.min_by("utm_source", "event_time").alias("_source"),
                  F.max_by("_known", F.when(F.col("_known").isNotNull(), F.col("event_time"))).alias("_latest"))
             .select("user_id", "_hour",
                     F.first("_source").over(in_order).alias("acquisition_channel"),
                     F.last("_latest", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("_carried")))
    within = Window.partitionBy("user_id", "_hour").orderBy("event_time")
    touched = (events.withColumn("_within", F.last("_known", ignorenulls=True).over(within))
               .where("is_transactional").join(hours, ["user_id", "_hour"]))
    return (touched.withColumn("last_channel", F.coalesce("_within", "_carried", F.lit(UNKNOWN)))
            .groupBy("event_month", "acquisition_channel", "last_channel")
            .agg(F.count(F.lit(1)).alias("transactions"), F.countDistinct("user_id").alias("users"),
                 F.sum(F.when(F.col("is_earning"), F.col("miles_amount")).otherwise(0.0)).alias("miles_earned")))
