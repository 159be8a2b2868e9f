"""Reconciling the stored user dimension with freshly computed users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT_COLUMNS = [
    "user_id", "first_event_date", "acquisition_channel", "acquisition_platform",
    "gender", "country", "platform", "last_event_date", "total_events", "user_tier",
    "updated_at",
]


def latest_snapshot_rows(snapshot: DataFrame) -> DataFrame:
    """One stored row per non-NULL user id: the latest ``updated_at``, ties
    broken by the smallest ``total_events``, then by the other columns in order."""
    ties = [c for c in SNAPSHOT_COLUMNS if c not in ("user_id", "updated_at", "total_events")]
    w = Window.partitionBy("user_id").orderBy(
        F.col("updated_at").desc(), *[F.col(c).asc_nulls_last() for c in ["total_events", *ties]])
    return (snapshot.where(F.col("user_id").isNotNull())
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def merge_user_dimension(snapshot: DataFrame, fresh_users: DataFrame,
                         updated_at) -> DataFrame:
    """Upsert fresh users into the prior dimension, keeping users without new
    events. ``updated_at`` stamps the fresh rows."""
    prior = latest_snapshot_rows(snapshot).select(*SNAPSHOT_COLUMNS)
    fresh = fresh_users.select(
        *[c for c in SNAPSHOT_COLUMNS if c != "updated_at"],
        F.lit(updated_at).cast("timestamp").alias("updated_at"))
    kept = prior.join(fresh.select("user_id"), "user_id", "left_anti")
    return (fresh.withColumn("is_fresh", F.lit(True))
            .unionByName(kept.withColumn("is_fresh", F.lit(False))))


def tier_migration(snapshot: DataFrame, current_tiers: DataFrame) -> DataFrame:
    """Users per (prior tier, current tier); NULL on the side a user is missing."""
    prior = latest_snapshot_rows(snapshot).select(
        "user_id", F.col("user_tier").alias("prior_tier"))
    cur = current_tiers.select("user_id", F.col("user_tier").alias("current_tier"))
    return (prior.join(cur, "user_id", "full_outer")
            .groupBy("prior_tier", "current_tier")
            .agg(F.count(F.lit(1)).alias("users")))


def first_seen_corrections(old_staged: DataFrame, new_staged: DataFrame) -> DataFrame:
    """Users whose first event date moves earlier once new rows are merged."""
    old = old_staged.groupBy("user_id").agg(F.min("event_date").alias("old_first_event_date"))
    new = new_staged.groupBy("user_id").agg(
        F.min("event_date").alias("new_first_event_date"),
        F.count(F.lit(1)).alias("rows_to_restate"))
    return (old.join(new, "user_id")
            .where(F.col("new_first_event_date") < F.col("old_first_event_date"))
            .select("user_id", "old_first_event_date", "new_first_event_date",
                    "rows_to_restate"))


def audit_snapshot(snapshot: DataFrame, rebuilt_users: DataFrame) -> DataFrame:
    """Every user of the stored dimension or of one rebuilt from events, with the
    names of the columns that differ between the two."""
    compared = [c for c in SNAPSHOT_COLUMNS if c not in ("user_id", "updated_at")]
    stored = latest_snapshot_rows(snapshot).select("user_id", F.struct(*compared).alias("_stored"))
    rebuilt = rebuilt_users.select("user_id", F.struct(*compared).alias("_rebuilt"))
    differing = F.concat_ws(",", *[
        F.when(~F.col(f"_stored.{c}").eqNullSafe(F.col(f"_rebuilt.{c}")), F.lit(c)) for c in compared])
    status = (F.when(F.col("_rebuilt").isNull(), "only_stored")
              .when(F.col("_stored").isNull(), "only_rebuilt")
              .when(differing == "", "equal").otherwise("different"))
    return (stored.join(rebuilt, "user_id", "full_outer").withColumn("status", status)
            .select("user_id", "status", F.when(F.col("status") == "different", differing).alias("differing_columns")))
