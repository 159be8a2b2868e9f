"""Users by every combination of segments, and users that two segments share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.periods import explode_grains
from cohortlens.operators.users import EARN, REDEEM

SEGMENTS = ["transaction_category", "acquisition_channel", "country", "platform", "gender"]

#: Every subset of SEGMENTS; bit i of its place in the list tells whether segment i is split.
_SUBSETS = [[s for i, s in enumerate(SEGMENTS) if n >> i & 1] for n in range(1 << len(SEGMENTS))]


def _counting_subsets(rows: Column) -> Column:
    """A user's ``rows`` of one period, each with the subsets (one bit each) in which it counts the user.

    Rows that agree in all segments of a subset fall into one group there, where only
    the first of them counts.
    """
    within = F.array(*(F.lit(sum(1 << s for s in range(len(_SUBSETS)) if s & ~same == 0)).cast("bigint")
                       for same in range(len(_SUBSETS))))

    def counting(row: Column, at: Column) -> Column:
        def met_before(met: Column, earlier: Column) -> Column:
            same = sum((F.when(row[s].eqNullSafe(earlier[s]), 1 << i).otherwise(0) for i, s in enumerate(SEGMENTS)), F.lit(0))
            return met.bitwiseOR(within[same])

        met = F.aggregate(F.slice(rows, F.lit(1), at), F.lit(0).cast("bigint"), met_before)
        return F.struct(row.alias("row"), F.bitwise_not(met).alias("counting"))

    return F.transform(rows, counting)


def segment_cube(facts: DataFrame) -> DataFrame:
    """Users, events and miles for each subset of SEGMENTS at all three grains.

    ``facts`` carry the user's acquisition_channel. Each row of a user and period
    learns in which subsets it counts the user. Then rows are summed over all users, and
    only these sums, bounded by the values of the segments, are repeated for the 32
    subsets. ``split_by`` names the segments of a row, which tells a missing value
    from a segment that is not split.
    """
    keys = ["period", "activity_period"]
    miles = F.coalesce("miles_amount", F.lit(0.0))
    sums = ["events", "earned", "redeemed"]
    by_user = (explode_grains(facts, "event_date", start_col="activity_period")
               .groupBy(*keys, "user_id", *SEGMENTS)
               .agg(F.count("*").alias("events"),
                    F.sum(F.when(F.col("event_type") == EARN, miles).otherwise(0.0)).alias("earned"),
                    F.sum(F.when(F.col("event_type") == REDEEM, miles).otherwise(0.0)).alias("redeemed")))
    rows = by_user.groupBy(*keys, "user_id").agg(F.collect_list(F.struct(*SEGMENTS, *sums)).alias("rows"))
    by_values = (rows.select(*keys, F.inline(_counting_subsets(F.col("rows")))).select(*keys, "row.*", "counting")
                 .groupBy(*keys, *SEGMENTS, "counting")
                 .agg(F.count("*").alias("users"), *(F.sum(c).alias(c) for c in sums)))
    subsets = F.array(*(F.struct(
        F.lit(",".join(subset)).alias("split_by"),
        *(F.when(F.lit(s in subset), F.col(s)).alias(f"by_{s}") for s in SEGMENTS),
        F.when(F.col("counting").bitwiseAND(1 << n) != 0, F.col("users")).otherwise(0).alias("counted"))
        for n, subset in enumerate(_SUBSETS)))
    return (by_values.repartition(*keys).select(*keys, *sums, F.inline(subsets))
            .groupBy(*keys, "split_by", *(F.col(f"by_{s}").alias(s) for s in SEGMENTS))
            .agg(F.sum("counted").alias("total_user"), F.sum("events").alias("events"),
                 F.sum("earned").alias("total_miles_earned"), F.sum("redeemed").alias("total_miles_redeemed")))


OVERLAP_DIMENSIONS = ["acquisition_channel", "country", "event_type", "platform", "transaction_category", "user_tier"]


def segment_overlap(facts: DataFrame) -> DataFrame:
    """How many users each two segments share in a month.

    A segment is a dimension with one of its values. ``facts`` carry the user's
    acquisition_channel and user_tier. A user's month is reduced to its set of
    segments, so its pairs are bounded by the number of values, not by the events,
    and are counted before they are shuffled. A segment paired with itself gives its
    own users.
    """
    values = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in OVERLAP_DIMENSIONS))
    sets = (facts.select("event_month", "user_id", F.inline(values)).where("value is not null")
            .groupBy("event_month", "user_id")
            .agg(F.array_sort(F.collect_set(F.struct("dimension", "value"))).alias("segments")))
    first = sets.select("event_month", "segments", F.posexplode("segments").alias("at", "a"))
    pairs = (first.select("event_month", "a", F.explode(F.expr("slice(segments, at + 1, size(segments))")).alias("b"))
             .groupBy("event_month", "a", "b").agg(F.count("*").alias("users_both")))
    own = pairs.where("a = b").select("event_month", "a", F.col("users_both").alias("users"))
    return (pairs.where("a <> b")
            .join(own.withColumnRenamed("users", "users_a"), ["event_month", "a"])
            .join(own.select("event_month", F.col("a").alias("b"), F.col("users").alias("users_b")), ["event_month", "b"])
            .select("event_month", F.col("a.dimension").alias("dimension_a"), F.col("a.value").alias("value_a"),
                    F.col("b.dimension").alias("dimension_b"), F.col("b.value").alias("value_b"),
                    "users_a", "users_b", "users_both"))
