"""Models over the lifecycle tables: steady state, churn risk, segments,
forecasts and change attribution. All training and scoring run as Spark jobs
(Spark ML for the learners)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.functions.periods import MONTH
from cohortlens.operators.facts import with_user_columns
from cohortlens.operators.users import EARN, REDEEM, TRANSACTION_TYPES


def lifecycle_steady_state(states: DataFrame, last_month_of_data) -> DataFrame:
    """Stationary shares of 'active' and 'dormant' implied by the observed
    month-to-month transitions of every user from their first month to the
    last month of the data.

    Transitions come straight from the monthly states: Retained is
    active->active, Churned active->dormant, Resurrected dormant->active, and
    the rest of each user's month pairs are dormant->dormant. The chain has
    two states, so the stationary distribution is exact in closed form.
    """
    monthly = states.where(F.col("period") == MONTH.label)
    last = F.lit(last_month_of_data).cast("date")
    in_range = F.col("activity_date") <= last
    cls = F.col("user_classification")
    # one pass over the monthly states; four scalars reach the driver
    row_c = monthly.agg(
        F.count_if(in_range & (cls == "Retained")).alias("aa"),
        F.count_if(in_range & (cls == "Churned")).alias("ad"),
        F.count_if(in_range & (cls == "Resurrected")).alias("da"),
        F.sum(F.when(cls == "New",
                     F.greatest(MONTH.between(last, F.col("activity_date")), F.lit(0))))
        .alias("pairs")).first()
    total_pairs = row_c["pairs"] or 0
    aa, ad, da = row_c["aa"], row_c["ad"], row_c["da"]
    dd = total_pairs - aa - ad - da
    p_ad = ad / (aa + ad) if aa + ad else 0.0
    p_da = da / (da + dd) if da + dd else 0.0
    spark = states.sparkSession
    if p_ad + p_da == 0:
        active = 1.0 if aa + ad > 0 else 0.0
    else:
        active = p_da / (p_ad + p_da)
    return spark.createDataFrame([("active", active), ("dormant", 1.0 - active)],
                                 "state string, share double")


def monthly_features(staged: DataFrame) -> DataFrame:
    """One row per (user, active month) with activity features of that month
    and of the user's history up to it."""
    per = staged.groupBy("user_id", "event_month").agg(
        F.count(F.lit(1)).alias("events"),
        F.size(F.collect_set("event_date")).alias("active_days"),
        F.count_if(F.col("event_type").isin(*TRANSACTION_TYPES)).alias("transactions"),
        F.sum(F.when(F.col("event_type") == EARN, F.coalesce("miles_amount", F.lit(0.0)))
              .otherwise(0.0)).alias("earned"),
        F.sum(F.when(F.col("event_type") == REDEEM, F.coalesce("miles_amount", F.lit(0.0)))
              .otherwise(0.0)).alias("redeemed"),
        F.max("event_date").alias("last_day"))
    w = Window.partitionBy("user_id").orderBy("event_month")
    hist = w.rowsBetween(Window.unboundedPreceding, 0)
    month_end = F.date_sub(F.add_months("event_month", 1), 1)
    return per.select(
        "user_id", "event_month", "events", "active_days", "transactions",
        "earned", "redeemed",
        F.datediff(month_end, "last_day").alias("days_idle_at_month_end"),
        F.count(F.lit(1)).over(hist).alias("months_active_so_far"),
        F.sum("events").over(hist).alias("events_so_far"),
        MONTH.between(F.col("event_month"), F.min("event_month").over(hist)).alias("tenure_months"),
        F.coalesce(MONTH.between(F.col("event_month"), F.lag("event_month").over(w)),
                   F.lit(0)).alias("months_since_previous"),
        F.lead("event_month").over(w).alias("_next_month"))


CHURN_FEATURES = ["events", "active_days", "transactions", "earned", "redeemed",
                  "days_idle_at_month_end", "months_active_so_far", "events_so_far",
                  "tenure_months", "months_since_previous"]


def churn_scores(staged: DataFrame, cutoff_month) -> DataFrame:
    """Probability that a user active in ``cutoff_month`` is inactive the
    month after, from a logistic regression trained on earlier months whose
    outcome is known by the cutoff.

    The features (one row per user and active month) are checkpointed once:
    the scaler, the learner and scoring each pass over them, and none of
    them should re-run the event-level aggregation.
    """
    session.shared_root(staged.sparkSession)
    feats = monthly_features(staged).checkpoint()
    cutoff = F.lit(cutoff_month).cast("date")
    label = (F.col("_next_month").isNull()
             | (F.col("_next_month") != F.add_months("event_month", 1))).cast("double")
    train = feats.where(F.col("event_month") < cutoff).withColumn("label", label)
    score = feats.where(F.col("event_month") == cutoff)
    cols = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
            .alias(c) for c in CHURN_FEATURES]
    train = train.select("label", *cols)
    score = score.select("user_id", *cols)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(maxIter=50, regParam=0.01)])
    _, scaler, learned = pipe.fit(train).stages
    # scored by plain columns: functions over vectors would go along to each task
    margin = F.lit(float(learned.intercept))
    for name, weight, deviation in zip(CHURN_FEATURES, learned.coefficients, scaler.std):
        if deviation > 0:  # the scaler makes constant features zero
            margin = margin + F.col(name) * F.lit(float(weight / deviation))
    return score.select("user_id", (1.0 / (1.0 + F.exp(-margin))).alias("churn_probability"))


SEGMENT_FEATURES = ["total_events", "active_months", "miles_earned", "miles_redeemed",
                    "recency_days", "lifespan_days"]


def user_kmeans_segments(users: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Behavioural segments by k-means on scaled, log-compressed lifetime features.

    The user rows are checkpointed once, so the as-of date, the scaler fit and
    the k-means passes read them instead of rebuilding the user table.
    """
    session.shared_root(users.sparkSession)
    picked = users.select(
        "user_id", "last_event_date",
        F.col("total_events").cast("double").alias("total_events"),
        F.col("active_months").cast("double").alias("active_months"),
        F.coalesce("miles_earned", F.lit(0.0)).alias("miles_earned"),
        F.coalesce("miles_redeemed", F.lit(0.0)).alias("miles_redeemed"),
        F.col("user_lifespan_days").cast("double").alias("lifespan_days")).checkpoint()
    as_of = picked.agg(F.max("last_event_date")).first()[0]
    base = picked.select(
        "user_id", "total_events", "active_months", "miles_earned", "miles_redeemed",
        F.datediff(F.lit(as_of), "last_event_date").cast("double").alias("recency_days"),
        "lifespan_days")
    logged = base.select("user_id", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"_{c}")
                                      for c in SEGMENT_FEATURES], *SEGMENT_FEATURES)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")])
    out = pipe.fit(logged).transform(logged)
    return out.select("user_id", F.col("segment").cast("long").alias("segment"),
                      *SEGMENT_FEATURES)


def miles_forecast(daily: DataFrame, horizon: int = 28, half_life_days: int = 28) -> DataFrame:
    """Seasonal forecast of daily miles earned and redeemed for the next
    ``horizon`` days, from every day of the series.

    A day's weight halves every ``half_life_days``. A forecast day gets the
    weighted mean of its weekday, times half the relative gap between the
    weighted mean of all days and the same mean with a half-life four times as
    long (a damped trend), never below zero. ``daily`` has one row per
    calendar day."""
    last = daily.agg(F.max("event_date")).first()[0]
    age = F.datediff(F.lit(last), "event_date")

    def mean(column: str, half_life: int) -> Column:
        weight = F.pow(F.lit(0.5), age / half_life)
        return F.sum(F.col(column) * weight) / F.sum(weight)

    season = daily.groupBy(F.dayofweek("event_date").alias("_dow")).agg(
        mean("earned", half_life_days).alias("_e"), mean("redeemed", half_life_days).alias("_r"))
    levels = daily.agg(*[mean(c, h).alias(f"{c}_{name}") for c in ("earned", "redeemed")
                         for name, h in (("now", half_life_days), ("before", 4 * half_life_days))]).first()

    def trend(column: str) -> float:
        now, before = levels[f"{column}_now"], levels[f"{column}_before"]
        return 1.0 + 0.5 * (now / before - 1.0) if before else 1.0

    days = daily.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("forecast_date"))
    return (days.join(season, F.dayofweek("forecast_date") == F.col("_dow"), "left")
            .select("forecast_date",
                    F.greatest(F.coalesce("_e", F.lit(0.0)) * trend("earned"), F.lit(0.0))
                    .alias("miles_earned_forecast"),
                    F.greatest(F.coalesce("_r", F.lit(0.0)) * trend("redeemed"), F.lit(0.0))
                    .alias("miles_redeemed_forecast")))


def anomaly_explanations(facts: DataFrame, users: DataFrame, current, previous) -> DataFrame:
    """Attribute the change of active users and miles earned between two
    months to segment values: each row gives a segment's value in both months
    and its share of the total change."""
    months = facts.where(F.col("event_month").isin(F.lit(current), F.lit(previous)))
    joined = with_user_columns(months, users, ["acquisition_channel", "user_tier"])
    is_cur = F.col("event_month") == F.lit(current)
    earned = F.when(F.col("event_type") == EARN, F.col("miles_amount")).otherwise(0.0)
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                     for d in ("country", "platform", "acquisition_channel", "event_type",
                               "user_tier")])
    rows = joined.select("user_id", is_cur.alias("_cur"), earned.alias("_earned"),
                         F.inline(dims))
    seg = rows.groupBy("dimension", "value").agg(
        F.countDistinct(F.when(~F.col("_cur"), F.col("user_id"))).alias("active_users_previous"),
        F.countDistinct(F.when(F.col("_cur"), F.col("user_id"))).alias("active_users_current"),
        F.sum(F.when(~F.col("_cur"), F.col("_earned")).otherwise(0.0)).alias("miles_previous"),
        F.sum(F.when(F.col("_cur"), F.col("_earned")).otherwise(0.0)).alias("miles_current"))
    metric = F.array(
        F.struct(F.lit("active_users").alias("metric"),
                 F.col("active_users_previous").cast("double").alias("previous"),
                 F.col("active_users_current").cast("double").alias("current")),
        F.struct(F.lit("miles_earned").alias("metric"), F.col("miles_previous").alias("previous"),
                 F.col("miles_current").alias("current")))
    long = seg.select("dimension", "value", F.inline(metric)).withColumn(
        "change", F.col("current") - F.col("previous"))
    total = F.sum("change").over(Window.partitionBy("metric", "dimension"))
    return long.select(
        F.lit(current).cast("date").alias("month"), "metric", "dimension", "value",
        "previous", "current", "change",
        F.try_divide(F.col("change"), total).alias("share_of_change"))
