"""Jobs without an exact statement: checked against brute force or held-out
accuracy on the small data folder."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql import Window

from cohortlens.functions.periods import explode_grains
from cohortlens.plans import inputs, jobs
from tests.conftest import data_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


def test_approx_active_users_within_error(spark, folder):
    staged = inputs.staged(spark, folder)
    exact = (explode_grains(staged, "event_date")
             .groupBy("period", "activity_date", "country")
             .agg(F.countDistinct("user_id").alias("exact")))
    approx = jobs.approx_active_users(spark, folder)
    keyed = [df.withColumn("country", F.coalesce("country", F.lit("<null>")))
             for df in (approx, exact)]
    both = keyed[0].join(keyed[1], ["period", "activity_date", "country"], "full_outer").collect()
    errs = [abs(r.approx_users - r.exact) / r.exact for r in both]
    assert all(e <= 0.10 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_percentiles_rank_error(spark, folder):
    _, _, fct = jobs._users_and_facts(spark, folder)
    tx = fct.where(F.col("is_transactional") & F.col("raw_miles_amount").isNotNull())
    keys = ["event_month", "event_type", "transaction_category"]
    got = {tuple(r[k] for k in keys): r for r in jobs.approx_miles_percentiles(spark, folder).collect()}
    groups = {}
    for r in tx.select(*keys, "raw_miles_amount").collect():
        groups.setdefault(tuple(r[k] for k in keys), []).append(r.raw_miles_amount)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[key][col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_top_utm_sources_thresholds(spark, folder):
    staged = inputs.staged(spark, folder)
    counts = staged.groupBy("event_month", "utm_source").count()
    share = counts.withColumn("s", F.col("count") / F.sum("count").over(
        Window.partitionBy("event_month")))
    got = {(r.event_month, r.utm_source): r.approx_events
           for r in jobs.approx_top_utm_sources(spark, folder).collect()}
    for r in share.collect():
        key = (r.event_month, r.utm_source)
        if r.s > 0.01:
            assert key in got
        if r.s < 0.005:
            assert key not in got


def test_rfm_quintiles(spark, folder):
    rfm = jobs.rfm_scores(spark, folder)
    n = rfm.count()
    for col, order in (("r_score", "recency_days"), ("f_score", "frequency"),
                       ("m_score", "monetary")):
        sizes = sorted((r[col], r["count"]) for r in rfm.groupBy(col).count().collect())
        counts = [c for _, c in sorted(sizes, key=lambda t: -t[0])]
        assert sum(counts) == n and max(counts) - min(counts) <= 1
        assert counts == sorted(counts, reverse=True)
        bounds = rfm.groupBy(col).agg(F.min(order).alias("lo"), F.max(order).alias("hi")).collect()
        by = {r[col]: r for r in bounds}
        for s in range(1, 5):
            if order == "recency_days":
                assert by[s + 1].hi <= by[s].lo
            else:
                assert by[s + 1].lo >= by[s].hi


def test_churn_prediction_auc(spark, folder):
    staged = inputs.staged(spark, folder)
    scores = jobs.churn_prediction(spark, folder)
    last = staged.agg(F.max("event_date")).first()[0]
    full = jobs._latest_full_month(last)
    active_next = staged.where(F.col("event_month") == F.lit(full)).select("user_id").distinct() \
        .withColumn("active", F.lit(1))
    labelled = (scores.join(active_next, "user_id", "left")
                .withColumn("label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)))
    assert scores.count() == scores.select("user_id").distinct().count()
    assert labelled.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(labelled)
    assert auc >= 0.65


def test_churn_scores_are_plain_columns(spark, folder):
    scores = jobs.churn_prediction(spark, folder)
    assert "UDF" not in scores._jdf.queryExecution().toString()


def test_kmeans_segments_cover_users(spark, folder):
    seg = jobs.user_kmeans_segments(spark, folder)
    users = inputs.staged(spark, folder).select("user_id").distinct().count()
    assert seg.count() == users
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_forecast_horizon(spark, folder):
    fc = jobs.miles_forecast(spark, folder).collect()
    assert len(fc) == 28
    assert all(r.miles_earned_forecast >= 0 and r.miles_redeemed_forecast >= 0 for r in fc)


def test_anomaly_explanations_add_up(spark, folder):
    ex = jobs.anomaly_explanations(spark, folder)
    tot = ex.where((F.col("metric") == "miles_earned") & (F.col("dimension") == "country")) \
        .agg(F.sum("change")).first()[0]
    staged, _, fct = jobs._users_and_facts(spark, folder)
    month = ex.first().month
    prev = F.add_months(F.lit(month), -1)
    earned = fct.where(F.col("event_type") == "miles_earned")
    cur_sum = earned.where(F.col("event_month") == F.lit(month)).agg(F.sum("miles_amount")).first()[0] or 0
    prev_sum = earned.where(F.col("event_month") == prev).agg(F.sum("miles_amount")).first()[0] or 0
    assert abs(tot - (cur_sum - prev_sum)) < 1e-6
