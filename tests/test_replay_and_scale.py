"""Ranks over many rows, repeated micro-batches, long fields, and writes of few keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortlens.functions import ranking
from cohortlens.operators import models, staging
from cohortlens.plans import jobs
from cohortlens.sinks import tables as sinks
from cohortlens.sources.tables import RAW_EVENT_SCHEMA
from tests.conftest import data_dir


def test_every_row_gets_its_own_position(spark):
    n = 300_000
    rows = spark.range(n).select(F.concat(F.lit("usr_"), F.sha2(F.col("id").cast("string"), 256)).alias("user_id"),
                                 (F.col("id") % 7).alias("score"), F.rand(1).alias("other"))
    ranked = ranking.global_position(rows, [F.col("score"), F.col("user_id")])
    got = ranked.agg(F.count("*"), F.countDistinct("_pos"), F.min("_pos"), F.max("_pos"), F.countDistinct("user_id")).first()
    assert tuple(got) == (n, n, 0, n - 1, n)


def event(user, minute, kind="miles_earned", miles=10.0, day=1, platform="ios"):
    when = dt.datetime(2025, 1, day, 12, minute, tzinfo=dt.timezone.utc)
    row = {"user_id": user, "event_time": when, "event_type": kind, "miles_amount": miles, "platform": platform, "loaded_at": when}
    return tuple(row.get(f.name) for f in RAW_EVENT_SCHEMA.fields)


@pytest.fixture
def batches(spark):
    """Cleaned micro-batches; the second sends one instant again with another event type."""
    raw = [[event("a", 1), event("a", 2, "like", None), event("b", 1, day=3)],
           [event("a", 2, "share", None), event("a", 5, "miles_redeemed", 4.0, day=2), event("b", 9, day=1)],
           [event("c", 1, day=2), event("a", 1)]]
    return [staging.clean_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)) for rows in raw]


def send(sink, batches):
    """Every batch twice, as after a stop between a write and its commit."""
    for number, batch in enumerate(batches):
        sink(batch, number)
        sink(batch, number)


def test_few_keys_are_written_by_many_tasks(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"  # joins tasks as small as these
    spark.conf.set(coalesce, "false")
    rows = spark.range(20_000).select(F.lit(dt.date(2024, 1, 1)).alias("day"), F.lit("x").alias("kind"), "id")
    laid = sinks._layout(rows, ["day"], ["kind"])
    tasks = laid.select(F.spark_partition_id().alias("p")).distinct().count()
    spark.conf.unset(coalesce)
    assert tasks > 1


def test_forecast_uses_the_whole_series(spark):
    start = dt.date(2024, 1, 1)
    days = [(start + dt.timedelta(days=i), 100.0 if i < 30 else 0.0, 5.0) for i in range(200)]
    got = models.miles_forecast(spark.createDataFrame(days, "event_date date, earned double, redeemed double")).collect()
    assert len(got) == 28 and all(0 < r.miles_earned_forecast < 5 and abs(r.miles_redeemed_forecast - 5) < 1e-9 for r in got)


def test_jobs_without_user_columns_read_the_log_once(spark):
    plan = jobs.miles_trend(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Relation") == 1
