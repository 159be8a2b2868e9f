"""A user with most of the events is dealt to several tasks wherever users are joined to events."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.operators import facts, reports, staging, users
from cohortlens.sources.tables import RAW_EVENT_SCHEMA

SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}


@pytest.fixture
def hot_log(spark):
    """Staged events, most of them of one user, and the users, both stored."""
    session.split_hot_users(spark)
    before = {key: spark.conf.get(key, None) for key in SMALL_PARTITIONS}
    for key, value in SMALL_PARTITIONS.items():
        spark.conf.set(key, value)
    given = {"user_id": F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("u"), F.col("id") % 500)),
             "event_time": F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id") * 7),
             "event_type": F.lit("miles_earned"), "miles_amount": F.rand(3)}
    raw = spark.range(0, 120_000, 1, 4).select(
        *(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_EVENT_SCHEMA.fields))
    staged = staging.stage_events(raw).repartition(4).checkpoint()
    yield staged, users.user_dimension(staged).checkpoint()
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("report, columns", [
    (reports.user_segments, ["acquisition_channel"])])
def test_users_are_joined_once_and_split(hot_log, report, columns):
    staged, dim = hot_log
    result = report(facts.event_facts(staged, dim, columns), dim)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin") == 1 and "SortMergeJoin(skew=true)" in plan
