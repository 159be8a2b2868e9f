"""Tables by name, lifecycle states by delivery, statements by month, and erased users."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cohortlens.functions.periods import grain_by_label
from cohortlens.operators import growth, staging
from cohortlens.plans import inputs, jobs
from cohortlens.sources.tables import RAW_EVENT_SCHEMA
from tests.conftest import data_dir, rows_of_spark


def event(user, day, hour=12, month=6, kind="miles_earned", miles=10.0, loaded=None):
    when = dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)
    row = {"user_id": user, "event_time": when, "event_type": kind, "miles_amount": miles, "loaded_at": loaded or when}
    return tuple(row.get(f.name) for f in RAW_EVENT_SCHEMA.fields)


@pytest.fixture
def two_deliveries(spark):
    return [spark.createDataFrame(rows, RAW_EVENT_SCHEMA) for rows in (
        [event("a", 1), event("a", 2), event("b", 1, kind="like"), event("c", 3, miles=-5.0)],
        [event("b", 2), event("d", 3), event("a", 1)])]


def states_of(rows) -> dict:
    return {(r.period, r.user_id, r.activity_date, r.user_classification): r for r in rows}


def test_streamed_states_equal_settled_batch_states(spark):
    where = data_dir("odd")
    staged = staging.stage_events(inputs.raw_events(spark, where).unionByName(inputs.later_deliveries(spark, where)))
    last = staged.agg(F.max("event_date")).first()[0]
    states = growth.growth_per_user(staged)
    over = [grain_by_label(p).step(F.col("activity_date"), 1) <= F.lit(last) for p in ("Daily", "Weekly", "Monthly")]
    is_over = F.when(F.col("period") == "Daily", over[0]).when(F.col("period") == "Weekly", over[1]).otherwise(over[2])
    want = rows_of_spark(states.where((F.col("user_classification") != "Churned") | is_over))
    assert rows_of_spark(jobs.stream_growth_states(spark, where)) == want
    assert rows_of_spark(jobs.stream_growth_states(spark, where)) == want  # goes on from its checkpoint


def test_issued_statements_stay(spark):
    where = data_dir("sf0.001")
    first = jobs.monthly_statements(spark, where)
    files = sorted(first.inputFiles())
    assert sorted(jobs.monthly_statements(spark, where).inputFiles()) == files
