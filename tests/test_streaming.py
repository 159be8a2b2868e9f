"""Streaming jobs against their batch counterparts, and restarts from a checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.plans import inputs, jobs
from cohortlens.sources.tables import RAW_EVENT_SCHEMA
from tests.conftest import data_dir, rows_of_spark

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(SF)


def _watermark_day(staged):
    last = staged.agg(F.max("event_time")).first()[0]
    return (last - dt.timedelta(days=3)).date()


def test_daily_active_users_match_batch_before_watermark(spark, folder):
    staged = inputs.staged(spark, folder)
    got = {r.event_date: (r.active_users, r.events)
           for r in jobs.stream_daily_active_users(spark, folder).collect()}
    batch = {r.event_date: (r.u, r.n) for r in staged.groupBy("event_date").agg(
        F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    cut = _watermark_day(staged)
    closed = {d: v for d, v in batch.items() if d < cut}
    assert closed and {d: v for d, v in got.items() if d < cut} == closed
    assert len(got) == len(set(got))


def test_first_touch_one_row_per_user(spark, folder):
    got = jobs.stream_first_touch(spark, folder)
    staged = inputs.staged(spark, folder)
    assert got.count() == got.select("user_id").distinct().count()
    assert got.count() == staged.select("user_id").distinct().count()
    first = staged.groupBy("user_id").agg(F.min("event_time").alias("t"))
    assert got.join(first, "user_id").where(F.col("t") != F.col("first_seen")).count() == 0


def test_miles_balance_matches_batch(spark, folder):
    got = jobs.stream_miles_balance(spark, folder)
    staged = inputs.staged(spark, folder)
    amount = F.coalesce("miles_amount", F.lit(0.0))
    batch = staged.groupBy("user_id").agg(
        F.sum(F.when(F.col("event_type") == "miles_earned", amount).otherwise(0.0)).alias("e"),
        F.sum(F.when(F.col("event_type") == "miles_redeemed", amount).otherwise(0.0)).alias("r"),
        F.max("event_time").alias("t"))
    joined = got.join(batch, "user_id", "full_outer")
    assert joined.where(F.col("e").isNull() | F.col("miles_earned").isNull()).count() == 0
    assert joined.where(F.col("t") != F.col("last_event_time")).count() == 0
    assert joined.where((F.abs(F.col("e") - F.col("miles_earned")) > 1e-6)
                        | (F.abs(F.col("r") - F.col("miles_redeemed")) > 1e-6)).count() == 0


def test_fact_upsert_matches_batch_facts(spark, folder):
    got = jobs.stream_fact_upsert(spark, folder)
    both = inputs.both_deliveries(spark, folder)
    from cohortlens.operators import facts, staging, users
    st = staging.stage_events(both)
    batch = facts.event_facts(st, users.user_dimension(st))
    assert got.count() == batch.count()
    assert got.select("event_id").exceptAll(batch.select("event_id")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_streamed_log_has_the_survivors_of_the_batch(spark, name):
    staged = inputs.staged(spark, data_dir(name))
    cut = staged.agg(F.max("event_time")).first()[0] - dt.timedelta(days=3)
    want = rows_of_spark(staged.where(F.unix_micros("event_time") <= F.unix_micros(F.lit(cut))))
    for _ in range(2):  # the second run finds no new file
        got = rows_of_spark(jobs.stream_settled_events(spark, data_dir(name)))
        # the watermark counts in milliseconds, so events of the last one may wait
        assert not got - want and sum((want - got).values()) <= 1


def test_fact_upsert_takes_a_backlog_of_files_together(spark, tmp_path):
    at = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    for name in ("event_stream", "event_increment"):  # events made up for this test
        rows = [(f"{name}-{i}", at + dt.timedelta(days=i), None, "like", None, None, "web", None, "sg", at) for i in range(6)]
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).repartition(3, "user_id").write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.stream_fact_upsert(spark, str(tmp_path)).count() == 12
    batches = session.table_dir(spark, str(tmp_path), "streams/facts") + "/users"
    assert spark.read.parquet(batches).select("batch_id").distinct().count() == 1
    late = [("event_stream-0", at + dt.timedelta(hours=h), None, "like", None, None, "web", None, "sg", at) for h in (0, 1)]
    spark.createDataFrame(late, RAW_EVENT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/event_increment.parquet")
    assert jobs.stream_fact_upsert(spark, str(tmp_path)).count() == 13  # one is sent again, one is new


# Two deliveries of events made up for this test. The second has one that is too late, one sent
# again with an earlier kind, one in the session that was open, and one much later.
DELIVERED = [
    [(1, 9, 0, "share"), (1, 9, 10, "like"), (10, 9, 0, "share")],
    [(1, 9, 20, "like"), (10, 9, 0, "like"), (10, 9, 20, "share"), (20, 9, 0, "like")]]


@pytest.mark.parametrize("job, name, row, first, second", [
    (jobs.stream_daily_active_users, "daily-active-users", lambda r: (r.event_date.day, r.active_users, r.events), [(1, 1, 2)], [(10, 1, 2)]),
    (jobs.stream_user_sessions, "user-sessions", lambda r: (r.session_start.day, r.events), [(1, 2)], [(10, 2)]),
    (jobs.stream_settled_events, "settled-events", lambda r: (r.event_date.day, r.event_type), [(1, "like"), (1, "share")], [(10, "like"), (10, "share")]),
])
def test_results_wait_for_the_watermark_in_files(spark, tmp_path, job, name, row, first, second):
    for events, want in zip(DELIVERED, (first, first + second)):
        rows = [("a", dt.datetime(2025, 3, day, hour, minute, tzinfo=dt.timezone.utc), None, kind, None, None, "web", None, "sg", None)
                for day, hour, minute, kind in events]
        spark.createDataFrame(rows, RAW_EVENT_SCHEMA).write.mode("append").parquet(f"{tmp_path}/event_stream.parquet")
        assert sorted(map(row, job(spark, str(tmp_path)).collect())) == want
    checkpoint = session.table_dir(spark, str(tmp_path), f"streams/{name}/checkpoint").removeprefix("file:")
    assert os.path.isdir(f"{checkpoint}/commits") and not os.path.exists(f"{checkpoint}/state")
