"""Tables at lasting locations: replacement, updates by later deliveries, and backfills."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.operators import facts, users
from cohortlens.plans import build, inputs, jobs
from cohortlens.sinks import tables as sinks
from cohortlens.sources.tables import RAW_EVENT_SCHEMA
from tests.conftest import data_dir, rows_of_spark

SMALL = data_dir("sf0.001")


def of_last_weeks(raw):
    """Events from June 2025 on: few dates, and so few files to write."""
    return raw.where(F.col("event_time") >= F.lit(dt.datetime(2025, 6, 15, tzinfo=dt.timezone.utc)))


def test_replacement_counts_from_its_commit(spark):
    table = session.new_output_dir(spark, "numbers")
    assert sinks.current_copy(spark, table) is None
    first = spark.read.parquet(sinks.replace_table(spark.range(3), table))
    broken = spark.range(5).withColumn("id", F.raise_error(F.lit("stopped on purpose")).cast("long"))
    with pytest.raises(Exception, match="stopped on purpose"):
        sinks.replace_table(broken, table)
    assert spark.read.parquet(sinks.current_copy(spark, table)).count() == 3
    second = sinks.replace_table(first.unionByName(spark.range(3, 5)), table)
    assert sinks.current_copy(spark, table) == second
    assert first.count() == 3 and spark.read.parquet(second).count() == 5


def test_rebuilt_table_keeps_its_location(spark):
    a, b, c = (jobs.build_user_dimension(spark, SMALL).inputFiles()[0].rsplit("/", 1)[0] for _ in range(3))
    assert a == c and a != b and a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]


def test_update_equals_a_build_over_everything(spark):
    where = data_dir("odd")
    raw, later = (of_last_weeks(f(spark, where)) for f in (inputs.raw_events, inputs.later_deliveries))
    root, fresh = session.new_output_dir(spark, "updated"), session.new_output_dir(spark, "fresh")
    build.run_build(spark, raw, root, run_tests=False)
    changes = build.run_update(spark, later, root).collect()
    expected = build.run_build(spark, raw.unionByName(later), fresh, run_tests=False)
    assert [r.table_name for r in changes] == [query for query, _, _ in build.BUILD_STEPS]
    for row, (_, table, _) in zip(changes, build.BUILD_STEPS):
        want = expected.tables[table]
        got = sinks.read_table(spark, sinks.current_copy(spark, f"{root}/{table}"), like=want)
        assert rows_of_spark(got) == rows_of_spark(want), table
        assert row.rows_after == expected.counts[table] == row.rows_before + row.rows_added - row.rows_removed
    again = build.run_update(spark, later, root).collect()
    assert all(r.rows_added == r.rows_removed == 0 for r in again)
    assert [r.failed_tests for r in again] == [r.failed_tests for r in changes]


def test_failed_table_stops_the_build(spark, monkeypatch):
    def fail(*_):
        raise RuntimeError("no users today")
    root = session.new_output_dir(spark, "stopped")
    steps = [(q, t, fail if t == "users" else b) for q, t, b in build.BUILD_STEPS]
    monkeypatch.setattr(build, "BUILD_STEPS", steps)
    with pytest.raises(RuntimeError, match="no users today"):
        build.run_build(spark, of_last_weeks(inputs.raw_events(spark, SMALL)), root)
    assert sinks.current_copy(spark, f"{root}/staged") and not sinks.current_copy(spark, f"{root}/facts")


def test_updates_take_empty_tables(spark):
    nothing = spark.createDataFrame([], RAW_EVENT_SCHEMA)
    root = session.new_output_dir(spark, "empty")
    build.run_build(spark, nothing, root, run_tests=False)
    assert all(r.rows_before == r.rows_after == 0 for r in build.run_update(spark, nothing, root).collect())
