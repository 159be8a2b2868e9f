"""The nightly build, data tests, refresh laws and history merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cohortlens.operators import facts, users
from cohortlens.plans import build, inputs, jobs
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def test_nightly_build_counts_and_tests(spark):
    out = {r.table_name: r for r in jobs.nightly_build(spark, SMALL).collect()}
    assert list(out) == [q for q, _, _ in build.BUILD_STEPS]
    staged = inputs.staged(spark, SMALL)
    assert out["stage_event_stream"].row_count == staged.count()
    assert out["build_user_dimension"].row_count == staged.select("user_id").distinct().count()
    assert out["build_event_facts"].row_count == staged.count()
    # the event log holds negative miles on purpose, so the facts table fails one test
    assert out["build_event_facts"].failed_tests == 1
    assert out["build_user_dimension"].failed_tests == 0


def test_data_tests_cover_every_declaration(spark):
    rows = jobs.run_data_tests(spark, SMALL).collect()
    assert len(rows) == sum(len(v) for v in build.NOT_NULL.values()) + 4
    keyed = {(r.check, r.table_name, r.column_name): r for r in rows}
    assert keyed[("not_null", "raw", "user_id")].failures > 0
    assert keyed[("unique", "facts", "event_id")].passed
    assert not keyed[("no_negative_miles", "facts", "miles_amount")].passed


def test_csv_round_trip_is_exact(spark):
    got = jobs.read_events_csv(spark, SMALL)
    raw = inputs.raw_events(spark, SMALL)
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0


def test_streamed_staged_log_has_batch_keys(spark):
    got = jobs.stream_staged_events(spark, SMALL).select("event_id")
    batch = inputs.staged(spark, SMALL).select("event_id")
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert got.where(F.col("event_id").isNull()).count() == 0
