"""What follows from a single row, its periods included, is found after a shuffle, not sent along."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators import facts, growth, insights, reports, staging, statements, users
from cohortlens.sources.tables import RAW_EVENT_SCHEMA


def test_event_ids_are_found_after_the_shuffles(spark):
    at = dt.datetime(2025, 3, 5, 7, 8, 9, 10, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([(" u1 ", at, None, "Like", None, None, "web", None, "sg", at)], RAW_EVENT_SCHEMA)  # made up for this test
    staged = staging.stage_events(raw)
    fact = facts.event_facts(staged, facts.first_seen(staged))
    row = fact.first()
    assert (row.event_id, row.event_week, row.is_social) == ("u1_20250305070809000010", dt.date(2025, 3, 3), True)
    for df, shuffle in ((staged, "Window"), (fact, "Join")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "event_id" not in plan[plan.index(shuffle):]


def visits(spark):
    """Three events of two users, made up for these tests."""
    at = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    rows = [(u, at + dt.timedelta(hours=h), None, "like", None, None, "web", None, "sg", at) for u, h in (("a", 0), ("a", 1), ("b", 0))]
    staged = staging.stage_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    dim = users.user_dimension(staged)
    return facts.event_facts(staged, dim), dim


def repeated_after_shuffle(df) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "RepartitionByExpression" in plan and plan.index("Generate") < plan.index("RepartitionByExpression")


def test_segments_repeat_events_for_the_grains_after_the_shuffle(spark):
    found = reports.user_segments(*visits(spark)).where("period = 'Weekly'")
    assert repeated_after_shuffle(found)
    assert sorted((r.dimension, r.value, r.users) for r in found.collect()) == [
        ("acquisition_channel", "unknown", 2), ("country", "SG", 2), ("platform", "web", 2)]


def test_gaps_read_only_users_and_times(spark):
    at = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)  # a Monday
    rows = [("a", at + dt.timedelta(days=d), None, "like", None, None, "web", None, "sg", at) for d in (0, 0, 1, 9, 62)]  # made up for this test
    staged = staging.stage_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA), times_only=True)
    gaps = insights.resurrection_gaps(growth.growth_per_user(staged))
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert "min(" not in plan and "max_by" not in plan
    assert sorted((r.period, r.gap_periods, r.resurrections) for r in gaps.collect()) == [
        ("Daily", 7, 1), ("Daily", 52, 1), ("Monthly", 1, 1), ("Weekly", 6, 1)]


def test_statements_shuffle_the_events_once(spark):
    at = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([("a", at, None, "miles_earned", None, 5.0, "web", None, "sg", at)], RAW_EVENT_SCHEMA)  # made up for this test
    lines = statements.monthly_statements(raw, dt.date(2025, 3, 1), dt.date(2025, 4, 1))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_COL") == 1 and "Union" not in plan  # months without bookings are added after the sums
    assert not any("Exchange" in line and "event_time" in line for line in plan.splitlines())
    assert sorted((r.statement_month.month, r.earned, r.closing_balance) for r in lines.collect()) == [(3, 5.0, 5.0), (4, 0.0, 5.0)]
