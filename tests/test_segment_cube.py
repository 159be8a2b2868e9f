"""The segment cube repeats sums for its subsets, not the rows of single users."""

from __future__ import annotations

import datetime as dt

from cohortlens.operators.segments import segment_cube


def test_users_are_counted_once_without_repeating_their_rows(spark):
    day = dt.date(2025, 3, 3)
    rows = [("u1", day, "dining", "ads", "SG", "web", "f", "miles_earned", 5.0),
            ("u1", day, "dining", "ads", "SG", "ios", "f", "miles_earned", 7.0),
            ("u1", day, None, "ads", "SG", "ios", "f", "like", None),
            ("u2", day, None, "ads", None, "ios", "f", "like", None)]  # made up for this test
    facts = spark.createDataFrame(rows, "user_id string, event_date date, transaction_category string, acquisition_channel string,"
                                  "country string, platform string, gender string, event_type string, miles_amount double")
    cube = segment_cube(facts)
    daily = {(r.split_by, r.transaction_category, r.platform, r.country): (r.total_user, r.events, r.total_miles_earned)
             for r in cube.where("period = 'Daily'").collect()}
    assert daily["", None, None, None] == (2, 4, 12.0)
    assert daily["platform", None, "ios", None] == (2, 3, 7.0)
    assert daily["transaction_category", "dining", None, None] == (1, 2, 12.0)
    assert daily["transaction_category", None, None, None] == (2, 2, 0.0)
    assert daily["country,platform", None, "ios", "SG"] == (1, 2, 7.0)
    assert "Expand" not in cube._jdf.queryExecution().optimizedPlan().toString()
