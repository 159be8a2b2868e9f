"""Old and new tables are compared only where they can differ."""

from __future__ import annotations

import datetime as dt

from cohortlens import session
from cohortlens.plans import build
from cohortlens.sources.tables import RAW_EVENT_SCHEMA

AT = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)


def likes(spark, *names: str, hours: int = 0):
    """Events made up for these tests, two days for each user."""
    rows = [(n, AT + dt.timedelta(days=d, hours=hours), None, "like", None, None, "web", None, "sg", AT) for n in names for d in (0, 1)]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def test_changes_are_looked_for_among_delivered_users(spark, monkeypatch):
    compared, row_changes = [], build.row_changes

    def noted(before, after, key):
        if "user_id" in key:
            compared.append({r[0] for r in before.union(after).select("user_id").collect()})
        return row_changes(before, after, key)

    monkeypatch.setattr(build, "row_changes", noted)
    root = session.new_output_dir(spark, "changes")
    build.run_build(spark, likes(spark, "a", "b", "c"), root, run_tests=False)
    changes = {r.table_name: r for r in build.run_update(spark, likes(spark, "b", "d", hours=1), root).collect()}
    assert compared == [{"b", "d"}] * 6
    row = changes["stage_event_stream"]
    assert (row.rows_before, row.rows_after, row.rows_added, row.rows_removed) == (6, 10, 4, 0)
