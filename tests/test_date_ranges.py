"""Date ranges answered from daily summaries against all events of each range."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortlens.operators import date_ranges
from cohortlens.operators.segments_sql import DATE_RANGE_AMOUNTS_SQL
from cohortlens.plans import jobs
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_range_of_months(spark, folder):
    rows = duck_for(data_dir(folder)).execute(DATE_RANGE_AMOUNTS_SQL).fetchall()
    want = {(start, end.replace(day=1), country): rest for start, end, country, *rest in rows}
    got = {(r.range_start, r.range_end, r.country): r for r in jobs.date_range_report(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys() and any(country is None for _, _, country in want)
    for key, (users, transactions, amounts) in want.items():
        row = got[key]
        assert (row.users, row.transactions) == (users, transactions)
        for name, q in date_ranges.PERCENTILES.items():
            if not transactions:
                assert row[name] is None
                continue
            rank = math.ceil(q * transactions)
            held = [i + 1 for i, amount in enumerate(amounts) if amount == row[name]]
            assert held and held[0] - rank <= transactions / 100 and rank - held[-1] <= transactions / 100, (key, name)


def test_ranges_of_single_days(spark):
    day = [dt.date(2025, 1, d) for d in range(1, 10)]
    facts = spark.createDataFrame(
        [("SG", "a", day[d], True, float(d)) for d in (0, 2, 3, 7)] + [("SG", "b", day[d], False, 1.0) for d in (3, 5)]
        + [("MY", "a", day[4], True, None)],
        "country string, user_id string, event_date date, is_transactional boolean, raw_miles_amount double")
    asked = [(day[0], day[0]), (day[1], day[3]), (day[4], day[6]), (day[4], day[8]), (day[8], day[8])]
    got = date_ranges.range_report(date_ranges.daily_visits(facts), date_ranges.daily_miles(facts), asked).collect()
    assert {(r.range_start.day, r.range_end.day, r.country): (r.users, r.transactions, r.p50) for r in got} == {
        (1, 1, "SG"): (1, 1, 0.0), (2, 4, "SG"): (2, 2, 2.0), (5, 7, "SG"): (1, 0, None), (5, 7, "MY"): (1, 0, None),
        (5, 9, "SG"): (2, 1, 7.0), (5, 9, "MY"): (1, 0, None)}
