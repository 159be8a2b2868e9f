"""Hand-worked cases: every expected value below was derived by hand from the
rules, on rows built here (the users, times and amounts are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.periods import MONTH, WEEK, WEEK_SUNDAY
from cohortlens.operators import  facts, growth, reports, staging, users
from cohortlens.sources.tables import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def ts(month, day, hour, minute=0, second=0, micro=0):
    return dt.datetime(2025, month, day, hour, minute, second, micro, tzinfo=UTC)


def D(month, day, year=2025):
    return dt.date(year, month, day)


LOADED = ts(9, 30, 0)

HAND_ROWS = [
    (" a ", ts(6, 1, 9), "F", " Miles_Earned ", "Dining", 100.0, "iOS", "Google", "sg", LOADED),
    ("a", ts(6, 1, 9), "f", "miles_earned", "dining", 100.0, "ios", "google", "SG", LOADED),
    ("a", ts(6, 2, 10), "f", "like", None, None, "web", None, "SG", LOADED),
    ("a", ts(6, 2, 11), "f", "miles_redeemed", "flight", 30.0, "web", "organic", "SG", LOADED),
    ("a", ts(8, 4, 8), "f", "share", None, None, "android", "organic", "SG", LOADED),
    ("b", ts(6, 30, 12), None, "reward_search", None, None, "web", None, "MY", LOADED),
    ("b", ts(7, 1, 12), None, "miles_earned", "hotel", 50.0, "web", None, "MY", LOADED),
    (None, ts(6, 3, 12), "m", "like", None, None, "web", None, "TH", LOADED),
    ("c", None, "m", "like", None, None, "web", None, "TH", LOADED),
]


@pytest.fixture()
def staged(spark):
    raw = spark.createDataFrame(HAND_ROWS, RAW_EVENT_SCHEMA)
    return staging.stage_events(raw)


def test_staging_keeps_six_rows(staged):
    rows = staged.collect()
    assert len(rows) == 6
    first = [r for r in rows if r.user_id == "a" and r.event_date == D(6, 1)]
    assert len(first) == 1
    assert first[0].event_type == "miles_earned" and first[0].gender == "f"
    assert first[0].event_id == "a_20250601090000000000"
    assert {r.utm_source for r in rows if r.user_id == "b"} == {"unknown"}


def test_user_dimension(staged):
    u = {r.user_id: r for r in users.user_dimension(staged).collect()}
    a, b = u["a"], u["b"]
    assert (a.first_event_date, a.last_event_date, a.user_lifespan_days) == (D(6, 1), D(8, 4), 64)
    assert (a.acquisition_channel, a.acquisition_platform, a.platform) == ("google", "ios", "android")
    assert (a.days_to_first_transaction, a.total_events, a.active_days, a.active_months) == (0, 4, 3, 2)
    assert (a.miles_earned, a.miles_redeemed, a.net_miles_balance, a.user_tier) == (100, 30, 70, "Bronze")
    assert (b.acquisition_channel, b.days_to_first_transaction, b.user_tier) == ("unknown", 1, "New")
    assert (b.total_events, b.active_days, b.active_months) == (2, 2, 2)
    assert (b.miles_earned, b.miles_redeemed, b.net_miles_balance) == (50, 0, 50)


def _states(df, user):
    return sorted((r.activity_date, r.user_classification)
                  for r in df.where(F.col("user_id") == user).collect())


def test_growth_grains(staged):
    daily = growth.growth_daily(staged)
    assert _states(daily, "a") == [(D(6, 1), "New"), (D(6, 2), "Retained"), (D(6, 3), "Churned"),
                                   (D(8, 4), "Resurrected"), (D(8, 5), "Churned")]
    assert _states(daily, "b") == [(D(6, 30), "New"), (D(7, 1), "Retained"), (D(7, 2), "Churned")]
    sunday = growth.growth_states(staged, WEEK_SUNDAY)
    assert _states(sunday, "a") == [(D(6, 1), "New"), (D(6, 8), "Churned"),
                                    (D(8, 3), "Resurrected"), (D(8, 10), "Churned")]
    assert _states(sunday, "b") == [(D(6, 29), "New"), (D(7, 6), "Churned")]
    monday = growth.growth_states(staged, WEEK)
    assert _states(monday, "a") == [(D(5, 26), "New"), (D(6, 2), "Retained"), (D(6, 9), "Churned"),
                                    (D(8, 4), "Resurrected"), (D(8, 11), "Churned")]
    monthly = growth.growth_states(staged, MONTH)
    assert _states(monthly, "a") == [(D(6, 1), "New"), (D(7, 1), "Churned"),
                                     (D(8, 1), "Resurrected"), (D(9, 1), "Churned")]
    assert _states(monthly, "b") == [(D(6, 1), "New"), (D(7, 1), "Retained"), (D(8, 1), "Churned")]


def test_monthly_quick_ratio_and_kpi(staged):
    summary = reports.growth_summary(growth.growth_per_user(staged))
    qr = {r.activity_date: r.quick_ratio for r in
          reports.quick_ratio(summary).where(F.col("period") == "Monthly").collect()}
    assert qr == {D(6, 1): None, D(7, 1): 0.0, D(8, 1): 1.0, D(9, 1): 0.0}
    dim = users.user_dimension(staged)
    trend = reports.miles_trend(facts.event_facts(staged, dim))
    kpi = {r.period: r for r in reports.kpi_snapshot(staged, summary, trend).collect()}
    assert kpi["Monthly"].activity_date == D(7, 1)


def test_attribute_drift_as_coded_and_per_user(spark):
    rows = [("u", ts(6, 1, 9), "f", "like", None, None, "web", "x", "SG", LOADED),
            ("u", ts(6, 2, 9), "f", "like", None, None, "web", "x", "MY", LOADED),
            ("u", ts(6, 2, 12), "f", "like", None, None, "web", "x", "SG", LOADED),
            ("u", ts(6, 3, 9), "f", "like", None, None, "web", "x", "SG", LOADED)]
    st = staging.stage_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    coded = sorted((r.activity_date, r.country, r.user_classification)
                   for r in growth.growth_daily(st).collect())
    assert coded == [(D(6, 1), "SG", "New"), (D(6, 2), "MY", "Retained"),
                     (D(6, 2), "SG", "Resurrected"), (D(6, 3), "MY", "Churned"),
                     (D(6, 3), "SG", "Retained"), (D(6, 4), "SG", "Churned")]
    per_user = sorted((r.activity_date, r.user_classification) for r in
                      growth.growth_per_user(st).where(F.col("period") == "Daily").collect())
    assert per_user == [(D(6, 1), "New"), (D(6, 2), "Retained"), (D(6, 3), "Retained"),
                        (D(6, 4), "Churned")]


def test_same_instant_and_same_second(spark):
    rows = [("u", ts(6, 1, 9), "f", "share", None, None, "web", "x", "SG", LOADED),
            ("u", ts(6, 1, 9), "f", "like", None, None, "web", "x", "SG", LOADED),
            ("v", ts(6, 1, 9, 0, 0, 100000), "f", "like", None, None, "web", "x", "SG", LOADED),
            ("v", ts(6, 1, 9, 0, 0, 900000), "f", "like", None, None, "web", "x", "SG", LOADED)]
    st = staging.stage_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA))
    got = {(r.user_id, r.event_type, r.event_id) for r in st.collect()}
    assert ("u", "like", "u_20250601090000000000") in got
    assert len([g for g in got if g[0] == "v"]) == 2


def test_tier_edges(spark):
    cases = [(10, 2, "Gold"), (9, 2, "Silver"), (5, 2, "Silver"), (4, 2, "Bronze"),
             (10, 1, "Bronze"), (3, 1, "Bronze"), (2, 2, "New")]
    df = spark.createDataFrame([(f"u{i}", e, m) for i, (e, m, _) in enumerate(cases)],
                               "user_id string, total_events bigint, active_months bigint")
    got = {r.user_id: r.user_tier for r in users.assign_tier(df).collect()}
    assert [got[f"u{i}"] for i in range(len(cases))] == [t for _, _, t in cases]


def test_blank_strings_and_utc_boundary(spark):
    rows = [("   ", dt.datetime(2025, 6, 1, 17, 0, tzinfo=UTC), "", "like", None, None,
             "\tweb\t", None, "SG", LOADED),
            ("w", dt.datetime(2025, 6, 2, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=8))),
             "f", "like", None, None, "web", None, "SG", LOADED)]
    st = {r.user_id: r for r in
          staging.stage_events(spark.createDataFrame(rows, RAW_EVENT_SCHEMA)).collect()}
    assert st[""].gender == "" and st[""].platform == "web"
    assert (st["w"].event_date, st["w"].event_week) == (D(6, 1), D(5, 26))


def test_strip_whitespace_matches_the_unicode_property(spark):
    """The character-set trim equals a regular expression on the White_Space
    property, including characters that merely look like space (zero-width
    space U+200B, Mongolian vowel separator U+180E, the C0 separators
    U+001C-U+001F), which both must keep."""
    from cohortlens.functions.text import WHITE_SPACE, strip_whitespace

    samples = [None, "", "a", " a ", "\t\n a b \r\x0b\x0c", "　x　", " \u0085y",
               "​z​", "᠎q᠎", "\x1cw\x1f", "    ",
               "  mid  dle  ", "  ​  ", "été ", "\U0001f600 "]
    samples += [ch + "k" + ch for ch in WHITE_SPACE]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    regex = F.regexp_replace("s", r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    rows = df.select("s", strip_whitespace("s").alias("got"), regex.alias("want")).collect()
    assert len(rows) == len(samples)
    for r in rows:
        assert r["got"] == r["want"], repr(r["s"])
    assert len(WHITE_SPACE) == 25
