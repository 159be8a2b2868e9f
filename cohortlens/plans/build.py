"""The nightly build: staged events, users, facts, growth, rollup and cohorts.

Each table is written, read back and tested before the next one is built,
so downstream tables read stored Parquet instead of recomputing upstream
lineage, and a failing build stops everything after it. Every table has a lasting
location, where a finished write replaces the previous version at once, so a
rerun from the start is safe. The nightly update is the same run over a staged
log that takes in what was delivered since.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens import session
from cohortlens.functions.periods import WEEK_SUNDAY
from cohortlens.operators import cohorts, engagement, facts, growth, quality, staging, users
from cohortlens.sinks.tables import Derived, Measures, current_copy, read_table, replace_table, written_once


@dataclass(frozen=True)
class Layout:
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    derived: Derived | None = None


LAYOUTS = {
    "staged": Layout(("event_date",), ("user_id", "event_time"), Derived(staging.DATED_COLUMNS, staging.with_event_dates)),
    "users": Layout(),
    "facts": Layout(("event_date",), ("user_id", "event_type"), Derived(facts.DERIVED_COLUMNS, facts.with_fact_columns)),
    "growth_daily": Layout(("activity_date",), ("user_classification",)),
    "growth_weekly": Layout(("activity_date",), ("user_classification",)),
    "growth_monthly": Layout(("activity_date",), ("user_classification",)),
    "rollup": Layout(("activity_period",), ("period", "country", "acquisition_channel")),
    "cohorts": Layout(("cohort_month",), ("period",)),
}


def store(spark: SparkSession, df: DataFrame, path: str, table: str, measures: Measures | None = None) -> DataFrame:
    """Replace the table at ``path`` by ``df`` in the table's layout, taking ``measures``; return the stored rows."""
    layout = LAYOUTS[table]
    out = df
    if table == "cohorts":
        out = df.withColumn("cohort_month", F.trunc("cohort_period", "month"))
    copy = replace_table(out, path, list(layout.partition_by), list(layout.sort_by), measures, layout.derived)
    return read_table(spark, copy, like=df)


_GROWTH_KEY = ("user_id", "activity_date", "gender", "country", "user_classification")

#: The columns that tell the rows of each table apart.
KEYS = {
    "staged": ("user_id", "event_time"),
    "users": ("user_id",),
    "facts": ("user_id", "event_time"),
    "growth_daily": _GROWTH_KEY,
    "growth_weekly": _GROWTH_KEY,
    "growth_monthly": _GROWTH_KEY,
    "rollup": ("activity_period", "period", "transaction_category", "acquisition_channel",
               "country", "platform", "gender"),
    "cohorts": ("period", "cohort_period", "periods_since_cohort"),
}

# Declared data tests: (check, table, column).
NOT_NULL = {
    "raw": ["user_id", "event_time", "event_type"],
    "staged": ["event_id", "user_id", "event_time", "event_date", "event_week",
               "event_month", "event_type", "utm_source", "gender"],
    "users": ["user_id"],
    "facts": ["event_id", "user_id", "event_date"],
    "growth_daily": ["user_id", "activity_date", "first_period_date",
                     "user_classification", "period"],
    "growth_weekly": ["user_id", "activity_date", "first_period_date",
                      "user_classification", "period"],
    "growth_monthly": ["user_id", "activity_date", "first_period_date",
                       "user_classification", "period"],
    "rollup": ["activity_period"],
    "cohorts": ["period", "retention_rate"],
}
UNIQUE = {"users": ["user_id"], "facts": ["event_id"]}
NO_DUPLICATE_USERS = {"users": "user_id"}
NO_NEGATIVE_MILES = {"facts": "miles_amount"}

TEST_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def row_measures(table: str) -> Measures:
    """The number of rows, and the failures of the declared tests that look at one row at a time."""
    nulls = [F.count_if(F.isnull(c)).alias(f"not_null {c}") for c in NOT_NULL.get(table, [])]
    negative = [F.count_if(F.col(c) < 0).alias(f"no_negative_miles {c}") for t, c in NO_NEGATIVE_MILES.items() if t == table]
    return Measures([F.count(F.lit(1)).alias("rows"), *nulls, *negative])


def tests_of_written(spark: SparkSession, table: str, df: DataFrame, measured: dict[str, int]) -> DataFrame:
    """All declared tests of a table just written; only tests that compare rows read it again."""
    rows = [(check, table, column, failures) for name, failures in measured.items() if name != "rows"
            for check, column in [name.split(" ")]]
    compared = table_tests(table, df, rows_apart=False)
    return spark.createDataFrame(rows + (compared.collect() if compared else []), TEST_SCHEMA)  # a few rows


def table_tests(table: str, df: DataFrame, rows_apart: bool = True) -> DataFrame | None:
    """All declared tests of one table as (check, table_name, column_name, failures).

    Without ``rows_apart``, only those that compare rows with each other.
    """
    parts: list[DataFrame] = []
    if rows_apart and table in NOT_NULL:
        parts.append(quality.check_not_null(df, NOT_NULL[table], table).select(
            F.lit("not_null").alias("check"), "table_name", "column_name",
            F.col("null_rows").alias("failures")))

    def count_of(frame: DataFrame, check: str, column: str) -> DataFrame:
        return frame.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(check).alias("check"), F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"), "failures")

    if table in UNIQUE:
        for c in UNIQUE[table]:
            parts.append(count_of(quality.check_unique(df, [c]), "unique", c))
    if table in NO_DUPLICATE_USERS:
        c = NO_DUPLICATE_USERS[table]
        parts.append(count_of(quality.check_unique(df, [c], ignore_nulls=False),
                              "no_duplicate_users", c))
    if rows_apart and table in NO_NEGATIVE_MILES:
        c = NO_NEGATIVE_MILES[table]
        parts.append(count_of(df.where(F.col(c) < 0), "no_negative_miles", c))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_passed(tests: DataFrame) -> DataFrame:
    return tests.withColumn("passed", F.col("failures") == 0)


BuildStep = Callable[[dict[str, DataFrame]], DataFrame]

# (query name, table name, builder over already stored tables), in build order.
BUILD_STEPS: list[tuple[str, str, BuildStep]] = [
    ("stage_event_stream", "staged", lambda t: staging.stage_events(t["raw"])),
    ("build_user_dimension", "users", lambda t: users.user_dimension(t["staged"])),
    ("build_event_facts", "facts", lambda t: facts.event_facts(t["staged"], t["users"])),
    ("build_growth_daily", "growth_daily", lambda t: growth.growth_daily(t["staged"])),
    ("build_growth_weekly", "growth_weekly",
     lambda t: growth.growth_states(t["staged"], WEEK_SUNDAY)),
    ("build_growth_monthly", "growth_monthly", lambda t: growth.growth_monthly(t["staged"])),
    ("build_engagement_rollup", "rollup",
     lambda t: engagement.engagement_rollup(t["facts"], t["users"])),
    ("build_cohort_retention", "cohorts",
     lambda t: cohorts.consecutive_retention(t["staged"])),
]


@dataclass
class BuildResult:
    tables: dict[str, DataFrame]
    tests: dict[str, DataFrame]
    counts: dict[str, int]


def run_build(spark: SparkSession, raw: DataFrame, root: str, run_tests: bool = True,
              staged_before: DataFrame | None = None) -> BuildResult:
    """Build every table under ``root`` in order, testing each after it is written.

    With ``staged_before``, ``raw`` is merged into that staged log instead of
    being all there is. Only per-table row counts and per-test failure counts are
    collected.
    """
    stored: dict[str, DataFrame] = {"raw": raw}
    tests: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    if run_tests:
        tests["raw"] = with_passed(table_tests("raw", raw))
    for _query, table, builder in BUILD_STEPS:
        if table == "staged" and staged_before is not None:
            df = staging.merge_events(staged_before, raw)
        else:
            df = builder(stored)
        measures = row_measures(table)
        stored[table] = store(spark, df, f"{root}/{table}", table, measures)
        counts[table] = measures.taken.get["rows"]
        if run_tests:
            tests[table] = with_passed(tests_of_written(spark, table, stored[table], measures.taken.get))
    return BuildResult(stored, tests, counts)


def failed_tests(result: BuildResult) -> dict[str, int]:
    """How many declared tests each table fails."""
    return {table: tests.where(~F.col("passed")).count() for table, tests in result.tests.items()}


def row_changes(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: how many rows came and went by key."""
    sides = before.select(*key, F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
        after.select(*key, F.lit(0).alias("_old"), F.lit(1).alias("_new")))
    per_key = sides.groupBy(*key).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    return per_key.agg(total(F.when(F.col("_old") == 0, F.col("_new"))).alias("rows_added"),
                       total(F.when(F.col("_new") == 0, F.col("_old"))).alias("rows_removed"))


def run_update(spark: SparkSession, delivered: DataFrame, root: str) -> DataFrame:
    """Take delivered raw events into the tables stored under ``root``; report the changes.

    Late rows reach any month and can move a user's first day, which restates all
    of the user's facts, so every table is built anew from the merged staged log.
    Taking in the same delivery again changes nothing: after a stop, run it again.
    """
    before = {table: current_copy(spark, f"{root}/{table}") for _, table, _ in BUILD_STEPS}
    staged = read_table(spark, before["staged"], like=staging.stage_events(delivered))
    session.shared_root(spark)
    touched = written_once(staging.clean_events(delivered).select("user_id").distinct(), "touched-users")
    result = run_build(spark, delivered, root, staged_before=staged)
    failed = failed_tests(result)
    report = None
    for query, table, _ in BUILD_STEPS:
        after = result.tables[table]
        old = read_table(spark, before[table], like=after)
        rows_before, rows_after = old.count(), result.counts[table]
        if "user_id" in KEYS[table]:  # rows of other users stay as they are
            old, after = (rows.join(touched, "user_id", "left_semi") for rows in (old, after))
        changes = row_changes(old, after, KEYS[table]).select(
            F.lit(query).alias("table_name"), F.lit(rows_before).cast("long").alias("rows_before"),
            F.lit(rows_after).cast("long").alias("rows_after"), "rows_added", "rows_removed",
            F.lit(failed.get(table, 0)).cast("long").alias("failed_tests"))
        report = changes if report is None else report.unionByName(changes)
    return spark.createDataFrame(report.collect(), report.schema)  # one row for each table
