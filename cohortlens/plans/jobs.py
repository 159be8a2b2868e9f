"""One runnable job per published output, each taking (spark, data_dir).

``data_dir`` holds the raw tables as ``<name>.parquet``. Jobs that write a
table write it below the cluster's shared checkpoint folder and return the
rows as stored; the others return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import session
from cohortlens.functions.periods import COHORT_GRAINS, WEEK, WEEK_SUNDAY
from cohortlens.operators import (
    activity, approx, attribution, cohorts, date_ranges, dimension_merge, engagement, facts, growth, insights,
    loading, models, quality, reports, segments, staging, statements, timeline, users)
from cohortlens.operators import facts as facts_op
from cohortlens.plans import build, erasure, incremental, inputs, publish, user_log
from cohortlens.sinks.tables import current_copy, is_written, read_table, replace_table, written_once
from cohortlens.sources import export_csv
from cohortlens.sources.tables import (
    CSV_NULL, TIMESTAMP_CSV_FORMAT, delivery_glob, read_events, stream_raw_events)
from cohortlens.streaming import jobs as streams


def _users_and_facts(spark: SparkSession, data_dir: str, *also: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The staged log, its users, and its facts with the columns of the user named by ``also``.

    The staged log and the users are written once: both are read twice, and Spark can
    split a hot user's join only between stored sides.
    """
    staged = written_once(inputs.staged(spark, data_dir), "staged")
    dim = written_once(users.user_dimension(staged), "users")
    return staged, dim, facts.event_facts(staged, dim, also)


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.flagged_events(inputs.staged(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, df: DataFrame, table: str) -> DataFrame:
    """Replace the table at its lasting location and return its rows."""
    return build.store(spark, df, session.table_dir(spark, data_dir, f"tables/{table}"), table)


def _replaced(df: DataFrame, path: str) -> DataFrame:
    return read_table(df.sparkSession, replace_table(df, path), like=df)


# Staging ---------------------------------------------------------------

def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised raw rows, repeats included."""
    return staging.clean_events(inputs.raw_events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per user and instant."""
    return staging.dedupe_events(clean_events(spark, data_dir))


def stage_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw table and write the staged event log."""
    return _stored(spark, data_dir, inputs.staged(spark, data_dir), "staged")


# Users -----------------------------------------------------------------

def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.first_touch(inputs.staged(spark, data_dir))


def latest_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.latest_touch(inputs.staged(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_activity(inputs.staged(spark, data_dir))


def user_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.assign_tier(user_activity(spark, data_dir))


def build_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the unpartitioned user dimension."""
    return _stored(spark, data_dir, users.user_dimension(inputs.staged(spark, data_dir)), "users")


# Facts -----------------------------------------------------------------

def build_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write event facts, partitioned by event_date."""
    _, _, fct = _users_and_facts(spark, data_dir)
    return _stored(spark, data_dir, fct, "facts")


# Growth ----------------------------------------------------------------

def build_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, growth.growth_daily(inputs.staged(spark, data_dir)), "growth_daily")


def build_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly growth on Sunday-start weeks, as the stored weekly table is defined."""
    df = growth.growth_states(inputs.staged(spark, data_dir), WEEK_SUNDAY)
    return _stored(spark, data_dir, df, "growth_weekly")


def build_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, growth.growth_monthly(inputs.staged(spark, data_dir)),
                   "growth_monthly")


def growth_weekly_monday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly growth on Monday-start weeks."""
    return growth.growth_states(inputs.staged(spark, data_dir), WEEK)


def growth_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.growth_per_user(inputs.staged(spark, data_dir))


# Engagement ------------------------------------------------------------

def build_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim, fct = _users_and_facts(spark, data_dir, *engagement.USER_COLUMNS)
    return _stored(spark, data_dir, engagement.engagement_rollup(fct, dim), "rollup")


def engagement_period_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim, fct = _users_and_facts(spark, data_dir, *engagement.USER_COLUMNS)
    return engagement.engagement_rollup(fct, dim, miles=engagement.PERIOD)


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and miles for every combination of the five segments."""
    _, _, fct = _users_and_facts(spark, data_dir, "acquisition_channel")
    return segments.segment_cube(fct)


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that any two segments share in each month."""
    _, _, fct = _users_and_facts(spark, data_dir, "acquisition_channel", "user_tier")
    return segments.segment_overlap(fct)


def date_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries of users and miles, then answer every range of months from them."""
    fct = written_once(_flagged(spark, data_dir), "flagged-events")
    visits = _replaced(date_ranges.daily_visits(fct), session.table_dir(spark, data_dir, "daily-visits"))
    miles = _replaced(date_ranges.daily_miles(fct), session.table_dir(spark, data_dir, "daily-miles"))
    months = sorted(r[0] for r in visits.select(F.trunc("event_date", "month")).distinct().collect())  # calendar months
    report = date_ranges.range_report(visits, miles, date_ranges.month_ranges(months))
    return report.withColumn("range_end", F.trunc("range_end", "month"))


# Cohorts ---------------------------------------------------------------

def activity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.activity_runs(inputs.staged(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_sizes(activity_runs(spark, data_dir))


def build_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, cohorts.consecutive_retention(inputs.staged(spark, data_dir)),
                   "cohorts")


def fixed_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.fixed_retention(inputs.staged(spark, data_dir), COHORT_GRAINS)


# Reports ---------------------------------------------------------------

def growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_summary(growth.growth_per_user(inputs.staged(spark, data_dir, times_only=True)))


def quick_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quick_ratio(growth_summary(spark, data_dir))


def miles_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return reports.miles_trend(fct)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = written_once(inputs.staged(spark, data_dir), "staged")
    summary = reports.growth_summary(growth.growth_per_user(staged))
    return reports.kpi_snapshot(staged, summary, reports.miles_trend(facts.flagged_events(staged)))


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return reports.category_breakdown(fct)


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return reports.event_type_distribution(fct)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim, fct = _users_and_facts(spark, data_dir, "acquisition_channel")
    return reports.user_segments(fct, dim)


def growth_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_summary(growth_per_user(spark, data_dir), by=("country",))


def period_over_period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_over_period_growth(growth_summary(spark, data_dir))


# Data tests ------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.raw_events(spark, data_dir)
    return quality.check_not_null(raw, build.NOT_NULL["raw"], "raw").unionByName(
        quality.check_not_null(staging.stage_events(raw), build.NOT_NULL["staged"], "staged"))


def check_unique_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return quality.check_unique(fct, ["event_id"])


def check_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = inputs.user_snapshot(spark, data_dir)
    return quality.check_unique(snap, ["user_id"], ignore_nulls=False, count_col="row_count")


def check_negative_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return quality.check_non_negative(
        fct, "miles_amount", ["event_id", "user_id", "event_date", "event_type", "miles_amount"])


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationships(inputs.staged(spark, data_dir),
                                       inputs.user_snapshot(spark, data_dir), "user_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_accepted_values(inputs.staged(spark, data_dir),
                                         inputs.accepted_values(spark, data_dir))


def validate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with its rejection reason; one write puts accepted and quarantined
    rows into folders of their own, and both are returned together."""
    checked = quality.validate_raw_events(inputs.raw_events(spark, data_dir),
                                          inputs.accepted_values(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    sorted_out = checked.withColumn("outcome", outcome)
    path = session.new_output_dir(spark, "validated")
    sorted_out.write.partitionBy("outcome").parquet(path)
    return read_table(spark, path, like=sorted_out).drop("outcome")


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every table, then report the failures of every declared test."""
    result = build.run_build(spark, inputs.raw_events(spark, data_dir),
                             session.table_dir(spark, data_dir, "nightly"))
    tests = list(result.tests.values())
    out = tests[0]
    for t in tests[1:]:
        out = out.unionByName(t)
    return out


def nightly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight tables in order, test each, report rows and failed tests."""
    result = build.run_build(spark, inputs.raw_events(spark, data_dir),
                             session.table_dir(spark, data_dir, "nightly"))
    failed = build.failed_tests(result)
    rows = [(query, result.counts[table], failed.get(table, 0))
            for query, table, _ in build.BUILD_STEPS]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, failed_tests bigint")


def nightly_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables from the first delivery, then take in all later deliveries
    and report how each table changed."""
    root = session.table_dir(spark, data_dir, "nightly-update")
    build.run_build(spark, inputs.raw_events(spark, data_dir), root, run_tests=False)
    return build.run_update(spark, inputs.later_deliveries(spark, data_dir), root)


def mart_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored table of the nightly build, which runs first if it never has."""
    root = session.table_dir(spark, data_dir, "nightly")
    folders = {query: f"{root}/{table}" for query, table, _ in build.BUILD_STEPS}
    if not all(current_copy(spark, folder) for folder in folders.values()):
        build.run_build(spark, inputs.raw_events(spark, data_dir), root, run_tests=False)
    rows = [(query, read_table(spark, current_copy(spark, folder)).count()) for query, folder in folders.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all tables, take in the second delivery, and describe the tables that the names then give."""
    root = session.table_dir(spark, data_dir, "published")
    publish.build_and_publish(spark, inputs.raw_events(spark, data_dir), root)
    publish.update_and_publish(spark, inputs.increment_events(spark, data_dir), root)
    return publish.column_report(spark)


#: Users without an event for a year before this day are erased.
ERASURE_AS_OF = _dt.date(2025, 7, 2)


def erase_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all tables, then erase the users who have been inactive for over a year."""
    root = session.table_dir(spark, data_dir, "erasable")
    build.run_build(spark, inputs.raw_events(spark, data_dir), root, run_tests=False)
    return erasure.erase_inactive_users(spark, root, ERASURE_AS_OF)


# Incremental maintenance ----------------------------------------------

# The first delivery holds what had loaded by this instant; the second
# delivery is refreshed as of the day after it ends.
FIRST_DELIVERY_CUTOFF = _dt.datetime(2025, 7, 2, tzinfo=_dt.timezone.utc)
REFRESH_AS_OF = _dt.date(2025, 7, 4)
REFRESH_LOOKBACK_DAYS = 3


def merge_increment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the staged first delivery, then merge the second into it."""
    path = session.new_output_dir(spark, "staged")
    staged = build.store(spark, inputs.staged(spark, data_dir), path, "staged")
    return incremental.merge_staged(spark, path, inputs.increment_events(spark, data_dir),
                                    like=staged)


def first_seen_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    old = inputs.staged(spark, data_dir)
    new = staging.stage_events(inputs.both_deliveries(spark, data_dir))
    return dimension_merge.first_seen_corrections(old, new)


def incremental_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the first delivery, then refresh the lookback window
    from both deliveries."""
    path = session.new_output_dir(spark, "facts")
    incremental.build_facts_table(spark, inputs.raw_events(spark, data_dir), path)
    return incremental.refresh_facts(spark, path, inputs.both_deliveries(spark, data_dir),
                                     REFRESH_AS_OF, REFRESH_LOOKBACK_DAYS)


def merge_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    fresh = users.user_dimension(inputs.staged(spark, data_dir))
    merged = dimension_merge.merge_user_dimension(
        inputs.user_snapshot(spark, data_dir), fresh, FIRST_DELIVERY_CUTOFF)
    return _replaced(merged, session.table_dir(spark, data_dir, "user-snapshot"))


def user_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of what had loaded before the last loading day, then merge that day's rows into it."""
    raw = inputs.raw_events(spark, data_dir)
    last_day = raw.agg(F.max(F.to_date("loaded_at"))).first()[0]
    is_new = F.to_date("loaded_at") == F.lit(last_day)
    path = session.table_dir(spark, data_dir, "user-history")
    stored = _replaced(timeline.user_history(staging.stage_events(raw.where(~is_new))), path)
    return _replaced(incremental.merge_history(stored, staging.stage_events(raw), raw.where(is_new)), path)


def _take_in_all(spark: SparkSession, data_dir: str, root: str, tables: list[str]) -> None:
    """Take the first delivery into a log of per-user tables, then the backlog of all later ones."""
    user_log.take_in(root, 1, inputs.raw_events(spark, data_dir), tables)
    second = inputs.increment_events(spark, data_dir).withColumn(user_log.DELIVERY, F.lit(2).cast("bigint"))
    user_log.take_in_backlog(root, second.unionByName(inputs.numbered_deliveries(spark, data_dir)), tables)


def user_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the first delivery, then merge every later one in turn."""
    root = session.table_dir(spark, data_dir, "user-history-log")
    _take_in_all(spark, data_dir, root, ["history"])
    return user_log.current(spark, root, "history")


#: Tables with rows of single users, which a delivery changes only for the users that it names.
USER_TABLES = ["staged", "users", "facts", "growth_daily", "growth_weekly", "growth_monthly"]


def update_touched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every delivery into the per-user tables, and report how much of each had to be written."""
    root = session.table_dir(spark, data_dir, "user-tables-log")
    _take_in_all(spark, data_dir, root, USER_TABLES)
    return user_log.update_report(spark, root, USER_TABLES)


def backfill_event_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts of the event log, then take in the events of the old CSV export."""
    exported = load_export_csv(spark, data_dir).drop("file_name", "line_no")
    path = session.table_dir(spark, data_dir, "facts-backfilled")
    incremental.build_facts_table(spark, inputs.raw_events(spark, data_dir), path)
    return incremental.backfill_facts(spark, path, exported)


def growth_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take every delivery into the stored lifecycle states, and report what each after the first changed."""
    root = session.table_dir(spark, data_dir, "growth-log")
    _take_in_all(spark, data_dir, root, ["states"])
    return user_log.restatements(spark, root).where(F.col("delivery_no") > 1)


STATEMENT_MONTHS = _dt.date(2024, 1, 1), _dt.date(2025, 6, 1)


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue the statements of every month that has none yet; issued ones are never written again."""
    table = session.table_dir(spark, data_dir, "statements")
    months = [_dt.date(y, m, 1) for y in range(2024, 2026) for m in range(1, 13)]
    folders = {m: f"{table}/statement_month={m}" for m in months if STATEMENT_MONTHS[0] <= m <= STATEMENT_MONTHS[1]}
    due = {month: folder for month, folder in folders.items() if not is_written(spark, folder)}
    if due:
        lines = statements.monthly_statements(inputs.raw_events(spark, data_dir), *STATEMENT_MONTHS)
        lines = written_once(lines.where(F.col("statement_month").isin(*due)), "statement-lines")
        for month, folder in due.items():
            lines.where(F.col("statement_month") == F.lit(month)).drop("statement_month").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(table).select(*statements.STATEMENT_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.late_arrival_report(inputs.both_deliveries(spark, data_dir))


def replay_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.replay_duplicate_report(inputs.raw_events(spark, data_dir))


# The stored user dimension was built from what had loaded by this instant.
SNAPSHOT_BUILT_AT = _dt.datetime(2025, 6, 1, tzinfo=_dt.timezone.utc)


def audit_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored users with users rebuilt from the events of their time."""
    known = inputs.raw_events(spark, data_dir).where(F.col("loaded_at") < F.lit(SNAPSHOT_BUILT_AT))
    return dimension_merge.audit_snapshot(inputs.user_snapshot(spark, data_dir),
                                          users.user_dimension(staging.stage_events(known)))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_merge.tier_migration(inputs.user_snapshot(spark, data_dir),
                                          user_tiers(spark, data_dir))


# Sources ---------------------------------------------------------------

def load_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV export; write loaded rows and quarantined lines apart."""
    parsed = export_csv.parse_export_lines(inputs.export_lines(spark, data_dir))
    root = session.new_output_dir(spark, "export")
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    stored = spark.read.schema(parsed.schema).parquet(f"{root}/parsed")
    export_csv.quarantined_rows(stored).write.mode("overwrite").parquet(f"{root}/quarantine")
    loaded = export_csv.loaded_rows(stored)
    loaded.write.mode("overwrite").parquet(f"{root}/raw_events")
    return spark.read.schema(loaded.schema).parquet(f"{root}/raw_events")


# Activity and insights ------------------------------------------------

def active_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.active_user_counts(inputs.staged(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.rolling_active_users(inputs.staged(spark, data_dir))


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.metric_anomalies(inputs.staged(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.user_sessions(inputs.staged(spark, data_dir))


def cohort_miles_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fct = _users_and_facts(spark, data_dir)
    return insights.cohort_miles_ltv(fct)


def miles_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return insights.miles_liability(fct)


def miles_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.miles_aging(_flagged(spark, data_dir))


def touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.touch_attribution(_flagged(spark, data_dir))


def top_earners_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return insights.top_earners_monthly(fct)


def category_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return insights.category_share_by_country(fct)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rfm_scores(users.user_dimension(inputs.staged(spark, data_dir)))


def platform_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = inputs.staged(spark, data_dir)
    return insights.platform_switching(users.user_dimension(staged), staged)


def resurrection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.resurrection_gaps(growth.growth_per_user(inputs.staged(spark, data_dir, times_only=True)))


def churn_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = inputs.staged(spark, data_dir)
    return insights.churn_by_tier(growth.growth_per_user(staged),
                                  users.assign_tier(users.user_activity(staged)))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim, fct = _users_and_facts(spark, data_dir)
    return insights.channel_performance(dim, fct)


def time_to_first_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.time_to_first_transaction(users.user_dimension(inputs.staged(spark, data_dir)))


def new_user_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.new_user_activation(users.user_dimension(inputs.staged(spark, data_dir)))


# Sketches --------------------------------------------------------------

def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_users(inputs.staged(spark, data_dir))


def approx_miles_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    return approx.approx_miles_percentiles(fct)


def approx_top_utm_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.top_utm_sources(inputs.staged(spark, data_dir))


# Models ----------------------------------------------------------------

def _last_event_date(staged: DataFrame):
    return staged.agg(F.max("event_date")).first()[0]


def _latest_full_month(last_day: _dt.date) -> _dt.date:
    nxt = last_day + _dt.timedelta(days=1)
    first = nxt.replace(day=1)
    prev = first - _dt.timedelta(days=1)
    return prev.replace(day=1)


def lifecycle_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = inputs.staged(spark, data_dir)
    last_month = _last_event_date(staged).replace(day=1)
    return models.lifecycle_steady_state(growth.growth_per_user(staged), last_month)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = inputs.staged(spark, data_dir)
    full = _latest_full_month(_last_event_date(staged))
    cutoff = (full - _dt.timedelta(days=1)).replace(day=1)
    return models.churn_scores(staged, cutoff)


def user_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.user_kmeans_segments(users.user_dimension(inputs.staged(spark, data_dir)))


def miles_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    fct = _flagged(spark, data_dir)
    liability = insights.miles_liability(fct)
    cal = activity.calendar(fct)
    daily = cal.join(liability, "event_date", "left").select(
        "event_date", F.coalesce("earned", F.lit(0.0)).alias("earned"),
        F.coalesce("redeemed", F.lit(0.0)).alias("redeemed"))
    return models.miles_forecast(daily)


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, dim, fct = _users_and_facts(spark, data_dir, "acquisition_channel", "user_tier")
    full = _latest_full_month(_last_event_date(staged))
    prev = (full - _dt.timedelta(days=1)).replace(day=1)
    return models.anomaly_explanations(fct, dim, full, prev)


# Streaming -------------------------------------------------------------

def _stream_dirs(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Where a stream keeps its output and its checkpoint, so that the next run goes on from there."""
    root = session.table_dir(spark, data_dir, f"streams/{name}")
    return f"{root}/out", f"{root}/checkpoint"


def _settled(spark: SparkSession, data_dir: str, name: str, columns: list[str], *steps) -> DataFrame:
    """The final results of the event stream, which the watermark has passed."""
    inputs.raw_events(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, name)
    sink = streams.SettlingSink(out, columns, *steps)
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream"))
    streams.run_to_end(src.writeStream.foreachBatch(sink).option("checkpointLocation", cp)
                       .trigger(availableNow=True).start())
    return sink.final(spark)


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return _settled(spark, data_dir, "daily-active-users", ["user_id", "event_time"],
                    streams.stage_stream, streams.daily_active_users, streams.open_days)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _settled(spark, data_dir, "user-sessions", ["user_id", "event_time"],
                    streams.stage_stream, streams.user_sessions, streams.open_sessions)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = inputs.accepted_values(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, "quarantine")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream"))
    q = streams.quarantine(src, accepted)
    streams.run_to_end(streams.start_append(q, out, cp))
    return spark.read.schema(q.schema).parquet(out).select(*q.columns)


def stream_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs.raw_events(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, "first-touch")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream"))
    cleaned = staging.clean_events(src)
    sink = streams.FirstTouchSink(out)
    q = (cleaned.writeStream.foreachBatch(sink).option("checkpointLocation", cp)
         .trigger(availableNow=True).start())
    streams.run_to_end(q)
    return spark.read.parquet(out)


def stream_miles_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs.raw_events(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, "balance")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream"))
    sink = streams.BalanceSink(out)
    q = (staging.clean_events(src).writeStream.foreachBatch(sink)
         .option("checkpointLocation", cp).trigger(availableNow=True).start())
    streams.run_to_end(q)
    return sink.current(spark)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs.raw_events(spark, data_dir)
    root = session.table_dir(spark, data_dir, "streams/facts")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream", "event_increment"))
    sink = streams.FactUpsertSink(f"{root}/facts", f"{root}/users")
    q = (staging.clean_events(src).writeStream.foreachBatch(sink)
         .option("checkpointLocation", f"{root}/checkpoint")
         .trigger(availableNow=True).start())
    streams.run_to_end(q)
    return spark.read.schema(_facts_schema(spark, data_dir)).parquet(f"{root}/facts").select(
        *facts_op.FACT_COLUMNS)


def _facts_schema(spark, data_dir):
    staged = inputs.staged(spark, data_dir)
    return facts.event_facts(staged, facts.first_seen(staged)).schema


def stream_growth_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every user's lifecycle states current from the stream of all deliveries."""
    inputs.raw_events(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, "growth-states")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream", "event_increment", "event_deliveries"))
    streams.run_to_end(src.writeStream.foreachBatch(lambda batch, number: user_log.take_in(out, number, batch, ["states"]))
                       .option("checkpointLocation", cp).trigger(availableNow=True).start())
    return user_log.settled_states(spark, out)


def stream_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log kept by a streaming query with a 3-day watermark."""
    inputs.raw_events(spark, data_dir)
    out, cp = _stream_dirs(spark, data_dir, "staged-events")
    src = stream_raw_events(spark, delivery_glob(data_dir, "event_stream"))
    staged = streams.stage_stream(src)
    streams.run_to_end(streams.start_append(staged, out, cp))
    return spark.read.schema(staged.schema).parquet(out).select(*staged.columns)


def stream_settled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged log with the survivors of the batch, kept by a stream up to three days before the latest event."""
    return _settled(spark, data_dir, "settled-events", staging.STAGED_COLUMNS,
                    streams.survivor_stream, lambda staged: staged, streams.open_instants)


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw delivery as CSV files with a header, then load them with
    the typed CSV reader: a round trip of the delivery format."""
    raw = inputs.raw_events(spark, data_dir)
    path = session.new_output_dir(spark, "raw-csv")
    (raw.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL)
     .option("timestampFormat", TIMESTAMP_CSV_FORMAT).csv(path))
    return read_events(spark, path, "csv", multiline=True)
