"""Staging: turn raw event rows into the clean, deduplicated event log.

``clean_events`` normalises every row; ``dedupe_events`` keeps one row per
user and instant with a fixed, documented survivor, so repeated loads and
re-sent rows never double count downstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import clean_lower, clean_upper, strip_whitespace

STAGED_COLUMNS = [
    "event_id", "event_time", "event_date", "event_week", "event_month",
    "user_id", "gender", "event_type", "transaction_category", "miles_amount",
    "platform", "utm_source", "country",
]

# Survivor order among rows of one (user_id, event_time): ascending, nulls last.
SURVIVOR_ORDER = [
    "event_type", "transaction_category", "miles_amount", "platform",
    "utm_source", "country", "gender",
]

# Event id: trimmed user id, '_', UTC time to the microsecond.
EVENT_ID_TIME_FORMAT = "yyyyMMddHHmmssSSSSSS"


#: What ``with_event_dates`` finds from a row's user and time.
DATED_COLUMNS = ["event_id", "event_date", "event_week", "event_month"]


def with_event_dates(events: DataFrame) -> DataFrame:
    """``events`` with the id and the UTC dates that follow from their user and time.

    They are cheaper to find again after a shuffle than to send along.
    """
    event_date = F.to_date("event_time")
    return events.withColumns({
        "event_id": F.concat("user_id", F.lit("_"), F.date_format("event_time", EVENT_ID_TIME_FORMAT)),
        "event_date": event_date, "event_week": F.trunc(event_date, "week"), "event_month": F.trunc(event_date, "month")})


def clean_events(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Drop rows without user or time, normalise strings, add dates and an id; keep the columns named by ``also``.

    Rows are dropped on the *raw* NULL test, so an id of only blanks survives
    as ``''``. NULL gender and utm_source become ``'unknown'``; empty strings
    stay empty. Dates are UTC calendar dates; weeks start on Monday.
    """
    kept = raw.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    user_id = strip_whitespace("user_id")
    event_date = F.to_date("event_time")
    return kept.select(
        F.concat(user_id, F.lit("_"),
                 F.date_format("event_time", EVENT_ID_TIME_FORMAT)).alias("event_id"),
        F.col("event_time"),
        event_date.alias("event_date"),
        F.trunc(event_date, "week").alias("event_week"),
        F.trunc(event_date, "month").alias("event_month"),
        user_id.alias("user_id"),
        clean_lower(F.coalesce("gender", F.lit("unknown"))).alias("gender"),
        clean_lower("event_type").alias("event_type"),
        clean_lower("transaction_category").alias("transaction_category"),
        F.col("miles_amount").cast("double").alias("miles_amount"),
        clean_lower("platform").alias("platform"),
        clean_lower(F.coalesce("utm_source", F.lit("unknown"))).alias("utm_source"),
        clean_upper("country").alias("country"),
        *also,
    )


def survivor_rank() -> Column:
    """The SURVIVOR_ORDER columns as a struct whose minimum is the row that survives."""
    return F.struct(*(part for c in SURVIVOR_ORDER for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))))


def dedupe_events(clean: DataFrame, times_only: bool = False) -> DataFrame:
    """Keep one row per (user_id, event_time).

    Rows are dealt by user and day: even a user holding a third of all rows spreads
    over the shuffle, and what is found for each user and day next needs no other one.

    With ``times_only`` the same row is chosen by an aggregate. That takes longer, but
    Spark leaves the choice and its columns out where only users and times are read.
    """
    dealt = clean.drop(*DATED_COLUMNS).repartition("user_id", F.to_date("event_time")).withColumn("event_date", F.to_date("event_time"))
    key = ["user_id", "event_date", "event_time"]
    if times_only:
        kept = dealt.groupBy(*key).agg(F.min(survivor_rank()).alias("row")).select(
            "user_id", "event_time", *(F.col(f"row.{c}").alias(c) for c in SURVIVOR_ORDER))
    else:
        w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER])
        kept = dealt.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return with_event_dates(kept).select(*STAGED_COLUMNS)


def stage_events(raw: DataFrame, times_only: bool = False) -> DataFrame:
    """The staged event log: ``dedupe_events(clean_events(raw))``."""
    return dedupe_events(clean_events(raw), times_only)


def merge_events(staged: DataFrame, delivered: DataFrame) -> DataFrame:
    """The staged log with delivered raw rows taken in.

    Equals staging all raw rows together: only stored rows at an instant that is
    delivered again compete under the survivor rule, all others pass unchanged.
    """
    key = ["user_id", "event_time"]
    incoming = clean_events(delivered)
    instants = incoming.select(*key).distinct()
    contested = staged.join(instants, key, "left_semi").select(*STAGED_COLUMNS)
    return (staged.join(instants, key, "left_anti").select(*STAGED_COLUMNS)
            .unionByName(dedupe_events(incoming.unionByName(contested))))


# DuckDB statement over the raw ``event_stream`` view that states the staged
# event log independently of the Spark code.
_DUCK_WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _duck_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"


def cleaned_events_sql(source: str = "event_stream") -> str:
    return f"""
SELECT
  {_duck_trim('user_id')} || '_' || strftime(timezone('UTC', event_time), '%Y%m%d%H%M%S%f') AS event_id,
  event_time,
  CAST(timezone('UTC', event_time) AS DATE) AS event_date,
  CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS event_week,
  CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS event_month,
  {_duck_trim('user_id')} AS user_id,
  lower({_duck_trim("coalesce(gender, 'unknown')")}) AS gender,
  lower({_duck_trim('event_type')}) AS event_type,
  lower({_duck_trim('transaction_category')}) AS transaction_category,
  CAST(miles_amount AS DOUBLE) AS miles_amount,
  lower({_duck_trim('platform')}) AS platform,
  lower({_duck_trim("coalesce(utm_source, 'unknown')")}) AS utm_source,
  upper({_duck_trim('country')}) AS country
FROM {source}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL"""


def staged_events_sql(source: str = "event_stream") -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in SURVIVOR_ORDER)
    return f"""
SELECT {', '.join(STAGED_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_time ORDER BY {order}) AS _rank
  FROM ({cleaned_events_sql(source)}) c
) WHERE _rank = 1"""


CLEANED_EVENTS_SQL = cleaned_events_sql()
STAGED_EVENTS_SQL = staged_events_sql()
