"""Load monitoring: how late rows arrive and how many are replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_whitespace

HOUR_MICROS = 3600 * 1_000_000
LOOKBACK_MICROS = 3 * 24 * HOUR_MICROS


def late_arrival_report(raw: DataFrame, late_micros: int = HOUR_MICROS,
                        lookback_micros: int = LOOKBACK_MICROS) -> DataFrame:
    """Per UTC event date: rows, rows loaded over an hour late, rows beyond the
    refresh lookback and the largest lateness in whole seconds (floor)."""
    lateness = F.unix_micros("loaded_at") - F.unix_micros("event_time")
    rows = raw.where(F.col("event_time").isNotNull()).select(
        F.to_date("event_time").alias("event_date"), lateness.alias("_late"))
    out = rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > late_micros).alias("late_rows"),
        F.count_if(F.col("_late") > lookback_micros).alias("beyond_lookback_rows"),
        F.max("_late").alias("_max"))
    floor_seconds = ((F.col("_max") - F.pmod(F.col("_max"), F.lit(1_000_000)))
                     / 1_000_000).cast("long")
    return out.select("event_date", "rows", "late_rows", "beyond_lookback_rows",
                      floor_seconds.alias("max_lateness_seconds"))


def replay_duplicate_report(raw: DataFrame) -> DataFrame:
    """Per UTC event date: raw rows, rows kept by deduplication, exact repeats
    (rows equal in every column to another row) and rows removed.

    Identical rows are collapsed by a first aggregate over all columns, which
    combines map-side, so the per-day step sees distinct rows with counts.
    """
    rows = raw.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = distinct_rows.select(
        F.to_date("event_time").alias("event_date"),
        strip_whitespace("user_id").alias("_uid"), "event_time", "_n")
    out = keyed.groupBy("event_date").agg(
        F.sum("_n").alias("raw_rows"),
        F.countDistinct("_uid", "event_time").alias("kept_rows"),
        F.sum(F.col("_n") - 1).alias("exact_repeats"))
    return out.select("event_date", "raw_rows", "kept_rows", "exact_repeats",
                      (F.col("raw_rows") - F.col("kept_rows")).alias("removed_rows"))
