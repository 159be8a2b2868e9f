"""Loading the raw tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens import session
from cohortlens.operators.staging import stage_events
from cohortlens.sources import tables


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.split_hot_users(session.prepare(spark))
    return tables.read_raw_events(spark, tables.table_path(data_dir, "event_stream"))


def increment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_raw_events(spark, tables.table_path(data_dir, "event_increment"))


def both_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_events(spark, data_dir).unionByName(increment_events(spark, data_dir))


def numbered_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third and later deliveries, each row with its ``delivery_no``."""
    session.prepare(spark)
    return tables.read_numbered_deliveries(spark, tables.table_path(data_dir, "event_deliveries"))


def later_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events of every delivery after the first."""
    return increment_events(spark, data_dir).unionByName(
        numbered_deliveries(spark, data_dir).drop("delivery_no"))


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_user_snapshot(spark, tables.table_path(data_dir, "user_snapshot"))


def accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_accepted_values(spark, tables.table_path(data_dir, "accepted_values"))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return tables.read_export_lines(spark, tables.table_path(data_dir, "export_lines"))


def staged(spark: SparkSession, data_dir: str, times_only: bool = False) -> DataFrame:
    return stage_events(raw_events(spark, data_dir), times_only)
